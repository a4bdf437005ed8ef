"""Toxicity scoring based on the per-token likelihood ratio of a toxic and a non-toxic language model.

Both are interpolated Kneser-Ney bigram models over subword tokens, so a rare word shares evidence with other
words that have the same stem. All counts are continuation counts: an n-gram is counted once per distinct
preceding token, so duplicate texts do not inflate the counts.

Each class backs off from bigrams to unigrams, and then to the pooled counts of both classes. An n-gram's discount
grows with its expected count, given its rate in the other class. N-grams that are rare, or about equally common in
both classes, are therefore fully discounted and do not affect the comparison. An n-gram seen in only one class
loses just a margin for sampling noise, so it contributes once it has enough support, regardless of class imbalance.

The model keeps every bigram whose count exceeds its discount, so it grows with the corpus. The bigrams with the
most evidence are broadcast. The rest are stored in a table and joined to the texts that contain them.

Scores on a model's own training data are optimistic, so the calibration curve is fitted on a 20% holdout of the
labelled texts, scored by a second model trained without them. One shuffle produces the counts for both models.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mark_run_starts,
    get_run_offsets,
    flatten_to_bytes,
    extract_code_points,
    lookup_sorted,
    mix64,
    get_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from flamewatch.llm.calibration import Calibration, fit_calibration
from flamewatch.llm.frames import (
    KernelSchema,
    with_kernel_columns,
    broadcast_value,
    sanitize_text,
    make_unique_column_name,
)
from flamewatch.llm.key_filter import KeyBloomFilter
from flamewatch.llm.labels import labelled_texts
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.sources.storage import materialize, release

_PIECE_LETTERS = 5
# Token hashes are sized so that a trigram and its label fit in a long. Token 0 marks the start of a text.
_TOKEN_BITS = 21
_N_TOKENS = 1 << _TOKEN_BITS
_BUCKET_TEXT_BYTES = 8 << 20
_CHUNK_BYTES = 2 << 20
_FOLDS = 5
_COUNT_COLUMNS = ("n0", "n1", "n_both")

# A discount combines a constant with multiples of the expected count and of the standard deviation from it.
_ABSOLUTE_DISCOUNT = 0.75
_EXPECTED_DISCOUNT = 2.25
_UNIGRAM_DEVIATIONS = 2.5
_BIGRAM_DEVIATIONS = 3.5
_MIN_BIGRAM_DISCOUNT = 3

# Probabilities and gains are rounded down to these steps so that their sums are exact in any order.
_MASS_STEP = 2.0**-50
_GAIN_STEP = 2.0**-20

_Numbers = np.ndarray | Column


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of the toxic model to the non-toxic model, in back-off form.

    Each token contributes its unigram ratio and its context's back-off ratio. A stored bigram adds its gain on top.
    ``neutral`` is the ratio of a token that provides no evidence for either class.
    """

    neutral: float
    of_token: np.ndarray
    of_context: np.ndarray
    bigrams: np.ndarray
    gains: np.ndarray

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count, sum of back-off ratios and sum of bigram gains for each text."""
        tokens, row_indices = _tokenize(texts)
        contexts = _get_previous_tokens(tokens, row_indices)
        back_off = self.of_context.take(contexts)
        candidates = np.flatnonzero(back_off)
        matches, bigram_indices = lookup_sorted(
            self.bigrams, contexts[candidates] << _TOKEN_BITS | tokens[candidates]
        )
        return [
            np.bincount(row_indices, minlength=len(texts)),
            np.bincount(row_indices, self.of_token.take(tokens) + back_off, len(texts)),
            np.bincount(
                row_indices[candidates[matches]], self.gains[bigram_indices], len(texts)
            ),
        ]


@dataclass(frozen=True)
class RareBigrams:
    """A ``(key, gain)`` table of the bigrams beyond the broadcast limit, with a Bloom filter of their keys."""

    table: DataFrame
    keys: KeyBloomFilter

    def gains(self, docs: DataFrame) -> DataFrame:
        """Return ``(digest, gain)`` for each distinct text with rare bigrams, deduplicating before the join."""
        might_contain = self.keys.passes

        def extract_bigrams(texts: pa.Array) -> list[pa.Array]:
            tokens, row_indices = _tokenize(texts)
            keys = _get_previous_tokens(tokens, row_indices) << _TOKEN_BITS | tokens
            pairs, counts = np.unique(
                (row_indices * _N_TOKENS**2 + keys)[might_contain(keys)],
                return_counts=True,
            )
            row_indices, keys = np.divmod(pairs, _N_TOKENS**2)
            key_counts = pa.StructArray.from_arrays([keys, counts], ["key", "n"])
            return [
                pa.ListArray.from_arrays(
                    np.searchsorted(row_indices, np.arange(len(texts) + 1)), key_counts
                )
            ]

        texts = docs.select(_text_digest().alias("digest"), "text")
        candidates = with_kernel_columns(
            texts, "text", extract_bigrams, "found array<struct<key: long, n: long>>"
        )
        matches = (
            candidates.select("digest", F.inline("found"))
            .distinct()
            .join(self.table, "key")
        )
        return matches.groupBy("digest").agg(
            F.sum(F.col("n") * F.col("gain")).alias("gain")
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration curve that maps their log ratio to a probability."""

    ratio: LikelihoodRatio
    rare: RareBigrams | None
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_broadcast_bigrams: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the ``(doc_id, text)`` rows that ``labels`` marks 0 or 1; see ``get_binary_labels``.

    Counts cover every labelled text. Bigrams beyond ``max_broadcast_bigrams`` are stored in the shared directory
    until the application ends; the limit does not affect scores. Unless both classes are present, all texts get
    the same score. If the holdout set is missing a class, calibration uses all labelled texts.
    """
    with labelled_texts(docs, labels, label) as examples:
        examples = examples.withColumn(
            "set_aside", F.pmod(F.xxhash64("text"), _FOLDS) == 0
        )
        total_bytes, n_holdout_classes = examples.agg(
            F.sum(F.octet_length("text")),
            F.count_distinct(F.when(F.col("set_aside"), F.col("label"))),
        ).first()
        bigrams = materialize(
            _count_bigrams(examples, total_bytes or 1), "bigram-counts"
        )

        def fit_ratio(prefix: str) -> tuple[LikelihoodRatio, RareBigrams | None]:
            counts = bigrams.select(
                "context",
                "token",
                *(F.col(prefix + name).alias(name) for name in _COUNT_COLUMNS),
            )
            return _fit_smoothed_ratio(
                counts.filter("n0 + n1 > 0"), max_broadcast_bigrams
            )

        models = map_concurrently(
            docs.sparkSession,
            fit_ratio,
            ["", "rest_"] if n_holdout_classes == 2 else [""],
        )
        release(bigrams)
        ratio, rare = scoring_model = models[""]
        if "rest_" in models:
            scoring_model, examples = models["rest_"], examples.filter("set_aside")
        centered_ratio = F.round(
            F.col("log_ratio") - scoring_model[0].neutral, 4
        ).alias("excess")
        scores, classes, counts = _collect_columns(
            _with_log_ratio(examples, *scoring_model)
            .groupBy(centered_ratio, "label")
            .count()
        )
    calibration = fit_calibration(scores[:, None] + ratio.neutral, classes, counts)
    if calibration.slopes[0] < 0:
        # The models do not generalize, so treat the negative slope as noise and fit a constant.
        calibration = fit_calibration(np.zeros((len(scores), 1)), classes, counts)
    return ToxicityModel(ratio, rare, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the ``text`` column, adding ``log_ratio`` and a ``toxicity`` probability between 0 and 1.

    Existing columns with those names are replaced. Null texts and texts without letters get the ``neutral`` ratio.
    Identical texts get identical scores, long texts are not truncated, and empty input gives empty output.
    A shuffle is only required if the model has ``rare`` bigrams.
    """
    toxicity = model.calibration.of_columns(F.col("log_ratio"))
    return _with_log_ratio(docs, model.ratio, model.rare).withColumn(
        "toxicity", toxicity
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity is below ``threshold``, with all their columns."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def _with_log_ratio(
    docs: DataFrame, ratio: LikelihoodRatio, rare: RareBigrams | None
) -> DataFrame:
    """Add ``log_ratio``, averaged over the text's tokens plus one neutral token that smooths short texts' scores."""
    temp_cols = [
        make_unique_column_name(docs, name)
        for name in ("n_tokens", "back_off", "gain", "digest", "rare_gain")
    ]
    n_tokens, back_off, gain, digest, rare_gain = temp_cols
    scored = with_kernel_columns(
        docs, "text", ratio, f"{n_tokens} long, {back_off} double, {gain} double"
    )
    total_gain = F.col(gain)
    if rare is not None:
        # Materialize the aggregate: Spark's skew join optimization only applies if neither side is an aggregate.
        rare_gains_df = materialize(
            rare.gains(docs).toDF(digest, rare_gain), "rare-gains"
        )
        scored = scored.withColumn(digest, _text_digest()).join(
            rare_gains_df, digest, "left"
        )
        total_gain += F.zeroifnull(rare_gain)
    mean = (F.col(back_off) + total_gain + ratio.neutral) / (F.col(n_tokens) + 1)
    return scored.withColumn("log_ratio", mean).drop(*temp_cols)


def _text_digest() -> Column:
    return F.unhex(F.md5(sanitize_text()))


def _count_bigrams(examples: DataFrame, total_bytes: int) -> DataFrame:
    """Count each bigram's distinct preceding tokens per class and in both, as ``(context, token, n0, n1, n_both)``.

    Columns prefixed with ``rest_`` hold the same counts without the holdout (``set_aside``) texts. Trigrams are
    deduplicated map-side and shuffled as packed arrays into buckets, each with a bounded share of ``total_bytes``.
    """
    spark = examples.sparkSession
    n_buckets = max(
        math.ceil(total_bytes / _BUCKET_TEXT_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    packed_schema = KernelSchema(
        spark, "bucket long, trigrams binary, set_aside boolean"
    )
    column_names = [
        "context",
        "token",
        *_COUNT_COLUMNS,
        *(f"rest_{name}" for name in _COUNT_COLUMNS),
    ]
    counts_schema = KernelSchema(
        spark, ", ".join(f"{name} int" for name in column_names)
    )

    def extract_trigrams(batches):
        for batch in batches:
            for is_holdout in (False, True):
                subset = batch.filter(pc.equal(batch["set_aside"], is_holdout))
                for chunk in iter_text_slices(subset["text"], _CHUNK_BYTES):
                    buckets, trigrams = _bucket_trigrams(
                        subset["text"][chunk],
                        subset["label"][chunk].to_numpy(),
                        n_buckets,
                    )
                    yield packed_schema.batch(
                        [buckets, trigrams, np.full(len(buckets), is_holdout)]
                    )

    def count_bigrams(bucket):
        packed_arrays = bucket["trigrams"], bucket["trigrams"].filter(
            pc.invert(bucket["set_aside"])
        )
        trigrams, train_trigrams = (
            _deduplicate(flatten_to_bytes(packed)[0].view(np.uint64))
            for packed in packed_arrays
        )
        bigrams = (trigrams >> _TOKEN_BITS + 1).view(np.int64)
        in_train = np.zeros(len(trigrams), bool)
        in_train[np.searchsorted(trigrams, train_trigrams)] = True
        run_starts = np.flatnonzero(mark_run_starts(bigrams))
        is_toxic = trigrams & 1 == 1
        in_both = ~mark_run_starts(trigrams >> 1)
        masks = (
            ~is_toxic,
            is_toxic,
            in_both,
            in_train & ~is_toxic,
            in_train & is_toxic,
            in_train & in_both & np.roll(in_train, 1),
        )
        counts = (np.add.reduceat(mask, run_starts, dtype=np.int32) for mask in masks)
        return counts_schema.table(
            [*np.divmod(bigrams[run_starts], _N_TOKENS), *counts]
        )

    buckets = examples.mapInArrow(extract_trigrams, packed_schema.fields).groupBy(
        "bucket"
    )
    return buckets.applyInArrow(count_bigrams, counts_schema.fields)


def _fit_smoothed_ratio(
    bigrams: DataFrame, max_broadcast: int
) -> tuple[LikelihoodRatio, RareBigrams | None]:
    """Fit the likelihood ratio from discounted counts. In per-class arrays, row 0 is non-toxic and row 1 is toxic."""
    continuations = (
        F.count_if(n > 0) for n in (F.col("n0"), F.col("n1"), F.least("n0", "n1"))
    )
    tokens, *counts, n_both = _collect_columns(
        bigrams.groupBy("token").agg(*continuations)
    )
    counts = np.array(counts, float)
    totals = counts.sum(axis=1, keepdims=True) + 1
    pooled_probs = counts.sum(axis=0) / totals.sum()
    discount = _compute_discount(
        counts, counts[::-1], n_both, totals / totals[::-1], _UNIGRAM_DEVIATIONS
    )
    discounted_probs = np.maximum(counts - discount, 0) / totals
    pooled_weights = 1 - discounted_probs.sum(axis=1, keepdims=True)
    unigram_probs = discounted_probs + pooled_weights * pooled_probs
    neutral = float(np.float32(_log_ratio(pooled_weights)[0]))
    token_ratios = np.full(_N_TOKENS, neutral, np.float32)
    token_ratios[tokens] = _log_ratio(unigram_probs)

    attested = materialize(_filter_attested_bigrams(bigrams), "attested-bigrams")
    contexts, *bigram_mass = _collect_columns(
        attested.groupBy("context").agg(F.sum("own0"), F.sum("own1"))
    )
    back_off_weights = 1 - np.array(bigram_mass)
    context_ratios = np.zeros(_N_TOKENS, np.float32)
    # Zero is reserved for contexts with no stored bigrams, so scoring can skip their lookup.
    context_ratios[contexts] = _log_ratio(back_off_weights) + np.finfo(np.float32).tiny

    def compute_gains(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        keys, *bigram_probs = (
            rows[name].to_numpy() for name in ("key", "own0", "own1")
        )
        weights = back_off_weights[:, np.searchsorted(contexts, keys >> _TOKEN_BITS)]
        back_off_probs = (
            weights * unigram_probs[:, np.searchsorted(tokens, keys % _N_TOKENS)]
        )
        return [
            keys,
            _log_ratio(1 + bigram_probs / back_off_probs) // _GAIN_STEP * _GAIN_STEP,
        ]

    sort_key = F.struct(-F.col("evidence"), "key")
    top_bigrams = attested.orderBy(sort_key).limit(max_broadcast + 1).toArrow()
    rare = None
    if len(top_bigrams) > max_broadcast:
        rare_cutoff = F.struct(
            F.lit(-top_bigrams["evidence"][-1].as_py()),
            F.lit(top_bigrams["key"][-1].as_py()).cast("long"),
        )
        rare = _build_rare_bigrams(
            attested.filter(sort_key >= rare_cutoff), compute_gains
        )
    release(attested)
    return (
        LikelihoodRatio(
            neutral,
            token_ratios,
            context_ratios,
            *compute_gains(top_bigrams[:max_broadcast].sort_by("key")),
        ),
        rare,
    )


def _build_rare_bigrams(
    attested: DataFrame, gain_fn: Callable[[pa.RecordBatch], list]
) -> RareBigrams:
    schema = KernelSchema(attested.sparkSession, "key long, gain double")
    broadcast_fn = broadcast_value(attested.sparkSession, gain_fn)

    def compute_batch_gains(batches):
        for batch in batches:
            yield schema.batch(broadcast_fn.value(batch))

    table = materialize(
        attested.mapInArrow(compute_batch_gains, schema.fields), "rare-bigrams"
    )
    return RareBigrams(table, KeyBloomFilter.of(table, F.col("key")))


def _filter_attested_bigrams(bigrams: DataFrame) -> DataFrame:
    """Return the bigrams whose count exceeds their discount, with their discounted probabilities and counts."""
    totals = bigrams.groupBy("context").agg(
        F.sum("n0").alias("total0"), F.sum("n1").alias("total1")
    )
    frequent = bigrams.filter(F.greatest("n0", "n1") > _MIN_BIGRAM_DISCOUNT)
    # Safe to broadcast: the totals have at most one row per hashed token.
    frequent = frequent.join(F.broadcast(totals), "context")

    def discounted_count(label: int) -> Column:
        count = F.col(f"n{label}")
        other_count = F.col(f"n{1 - label}")
        size_ratio = (F.col(f"total{label}") + 1) / (F.col(f"total{1 - label}") + 1)
        discount = _compute_discount(
            count, other_count, F.col("n_both"), size_ratio, _BIGRAM_DEVIATIONS
        )
        return F.greatest(
            count - F.greatest(discount, F.lit(_MIN_BIGRAM_DISCOUNT)), F.lit(0)
        )

    def discounted_prob(label: int) -> Column:
        return (
            F.floor(discounted_count(label) / (F.col(f"total{label}") + 1) / _MASS_STEP)
            * _MASS_STEP
        )

    attested = frequent.select(
        "context",
        (F.col("context").cast("long") * _N_TOKENS + F.col("token")).alias("key"),
        *(discounted_prob(label).alias(f"own{label}") for label in (0, 1)),
        (discounted_count(0) + discounted_count(1)).alias("evidence"),
    )
    return attested.filter(F.col("evidence") > 0)


def _compute_discount(
    count: _Numbers,
    other_count: _Numbers,
    n_both: _Numbers,
    size_ratio: _Numbers,
    n_stddevs: float,
) -> _Numbers:
    """Compute the discount for ``count`` in a class ``size_ratio`` times as large as the class of ``other_count``.

    The standard deviation is that of ``count - expected`` under equal rates, so it covers sampling noise in both
    counts. The ``n_both`` preceding tokens shared by both classes are also discounted: a common n-gram's
    continuation count saturates, which would otherwise make it look typical of the smaller class.
    """
    expected = size_ratio * other_count
    stddev = (size_ratio * (count + other_count)) ** 0.5
    return (
        _ABSOLUTE_DISCOUNT + n_both + _EXPECTED_DISCOUNT * expected + n_stddevs * stddev
    )


def _collect_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect a DataFrame of bounded size as one NumPy array per column, with rows sorted by all columns."""
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]


def _log_ratio(by_class: np.ndarray) -> np.ndarray:
    return np.log(by_class[1] / by_class[0])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed subword tokens and the row index of each. Word-initial pieces use a different hash seed."""
    code_points, offsets = extract_code_points(texts)
    separators = np.flatnonzero(code_points == 0)
    word_starts = separators[:-1] + 1
    word_ends = separators[1:]
    n_pieces = -((word_starts - word_ends) // _PIECE_LETTERS)
    piece_indices = concat_ranges(0, n_pieces)
    starts = word_starts.repeat(n_pieces) + piece_indices * _PIECE_LETTERS
    ends = word_ends.repeat(n_pieces)
    hashes = (piece_indices == 0).astype(np.uint64)
    for char_index in range(_PIECE_LETTERS):
        hashes = hashes * GOLDEN_RATIO_64 + code_points.take(
            np.minimum(starts + char_index, ends)
        )
    tokens = np.maximum(mix64(hashes) >> 64 - _TOKEN_BITS, 1)
    return tokens.view(np.int64), get_parent_indices(
        np.diff(np.searchsorted(starts, offsets))
    )


def _get_previous_tokens(tokens: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    return np.where(mark_run_starts(row_indices), 0, np.roll(tokens, 1))


def _bucket_trigrams(texts: pa.Array, labels: np.ndarray, n_buckets: int) -> list:
    """Return bucket ids and their distinct trigrams, packed as longs of (context, token, preceding token, label)."""
    tokens, row_indices = _tokenize(texts)
    contexts = _get_previous_tokens(tokens, row_indices)
    trigrams = (contexts << _TOKEN_BITS | tokens) << _TOKEN_BITS | _get_previous_tokens(
        contexts, row_indices
    )
    trigrams = _deduplicate((trigrams << 1 | labels[row_indices]).view(np.uint64))
    buckets = (mix64(trigrams >> _TOKEN_BITS + 1) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = buckets.argsort(kind="stable")
    offsets = get_run_offsets(mark_run_starts(buckets[order]))
    return [
        buckets[order[offsets[:-1]]].astype(np.int64),
        to_binary_array(trigrams[order], offsets),
    ]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[mark_run_starts(values)]

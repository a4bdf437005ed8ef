"""Language identification using bit-sliced, per-language Bloom filters of character n-grams.

Each slot holds one bit for each of eight languages, so a few lookups return a bitmask of all languages that
contain an n-gram. The predicted language is the one matching the most n-grams in the text, after correcting for
false positives.

In a large corpus, quotations and mislabelled documents cause each language to contain most n-grams of the others.
A second set of filters therefore holds only each language's typical n-grams; atypical ones get half weight.

The filters are built on the executors and their total size is bounded, without dropping any n-grams. Instead,
each n-gram order has its own filters, and a filter is down-weighted as it saturates. A script with thousands of
characters saturates its higher-order filters and is then identified by its shorter n-grams.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    get_run_offsets,
    extract_code_points,
    offsets_of,
    get_parent_indices,
    iter_text_slices,
)
from flamewatch.llm.frames import KernelSchema, with_kernel_columns, sanitize_text
from flamewatch.sources.storage import materialize, release
from flamewatch.sources.tables import create_local_df

UNDETERMINED = "und"

# N-grams have two to four characters. Orders are zero-indexed, so order 0 is bigrams.
_N_ORDERS = 3
_MULTIPLIER = GOLDEN_RATIO_64 >> 32
_HASH_BITS = 32
_MAX_PROBES = 3
_SLOTS_PER_GRAM = 16
_PAGE_SLOTS = 1 << 16
_CHUNK_BYTES = 2 << 20
_MAX_GRAMS_AT_ONCE = 3 << 20
_MAX_HELD_COUNTS = 2_000_000
_MAX_CELLS_AT_ONCE = 1 << 18
# The prior for an order's match rate is the previous order's rate ** _DECAY, with a pseudocount of up to _GUESS_GRAMS.
_DECAY, _GUESS_GRAMS = 4, 30
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """Eight Bloom filters of the same power-of-two size. Filter ``i`` is stored in bit ``i`` of every slot."""

    slots: np.ndarray
    n_probes: int

    def masks(self, probes: list[np.ndarray]) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the filters that might contain it."""
        shift = _HASH_BITS + 1 - len(self.slots).bit_length()
        return np.bitwise_and.reduce(
            [self.slots.take(probe >> shift) for probe in probes[: self.n_probes]]
        )

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each filter, estimated from its fill ratio."""
        n_set_bits = np.array(
            [np.count_nonzero(self.slots & 1 << bit) for bit in range(8)]
        )
        return (n_set_bits / len(self.slots)) ** self.n_probes


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, most frequent first, and their filters. Position ``8j + i`` is bit ``i`` in ``slices[j]``.

    Each slice has two filters per n-gram order: one for all n-grams and one for typical n-grams.
    """

    languages: tuple[str, ...]
    places: list[int]
    slices: list[list[list[BitSlicedBloomFilter]]]

    def __call__(self, texts: pa.Array) -> list:
        batch_size = max(_MAX_CELLS_AT_ONCE // max(len(self.languages), 256), 1)
        best_indices, scores = zip(
            *(
                self._winners(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            )
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(
                np.concatenate(best_indices)
            ),
            np.concatenate(scores),
        ]

    def _winners(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best language index and score. Working arrays have axes (order, filter type, text, position)."""
        hits, ngram_counts = (
            np.zeros((_N_ORDERS, 2, len(texts), width))
            for width in (8 * len(self.slices), 1)
        )
        for order, ngrams, row_indices in _iter_ngram_hashes(texts):
            probes = _compute_probe_hashes(ngrams)
            bin_offsets = row_indices * 256
            ngram_counts[order, :, :, 0] += np.diff(
                np.searchsorted(row_indices, np.arange(len(texts) + 1))
            )
            for slice_index, slice_filters in enumerate(self.slices):
                for filter_type, bloom in enumerate(slice_filters[order]):
                    histogram = np.bincount(
                        bin_offsets + bloom.masks(probes), minlength=len(texts) * 256
                    ).reshape(-1, 256)
                    hits[
                        order, filter_type, :, 8 * slice_index : 8 * slice_index + 8
                    ] += (histogram @ _BITS_OF_BYTE)
        scores = _correct_for_false_positives(hits, ngram_counts, self._rates).mean(
            axis=0
        )[:, self.places]
        has_ngrams = ngram_counts[0, 0] > 0
        # The last column represents "undetermined" and is selected only if there are no n-grams or no languages.
        return np.hstack([scores, np.where(has_ngrams, -1, 2)]).argmax(
            axis=1
        ), scores.max(axis=1, initial=0)

    @cached_property
    def _rates(self) -> np.ndarray:
        fp_rates = [
            bloom.false_positive_rates
            for slice_filters in self.slices
            for order_filters in slice_filters
            for bloom in order_filters
        ]
        return (
            np.reshape(fp_rates, (-1, _N_ORDERS, 2, 8))
            .transpose(1, 2, 0, 3)
            .reshape(_N_ORDERS, 2, 1, -1)
        )


def fit_languages(
    docs: DataFrame, *, min_share: float = 0.25, max_filter_bytes: int = 64 << 20
) -> LanguageFilters:
    """Fit filters for any number of languages on all ``(text, lang)`` rows with a language and at least one letter.

    Each language's filters contain every n-gram in its texts. An n-gram is typical of a language if its relative
    frequency there is at least ``min_share`` times its maximum across languages. The filters grow with the number
    of distinct n-grams up to ``max_filter_bytes``, then start to saturate. Only the filters and each language's
    name and totals are collected to the driver.
    """
    spark = docs.sparkSession
    schema = KernelSchema(docs.sparkSession, "lang string, order int, gram int, n long")

    def count_partition_ngrams(batches):
        for (language, order), ngrams, counts in _count_ngrams(batches):
            yield schema.batch(
                [
                    *(pa.repeat(key, len(ngrams)) for key in (language, order)),
                    ngrams.view("i4"),
                    counts,
                ]
            )

    examples = docs.filter(F.col("lang").isNotNull()).select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    counts = (
        examples.mapInArrow(count_partition_ngrams, schema.fields)
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "gram-counts")
    totals, distinct_counts = Counter(), {}
    for language, order, total, n_distinct in (
        counts.groupBy("lang", "order").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[language] += total
        distinct_counts.setdefault(language, [0] * _N_ORDERS)[order] = n_distinct

    # Group languages with similar n-gram cardinality, since a slice's filters are sized for its largest language.
    languages_by_size = sorted(
        distinct_counts,
        key=lambda language: (-sum(distinct_counts[language]), language),
    )
    capacities = [
        np.max(
            [distinct_counts[lang] for lang in languages_by_size[start : start + 8]],
            axis=0,
        )
        for start in range(0, len(languages_by_size), 8)
    ]
    positions = {
        language: position for position, language in enumerate(languages_by_size)
    }
    language_rows = [
        (language, totals[language], position)
        for language, position in positions.items()
    ]
    ngrams_df = (
        counts.join(
            create_local_df(spark, language_rows, "lang string, total long, place int"),
            "lang",
        )
        .withColumn("rate", F.col("n") / F.col("total"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("order", "gram")))
        .select(
            "place",
            "order",
            "gram",
            (F.col("rate") >= min_share * F.col("highest")).alias("typical"),
        )
    )
    slices = _build_sliced_filters(
        ngrams_df, np.array(capacities, np.int64).repeat(2), max_filter_bytes
    )
    release(counts)
    languages = tuple(
        sorted(totals, key=lambda language: (-totals[language], language))
    )
    return LanguageFilters(
        languages, [positions[language] for language in languages], slices
    )


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the predicted language's corrected n-gram match rate, without a shuffle.

    Existing columns with those names are replaced. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if no language was fitted. Ties go to the language with the most training text. Identical
    texts get identical results, long texts are not truncated, and empty input produces empty output.
    """
    return with_kernel_columns(
        docs, "text", filters, "lang_pred string, lang_score double", 1 << 17
    )


def _correct_for_false_positives(
    hits: np.ndarray, ngram_counts: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Estimate the true match rate: hits in excess of expected false positives, divided by the maximum excess.

    A nearly saturated filter carries little signal, so the fuller it is, the more its estimate is smoothed toward
    a prior derived from the previous n-gram order.
    """
    excess_hits = hits - ngram_counts * fp_rates
    max_excess = ngram_counts * (1 - fp_rates)
    match_rates = np.zeros_like(hits)
    for order in range(_N_ORDERS):
        prior_weight = _GUESS_GRAMS * fp_rates[order] * (order > 0)
        prior_hits = prior_weight * match_rates[order - 1] ** _DECAY
        match_rates[order] = np.clip(
            (excess_hits[order] + prior_hits)
            / np.maximum(max_excess[order] + prior_weight, 1e-9),
            0,
            1,
        )
    return (match_rates * ngram_counts).sum(axis=0) / np.maximum(
        ngram_counts.sum(axis=0), 1
    )


def _build_sliced_filters(
    ngrams_df: DataFrame, capacities: np.ndarray, max_bytes: int
) -> list[list[list[BitSlicedBloomFilter]]]:
    """Build the filters in one contiguous table, given each filter's maximum distinct n-gram count per language.

    Each task sets the bits for its partition in a local table, and the tables are merged page by page.
    """
    log2_sizes = np.array(
        [
            min(int(_SLOTS_PER_GRAM * capacity + 1).bit_length(), _HASH_BITS)
            for capacity in capacities
        ],
        np.int64,
    )
    while (1 << log2_sizes).sum() > max_bytes and log2_sizes.max() > 1:
        log2_sizes = np.minimum(log2_sizes, log2_sizes.max() - 1)
    n_probes = np.clip(
        np.rint(math.log(2) * (1 << log2_sizes) / np.maximum(capacities, 1)),
        1,
        _MAX_PROBES,
    ).astype(int)
    offsets = offsets_of(1 << log2_sizes)
    schema = KernelSchema(ngrams_df.sparkSession, "page long, slots binary")
    shape = math.ceil(offsets[-1] / _PAGE_SLOTS), _PAGE_SLOTS

    def iter_nonzero_pages(table):
        return (
            schema.batch([[page], [slots.tobytes()]])
            for page, slots in enumerate(table)
            if slots.any()
        )

    def set_bits(batches):
        table = np.zeros(shape, np.uint8)
        for batch in batches:
            positions, orders, ngrams, is_typical = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            base_indices = 2 * (positions // 8 * _N_ORDERS + orders)
            masks = (1 << positions % 8).astype(np.uint8)
            for probe_index, probe in enumerate(
                _compute_probe_hashes(ngrams.view(np.uint32))
            ):
                for filter_indices, is_member in (
                    (base_indices, True),
                    (base_indices + 1, is_typical),
                ):
                    should_set = is_member & (probe_index < n_probes[filter_indices])
                    slots = offsets[filter_indices] + (
                        probe >> _HASH_BITS - log2_sizes[filter_indices]
                    )
                    np.bitwise_or.at(
                        table.ravel(), slots[should_set], masks[should_set]
                    )
        return iter_nonzero_pages(table)

    def merge_pages(batches):
        table = np.zeros(shape, np.uint8)
        for batch in batches:
            for page, slots in zip(*batch.to_pydict().values()):
                table[page] |= np.frombuffer(slots, np.uint8)
        return table

    pages = ngrams_df.mapInArrow(set_bits, schema.fields).repartition("page")
    pages = pages.mapInArrow(
        lambda batches: iter_nonzero_pages(merge_pages(batches)), schema.fields
    )
    filter_slots = np.split(
        merge_pages(pages.toArrow().to_batches()).ravel(), offsets[1:]
    )
    return (
        np.array(list(map(BitSlicedBloomFilter, filter_slots, n_probes.tolist())))
        .reshape(-1, _N_ORDERS, 2)
        .tolist()
    )


def _compute_probe_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Rehash the n-grams once per probe. The high bits of each hash give the slot index in a filter of any size."""
    return [ngrams := (ngrams ^ ngrams >> 15) * _MULTIPLIER for _ in range(_MAX_PROBES)]


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (order, 32-bit n-gram hashes, source row indices) in chunks of bounded size."""
    code_points, offsets = extract_code_points(texts)
    for start in range(0, len(code_points), _MAX_GRAMS_AT_ONCE):
        hashes = chunk = code_points[start : start + _MAX_GRAMS_AT_ONCE + _N_ORDERS]
        row_indices = get_parent_indices(
            np.diff(np.clip(offsets, start, start + len(chunk)))
        )
        for shift in range(1, _N_ORDERS + 1):
            hashes = (hashes[:-1] + 1) * _MULTIPLIER + chunk[shift:]
            is_valid = row_indices[:-shift] == row_indices[shift:]
            is_valid[_MAX_GRAMS_AT_ONCE:] = False
            yield shift - 1, hashes[is_valid], row_indices[shift:][is_valid]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield a partition's n-gram counts by language and order, pre-aggregated in a bounded buffer."""
    buffer, buffer_size = {}, 0
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts, _CHUNK_BYTES):
                for order, ngrams, _ in _iter_ngram_hashes(texts[text_slice]):
                    ngrams.sort()
                    run_offsets = get_run_offsets(mark_run_starts(ngrams))
                    buffer.setdefault((language, order), []).append(
                        (ngrams[run_offsets[:-1]], np.diff(run_offsets))
                    )
                    buffer_size += len(run_offsets)
                if buffer_size > _MAX_HELD_COUNTS:
                    yield from _summed(buffer)
                    buffer, buffer_size = {}, 0
    yield from _summed(buffer)


def _summed(
    buffer: dict[tuple, list],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    for key, partial_counts in buffer.items():
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        yield key, ngrams, np.bincount(inverse_indices, counts).astype(np.int64)

"""Text cleaning: lowercase, tokenize, remove stop words, strip punctuation and lemmatize, in that order.

The order affects the result: the stop word ``you`` is dropped, while ``you,`` is kept as ``you``.
Rows are kept even if no tokens remain.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from flamewatch.functions import kernels, text
from flamewatch.functions.columns import apply_batch_kernel
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.lexicon import build_lexicon
from flamewatch.sources.storage import Folder, materialize, signature
from flamewatch.sources.tables import create_local_df

NUM_FEATURES = 1000
MAX_BROADCAST_WORDS = 500_000

STAGES = ("tokens", "stop_words", "punctuation", "lemmas")

_WORDS = ArrayType(StringType())
_STOP_WORDS_SCHEMA = "word string"
_LEXICON_SCHEMA = "form string, lemma string"
_NO_WORDS = pa.table(
    dict.fromkeys(("word", "form", "lemma"), pa.array([], pa.string()))
)
_FILTER_BITS = 1 << 26


class TextCleaner:
    """Cleans text with a table of ``stop_words(word)`` and a ``lexicon(form, lemma)`` of unique forms.

    Lists of up to ``max_broadcast_words`` entries are broadcast, so cleaning needs no shuffle. For a larger
    lexicon, the forms most frequent in the text are broadcast, and only rows that may contain a rarer form are
    joined to it. A larger stop word list is joined to all tokens. All strategies give the same results.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lexicon: DataFrame,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        self.stop_words = stop_words.select("word").dropna()
        self.lexicon = lexicon.select("form", "lemma")
        self.max_broadcast_words = max_broadcast_words

    @classmethod
    def english(cls, spark: SparkSession) -> TextCleaner:
        """Create a cleaner with Spark's English stop words and an empty lexicon. ``with_lexicon_of`` adds lemmas."""
        words = [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")]
        return cls(
            create_local_df(spark, words, _STOP_WORDS_SCHEMA),
            create_local_df(spark, [], _LEXICON_SCHEMA),
        )

    @classmethod
    def load(
        cls, folder: Folder, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> TextCleaner:
        """Load a cleaner written by ``save``."""
        word_lists = (folder / "stop_words").read(_STOP_WORDS_SCHEMA), (
            folder / "lexicon"
        ).read(_LEXICON_SCHEMA)
        return cls(*word_lists, max_broadcast_words)

    def save(self, folder: Folder) -> None:
        """Save the word lists, so that inference input is cleaned the same way as the training set."""
        word_lists = {"stop_words": self.stop_words, "lexicon": self.lexicon}
        map_concurrently(
            folder.spark,
            lambda name: (folder / name).write(word_lists[name]),
            word_lists,
        )

    def signature(self) -> tuple:
        """Return a digest of the word list files, so that a rerun can detect changed lists."""
        files = {*self.stop_words.inputFiles(), *self.lexicon.inputFiles()}
        return signature(self.lexicon.sparkSession, list(map(unquote, files)))

    def with_lexicon_of(
        self, corpus: DataFrame, folder: Folder, column: str = "comment_text"
    ) -> TextCleaner:
        """Return a cleaner with the same stop words and a lexicon built from ``corpus`` instead of a noun list.

        Every corpus word counts as a base form, noun or not, so ``cats`` becomes ``cat`` if the corpus contains
        ``cat``. The new cleaner is saved in ``folder`` and reads its word lists from there.
        """
        tokenized = self.with_stages(corpus.select(column), column, until="punctuation")
        words = (
            tokenized.select(F.explode_outer(self._bare_tokens(column)).alias("noun"))
            .dropna()
            .distinct()
        )
        TextCleaner(
            self.stop_words,
            build_lexicon(words, create_local_df(folder.spark, [], _LEXICON_SCHEMA)),
        ).save(folder)
        return TextCleaner.load(folder, self.max_broadcast_words)

    def with_terms(self, rows: DataFrame, column: str = "comment_text") -> DataFrame:
        """Add ``terms``, the tokens of ``column`` after all cleaning stages."""
        word_lists = self._broadcast_lists
        if word_lists is None:
            return (
                self.with_stages(rows, column)
                .withColumnRenamed("lemmas", "terms")
                .drop(*STAGES)
            )
        return rows.withColumn(
            "terms", apply_batch_kernel(kernels.clean_terms, _WORDS, column, word_lists)
        )

    def with_counts(
        self,
        rows: DataFrame,
        column: str = "comment_text",
        num_features: int = NUM_FEATURES,
    ) -> DataFrame:
        """Add ``counts``, a sparse vector of cleaned term frequencies per hash bucket."""
        word_lists = self._broadcast_lists
        if word_lists is None:
            return hash_terms(self.with_terms(rows, column), num_features).drop("terms")
        return rows.withColumn(
            "counts",
            apply_batch_kernel(
                kernels.count_terms, VectorUDT(), column, word_lists, num_features
            ),
        )

    def with_stages(
        self, rows: DataFrame, column: str = "comment_text", until: str = "lemmas"
    ) -> DataFrame:
        """Run ``STAGES`` up to and including ``until``, adding each stage's tokens as a column named after it."""
        stripped = text.drop_empty(text.strip_punctuation("stop_words"))
        transforms = {
            "tokens": lambda df: df.withColumn(
                "tokens", text.tokens(text.lowercase(column))
            ),
            "stop_words": lambda df: self.remove_stop_words(df, "tokens", "stop_words"),
            "punctuation": lambda df: df.withColumn("punctuation", stripped),
            "lemmas": lambda df: self.lemmatize(df, "punctuation", "lemmas"),
        }
        for stage in STAGES[: STAGES.index(until) + 1]:
            if stage == "lemmas" and self._broadcast_lists is None:
                # Use the fast path, since a large lexicon needs several passes over these tokens.
                rows = rows.withColumn("punctuation", self._bare_tokens(column))
            rows = transforms[stage](rows)
        return rows

    def remove_stop_words(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Add ``output``: the tokens of ``column`` without exact stop word matches. Duplicate tokens are kept."""
        if self._small_stop_words is None:
            replacements = self.stop_words.distinct().select(
                "word", F.lit("").alias("replacement")
            )
            return _replace_by_join(rows, column, output, replacements).withColumn(
                output, text.drop_empty(output)
            )
        words = self._small_stop_words["word"].to_pylist()
        return StopWordsRemover(
            inputCol=column, outputCol=output, stopWords=words, caseSensitive=True
        ).transform(rows)

    def lemmatize(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Add ``output``: the lemma of each token of ``column``. Tokens not in the lexicon are left unchanged."""
        word_lists = self._broadcast_lists
        if word_lists is None:
            return self._lemmatize_by_use(rows, column, output)
        return rows.withColumn(
            output, apply_batch_kernel(kernels.lemmatize, _WORDS, column, word_lists)
        )

    def _lemmatize_by_use(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Broadcast frequent forms and join the rest: most forms never occur, and a few cover nearly all matches."""
        _require_batch(rows)
        # With a plain ``explode``, Catalyst infers a filter on the array and evaluates the cleaning twice.
        freqs = (
            rows.select(F.explode_outer(column).alias("form")).groupBy("form").count()
        )
        used_forms = self.lexicon.join(freqs, "form").select(
            "form", "lemma", F.floor(4 * F.log2("count")).alias("grade")
        )
        used_forms = materialize(used_forms, "used_forms")
        freq_buckets = sorted(
            used_forms.groupBy("grade").count().collect(), reverse=True
        )
        n_common = int(
            np.cumsum([n for _, n in freq_buckets]).searchsorted(
                self.max_broadcast_words, "right"
            )
        )
        is_common = F.col("grade").isin(
            [bucket for bucket, _ in freq_buckets[:n_common]]
        )

        word_lists = self._broadcast(lexicon=used_forms.filter(is_common).toArrow())
        lemmas = apply_batch_kernel(kernels.lemmatize, _WORDS, column, word_lists)
        if n_common == len(freq_buckets):
            return rows.withColumn(output, lemmas)
        needs_join = _might_contain(column, used_forms.filter(~is_common))
        replacements = used_forms.drop("grade").toDF("word", "replacement")
        joined = _replace_by_join(rows.filter(needs_join), column, output, replacements)
        return rows.filter(~needs_join).withColumn(output, lemmas).unionByName(joined)

    def _bare_tokens(self, column: str) -> Column:
        """Return the ``punctuation`` stage's tokens, via a fast path from raw text if stop words can be broadcast."""
        if self._small_stop_words is None:
            return F.col("punctuation")
        return apply_batch_kernel(
            kernels.clean_terms,
            _WORDS,
            F.make_valid_utf8(column),
            self._broadcast_stop_words,
        )

    @cached_property
    def _broadcast_stop_words(self) -> Broadcast[kernels.WordLists]:
        return self._broadcast(self._small_stop_words)

    @cached_property
    def _small_stop_words(self) -> pa.Table | None:
        return self._collect_if_small(self.stop_words)

    @cached_property
    def _broadcast_lists(self) -> Broadcast[kernels.WordLists] | None:
        stop_words = self._small_stop_words
        lexicon = self._collect_if_small(self.lexicon)
        if stop_words is None or lexicon is None:
            return None
        return self._broadcast(stop_words, lexicon)

    def _broadcast(
        self, stop_words: pa.Table = _NO_WORDS, lexicon: pa.Table = _NO_WORDS
    ) -> Broadcast:
        columns = (stop_words["word"], lexicon["form"], lexicon["lemma"])
        word_lists = tuple(
            column.combine_chunks().cast(pa.string()) for column in columns
        )
        return self.lexicon.sparkSession.sparkContext.broadcast(word_lists)

    def _collect_if_small(self, df: DataFrame) -> pa.Table | None:
        entries = df.limit(self.max_broadcast_words + 1).toArrow()
        return entries if len(entries) <= self.max_broadcast_words else None


def hash_terms(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``counts`` by hashing the existing ``terms`` column. Counts of colliding terms are summed."""
    return HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(rows)


def _require_batch(rows: DataFrame) -> None:
    if rows.isStreaming:
        raise ValueError(
            "the word lists are too large to broadcast; clean this stream batch by batch"
        )


def _might_contain(column: str, forms: DataFrame) -> Column:
    """Test whether any token of ``column`` is in ``forms``, using a one-hash Bloom filter with rare false positives."""
    bits = forms.select(
        F.pmod(
            apply_batch_kernel(kernels.hashes, IntegerType(), "form"),
            F.lit(_FILTER_BITS),
        ).alias("bit")
    )
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    cell_table = cells.toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[cell_table["cell"].to_numpy()] = cell_table["bits"].to_numpy()
    return apply_batch_kernel(
        kernels.any_marked,
        BooleanType(),
        column,
        forms.sparkSession.sparkContext.broadcast(bitmap),
    )


def _replace_by_join(
    rows: DataFrame, column: str, output: str, replacements: DataFrame, salts: int = 16
) -> DataFrame:
    """Replace tokens by joining a ``(word, replacement)`` table of any size, preserving token order.

    The join is salted because word frequencies are heavily skewed. A row's other columns are shuffled only with
    its first token. Rows are materialized after ids are assigned, so the ids are stable across retries.
    """
    _require_batch(rows)
    with_ids = materialize(
        rows.withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    position = F.coalesce("_position", F.lit(0))
    tokens = with_ids.select(
        "*", F.posexplode_outer(column).alias("_position", "_token")
    ).select(
        "_row",
        "_position",
        F.col("_token").alias("word"),
        F.pmod(F.hash("_row", position), F.lit(salts)).alias("salt"),
        F.when(position == 0, F.struct(*rows.columns)).alias("original"),
    )
    salted = replacements.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    indexed = F.when(
        F.isnotnull("_position"),
        F.struct("_position", F.coalesce("replacement", "word").alias("token")),
    )
    regrouped = (
        tokens.join(salted, ["word", "salt"], "left")
        .groupBy("_row")
        .agg(
            F.first("original", ignorenulls=True).alias("original"),
            F.collect_list(indexed).alias("placed"),
        )
    )
    return regrouped.select("original.*", F.sort_array("placed")["token"].alias(output))

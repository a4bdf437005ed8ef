"""Compute exact counts of frequent phrases (n-grams), with one pass per length. Documents are never shuffled.

Frequent words are ranked by count, and the next pass counts adjacent pairs of ranks in tiles (see
``pair_tiles``). Frequent pairs are then ranked too, so a phrase of any length can be encoded as a pair: the
rank of its prefix and the rank of its last word. Candidates are pruned as in Apriori: an n-gram is counted only
if both of its (n-1)-grams are frequent.

The number of broadcast ranks is capped. A phrase with an unranked prefix or last word is counted as a string
instead, in the same scan and shuffle, so the cap does not affect the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.llm import pair_tiles
from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    followed_by,
    mix64,
    offsets_of,
    get_parent_indices,
    iter_text_slices,
    unpack_column,
)
from flamewatch.llm.frames import KernelSchema, broadcast_value, sanitize_text
from flamewatch.llm.key_filter import KeyBloomFilter
from flamewatch.llm.language import UNDETERMINED
from flamewatch.sources.storage import materialize

# Breaks end a segment, and phrases never span segments. Spaces only end a word.
_BREAKS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IN_WORD = ~np.isin(np.arange(256), list(_BREAKS + _SPACES))

_NO_RANK = -1
_MAX_RANKED_WORD_BYTES = 64
_BINS_PER_OCTAVE = 16
_CHUNK_BYTES = 4 << 20
_BUFFER_BYTES = 12 << 20
_SHARD_TEXT_BYTES = 16 << 20


def find_frequent_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, max_ranked: int = 1 << 19
) -> DataFrame:
    """Return ``(lang, phrase, n_words, n)`` for phrases that occur at least ``min_count`` times in a language.

    ``docs`` must have ``text`` and ``lang``; other columns are ignored. Texts are ASCII-lowercased, split into
    segments at ``.,;:!?`` and line breaks, and tokenized on spaces and tabs. Phrases have up to ``max_words``
    words. ``n`` counts all occurrences within segments, including overlapping ones. The empty phrase holds the
    total word count of its language.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted, and empty
    input gives empty output. Long texts are not truncated, and a task needs about 20 times a text's size in
    memory. At most ``max_ranked`` phrases per length are broadcast, which does not affect the result. The counts
    are materialized in the shared folder until the application ends.
    """
    if max_words < 1 or min_count < 1 or not 0 <= max_ranked <= 1 << pair_tiles.ID_BITS:
        raise ValueError(
            f"max_words and min_count must be positive, and max_ranked at most 2 ** {pair_tiles.ID_BITS}"
        )
    # Tasks prefix each phrase with its language, URL-encoded so that it is a single token.
    lang = F.url_encode(
        F.coalesce(F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED))
    )
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = max(
        math.ceil(total_bytes / _SHARD_TEXT_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    ranks, count_dfs = _PhraseRanks(), []
    for _ in range(max_words):
        if count_dfs:
            ranks = _extend_ranks(count_dfs[-1], ranks, max_ranked)
        count_dfs.append(
            materialize(
                _count_next_length(texts, ranks, n_shards, min_count), "phrase-counts"
            )
        )
    lang, phrase = (F.split("phrase", " ", 2)[part] for part in (0, 1))
    return reduce(DataFrame.union, count_dfs).select(
        F.url_decode(lang).alias("lang"),
        phrase.alias("phrase"),
        F.when(phrase == "", 0).otherwise(F.col("n_words")).alias("n_words"),
        "n",
    )


@dataclass(frozen=True)
class _PhraseRanks:
    """Broadcast rank lookup for the phrase lengths counted so far.

    ``levels`` holds one array per length, in descending order of frequency: words first, then the keys from
    ``encode_pair_keys`` for each longer length. ``unranked`` is a Bloom filter over the hashes of the frequent
    but unranked phrases of the last length, or None if there are none.
    """

    levels: tuple[pa.Array, ...] = ()
    unranked: KeyBloomFilter | None = None

    def of(self, length: int, keys: pa.Array | np.ndarray) -> np.ndarray:
        """Look up the rank of each phrase of the given length, or ``_NO_RANK`` if it is unranked."""
        return pc.index_in(keys, self.levels[length - 1]).fill_null(_NO_RANK).to_numpy()

    def spell(self, length: int, keys: np.ndarray) -> pa.Array:
        """Decode pair keys into phrases of two or more words."""
        prefix_ranks, word_ranks = pair_tiles.decode_pair_keys(keys)
        prefixes = self.levels[length - 2].take(prefix_ranks)
        last_words = pc.list_element(
            pc.split_pattern(self.levels[0].take(word_ranks), b" "), 1
        )
        return _join_words(
            prefixes if length == 2 else self.spell(length - 1, prefixes.to_numpy()),
            last_words,
        )


def _extend_ranks(
    counts: DataFrame, ranks: _PhraseRanks, max_ranked: int
) -> _PhraseRanks:
    """Rank the top phrases of a new length. The cutoff comes from a histogram, so no task reads all the counts."""
    key = F.col("pair") if ranks.levels else F.col("phrase").cast("binary")
    has_key = (
        key.isNotNull() if ranks.levels else F.length(key) <= _MAX_RANKED_WORD_BYTES
    )
    count_bin = F.when(has_key, F.floor(F.log2("n") * _BINS_PER_OCTAVE)).otherwise(
        _NO_RANK
    )
    cutoff_bin, remaining = None, max_ranked
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if bin_id == _NO_RANK or (remaining := remaining - bin_size) < 0:
            cutoff_bin = bin_id
            break

    is_ranked = F.lit(True) if cutoff_bin is None else count_bin > cutoff_bin
    top_phrases = counts.filter(is_ranked).select(key.alias("key"), "n").toArrow()
    level = top_phrases.sort_by([("n", "descending"), ("key", "ascending")])[
        "key"
    ].combine_chunks()
    unranked = (
        None
        if cutoff_bin is None
        else KeyBloomFilter.of(counts.filter(~is_ranked), F.col("hash"))
    )
    return _PhraseRanks(
        (*ranks.levels, level if ranks.levels else level.cast(pa.large_binary())),
        unranked,
    )


def _count_next_length(
    texts: DataFrame, ranks: _PhraseRanks, n_shards: int, min_count: int
) -> DataFrame:
    """Count frequent phrases one word longer than the ranked ones. ``pair`` is set for those counted in tiles.

    Tasks pre-aggregate their counts and hash-partition them by phrase, so neither a hot phrase nor the dense
    first tile causes skew.
    """
    spark = texts.sparkSession
    length = len(ranks.levels) + 1
    partial_schema = KernelSchema(
        spark, "shard long, entries binary, phrases array<binary>, counts array<long>"
    )
    output_schema = KernelSchema(
        spark, "phrase string, n_words int, n long, hash long, pair long"
    )
    broadcast_ranks = broadcast_value(spark, ranks)

    def count_phrases(batches):
        for pairs, string_counts in _buffer_occurrences(
            _iter_occurrences(batches, broadcast_ranks.value)
        ):
            yield partial_schema.batch(
                _partition_counts(pairs, string_counts, n_shards)
            )

    def build_batch(
        phrases: pa.Array, counts: np.ndarray, pairs: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        word_hashes = _hash_words(pc.split_pattern(phrases, b" ").flatten()).reshape(
            -1, length + 1
        )
        return output_schema.batch(
            [
                phrases,
                np.full(len(counts), length),
                counts,
                _hash_phrases(word_hashes.T),
                pairs,
            ]
        )

    def merge_counts(shard):
        string_counts = pa.table(
            {
                "phrase": pc.list_flatten(shard["phrases"]),
                "n": pc.list_flatten(shard["counts"]),
            }
        )
        string_counts = _summed(string_counts).filter(pc.field("n") >= min_count)
        batches = [
            build_batch(
                string_counts["phrase"].combine_chunks(),
                string_counts["n"].to_numpy(),
                pa.nulls(len(string_counts)),
            )
        ]
        pairs, counts = pair_tiles.merge_entries(
            unpack_column(shard["entries"], np.int64)[0]
        )
        if (frequent := counts >= min_count).any():
            batches.append(
                build_batch(
                    broadcast_ranks.value.spell(length, pairs[frequent]),
                    counts[frequent],
                    pairs[frequent],
                )
            )
        return pa.Table.from_batches(batches)

    return (
        texts.mapInArrow(count_phrases, partial_schema.fields)
        .groupBy("shard")
        .applyInArrow(merge_counts, output_schema.fields)
    )


class _TokenizedTexts:
    """The token sequence of a batch of texts. ``_codes`` indexes a vocabulary of distinct (language, word) pairs."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        data, offsets = followed_by(pc.ascii_lower(texts), "\n")
        in_word = _IN_WORD[data]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        # True where a word is in the same segment as the previous word.
        self._continues = np.ones(len(starts) + 1, bool)
        self._continues[np.searchsorted(starts, np.flatnonzero(_IS_BREAK[data]))] = (
            False
        )

        words = to_binary_array(
            data[in_word], offsets_of(ends - starts)
        ).dictionary_encode()
        langs = langs.cast(pa.large_binary()).dictionary_encode()
        lang_codes = langs.indices.to_numpy().astype(np.int64)[
            get_parent_indices(np.diff(np.searchsorted(starts, offsets)))
        ]
        encoded = pa.array(
            lang_codes << 32 | words.indices.to_numpy()
        ).dictionary_encode()
        lang_codes, word_codes = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        self._codes = encoded.indices.to_numpy()
        self._langs = langs.dictionary.take(lang_codes)
        self._words = words.dictionary.take(word_codes)
        self._lang_hashes = _hash_words(langs.dictionary)[lang_codes]

    def counts(self) -> pa.Table:
        """Return ``(hash, phrase, n)`` for each word, plus an empty phrase with each language's total."""
        counts = np.bincount(self._codes, minlength=len(self._words))
        totals = _summed(pa.table({"lang": self._langs, "n": counts}))
        langs = totals["lang"].combine_chunks()
        empty_words = pa.repeat(pa.scalar(b"", pa.large_binary()), len(totals))
        word_cols = _hash_phrases(
            [self._lang_hashes, _hash_words(self._words)]
        ), _join_words(self._langs, self._words)
        total_cols = _hash_phrases(map(_hash_words, (langs, empty_words))), _join_words(
            langs, empty_words
        )
        return pa.concat_tables(
            [
                _build_phrase_table(*word_cols, counts),
                _build_phrase_table(*total_cols, totals["n"].to_numpy()),
            ]
        )

    def longer_phrases(self, ranks: _PhraseRanks) -> tuple[np.ndarray, pa.Table]:
        """Return candidates of the next length: a 2 x N array of rank pairs, and a table of strings for the rest."""
        prefix_len = len(ranks.levels)
        word_ranks = phrase_ranks = ranks.of(1, _join_words(self._langs, self._words))[
            self._codes
        ]
        starts = np.arange(len(self._codes))
        for offset in range(1, prefix_len):
            in_segment = self._continues[starts + offset]
            starts = starts[in_segment]
            phrase_ranks = ranks.of(
                offset + 1,
                pair_tiles.encode_pair_keys(
                    phrase_ranks[in_segment], word_ranks[starts + offset]
                ),
            )

        frequent = np.zeros(len(self._codes) + 1, bool)
        frequent[starts] = phrase_ranks != _NO_RANK
        word_hashes = _hash_words(self._words if ranks.unranked else self._words[:0])
        if ranks.unranked:
            unranked = starts[phrase_ranks == _NO_RANK]
            frequent[unranked] = ranks.unranked.passes(
                self._hashes(word_hashes, unranked, prefix_len)
            )
        is_candidate = (
            frequent[starts]
            & frequent[starts + 1]
            & self._continues[starts + prefix_len]
        )
        starts = starts[is_candidate]
        pairs = np.array([phrase_ranks[is_candidate], word_ranks[starts + prefix_len]])

        is_ranked = (pairs != _NO_RANK).all(axis=0)
        string_starts = starts[~is_ranked]
        words = (
            self._words.take(self._codes[string_starts + offset])
            for offset in range(prefix_len + 1)
        )
        phrases = _join_words(self._langs.take(self._codes[string_starts]), *words)
        return pairs[:, is_ranked], _build_phrase_table(
            self._hashes(word_hashes, string_starts, prefix_len + 1),
            phrases,
            np.ones_like(string_starts),
        )

    def _hashes(
        self, word_hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        hashes_by_offset = (
            word_hashes[self._codes[starts + offset]] for offset in range(length)
        )
        return _hash_phrases(
            [self._lang_hashes[self._codes[starts]], *hashes_by_offset]
        )


def _iter_occurrences(
    batches: Iterable[pa.RecordBatch], ranks: _PhraseRanks
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _CHUNK_BYTES):
            tokens = _TokenizedTexts(batch["lang"][chunk], batch["text"][chunk])
            yield (
                tokens.longer_phrases(ranks)
                if ranks.levels
                else (np.zeros((2, 0), np.int32), tokens.counts())
            )


def _buffer_occurrences(
    chunks: Iterable[tuple[np.ndarray, pa.Table]],
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Concatenate chunks until the buffer is full, since pre-aggregation is more effective on larger batches."""
    pairs, string_counts = [], []
    for chunk_pairs, chunk_string_counts in chunks:
        if sum(chunk.nbytes for chunk in pairs + string_counts) >= _BUFFER_BYTES:
            yield np.hstack(pairs), pa.concat_tables(string_counts)
            pairs, string_counts = [], []
        pairs.append(chunk_pairs)
        string_counts.append(chunk_string_counts)
    if pairs:
        yield np.hstack(pairs), pa.concat_tables(string_counts)


def _partition_counts(
    pairs: np.ndarray, string_counts: pa.Table, n_shards: int
) -> list:
    """Pre-aggregate and hash-partition counts. Return each non-empty shard's id, tile entries, phrases and counts."""
    entries, string_counts = pair_tiles.count_pairs(*pairs), _summed(string_counts)
    hashes = mix64(pair_tiles.get_entry_keys(entries)), mix64(
        string_counts["hash"].to_numpy()
    )
    shard_ids = [
        (key_hashes % n_shards).astype(np.min_scalar_type(n_shards))
        for key_hashes in hashes
    ]
    sizes = np.array([np.bincount(ids, minlength=n_shards) for ids in shard_ids])
    shards = np.flatnonzero(sizes.any(axis=0))
    entry_order, phrase_order = (ids.argsort(kind="stable") for ids in shard_ids)
    entry_offsets, phrase_offsets = map(offsets_of, sizes[:, shards])
    columns = (
        string_counts[name].take(phrase_order).combine_chunks()
        for name in ("phrase", "n")
    )
    list_columns = (
        pa.ListArray.from_arrays(phrase_offsets, column) for column in columns
    )
    return [shards, to_binary_array(entries[entry_order], entry_offsets), *list_columns]


def _build_phrase_table(
    hashes: np.ndarray, phrases: pa.Array, counts: np.ndarray
) -> pa.Table:
    return pa.table({"hash": hashes, "phrase": phrases, "n": counts})


def _summed(table: pa.Table) -> pa.Table:
    """Sum ``n``, grouping by all other columns."""
    sums = table.group_by(
        table.drop_columns("n").column_names, use_threads=False
    ).aggregate([("n", "sum")])
    return sums.rename_columns({"n_sum": "n"})


def _join_words(*words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def _hash_phrases(word_hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes. Used only for sharding and Bloom filtering, so collisions do not affect counts."""
    return reduce(
        lambda acc, word_hash: acc * GOLDEN_RATIO_64 + word_hash, word_hashes
    ).view(np.int64)

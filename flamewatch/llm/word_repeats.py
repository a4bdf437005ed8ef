"""Word n-gram deduplication across documents, with a count-min sketch as a prefilter.

A window of words is removed if it also occurs in a document with a smaller id. The texts are shuffled once, into
blocks of a few megabytes, and then processed in three passes:

1. Each block builds a sketch of its windows, and the sketches are merged (see ``count_min``). Most windows
   are unique, so they cost four bytes here and nothing in later passes.
2. Candidate duplicates are grouped by content to find the earliest document for each. Windows are shuffled as
   SHA-256 digests truncated to 128 bits. A block emits each distinct window once, so even a passage shared by a
   third of all documents costs only one entry per block.
3. Each block removes the windows that occur in an earlier document.

No corpus data is broadcast or collected, and all passes form a single Spark plan that tolerates executor loss.
"""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flamewatch.llm import count_min
from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mark_run_starts,
    followed_by,
    hash_isin,
    mix64,
    offsets_of,
    pack_by_key,
    concat_ranges,
    unpack_column,
)
from flamewatch.llm.frames import KernelSchema

_RESULTS = "n_words long, n_removed long, spans array<struct<start: long, end: long>>"

_MIN_BLOCK_BYTES = 1 << 18
_ROW_BYTES = 64
_BLOCKS_PER_SHARD = 4
_DIGEST = np.dtype("V16")
_DIGESTS_AT_ONCE = 1 << 16
_LAST_ID = 2**63 - 1
_BYTE_HASHES = mix64(np.arange(1, 257)).astype(np.uint32)


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the input,
    before any removal. A word is removed with its trailing whitespace; the rest of the text keeps its formatting.
    Adds ``n_words``, ``n_removed`` and ``spans``, the removed ranges as ``(start, end)`` word offsets. Existing
    columns with those names are replaced; all other columns and all rows are kept.

    A null text has no words and stays null. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Null ids sort last, and empty input gives empty output. Texts are never
    split, so a very long one makes an equally large block and needs about twenty times its size in task memory.
    ``block_bytes`` does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    result_schema = KernelSchema(docs.sparkSession, _RESULTS)
    docs = docs.drop(*result_schema.fields.names)
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    doc_id, text = (
        aliases[[column.lower() for column in docs.columns].index(name)]
        for name in ("doc_id", "text")
    )
    rows = docs.toDF(*aliases).withColumn(
        text, F.make_valid_utf8(F.col(text).cast("string"))
    )
    rows = rows.withColumnRenamed(text, "text")

    n_blocks, n_shards = _count_blocks_and_shards(docs, block_bytes)
    blocks = rows.withColumns(
        {
            "block": F.pmod(F.xxhash64(doc_id, "text"), n_blocks),
            "doc_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)),
        }
    ).repartition("block")

    def remove_windows(table, matches):
        block = _Block(table, window)
        texts, *stats = block.without(
            block.with_copies(unpack_column(matches["windows"], np.int32)[0])
        )
        deduped = block.rows.set_column(
            aliases.index(text), block.rows.field("text"), texts
        ).drop(["block", "doc_id"])
        stats_table = result_schema.table(stats)
        return pa.table(
            deduped.columns + stats_table.columns,
            pa.schema([*deduped.schema, *stats_table.schema]),
        )

    matches = _find_cross_block_duplicates(
        blocks, _find_candidate_repeats(blocks, window, n_shards), window, n_shards
    )
    cogrouped = blocks.groupBy("block").cogroup(matches.groupBy("block"))
    return cogrouped.applyInArrow(
        remove_windows, StructType([*rows.schema, *result_schema.fields])
    ).toDF(*docs.columns, *result_schema.fields.names)


def _count_blocks_and_shards(docs: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Scale the block and shard counts with the corpus to bound their sizes. A small corpus still uses all cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    total_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(cores, total_bytes // _MIN_BLOCK_BYTES),
    )
    return n_blocks, max(n_blocks // _BLOCKS_PER_SHARD, min(cores, n_blocks))


def _find_candidate_repeats(blocks: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return ``(block, shard, tags)`` for the windows that the merged sketch counts more than once."""
    schema = KernelSchema(blocks.sparkSession, "block long, shard long, tags binary")

    def sketch_windows(key, table):
        shards, tags = count_min.build_partition_sketch(
            count_min.compute_addresses(_Block(table, window).hashes(), n_shards)
        )
        return schema.table([pa.repeat(key[0], len(shards)), shards, tags])

    def merge_sketches(key, sketches):
        return schema.table(
            count_min.merge_shard(
                sketches["block"].to_numpy(), key[0].as_py(), sketches["tags"]
            )
        )

    sketches = blocks.groupBy("block").applyInArrow(sketch_windows, schema.fields)
    return sketches.groupBy("shard").applyInArrow(merge_sketches, schema.fields)


def _find_cross_block_duplicates(
    blocks: DataFrame, candidates: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return ``(block, windows)`` for windows that are the first occurrence in their block but not in the corpus."""
    digest_schema = KernelSchema(
        blocks.sparkSession,
        "block long, shard long, digests binary, doc_ids binary, windows binary",
    )
    match_schema = KernelSchema(blocks.sparkSession, "block long, windows binary")

    def emit_digests(key, table, block_candidates):
        block = _Block(table, window)
        addresses = count_min.compute_addresses(block.hashes(), n_shards)
        unique, digests, _ = block.distinct(
            np.flatnonzero(count_min.may_repeat(addresses, block_candidates))
        )
        shards = digests.view(np.int64)[::2] % n_shards
        order = shards.argsort(kind="stable")
        packed = pack_by_key(
            shards[order],
            digests[order],
            block.ids_of(unique[order]),
            unique[order].astype(np.int32),
        )
        return digest_schema.table([pa.repeat(key[0], len(packed[0])), *packed])

    def find_duplicates(table):
        doc_ids, rows = unpack_column(table["doc_ids"], np.int64)
        group_ids = _factorize_digests(unpack_column(table["digests"], _DIGEST)[0])
        min_doc_ids = np.full(len(group_ids), _LAST_ID)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = min_doc_ids[group_ids] < doc_ids
        rows, windows = pack_by_key(
            rows[is_duplicate],
            unpack_column(table["windows"], np.int32)[0][is_duplicate],
        )
        return match_schema.table([table["block"].to_numpy()[rows], windows])

    hashed = (
        blocks.groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(emit_digests, digest_schema.fields)
    )
    return hashed.groupBy("shard").applyInArrow(find_duplicates, match_schema.fields)


class _Block:
    """The words and windows of one block, indexed in ``doc_id`` order so indices match across passes and retries."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.rows = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._window = window
        self._data, self._offsets = followed_by(self.rows["text"], " ")
        in_word = (self._data != 0x20) & ((self._data < 0x09) | (self._data > 0x0D))
        self._begins, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )

        # Normalize whitespace to one space after each word, so that equal windows are byte-identical.
        in_word[ends] = True
        self._plain, self._bounds = self._data[in_word], offsets_of(
            ends - self._begins + 1
        )
        self._plain[self._bounds[1:] - 1] = 0x20

        self._first_words = np.searchsorted(self._begins, self._offsets)
        self._starts = concat_ranges(
            self._first_words[:-1],
            np.maximum(np.diff(self._first_words) - window + 1, 0),
        )

    def hashes(self) -> np.ndarray:
        """Return a fast hash of each window. It only selects candidates, so collisions cost time, not correctness."""
        hashes = mix64(
            np.add.reduceat(
                _BYTE_HASHES[self._plain], self._bounds[:-1], dtype=np.uint32
            )
        )
        width = 1
        while width < self._window:
            step = min(width, self._window - width)
            hashes = hashes[:-step] * pow(GOLDEN_RATIO_64, width, 2**64) + hashes[step:]
            width += step
        return mix64(hashes[self._starts])

    def ids_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` of each window."""
        return self.rows["doc_id"].to_numpy()[self._rows_of(self._starts[windows])]

    def distinct(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate sorted ``windows``. Return the first occurrences, their digests and every window's group id."""
        normalized = self._plain.tobytes()
        digests = np.empty(len(windows), _DIGEST)
        for offset in range(0, len(windows), _DIGESTS_AT_ONCE):
            starts = self._starts[windows[offset : offset + _DIGESTS_AT_ONCE]]
            bounds = zip(
                self._bounds[starts].tolist(),
                self._bounds[starts + self._window].tolist(),
            )
            digest_halves = np.frombuffer(
                b"".join([sha256(normalized[lo:hi]).digest() for lo, hi in bounds]),
                _DIGEST,
            )
            digests[offset : offset + _DIGESTS_AT_ONCE] = digest_halves[::2]
        group_ids = _factorize_digests(digests)
        is_first = mark_run_starts(np.maximum.accumulate(group_ids))
        return windows[is_first], digests[is_first], group_ids

    def with_copies(self, cross_block_duplicates: np.ndarray) -> np.ndarray:
        """Return all windows that occur in an earlier document, adding in-block duplicates to the cross-block ones."""
        hashes = self.hashes()
        repeated = np.zeros(len(self._starts), bool)
        repeated[cross_block_duplicates] = True
        sorted_hashes = np.sort(hashes)
        candidates = np.flatnonzero(
            hash_isin(hashes, sorted_hashes[~mark_run_starts(sorted_hashes)])
        )
        unique, _, group_ids = self.distinct(candidates)
        repeated[candidates] = repeated[unique][group_ids] | (
            self.ids_of(unique)[group_ids] < self.ids_of(candidates)
        )
        return np.flatnonzero(repeated)

    def without(self, windows: np.ndarray) -> list:
        """Return each row's text with the sorted ``windows`` removed, plus ``n_words``, ``n_removed`` and ``spans``."""
        starts, n_rows = self._starts[windows], len(self.rows)
        rows = self._rows_of(starts)
        is_new_span = mark_run_starts(rows) | (
            np.diff(starts, prepend=0) > self._window
        )
        rows, starts, ends = (
            rows[is_new_span],
            starts[is_new_span],
            starts[np.roll(is_new_span, -1)] + self._window,
        )
        span_offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        spans = pa.StructArray.from_arrays(
            [pos - self._first_words[rows] for pos in (starts, ends)], ["start", "end"]
        )

        next_word = np.append(self._begins, len(self._data))[ends]
        byte_spans = np.column_stack(
            [self._begins[starts], np.minimum(next_word, self._offsets[rows + 1] - 1)]
        )
        lengths = np.diff(byte_spans.ravel(), prepend=0, append=len(self._data))
        keep_mask = (np.arange(len(lengths)) % 2 == 0).repeat(lengths)
        keep_mask[self._offsets[1:] - 1] = False
        offsets = (
            self._offsets
            - np.arange(n_rows + 1)
            - offsets_of(byte_spans[:, 1] - byte_spans[:, 0])[span_offsets]
        )
        texts = self.rows["text"]
        return [
            pc.if_else(
                texts.is_valid(),
                to_binary_array(self._data[keep_mask], offsets).cast(texts.type),
                texts,
            ),
            np.diff(self._first_words),
            np.diff(offsets_of(ends - starts)[span_offsets]),
            pa.ListArray.from_arrays(span_offsets, spans),
        ]

    def _rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_words, word_indices, "right") - 1


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Dictionary-encode digests as integer group ids, numbered in order of first occurrence."""
    array = pa.Array.from_buffers(
        pa.binary(digests.itemsize),
        len(digests),
        [None, pa.py_buffer(digests.view("u1"))],
    )
    return array.dictionary_encode().indices.to_numpy()

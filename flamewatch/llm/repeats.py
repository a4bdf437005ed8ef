"""Deduplicate exact substrings with suffix arrays, removing passages also found in a document with a smaller id.

Texts are shuffled once, into blocks of a few megabytes. Candidate runs that may contain a duplicate are
partitioned into small buckets called lanes (see ``minimizers``), and a suffix array per lane groups identical
windows. A passage shared by very many documents is split across lanes to avoid skew. Each lane then marks all
but its earliest copy as duplicates, and only the remaining copies are compared in a final step. Everything runs
as a single Spark plan, so it tolerates executor loss.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flamewatch.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    get_run_offsets,
    flatten_to_bytes,
    offsets_of,
    get_parent_indices,
    concat_ranges,
    rebatch_by_group,
)
from flamewatch.llm.frames import KernelSchema, sanitize_text
from flamewatch.llm.minimizers import find_candidate_runs, flatten_block
from flamewatch.llm.suffix_array import build_suffix_arrays

_MIN_BLOCK_BYTES = 1 << 18
_ROW_BYTES = 64
_BATCH_BYTES = 2 << 20
_MAX_DOC_ID = 2**63 - 1


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each ``(doc_id, text)`` row; other columns are ignored.

    ``spans`` lists the maximal ranges, as ``(start, end)`` UTF-8 byte offsets, covered by substrings of
    ``min_bytes`` that also occur in a document with a smaller id. ``kept`` holds the remaining bytes. Null text
    is treated as empty. Rows with the same id are not deduplicated against each other, null ids sort last, and
    empty input gives empty output. Long texts are not truncated, so task memory is proportional to text size.
    ``block_bytes`` controls the amount of work per task and does not affect the result.
    """
    texts = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("data"),
        F.struct("doc_id").alias("rest"),
    )
    return _remove_repeated_spans(texts, min_bytes, block_bytes, False).select(
        "rest.doc_id", "n_bytes", "spans", "kept"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from ``text``, preserving all other columns.

    Partially covered multi-byte characters are removed entirely. Documents left empty are dropped, while
    those that were already null or empty are returned unchanged.
    """
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    id_col, text_col = (
        aliases[[column.lower() for column in docs.columns].index(name)]
        for name in ("doc_id", "text")
    )
    passthrough = F.struct(
        *(F.isnull(name).alias(name) if name == text_col else name for name in aliases)
    )
    texts = docs.toDF(*aliases).select(
        F.col(id_col).alias("doc_id"),
        sanitize_text(text_col).alias("data"),
        passthrough.alias("rest"),
    )
    deduped = _remove_repeated_spans(texts, min_bytes, block_bytes, True).filter(
        (F.length("kept") > 0) | (F.col("n_bytes") == 0)
    )
    deduped_text = F.when(~F.col("rest")[text_col], F.col("kept").cast("string"))
    return deduped.select(
        *(deduped_text if name == text_col else F.col("rest")[name] for name in aliases)
    ).toDF(*docs.columns)


def _remove_repeated_spans(
    texts: DataFrame, window_size: int, block_bytes: int, align_to_chars: bool
) -> DataFrame:
    """Return ``(rest, n_bytes, spans, kept)`` for each ``(doc_id, data, rest)`` row."""
    if window_size < 2:
        raise ValueError("min_bytes must be at least 2")
    spark = texts.sparkSession
    total_bytes = (
        texts.agg(
            F.sum(
                F.coalesce(F.octet_length("data"), F.lit(0)).cast("long") + _ROW_BYTES
            )
        ).first()[0]
        or 1
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES),
    )
    blocks = texts.select(
        F.pmod(F.xxhash64("doc_id", "data"), n_blocks).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.xxhash64("data").alias("text_hash"),
        F.col("data").cast("binary"),
        "rest",
    ).repartition("block")
    kernel_schema = KernelSchema(
        spark, "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )

    def deduplicate_block(block, spans):
        block, data, offsets = flatten_block(block)
        deduped = kernel_schema.table(
            _remove_spans(data, offsets, spans, align_to_chars)
        )
        return deduped.add_column(0, block.field("rest"), block["rest"])

    spans = _find_spans(find_candidate_runs(blocks, n_blocks, window_size), window_size)
    output_schema = StructType([blocks.schema["rest"], *kernel_schema.fields])
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(deduplicate_block, output_schema)
    )


def _find_spans(runs: DataFrame, window_size: int) -> DataFrame:
    """Return possibly overlapping ``(block, start, end)`` spans that cover exactly the duplicated bytes."""
    kernel_schema = KernelSchema(
        runs.sparkSession,
        "contested binary, doc_id long, block long, start long, end long",
    )

    def compare_suffixes(batches):
        for lanes in rebatch_by_group(batches, ["lane"], _BATCH_BYTES):
            yield from map(
                kernel_schema.batch, _detect_repeats_in_lanes(lanes, window_size)
            )

    spans = (
        runs.repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(compare_suffixes, kernel_schema.fields)
    )
    is_confirmed = F.isnull("contested")
    window_spec = Window.partitionBy(
        "contested", F.when(is_confirmed, F.xxhash64("block", "start"))
    )
    spans = spans.withColumn("earliest", F.min("doc_id").over(window_spec))
    return spans.filter(is_confirmed | (F.col("earliest") < F.col("doc_id"))).select(
        "block", "start", "end"
    )


def _detect_repeats_in_lanes(runs: pa.Table, window_size: int) -> list[list]:
    """Given complete lanes, return confirmed duplicate spans and split-lane windows that need a cross-lane check."""
    doc_ids, blocks, starts = (
        runs[name].to_numpy() for name in ("doc_id", "block", "start")
    )
    lanes = mark_run_starts(runs["lane"].to_numpy()).cumsum() - 1
    encoded = runs["data"].combine_chunks().dictionary_encode()
    # Deduplicate identical runs within a lane before building its suffix array, keeping the smallest doc id.
    unique_keys, inverse = np.unique(
        lanes << 32 | encoded.indices.to_numpy(), return_inverse=True
    )
    data, offsets = flatten_to_bytes(
        encoded.dictionary.take(unique_keys.astype(np.uint32))
    )
    run_min_ids = np.full(len(unique_keys), _MAX_DOC_ID)
    np.minimum.at(run_min_ids, inverse, doc_ids)
    group_ids, group_min_ids = _group_equal_windows(
        data, offsets, unique_keys >> 32, run_min_ids, window_size
    )

    def build_spans(rows, rel_starts, rel_ends, window_keys=None):
        window_keys = pa.nulls(len(rows)) if window_keys is None else window_keys
        return [
            window_keys,
            doc_ids[rows],
            blocks[rows],
            starts[rows] + rel_starts,
            starts[rows] + rel_ends,
        ]

    def merge_windows(rows, window_starts, *keys):
        """Merge a run's overlapping windows with equal ``keys``. Return each span's first window index and end."""
        is_start = mark_run_starts(rows, *keys)
        is_start[1:] |= window_starts[1:] > window_starts[:-1] + window_size
        return (
            np.flatnonzero(is_start),
            window_starts[get_run_offsets(is_start)[1:] - 1] + window_size,
        )

    n_bytes = np.diff(offsets)[inverse]
    is_duplicate_run = doc_ids > run_min_ids[inverse]
    n_windows = np.where(is_duplicate_run, 0, n_bytes - window_size + 1)
    rows = get_parent_indices(n_windows)
    window_starts = concat_ranges(0, n_windows)
    positions = offsets[inverse][rows] + window_starts
    group_ids = group_ids[positions]
    is_duplicate_window = group_min_ids[group_ids] < doc_ids[rows]

    duplicates = np.flatnonzero(is_duplicate_window)
    first_indices, duplicate_ends = merge_windows(
        rows[duplicates], window_starts[duplicates]
    )
    duplicates = duplicates[first_indices]
    pending = np.flatnonzero(~is_duplicate_window & runs["split"].to_numpy()[rows])
    pending = pending[group_ids[pending].argsort(kind="stable")]
    first_indices, pending_ends = merge_windows(
        rows[pending], window_starts[pending], group_ids[pending]
    )
    pending = pending[first_indices]
    pending_bytes = np.lib.stride_tricks.sliding_window_view(data, window_size)[
        positions[pending]
    ].ravel()
    return [
        build_spans(np.flatnonzero(is_duplicate_run), 0, n_bytes[is_duplicate_run]),
        build_spans(rows[duplicates], window_starts[duplicates], duplicate_ends),
        build_spans(
            rows[pending],
            window_starts[pending],
            pending_ends,
            to_binary_array(pending_bytes, np.arange(len(pending) + 1) * window_size),
        ),
    ]


def _group_equal_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    lanes: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for the window at each position, and the smallest doc id in each group.

    Identical windows are adjacent in a lane's suffix array, so comparing neighbours finds the groups.
    """
    sizes = np.diff(offsets)
    has_full_window = np.zeros(len(data), bool)
    has_full_window[concat_ranges(offsets[:-1], sizes - window_size + 1)] = True
    suffixes = build_suffix_arrays(data, offsets, lanes)
    suffixes = suffixes[has_full_window[suffixes]].astype(np.intp)
    run_indices = get_parent_indices(sizes)[suffixes]

    word_size = 8 if window_size >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"u{word_size}", data, strides=(1,)
    ).copy()
    is_group_start = mark_run_starts(lanes[run_indices])
    for offset in {
        *range(0, window_size - word_size, word_size),
        window_size - word_size,
    }:
        is_group_start |= mark_run_starts(words[offset:].take(suffixes))
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffixes] = is_group_start.cumsum() - 1
    return group_ids, np.minimum.reduceat(
        doc_ids[run_indices], np.flatnonzero(is_group_start)
    )


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, spans: pa.Table, align_to_chars: bool
) -> list:
    """Return the original size, merged spans and remaining bytes of each document in a block."""
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy().copy()
    ends = spans["end"].to_numpy().copy()
    if align_to_chars:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.maximum.accumulate(ends)
    is_start = mark_run_starts(rows)
    is_start[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_start]
    starts = starts[is_start]
    ends = ends[get_run_offsets(is_start)[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    remaining_data = data[
        (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return [
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, relative_spans),
        to_binary_array(
            remaining_data, offsets - offsets_of(ends - starts)[span_offsets]
        ),
    ]

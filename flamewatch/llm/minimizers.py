"""Find candidate duplicate spans in a corpus and partition them into small groups, called lanes.

The minimizer of a byte window is the minimum hash of its shorter substrings. Identical windows have the same
minimizer, and adjacent windows usually share one, so a corpus has about 12x fewer minimizers than bytes. A
window whose minimizer occurs in only one document cannot be duplicated in another. All other windows are routed
by their minimizer's first occurrence, which co-locates copies of a passage. Hashes only determine the lane:
a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mark_run_starts,
    get_run_offsets,
    flatten_to_bytes,
    lookup_sorted,
    mix64,
    offsets_of,
    get_parent_indices,
    concat_ranges,
)
from flamewatch.llm.frames import KernelSchema

# Minimizers that first occur in the same tile of a block share a lane.
_TILE_BYTES = 512
# A minimizer whose windows exceed this many bytes is salted across several lanes.
_LANE_BYTES = 1 << 14
_MAX_RUN_WINDOWS = 1024
_BLOCKS_PER_BUCKET = 4
_CACHED_WINDOWS = 1 << 15
_NO_WINDOW = np.uint64(2**64 - 1)

# Block-to-bucket record for a minimizer. "load" is 2 * round(log2(bytes)), plus 1 if it is in multiple documents.
_OCCURRENCE_DTYPE = np.dtype([("tag", "u4"), ("tile", "u2"), ("load", "u1")])
# Bucket-to-block record for a shared minimizer. "home" is its unsalted lane key, and "spread" is log2(lane count).
_ROUTE_DTYPE = np.dtype([("tag", "u4"), ("home", "u4"), ("spread", "u1")])


def find_candidate_runs(
    blocks: DataFrame, n_blocks: int, window_size: int
) -> DataFrame:
    """Return runs ``(lane, split, doc_id, block, start, data)`` covering every window shared by two documents.

    ``blocks`` has the columns ``block``, ``doc_id``, ``text_hash`` and ``data``. ``start`` is a byte offset into
    the output of ``flatten_block``. Identical windows share a lane, unless their lanes are marked ``split``.
    Minimizers are deduplicated within each block before they are emitted.
    """
    spark = blocks.sparkSession
    n_buckets = max(
        n_blocks // _BLOCKS_PER_BUCKET,
        min(n_blocks, spark.sparkContext.defaultParallelism),
    )
    message_schema = KernelSchema(spark, "block long, bucket long, entries binary")
    run_schema = KernelSchema(
        spark,
        "lane long, split boolean, doc_id long, block long, start long, data binary",
    )

    def emit_minimizers(block):
        return message_schema.table(_emit_occurrences(block, window_size, n_buckets))

    def route_shared_minimizers(occurrences):
        return message_schema.table(_build_routes(occurrences))

    def extract_runs(block, routes):
        return run_schema.table(_emit_runs(block, routes, window_size, n_buckets))

    occurrences = blocks.groupBy("block").applyInArrow(
        emit_minimizers, message_schema.fields
    )
    routes = occurrences.groupBy("bucket").applyInArrow(
        route_shared_minimizers, message_schema.fields
    )
    return (
        blocks.groupBy("block")
        .cogroup(routes.groupBy("block"))
        .applyInArrow(extract_runs, run_schema.fields)
    )


def flatten_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's rows, bytes and offsets, in an order that is deterministic across tasks and retries."""
    block = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    return block, *flatten_to_bytes(block["data"])


def _emit_occurrences(block: pa.Table, window_size: int, n_buckets: int) -> list:
    block, data, offsets = flatten_block(block)
    starts, lengths, keys = _find_minimizer_segments(
        data, offsets, window_size, n_buckets
    )
    rows = np.searchsorted(offsets, starts, "right")
    order = keys.argsort()
    keys, rows = keys[order], rows[order]
    group_starts = np.flatnonzero(mark_run_starts(keys))
    n_bytes = np.add.reduceat(lengths[order] + window_size - 1, group_starts)
    in_multiple_docs = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
        rows, group_starts
    )

    entries = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    keys = keys[group_starts]
    entries["tag"] = keys
    entries["tile"] = np.minimum.reduceat(starts[order], group_starts) // _TILE_BYTES
    entries["load"] = 2 * np.round(np.log2(n_bytes)) + in_multiple_docs
    bucket_offsets = get_run_offsets(mark_run_starts(keys >> 32))
    return [
        pa.repeat(block["block"][0], len(bucket_offsets) - 1),
        keys[bucket_offsets[:-1]] >> 32,
        to_binary_array(entries, bucket_offsets),
    ]


def _build_routes(occurrences: pa.Table) -> list:
    entries, block_ids = _unpack_messages(occurrences, "block", _OCCURRENCE_DTYPE)
    order = entries["tag"].astype(np.uint64) << 32 | np.arange(
        len(entries), dtype=np.uint64
    )
    order.sort()
    group_offsets = get_run_offsets(mark_run_starts(order >> 32))
    order = order.astype(np.uint32)
    counts = np.diff(group_offsets)
    is_shared = (counts > 1) | (entries["load"][order[group_offsets[:-1]]] & 1 == 1)
    order = order[is_shared.repeat(counts)]
    counts = counts[is_shared]
    group_starts = offsets_of(counts)[:-1]
    n_bytes = np.add.reduceat(2.0 ** (entries["load"][order] >> 1), group_starts)

    routes = np.empty(len(order), _ROUTE_DTYPE)
    routes["tag"] = entries["tag"][order]
    routes["home"] = mix64(
        block_ids[order[group_starts]] << 16 | entries["tile"][order[group_starts]]
    ).repeat(counts)
    routes["spread"] = np.ceil(np.log2(np.maximum(n_bytes / _LANE_BYTES, 1))).repeat(
        counts
    )
    block_order = order.argsort()
    block_ids = block_ids[order[block_order]]
    group_offsets = get_run_offsets(mark_run_starts(block_ids))
    return [
        block_ids[group_offsets[:-1]],
        pa.repeat(occurrences["bucket"][0], len(group_offsets) - 1),
        to_binary_array(routes[block_order], group_offsets),
    ]


def _emit_runs(
    block: pa.Table, messages: pa.Table, window_size: int, n_buckets: int
) -> list:
    block, data, offsets = flatten_block(block)
    routes, bucket_ids = _unpack_messages(messages, "bucket", _ROUTE_DTYPE)
    starts, lengths, keys = _find_minimizer_segments(
        data, offsets, window_size, n_buckets
    )
    matched, route_indices = lookup_sorted(bucket_ids << 32 | routes["tag"], keys)
    starts, ends, routes = (
        starts[matched],
        starts[matched] + lengths[matched],
        routes[route_indices],
    )

    is_run_start = mark_run_starts(routes["home"], routes["spread"])
    is_run_start[1:] |= starts[1:] != ends[:-1]
    starts = starts[is_run_start]
    ends = ends[get_run_offsets(is_run_start)[1:] - 1]
    routes = routes[is_run_start]
    n_chunks = -((starts - ends) // _MAX_RUN_WINDOWS)
    run_indices = get_parent_indices(n_chunks)
    starts = starts[run_indices] + concat_ranges(0, n_chunks) * _MAX_RUN_WINDOWS
    routes = routes[run_indices]
    n_bytes = np.minimum(ends[run_indices] - starts, _MAX_RUN_WINDOWS) + window_size - 1

    doc_ids = block["doc_id"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    n_lanes = np.uint64(1) << routes["spread"]
    salts = n_lanes + mix64(mix64(doc_ids) + starts.astype(np.uint64)) % n_lanes
    lanes = (salts << 32 | routes["home"]).view(np.int64)
    run_bytes = to_binary_array(
        data[concat_ranges(starts, n_bytes)], offsets_of(n_bytes)
    )
    return [
        lanes,
        n_lanes > 1,
        doc_ids,
        pa.repeat(block["block"][0], len(starts)),
        starts,
        run_bytes,
    ]


def _unpack_messages(
    messages: pa.Table, sender_col: str, entry_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of all messages sorted by sender, and the sender id of each entry."""
    messages = messages.sort_by(sender_col)
    data, offsets = flatten_to_bytes(messages["entries"])
    return data.view(entry_dtype), messages[sender_col].to_numpy().repeat(
        np.diff(offsets) // entry_dtype.itemsize
    )


def _find_minimizer_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and key of each segment of a document's windows that share a minimizer.

    The high 32 bits of a key are the minimizer's bucket, and the low 32 bits identify it within that bucket.
    """
    seed_length = (window_size * 4 + 6) // 7
    doc_sizes = np.diff(offsets)
    windows_per_doc = np.maximum(doc_sizes - window_size + 1, 0)
    crosses_boundary = np.tile([False, True], len(doc_sizes)).repeat(
        np.column_stack([windows_per_doc, doc_sizes - windows_per_doc]).ravel()
    )
    n_windows = max(len(data) - window_size + 1, 0)
    starts, minimizers = [], []
    for chunk_start in range(0, n_windows, _CACHED_WINDOWS):
        hashes = _reduce_sliding_window(
            data[chunk_start : chunk_start + _CACHED_WINDOWS + window_size - 1].astype(
                np.uint64
            ),
            seed_length,
            _combine_hashes,
        )
        min_hashes = _reduce_sliding_window(
            hashes * GOLDEN_RATIO_64 >> 1,
            window_size - seed_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        min_hashes[crosses_boundary[chunk_start : chunk_start + len(min_hashes)]] = (
            _NO_WINDOW
        )
        run_starts = np.flatnonzero(mark_run_starts(min_hashes))
        starts.append(run_starts + chunk_start)
        minimizers.append(min_hashes[run_starts])
    starts = np.concatenate([*starts, [n_windows]])
    minimizers = np.concatenate([*minimizers, [_NO_WINDOW]])
    is_run_start = mark_run_starts(minimizers)
    starts = starts[is_run_start]
    minimizers = minimizers[is_run_start]
    valid_indices = np.flatnonzero(minimizers != _NO_WINDOW)
    keys = mix64(minimizers[valid_indices]) % (n_buckets << 32)
    return (
        starts[valid_indices],
        starts[valid_indices + 1] - starts[valid_indices],
        keys.view(np.int64),
    )


def _reduce_sliding_window(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], step)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    return left * pow(GOLDEN_RATIO_64, step, 2**64) + right

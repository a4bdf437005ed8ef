"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input and is distributed across tasks.

The counters are sharded so that all counters for an item are in the same shard. Each partition builds a sparse
sketch that lists the 32-bit tags of its items per shard. Each shard's task merges the sketches from all
partitions into dense counters and returns the candidate duplicates to each partition. Estimates are never
below the true count, so there are no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    hash_isin,
    pack_by_key,
    unpack_column,
)

# With these settings, about 1 in 400 unique items is falsely reported as a duplicate.
_DEPTH = 4
_COUNTERS_PER_ITEM = 4

_TAG_BITS = 32


def compute_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each item's shard and tag into one long, given its well-distributed unsigned 64-bit hash."""
    return (
        (hashes >> _TAG_BITS) % n_shards << _TAG_BITS | hashes.astype(np.uint32)
    ).view(np.int64)


def build_partition_sketch(addresses: np.ndarray) -> list:
    """Return ``(shard, tags)`` for a partition's items. Counts are capped at two, so hot keys add no extra cost."""
    sorted_addresses = np.sort(addresses)
    keep_mask = mark_run_starts(sorted_addresses)
    keep_mask[1:] |= keep_mask[:-1].copy()
    sorted_addresses = sorted_addresses[keep_mask]
    return pack_by_key(
        sorted_addresses >> _TAG_BITS, sorted_addresses.astype(np.uint32)
    )


def estimate_counts(tags: np.ndarray, width: int) -> np.ndarray:
    """Add all tags to a sketch with ``width`` counters per row and return each tag's minimum counter."""
    hashes = tags.astype(np.uint64)
    estimates = np.full(len(tags), len(tags), np.uint32)
    for _ in range(_DEPTH):
        hashes *= GOLDEN_RATIO_64
        buckets = ((hashes >> _TAG_BITS) * width >> _TAG_BITS).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters.take(buckets), out=estimates)
    return estimates


def merge_shard(partitions: np.ndarray, shard: int, sketches: pa.ChunkedArray) -> list:
    """Merge a shard's sketches and return ``(partition, shard, tags)`` for tags with an estimated count above one."""
    tags, rows = unpack_column(sketches, np.uint32)
    is_candidate = (
        estimate_counts(tags, _COUNTERS_PER_ITEM * len(tags)) > 1
    ) & mark_run_starts(rows, tags)
    rows, tags = pack_by_key(rows[is_candidate], tags[is_candidate])
    return [partitions[rows], np.full(len(rows), shard), tags]


def may_repeat(addresses: np.ndarray, candidates: pa.Table) -> np.ndarray:
    """Return a mask of the partition's items found in its ``(shard, tags)`` candidates from ``merge_shard``."""
    tags, rows = unpack_column(candidates["tags"], np.uint32)
    return hash_isin(
        addresses, candidates["shard"].to_numpy()[rows] << _TAG_BITS | tags
    )

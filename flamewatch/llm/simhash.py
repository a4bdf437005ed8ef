"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before the search, so any number of exact copies costs one row. They are
bucketed into size-bounded groups such that every near-duplicate pair shares a group, and each group's binary
trie is self-joined. Each task emits a spanning forest of its matches instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal
from flamewatch.llm.arrays import (
    mark_run_starts,
    get_run_offsets,
    offsets_of,
    rebatch_by_group,
)
from flamewatch.llm.components import find_component_roots, union_sets
from flamewatch.llm.frames import (
    KernelSchema,
    with_kernel_columns,
    row_key,
    make_unique_column_name,
)
from flamewatch.llm.key_filter import KeyBloomFilter
from flamewatch.sources.storage import materialize

_BITS = 64
_SEED = 42
_GROUP = ["mask", "masked"]
_BATCH_BYTES = 1 << 20
_MAX_NODE_PAIRS = 1 << 16


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a SimHash long whose bits are those set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null texts and texts without words get fingerprint 0. Long texts are not truncated, so task
    memory grows in proportion to text length.
    """
    return with_kernel_columns(
        docs,
        "text",
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group: int = 16_384,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in
    the connected component, and is null only if all of its ids are null. Null and empty texts are matched like
    any other, duplicate rows are preserved, and empty input gives empty output. ``max_group`` limits the size
    of each trie and does not affect the result.
    """
    fingerprints, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance, max_group
    )
    joined = fingerprints.join(representatives.drop("key"), "fingerprint")
    return joined.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group: int = 16_384,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Only rows that match a Bloom filter of the
    non-representative and duplicated keys are joined, so most texts are not shuffled.
    """
    fingerprints, representatives = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance, max_group
    )
    key = make_unique_column_name(docs, "key")
    flagged_keys = fingerprints.join(
        representatives.drop("key"), "fingerprint"
    ).selectExpr(f"key AS {key}", "key = leader AS wins")
    duplicate_keys = materialize(
        flagged_keys.groupBy(key, "wins").count().filter("NOT wins OR count > 1"),
        "contested",
    )
    # Match the exact type of the materialized keys so the joins need no cast.
    keyed_docs = docs.withColumn(
        key, row_key().cast(duplicate_keys.schema[key].dataType)
    )
    candidates, non_candidates = KeyBloomFilter.of(
        duplicate_keys, F.xxhash64(key)
    ).split(keyed_docs, F.xxhash64(key))
    unique_docs = non_candidates.drop(key).union(
        candidates.join(duplicate_keys.select(key), key, "left_anti").drop(key)
    )
    if (tied_keys := duplicate_keys.filter("wins").select(key)).isEmpty():
        return unique_docs
    return unique_docs.union(
        candidates.join(tied_keys, key, "left_semi").dropDuplicates([key]).drop(key)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_group: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all distinct fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < _BITS or max_group < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_group at least 2 ** max_distance"
        )
    schema = KernelSchema(fingerprints.sparkSession, "a long, b long")

    def join_tries(batches):
        for groups in rebatch_by_group(batches, _GROUP, _BATCH_BYTES):
            yield schema.batch(_find_spanning_edges(groups, max_distance))

    grouped = reduce(
        DataFrame.unionByName,
        _iter_bounded_groups(fingerprints, max_distance + 1, max_group),
    )
    return (
        grouped.repartition(*_GROUP)
        .sortWithinPartitions(*_GROUP)
        .mapInArrow(join_tries, schema.fields)
    )


def _compute_fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` per row, and the minimum key of each fingerprint and of its component."""
    keyed_docs = docs.select(row_key().alias("key"), "text")
    fingerprints = materialize(
        with_fingerprint(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    roots = find_component_roots(find_hamming_edges(distinct, max_distance, max_group))
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    # Materialize the aggregates: Spark's skew join optimization only applies if neither side is an aggregate.
    min_keys = materialize(
        components.groupBy("root").agg(F.min("key").alias("leader")),
        "first-of-component",
    )
    return fingerprints, materialize(
        components.join(min_keys, "root").drop("root"), "leaders"
    )


def _iter_bounded_groups(
    fingerprints: DataFrame, n_blocks: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield ``(mask, masked, fingerprint)`` DataFrames that group fingerprints by their masked bits.

    There is one more block than the maximum distance, so a near-duplicate pair matches on at least one block.
    The same holds for a group's unmasked bits, so oversized groups are split again without losing any pair.
    """
    rows, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while True:
        extended_masks = nested_literal(
            {mask: _extend_mask(mask, n_blocks) for mask in masks},
            "map<string, array<long>>",
        )
        rows = rows.select(
            "fingerprint",
            F.explode(extended_masks[F.col("mask").cast("string")]).alias("mask"),
        )
        rows = rows.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized = materialize(
            rows.groupBy(_GROUP).count().filter(F.col("count") > max_group),
            "crowded-groups",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            yield rows
            return
        yield rows.join(oversized, _GROUP, "left_anti")
        rows = materialize(
            rows.join(oversized, _GROUP, "left_semi"), "crowded-fingerprints"
        )


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into blocks and return the mask extended by each block, as signed longs."""
    unset_bits = [
        1 << bit if bit < _BITS - 1 else -(1 << bit)
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(bits).view(np.int64)]


def _find_spanning_edges(groups: pa.Table, max_distance: int) -> list[np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within these groups."""
    is_group_start = mark_run_starts(*(groups[key].to_numpy() for key in _GROUP))
    fingerprints = groups["fingerprint"].to_numpy().view(np.uint64)
    fingerprints = fingerprints[np.lexsort((fingerprints, is_group_start.cumsum()))]
    distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(distinct))
    for a, b in _iter_close_pairs(
        fingerprints, get_run_offsets(is_group_start), max_distance
    ):
        union_sets(roots, node_ids[a], node_ids[b])
    is_non_root = distinct != distinct[roots]
    return [distinct[is_non_root], distinct[roots[is_non_root]]]


def _iter_close_pairs(
    fingerprints: np.ndarray, group_offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join each group's trie and yield the indices of leaf pairs within Hamming distance ``max_distance``.

    Fingerprints are sorted within each group, so a node is an index range whose children are the subranges
    with 0 and 1 in the next bit. Node pairs are expanded one level at a time, in batches of bounded size.
    """
    cumulative_ones = [
        offsets_of(fingerprints >> bit & 1 == 1).astype(np.int32)
        for bit in range(_BITS)
    ]
    lows = group_offsets[:-1]
    highs = group_offsets[1:]
    stack = [
        (_BITS - 1, np.array([lows, highs, lows, highs, np.zeros_like(lows)], np.int32))
    ]
    while stack:
        bit, pairs = stack.pop()
        a_low, a_high, b_low, b_high, _ = pairs
        is_leaf_pair = (a_high - a_low == 1) & (b_high - b_low == 1)
        a, b = a_low[is_leaf_pair], b_low[is_leaf_pair]
        is_match = (a != b) & (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        )
        yield a[is_match], b[is_match]

        a_low, a_high, b_low, b_high, distances = pairs[:, ~is_leaf_pair]
        ones = cumulative_ones[bit]
        a_middle = a_high - ones[a_high] + ones[a_low]
        b_middle = b_high - ones[b_high] + ones[b_low]
        children = np.hstack(
            [
                [a_low, a_middle, b_low, b_middle, distances],
                [a_middle, a_high, b_middle, b_high, distances],
                [a_low, a_middle, b_middle, b_high, distances + 1],
                np.array([a_middle, a_high, b_low, b_middle, distances + 1])[
                    :, a_low != b_low
                ],
            ]
        )
        a_low, a_high, b_low, b_high, distances = children
        children = children[
            :, (a_low < a_high) & (b_low < b_high) & (distances <= max_distance)
        ]
        for start in range(0, children.shape[1], _MAX_NODE_PAIRS):
            stack.append((bit - 1, children[:, start : start + _MAX_NODE_PAIRS]))

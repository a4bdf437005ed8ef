"""Detection of benchmark items in documents, using approximate substring matching.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece unchanged. A single
scan of the text finds all pieces (see ``piece_index``), and Myers' bit-parallel algorithm computes the edit distance
around each hit. No match within the threshold is missed. The benchmark is broadcast to avoid shuffling document text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.arrays import offsets_of
from flamewatch.llm.frames import (
    with_kernel_columns,
    row_key,
    sanitize_text,
    make_unique_column_name,
)
from flamewatch.llm.piece_index import PieceIndex
from flamewatch.sources.storage import materialize

ERROR_RATE = 0.1

_CHARACTERS_AT_ONCE = 1 << 18


def find_benchmark_matches(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Return ``(doc_id, item_id, distance)`` wherever a document substring is within an item's maximum edit distance.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``, and other columns are ignored.
    Text is case-folded and whitespace is collapsed. ``distance`` is the character-level Levenshtein distance.
    Null, empty and blank texts never match, ids may be null, duplicate rows count once, and empty input produces
    empty output. Very long texts are searched in full, in chunks of bounded size.
    Supported settings:

    ``error_rate``: maximum edit distance as a fraction of the item's length, rounded down. Defaults to 0.1.
    ``min_length``: items with fewer characters are ignored. By default all items are matched, however common.
    ``shard_bytes``: how much of the benchmark is broadcast at a time. Defaults to 32 MB. Larger benchmarks are
    processed sequentially with one document scan per shard, and produce the same matches.
    """
    return _find_matches(docs, items, **settings).select(
        "key.doc_id", "item_id", "distance"
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **settings
) -> DataFrame:
    """Summarize ``find_benchmark_matches`` per row as ``(doc_id, contaminated, n_items, item_ids, min_distance)``."""
    match_stats = (
        _find_matches(docs, items, **settings)
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.collect_list("item_id").alias("ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(match_stats, "key", "left")
        .select(
            "key.doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.coalesce(F.array_sort("ids"), F.array()).alias("item_ids"),
            "min_distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, raw_docs: DataFrame | None = None, **settings
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns.

    Removing passages from a text can push an item past its maximum edit distance while leaving much of it intact.
    To catch this, pass the original ``(doc_id, text)`` as ``raw_docs``. A row is then also dropped if its id matched
    an item there and its text still contains a piece of that item. If the item was fully removed, the row is kept.
    """
    join_key = make_unique_column_name(docs, "key")
    matches = _find_matches(docs, items, **settings).select("key")
    if raw_docs is not None:
        raw_matches = materialize(
            find_benchmark_matches(raw_docs, items, **settings).drop("distance"),
            "uncut-matches",
        )
        matches = matches.union(
            _find_partial_matches(
                docs, items, raw_matches, settings.get("error_rate", ERROR_RATE)
            )
        )
    matches = materialize(matches.distinct().toDF(join_key), "contaminated")
    return (
        docs.withColumn(join_key, row_key())
        .join(matches, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_length: int = 1,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_length < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_length at least 1"
        )
    texts, items = docs.select(row_key().alias("key"), "text"), _deduplicate_items(
        items
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("item") + 8)).first()[0] or 1) / shard_bytes
    )

    def match_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "item"), n_shards) == shard
        ).collect()
        matcher = _BenchmarkMatcher(
            [tuple(item) for item in shard_items], error_rate, min_length
        )
        with_matches = with_kernel_columns(
            texts, "text", matcher, "found array<struct<item_id: long, distance: int>>"
        )
        return with_matches.select("key", F.inline("found"))

    shard_matches = [
        materialize(match_shard(shard), "shard-matches") for shard in range(1, n_shards)
    ]
    matches = reduce(DataFrame.unionByName, shard_matches, match_shard(0))
    return matches.groupBy("key", "item_id").agg(F.min("distance").alias("distance"))


def _find_partial_matches(
    docs: DataFrame, items: DataFrame, raw_matches: DataFrame, error_rate: float
) -> DataFrame:
    """Return the ``key`` of each row that contains a piece of an item listed for its id in ``raw_matches``."""

    def has_piece(text: str, item: str) -> bool:
        n_pieces = int(len(item) * error_rate) + 1
        offsets = (len(item) * piece // n_pieces for piece in range(n_pieces + 1))
        return any(
            start < end and item[start:end] in text for start, end in pairwise(offsets)
        )

    def has_piece_batch(texts, patterns):
        return pa.array(
            map(
                has_piece,
                map(_normalize_text, texts.to_pylist()),
                map(_normalize_text, patterns.to_pylist()),
            ),
            pa.bool_(),
        )

    candidates = (
        docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        .join(
            raw_matches.toDF("holder", "held"),
            F.col("key.doc_id").eqNullSafe(F.col("holder")),
        )
        .join(_deduplicate_items(items), F.col("item_id").eqNullSafe(F.col("held")))
    )
    return candidates.filter(
        F.arrow_udf(has_piece_batch, "boolean")("text", "item")
    ).select("key")


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("item")
    ).distinct()


class _BenchmarkMatcher:
    """Matches texts against one benchmark shard. Only the items are broadcast, and each worker indexes them once."""

    def __init__(
        self, items: list[tuple[int, str]], error_rate: float, min_length: int
    ) -> None:
        patterns = ((item_id, _normalize_text(text)) for item_id, text in items)
        self._items = [
            (id_, text, int(len(text) * error_rate))
            for id_, text in patterns
            if len(text) >= min_length
        ]

    def __call__(self, texts: pa.Array) -> list[list]:
        normalized = (
            [_normalize_text(text) for text in texts.to_pylist()] if self._items else []
        )
        min_distances = {}
        for (row, item), starts in self._origins(normalized):
            _, pattern, max_edits = self._items[item]
            for start, end in _merged(
                (max(i - max_edits, 0), i + len(pattern) + max_edits)
                for i in sorted(starts)
            ):
                best = min_distances.get((row, item), max_edits + 1)
                if (
                    best
                    and (
                        distance := substring_distance(
                            pattern, normalized[row][start:end]
                        )
                    )
                    < best
                ):
                    min_distances[row, item] = distance
        matches = [[] for _ in texts]
        for (row, item), distance in min_distances.items():
            matches[row].append((self._items[item][0], distance))
        return [matches]

    def _origins(self, texts: list[str]) -> Iterator[tuple[tuple[int, int], set[int]]]:
        """Yield each candidate ``(row, item)`` pair with the offsets where the item would start if it had no edits."""
        joined = "\n".join(texts)
        offsets = offsets_of(np.array(list(map(len, texts)), int) + 1)
        for chunk_start in range(0, len(joined), _CHARACTERS_AT_ONCE):
            candidates = defaultdict(set)
            for positions, items, starts in self._index.origins(
                joined, chunk_start, chunk_start + _CHARACTERS_AT_ONCE
            ):
                rows = np.searchsorted(offsets, positions, "right") - 1
                for row, item, start in zip(
                    rows.tolist(), items.tolist(), (starts - offsets[rows]).tolist()
                ):
                    candidates[row, item].add(start)
            yield from candidates.items()

    @cached_property
    def _index(self) -> PieceIndex:
        _, texts, max_edits = zip(*self._items)
        return PieceIndex(texts, max_edits)


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of ``text`` (Myers, 1999).

    The bit vectors ``v_pos`` and ``v_neg`` mark the +1 and -1 vertical deltas in the current column of the distance
    matrix. ``h_pos`` and ``h_neg`` mark the horizontal deltas.
    """
    char_masks, bit = {}, 1
    for character in pattern:
        char_masks[character] = char_masks.get(character, 0) | bit
        bit <<= 1
    full_mask, last_bit = bit - 1, bit >> 1
    v_pos, v_neg = full_mask, 0
    best = distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ((diag_zero | v_pos) ^ full_mask)
        h_neg = v_pos & diag_zero
        if h_pos & last_bit:
            distance += 1
        elif h_neg & last_bit:
            distance -= 1
            if distance < best:
                best = distance
        h_pos <<= 1
        v_pos = (h_neg << 1 | ((diag_zero | h_pos) ^ full_mask)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return best


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _merged(intervals: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. The intervals must be sorted and of equal length."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged

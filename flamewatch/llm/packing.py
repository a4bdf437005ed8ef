"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, into full windows plus a remainder. The pieces are
hash-partitioned into shards of bounded size. Each shard assigns its pieces, longest first, to the open window
with the tightest fit. Sharding costs about one partially filled window per shard.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flamewatch.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    offsets_of,
    get_parent_indices,
    concat_ranges,
    release_unused_memory,
    iter_text_slices,
)
from flamewatch.llm.encoding import Encoder
from flamewatch.llm.frames import KernelSchema, broadcast_value, sanitize_text

_ID_BYTES = 4
_CHUNK_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token ids, sequence id and offset."""
    return place_pieces(
        cut_into_pieces(docs, tokenizer_path, end_id, window),
        count_shards(docs),
        window,
    )


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into pieces ``(doc_id, start, length, doc_tokens, ids)`` without a shuffle.

    ``end_id`` is appended to each document, so null or empty text produces a single one-token piece. ``ids`` holds
    little-endian unsigned 32-bit integers. Rows with null or duplicate ids are processed normally, other columns
    are ignored, and empty input returns no rows. The tokenizer file is read on the driver, so executors do not
    need a copy.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_value(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    schema = KernelSchema(
        spark, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )

    def tokenize_and_split(batches):
        release_unused_memory()
        end_token, separator = pa.array(
            [end_id.to_bytes(_ID_BYTES, "little"), b""], pa.large_binary()
        )
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = flatten_to_bytes(
                    pc.binary_join_element_wise(
                        broadcast_encoder.value(batch["text"][row_slice]),
                        end_token,
                        separator,
                    )
                )
                token_counts = np.diff(offsets) // _ID_BYTES
                n_pieces = -(-token_counts // window)
                doc_indices = get_parent_indices(n_pieces)
                starts = concat_ranges(0, n_pieces) * window
                lengths = np.minimum(token_counts[doc_indices] - starts, window)
                pieces = to_binary_array(ids, offsets_of(lengths) * _ID_BYTES)
                yield schema.batch(
                    [
                        batch["doc_id"][row_slice].take(doc_indices),
                        starts,
                        lengths,
                        token_counts[doc_indices],
                        pieces,
                    ]
                )

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_and_split, schema.fields)


def count_shards(docs: DataFrame, documents_per_shard: int = 16_384) -> int:
    """Return the number of shards to use when packing ``docs``."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def place_pieces(pieces: DataFrame, n_shards: int, window: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, start, length)``, replacing them if already present.

    A sequence's pieces are contiguous from offset 0. Pieces of equal length are placed in ``(doc_id, start)``
    order, so the result does not depend on partitioning. Sequence ids are unique but not consecutive.
    """
    placement_schema = KernelSchema(
        pieces.sparkSession, "sequence_id long, offset long"
    )

    def pack_partition(batches):
        release_unused_memory()
        current_shard, capacity_tree = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for row, (shard_id, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    capacity_tree = WindowCapacityTree(window)
                window_index, offset = capacity_tree.place(length)
                placements[:, row] = window_index * n_shards + shard_id, offset
            placement_batch = placement_schema.batch(placements)
            yield pa.record_batch(
                batch.columns + placement_batch.columns,
                batch.column_names + placement_batch.column_names,
            )

    shard = F.pmod(F.xxhash64("doc_id", "start", "length"), n_shards).cast("int")
    sharded_pieces = pieces.drop(*placement_schema.fields.names).select(
        shard.alias("shard"), "length", F.struct("*").alias("piece")
    )
    sharded_pieces = sharded_pieces.repartitionById(n_shards, "shard")
    sorted_pieces = sharded_pieces.sortWithinPartitions(
        "shard", F.desc("length"), "piece.doc_id", "piece.start"
    )
    placed_pieces = sorted_pieces.mapInArrow(
        pack_partition, StructType([*sorted_pieces.schema, *placement_schema.fields])
    )
    return placed_pieces.select("piece.*", *placement_schema.fields.names)


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate the ``ids`` of placed pieces into sequences ``(sequence_id, n_tokens, doc_ids, ids)``.

    ``ids`` is padded to ``window`` with ``pad_id``, unless the sequence's length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


class WindowCapacityTree:
    """A segment tree over a shard's open windows, indexed by remaining capacity.

    A leaf stores its capacity if some window has exactly that much space left, and 0 otherwise. An internal node
    stores the maximum of its children, so one root-to-leaf traversal finds the best fit (Ding et al., 2024).
    """

    def __init__(self, window: int) -> None:
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit window, opening a new one if needed. Return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._tree[1] < length:
            window_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._leaves
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        tree, node = self._tree, self._leaves + capacity
        tree[node] = capacity if self._with_room[capacity] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

"""Count pairs of ids using direct addressing.

Ids are frequency ranks, so the pair count matrix is dense in one corner and sparse elsewhere. The matrix is
split into square tiles. Dense tiles get one counter per cell and are all filled by a single ``bincount``,
without hashing or sorting. Pairs in sparse tiles are counted by sorting and stored in coordinate (COO) format.
"""

from __future__ import annotations

import numpy as np

from flamewatch.llm.arrays import mark_run_starts, get_run_offsets

ID_BITS = 20

_SIDE_BITS = 9
_SIDE = 1 << _SIDE_BITS
_MIN_DENSE_PAIRS = _SIDE * _SIDE // 8
# An entry is packed into one int64: the two ids in the high bits and the count in the low bits.
_COUNT_BITS = 63 - 2 * ID_BITS
_MAX_PAIRS_AT_ONCE = 1 << 21


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a single int64 key."""
    return left.astype(np.int64) << ID_BITS | right


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from ``encode_pair_keys`` into left and right ids."""
    return np.divmod(keys, 1 << ID_BITS)


def count_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count pairs in bounded chunks and return the partial counts as packed entries for ``merge_entries``."""
    chunks = (
        slice(start, start + _MAX_PAIRS_AT_ONCE)
        for start in range(0, len(left), _MAX_PAIRS_AT_ONCE)
    )
    entries = [
        keys << _COUNT_BITS | n
        for chunk in chunks
        for keys, n in _count_tiles(left[chunk], right[chunk])
    ]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *entries]))


def get_entry_keys(entries: np.ndarray) -> np.ndarray:
    """Extract the pair key from each packed entry."""
    return entries >> _COUNT_BITS


def merge_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate packed entries into sorted distinct pair keys and their total counts."""
    keys, counts = np.divmod(np.sort(entries), 1 << _COUNT_BITS)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _count_tiles(
    left: np.ndarray, right: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(keys, counts)`` for the pairs in dense tiles, then for those in sparse tiles."""
    n_tile_cols = (int(right.max()) >> _SIDE_BITS) + 1
    tile_ids = (left >> _SIDE_BITS) * n_tile_cols + (right >> _SIDE_BITS)
    is_dense_tile = np.bincount(tile_ids) >= _MIN_DENSE_PAIRS
    is_dense = is_dense_tile[tile_ids]
    dense_tiles = np.flatnonzero(is_dense_tile)

    slots = np.searchsorted(dense_tiles, tile_ids[is_dense])
    counters = np.bincount(
        (slots * _SIDE + left[is_dense] % _SIDE) * _SIDE + right[is_dense] % _SIDE
    )
    nonzero_cells = np.flatnonzero(counters)
    (tile_rows, tile_cols), (row, column) = np.divmod(
        dense_tiles, n_tile_cols
    ), np.divmod(nonzero_cells, _SIDE)
    slots, row = np.divmod(row, _SIDE)
    dense_keys = encode_pair_keys(
        tile_rows[slots] * _SIDE + row, tile_cols[slots] * _SIDE + column
    )

    sparse_keys = np.sort(encode_pair_keys(left[~is_dense], right[~is_dense]))
    run_offsets = get_run_offsets(mark_run_starts(sparse_keys))
    return [
        (dense_keys, counters[nonzero_cells]),
        (sparse_keys[run_offsets[:-1]], np.diff(run_offsets)),
    ]

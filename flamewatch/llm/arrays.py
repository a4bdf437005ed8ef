"""Small NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    for shift in (32, 29):
        hashes ^= hashes >> shift
        hashes *= GOLDEN_RATIO_64
    return hashes ^ (hashes >> 32)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the run boundaries: the indices where ``is_run_start`` is true, followed by its length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item after concatenation, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    positions = (starts + lengths - lengths.cumsum()).repeat(lengths)
    positions += np.arange(len(positions))
    return positions


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Map each position in a concatenation of items to the index of its item."""
    return np.arange(len(lengths)).repeat(lengths)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in the sorted ``table`` and return the matches' indices in ``keys`` and in ``table``."""
    slots = np.searchsorted(table, keys)
    matched = (
        np.flatnonzero(table.take(slots, mode="clip") == keys)
        if len(table)
        else slots[:0]
    )
    return matched, slots[matched]


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of at most ``limit``, excluding each one's last item."""
    return (
        slice(*pair)
        for pair in pairwise(
            get_run_offsets(mark_run_starts(offsets_of(sizes)[:-1] // limit)).tolist()
        )
    )


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into slices of about ``max_bytes`` for batch processing."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_by_key(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct values of sorted ``keys``, and each column packed into one binary value per key.

    Packing lets a shuffle move one row per key instead of one row per value.
    """
    offsets = get_run_offsets(mark_run_starts(keys))
    return [
        keys[offsets[:-1]].astype(np.int64),
        *(to_binary_array(column, offsets) for column in columns),
    ]


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``pack_by_key`` column into its values and the source row index of each value."""
    data, offsets = flatten_to_bytes(column)
    return data.view(dtype), get_parent_indices(
        np.diff(offsets) // np.dtype(dtype).itemsize
    )


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` with a hash table, which is several times faster for integers spanning a wide range."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def followed_by(
    texts: pa.Array | pa.ChunkedArray, terminator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text to delimit it from the next, then apply ``flatten_to_bytes``."""
    empty = pa.scalar("", texts.type)
    terminator = pa.scalar(terminator, texts.type)
    return flatten_to_bytes(
        pc.binary_join_element_wise(texts.fill_null(empty), terminator, empty)
    )


def extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all words, with a 0 on both sides of each word, and the text offsets."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.utf8_lower(pc.binary_join_element_wise(space, texts, space, empty))
    offsets = offsets_of(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        str(flatten_to_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    code_points = (alphabet * np.strings.isalpha(alphabet.view("U1"))).take(code_points)
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def release_unused_memory() -> None:
    """Release memory freed by this worker's earlier tasks. Both allocators retain it, so Python cannot reuse it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` into tables of about ``max_bytes`` without splitting any group."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        step = max(1, len(batch) * max_bytes // (8 * batch.nbytes + 1))
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            if buffered_bytes >= max_bytes:
                is_new_key = np.any(
                    [
                        col[start : start + step] != val
                        for col, val in zip(columns, last_key)
                    ],
                    axis=0,
                )
                if is_new_key.any():
                    yield pa.Table.from_batches(
                        [*buffered, chunk.slice(0, is_new_key.argmax())]
                    )
                    buffered, buffered_bytes, chunk = (
                        [],
                        0,
                        chunk.slice(is_new_key.argmax()),
                    )
            buffered.append(chunk)
            buffered_bytes += chunk.nbytes
            last_key = [chunk[key][-1].as_py() for key in keys]
    if buffered:
        yield pa.Table.from_batches(buffered)

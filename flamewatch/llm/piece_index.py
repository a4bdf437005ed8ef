"""Index pieces of benchmark items for approximate string matching, using about five bytes per character.

Characters are truncated to seven bits so that eight fit in a machine word. Each piece is keyed by a hash of its
first two machine words. Both steps can cause false positives, but never false negatives.

Most hits are spurious and are pruned by hierarchical verification (Navarro and Baeza-Yates, 1999). If an item's
pieces are grouped, any match has a group with fewer errors than pieces, and the same holds recursively within
that group. A hit is therefore rejected if too many characters of its group are not found near their expected
positions, checking first a group of two pieces and then a group of six.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from flamewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    get_run_offsets,
    lookup_sorted,
    offsets_of,
    get_parent_indices,
    concat_ranges,
    slices,
)

_WORD_BYTES = 8
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_WORD_BYTES + 1)], np.uint64)
_LOW_BITS = 0x7F7F7F7F7F7F7F7F
_HIGH_BITS = 0x8080808080808080
# Each size is a multiple of the one before it, so that the groups nest.
_GROUP_SIZES = (2, 6)
_MAX_TESTED = 64
_SLOTS_PER_PIECE, _MIN_SLOT_BITS = 8, 18
_HITS_PER_BATCH = 1 << 14


class PieceIndex:
    """Hash index that splits each text evenly into ``max_errors + 1`` pieces. Texts must not be empty."""

    def __init__(self, texts: Sequence[str], max_errors: Sequence[int]) -> None:
        self._lengths = np.array(list(map(len, texts)))
        self._n_pieces = np.array(max_errors) + 1
        self._padded, self._offsets = (
            _padded("".join(texts)),
            offsets_of(self._lengths) + _WORD_BYTES,
        )
        items = get_parent_indices(self._n_pieces).astype(np.int32)
        pieces = concat_ranges(0, self._n_pieces).astype(np.int32)
        hashes = np.empty(len(items), np.uint64)
        words = _words(self._padded)
        self._sizes = set()
        for batch_start in range(0, len(items), _HITS_PER_BATCH):
            batch = slice(batch_start, batch_start + _HITS_PER_BATCH)
            starts, ends = (
                self._offsets[items[batch]] + self._cut(items[batch], pieces[batch] + n)
                for n in (0, 1)
            )
            sizes = np.minimum(ends - starts, 2 * _WORD_BYTES)
            hashes[batch] = _hashes(words[starts], words[starts + _WORD_BYTES], sizes)
            self._sizes.update(np.unique(sizes).tolist())

        order = hashes.argsort()
        hashes = hashes[order]
        self._items = items[order]
        self._pieces = pieces[order]
        self._first_uses = get_run_offsets(mark_run_starts(hashes)).astype(np.int32)
        self._hashes = hashes[self._first_uses[:-1]]
        slot_bits = max(
            (_SLOTS_PER_PIECE * len(self._hashes)).bit_length(), _MIN_SLOT_BITS
        )
        self._is_used = np.zeros(1 << slot_bits, bool)
        self._shift = 64 - slot_bits
        self._is_used[self._hashes >> self._shift] = True

    def origins(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield hit positions, item indices and implied item starts for candidates from ``start`` to ``end``."""
        margin = int(self._lengths.max()) + _MAX_TESTED
        base = max(start - margin, 0)
        words = _words(_padded(text[base : end + margin])).copy()
        for positions, postings in self._hits(
            words, start - base + _WORD_BYTES, min(end, len(text)) - base + _WORD_BYTES
        ):
            items = self._items[postings]
            pieces = self._pieces[postings]
            item_starts = positions - self._cut(items, pieces)
            for group_size in _GROUP_SIZES:
                mask = self._may_match(words, items, pieces, item_starts, group_size)
                positions = positions[mask]
                items = items[mask]
                pieces = pieces[mask]
                item_starts = item_starts[mask]
            yield positions + base - _WORD_BYTES, items, item_starts + base - _WORD_BYTES

    def _cut(self, items: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece within its item."""
        return self._lengths[items] * pieces // self._n_pieces[items]

    def _hits(
        self, words: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hit positions and posting indices in bounded batches, with one pair per matching item piece."""
        for size in self._sizes:
            hashes = _hashes(
                words[start:end], words[start + _WORD_BYTES : end + _WORD_BYTES], size
            )
            candidates = np.flatnonzero(
                self._is_used.take((hashes >> self._shift).view(np.int64))
            )
            found, slots = lookup_sorted(self._hashes, hashes[candidates])
            positions = candidates[found] + start
            posting_starts = self._first_uses[slots].astype(np.int64)
            counts = self._first_uses[slots + 1] - posting_starts
            for batch in slices(counts, _HITS_PER_BATCH):
                yield positions[batch].repeat(counts[batch]), concat_ranges(
                    posting_starts[batch], counts[batch]
                )

    def _may_match(
        self,
        words: np.ndarray,
        items: np.ndarray,
        pieces: np.ndarray,
        item_starts: np.ndarray,
        group_size: int,
    ) -> np.ndarray:
        """Check whether each hit's group could have fewer errors than pieces.

        An item's last group includes any remaining pieces. With at most k errors, no character shifts by more
        than k positions and at most k characters are missing.
        """
        n_pieces = self._n_pieces[items]
        group_start = (
            np.minimum(pieces // group_size, np.maximum(n_pieces // group_size, 1) - 1)
            * group_size
        )
        group_end = np.where(
            group_start + 2 * group_size > n_pieces, n_pieces, group_start + group_size
        )
        starts = self._cut(items, group_start)
        max_errors = group_end - group_start - 1
        lengths = np.minimum(self._cut(items, group_end) - starts, _MAX_TESTED)
        max_shift = max_errors.max(initial=0)
        item_words = _words(self._padded)
        item_offsets = self._offsets[items] + starts
        text_offsets = item_starts + starts
        n_missing = np.zeros(len(items), np.uint8)
        for offset in range(0, lengths.max(initial=0), _WORD_BYTES):
            expected = item_words[item_offsets + offset]
            missing_bits = (
                _PREFIX_MASKS.take(lengths - offset, mode="clip") & _HIGH_BITS
            )
            for shift in range(offset - max_shift, offset + max_shift + 1):
                missing_bits &= (
                    expected ^ words.take(text_offsets + shift, mode="clip")
                ) + _LOW_BITS
            n_missing += np.bitwise_count(missing_bits)
        return n_missing <= max_errors


def _padded(text: str) -> np.ndarray:
    """Return the low seven bits of each character, zero-padded by one machine word before and several after."""
    return np.pad(
        np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & 0x7F,
        (_WORD_BYTES, _MAX_TESTED + _WORD_BYTES),
    )


def _words(padded: np.ndarray) -> np.ndarray:
    """Return a strided view of the 64-bit word starting at each character."""
    return np.ndarray(len(padded) - _WORD_BYTES + 1, "<u8", padded, strides=(1,))


def _hashes(
    first_words: np.ndarray, second_words: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    first_mask, second_mask = (
        _PREFIX_MASKS.take(sizes - offset, mode="clip") for offset in (0, _WORD_BYTES)
    )
    return (
        (first_words & first_mask) * GOLDEN_RATIO_64 + (second_words & second_mask)
    ) * GOLDEN_RATIO_64

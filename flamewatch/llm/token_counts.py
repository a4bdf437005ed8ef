"""Token counting for a unigram tokenizer, without materializing the tokens.

Each task builds a trie of the distinct pre-tokens in a few megabytes of text. The best segmentation of a prefix
does not depend on what follows it, so the Viterbi forward pass runs once per trie node. A pre-token's terminal
node holds its token count, and a document's count is the sum over its pre-tokens.

A text without spaces is one long pre-token and would make the trie equally deep. It is split between any two
characters that are never adjacent in a vocabulary piece, since every segmentation must also split there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from flamewatch.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    get_run_offsets,
    flatten_to_bytes,
    lookup_sorted,
    mix64,
    offsets_of,
    concat_ranges,
    slices,
)
from flamewatch.llm.frames import with_kernel_columns

# Byte fallback: a byte that no piece covers becomes its own token, scored this far below the rarest piece.
_BYTE_PENALTY = 10
# Scores are quantized to this step so that sums are exact and ties are detected reliably.
_SCORE_STEP = 2.0**-16

_MAX_UNCUT_BYTES = 64
_MAX_TRIE_DEPTH = 2048
_BYTES_AT_ONCE = 1 << 19
_JOINT_BITS = 20
# ``_walk`` packs the token count into this many low bits of the cost.
_COUNT_BITS = 40
_WALK_BYTES, _REMEMBERED_WALKS = 4096, 1024


def read_unigram_scores(model_file: str) -> dict[str, float]:
    """Read each non-special piece's log-probability from a SentencePiece model, mapping the word marker to a space.

    Unigram models store log-probabilities directly. BPE models store ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(model.get_piece_size())
        if not any(check(id_) for check in special_checks)
    ]
    scores = [model.get_score(id_) for id_ in ids]
    if all(score.is_integer() for score in scores):
        total = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
    return {
        model.id_to_piece(id_).replace("▁", " "): score
        for id_, score in zip(ids, scores)
    }


def with_token_counts(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` for the ``text`` column, replacing existing columns with those names.

    ``scores`` maps each piece to its log-probability. As in SentencePiece, a space is prepended to the text and
    every space starts a pre-token. Ties between segmentations are broken by fewest tokens. Null and empty texts
    have zero tokens, duplicate rows are preserved, and empty input gives empty output. Very long texts and
    pre-tokens are counted exactly, using tries of bounded size. No shuffle is required.
    """
    return with_kernel_columns(
        docs, "text", _TokenCounter(scores), "n_pretokens long, n_tokens long", 4 << 20
    )


@dataclass(frozen=True)
class Trie:
    """A trie of byte strings. Node 0 is the root, and nodes are numbered by depth and then lexicographically."""

    parents: np.ndarray
    labels: np.ndarray
    level_edges: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty strings. In sorted order, each branches off its predecessor."""
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = flatten_to_bytes(strings.take(order))
        starts, lengths = offsets[:-1], np.diff(offsets)
        prev_lengths = np.append(0, lengths[:-1]).repeat(lengths)
        depths = concat_ranges(0, lengths)
        mismatches = np.flatnonzero(
            (depths >= prev_lengths)
            | (data != data[np.arange(len(data)) - prev_lengths])
        )
        lcp_lengths = mismatches[np.searchsorted(mismatches, starts)] - starts

        node_positions = concat_ranges(starts + lcp_lengths, lengths - lcp_lengths)
        keys = np.append(
            0, np.sort((depths[node_positions] + 1) << 32 | node_positions)
        )
        terminals = np.empty(len(order), np.int64)
        terminals[order] = np.searchsorted(keys, lengths << 32 | offsets[1:] - 1)
        parents = np.searchsorted(keys, keys - (1 << 32), "right") - 1
        return cls(
            parents.astype(np.int32),
            data[keys.astype(np.uint32)],
            get_run_offsets(mark_run_starts(keys >> 32)),
            terminals,
        )


class _TokenCounter:
    """Token counter that uses a trie of reversed pieces to match all pieces ending at a node by walking upward."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        pieces = {
            bytes([byte]): min(scores.values(), default=0) - _BYTE_PENALTY
            for byte in range(256)
        }
        pieces |= {
            piece.encode()[::-1]: score for piece, score in scores.items() if piece
        }
        trie = Trie.of(pa.array(list(pieces), pa.binary()))
        self._edges = trie.parents.astype(np.int64) * 256 + trie.labels
        self._costs = np.full(len(self._edges), np.inf)
        self._costs[trie.terminals] = -np.round(
            np.array(list(pieces.values())) / _SCORE_STEP
        )
        self._longest = max(map(len, pieces))
        self._is_joined = np.zeros(1 << _JOINT_BITS, bool)
        is_within_piece = (
            concat_ranges(0, np.array(list(map(len, scores)), int))[1:] > 0
        )
        self._is_joined[_hash_char_bigrams("".join(scores))[is_within_piece]] = True

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.split_pattern(texts.cast(pa.binary()), b" ")
        encoded = words.flatten().dictionary_encode()
        pretokens = pc.binary_join_element_wise(b" ", encoded.dictionary, b"")
        counts, long_indices = self._count_short(pretokens, _MAX_UNCUT_BYTES)
        counts[long_indices] = self._count_in_parts(pretokens.take(long_indices))
        counts = counts.take(encoded.indices.to_numpy())
        offsets = words.offsets.to_numpy()
        is_nonempty = pc.binary_length(texts).to_numpy() > 0
        return [
            np.diff(offsets) * is_nonempty,
            np.diff(offsets_of(counts)[offsets]) * is_nonempty,
        ]

    def _count_short(
        self, strings: pa.Array, max_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for distinct strings, and the indices of those skipped for exceeding ``max_bytes``."""
        lengths = pc.binary_length(strings).to_numpy()
        counts = np.zeros(len(strings), np.int64)
        short_indices = np.flatnonzero(lengths <= max_bytes)
        for chunk in slices(lengths[short_indices], 2 * _BYTES_AT_ONCE):
            trie = Trie.of(strings.take(short_indices[chunk]))
            counts[short_indices[chunk]] = self._forward(trie)[trie.terminals]
        return counts, np.flatnonzero(lengths > max_bytes)

    def _count_in_parts(self, strings: pa.Array) -> np.ndarray:
        """Count tokens in long strings by splitting at boundaries that no piece spans and summing over the parts."""
        data, offsets = flatten_to_bytes(strings)
        totals = np.zeros(len(strings), np.int64)
        for split_offsets in self._cuts(data, offsets):
            encoded = to_binary_array(data, split_offsets).dictionary_encode()
            counts, long_indices = self._count_short(
                encoded.dictionary, _MAX_TRIE_DEPTH
            )
            counts[long_indices] = list(
                map(self._walk, encoded.dictionary.take(long_indices).to_pylist())
            )
            totals += np.diff(
                offsets_of(counts.take(encoded.indices.to_numpy()))[
                    np.searchsorted(split_offsets[:-1], offsets)
                ]
            )
        return totals

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield split offsets in bounded batches. Each batch starts with the last offset of the previous one."""
        last_split = 0
        for begin in range(0, len(data), _BYTES_AT_ONCE):
            end = begin + _BYTES_AT_ONCE
            # Pad the window to include the characters on both sides of every position in ``(begin, end]``.
            window_start = max(begin - 4, 0)
            window = data[window_start : end + 4]
            bigram_hashes = _hash_char_bigrams(str(window, "utf-8", "ignore"))
            char_starts = np.flatnonzero(window >> 6 != 0b10)
            is_split = np.zeros(end + 4 - window_start, bool)
            is_split[char_starts[1 : len(bigram_hashes) + 1]] = ~self._is_joined.take(
                bigram_hashes
            )
            is_split[offsets[(offsets > begin) & (offsets <= end)] - window_start] = (
                True
            )
            split_offsets = np.append(
                last_split,
                np.flatnonzero(
                    is_split[begin + 1 - window_start : end + 1 - window_start]
                )
                + begin
                + 1,
            )
            last_split = split_offsets[-1]
            yield split_offsets

    def _walk(self, string: bytes) -> int:
        """Count tokens in a string that cannot be split, processing it in chunks without prefix sharing.

        Such strings are usually repetitive, so results are cached by chunk and starting state.
        """
        cached_advance = lru_cache(_REMEMBERED_WALKS)(self._advance)
        state = (0,)
        total = 0
        for begin in range(0, len(string), _WALK_BYTES):
            state, chunk_cost = cached_advance(
                state, string[begin + 1 - len(state) : begin + _WALK_BYTES]
            )
            total += chunk_cost
        return total % (1 << _COUNT_BITS)

    def _advance(
        self, initial_costs: tuple[int, ...], string: bytes
    ) -> tuple[tuple[int, ...], int]:
        """Continue the Viterbi pass over ``string``, given the costs of its shortest prefixes.

        Return the costs of its longest prefixes relative to the full string's cost, and the full string's cost.
        """
        nodes = np.arange(len(string) + 2, dtype=np.int32)
        ends, starts, costs = self._pieces(
            Trie(nodes[:-1] - 1, np.frombuffer(b" " + string, "u1"), nodes, nodes[:0])
        )
        best = [*initial_costs, *[math.inf] * (len(string) + 1 - len(initial_costs))]
        for end, start, cost in zip(
            ends.tolist(), starts.tolist(), costs.astype(np.int64).tolist()
        ):
            if (path_cost := best[start] + (cost << _COUNT_BITS) + 1) < best[end]:
                best[end] = path_cost
        return tuple(cost - best[-1] for cost in best[-self._longest :]), best[-1]

    def _forward(self, trie: Trie) -> np.ndarray:
        """Return the token count of the best segmentation of each node's prefix."""
        ends, starts, costs = self._pieces(trie)
        offsets = np.append(0, get_run_offsets(mark_run_starts(ends)))
        # NumPy compares complex numbers by real part (the cost), then by imaginary part (the token count).
        best = np.zeros(len(trie.parents), complex)
        for low, high in pairwise(trie.level_edges[1:].tolist()):
            level = slice(offsets[low], offsets[high])
            best[low:high] = (
                np.minimum.reduceat(
                    best.take(starts[level]) + costs[level],
                    offsets[low:high] - level.start,
                )
                + 1j
            )
        return best.imag.astype(np.int32)

    def _pieces(self, trie: Trie) -> list[np.ndarray]:
        """Return the end node, preceding node and cost of every piece matched in the trie, sorted by end node."""
        ends = ancestors = np.arange(1, len(trie.parents), dtype=np.int32)
        states = np.zeros(len(ends), np.int64)
        matches = []
        while len(ends):
            active, states = lookup_sorted(
                self._edges, states * 256 + trie.labels.take(ancestors)
            )
            ends = ends.take(active)
            ancestors = trie.parents.take(ancestors.take(active))
            costs = self._costs.take(states)
            is_piece = np.isfinite(costs)
            is_non_root = ancestors > 0
            matches.append((ends[is_piece], ancestors[is_piece], costs[is_piece]))
            ends = ends[is_non_root]
            ancestors = ancestors[is_non_root]
            states = states[is_non_root]
        columns = [np.concatenate(column) for column in zip(*matches)]
        order = columns[0].argsort(kind="stable")
        return [column.take(order) for column in columns]


def _hash_char_bigrams(text: str) -> np.ndarray:
    """Return a short hash of each pair of adjacent characters. A collision only causes a missed split."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return (mix64(code_points[:-1] << 21 | code_points[1:]) >> 64 - _JOINT_BITS).view(
        np.int64
    )

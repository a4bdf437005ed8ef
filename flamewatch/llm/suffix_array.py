"""Non-recursive suffix array construction that groups suffixes by Lyndon prefix (Baier, 2016).

Each task builds many small suffix arrays at once, one per *lane* (an independent set of strings). Every step
processes one group from each lane, so it takes only a few NumPy calls regardless of the number of lanes.
"""

from __future__ import annotations

import numpy as np

from flamewatch.llm.arrays import (
    mark_run_starts,
    get_run_offsets,
    get_parent_indices,
    concat_ranges,
)


def build_suffix_arrays(
    data: np.ndarray, offsets: np.ndarray, lanes: np.ndarray
) -> np.ndarray:
    """Return the positions in ``data``, sorted by lane and then by the suffix starting at each position.

    ``offsets`` holds the string boundaries, and ``lanes`` holds each string's lane id, ascending from 0.
    Suffixes do not extend past the end of their string.
    """
    # Reserve a sentinel, which sorts below every byte, before each string and after the last one.
    string_ids = get_parent_indices(np.diff(offsets))
    first_bytes = lanes[string_ids] * 256 + data
    original_positions = np.empty(len(data) + len(offsets), np.int32)
    padded_positions = (np.arange(len(data)) + string_ids + 1).astype(np.int32)
    original_positions[padded_positions] = np.arange(len(data))
    del string_ids

    keys = first_bytes << 32 | padded_positions
    keys.sort()
    members = keys.astype(np.int32)
    group_offsets = get_run_offsets(mark_run_starts(keys >> 32))
    lane_offsets = get_run_offsets(mark_run_starts(keys >> 40))
    del keys, first_bytes, padded_positions
    steps, prefix_ends = _group_by_lyndon_prefix(
        members, group_offsets, lane_offsets, len(original_positions)
    )
    return original_positions[_order_within_groups(steps, prefix_ends, len(data))]


def _group_by_lyndon_prefix(
    by_first_byte: np.ndarray,
    group_offsets: np.ndarray,
    lane_offsets: np.ndarray,
    n_positions: int,
) -> tuple[list[tuple], np.ndarray]:
    """Process groups in descending order, returning each step's groups and the end of each Lyndon prefix.

    A group is a range of suffix array slots, identified by its first slot, whose suffixes share a known
    prefix. The highest remaining group's prefix is complete. It is appended to the prefix of each member's
    previous smaller suffix, which then moves to a new group directly above the rest of its old group.
    """
    n = len(by_first_byte)
    prefix_ends = np.arange(1, n_positions + 1, dtype=np.int32)
    prev_smaller = prefix_ends - 2
    group_ids = np.full(n_positions, -1, np.int32)
    group_sizes, buffer_starts, buffer_counts, group_by_end = np.empty(
        (4, n + 1), np.int32
    )
    # A group's members are written once, on creation. Members that have since changed group are skipped on read.
    member_buffer = np.concatenate([by_first_byte, by_first_byte])
    n_used = n

    groups = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    group_ids[by_first_byte] = groups.repeat(sizes)
    group_sizes[groups] = buffer_counts[groups] = sizes
    buffer_starts[groups] = group_by_end[group_offsets[1:]] = groups

    steps = []
    lane_starts = lane_offsets[:-1]
    lane_ends = lane_offsets[1:]
    while len(lane_ends):
        groups = group_by_end.take(lane_ends)
        counts = buffer_counts.take(groups)
        members = member_buffer.take(concat_ranges(buffer_starts.take(groups), counts))
        members = members[group_ids.take(members) == groups.repeat(counts)]
        steps.append((groups, lane_ends - groups, members))
        is_active = groups > lane_starts
        lane_starts = lane_starts[is_active]
        lane_ends = groups[is_active]

        chain_starts, chain_lengths, chain_ends = _find_chains(members, prefix_ends)
        predecessors = prev_smaller.take(members.take(chain_starts))
        prefix_ends[predecessors], prev_smaller[chain_ends] = chain_ends, predecessors

        old_groups = group_ids.take(predecessors)
        move_keys = old_groups.astype(np.int64) << 32 | chain_lengths
        order = move_keys.argsort(kind="stable")[np.count_nonzero(old_groups < 0) :]
        if not len(order):
            continue
        predecessors = predecessors.take(order)
        move_keys = move_keys.take(order)
        run_offsets = get_run_offsets(mark_run_starts(move_keys))
        run_starts = run_offsets[:-1]
        sizes = run_offsets[1:] - run_offsets[:-1]
        old_groups = move_keys.take(run_starts) >> 32
        np.subtract.at(group_sizes, old_groups, sizes.astype(np.int32))
        shrunk_ends = old_groups + group_sizes.take(old_groups)
        new_groups = (
            shrunk_ends
            + run_starts
            - np.maximum.accumulate(run_starts * mark_run_starts(old_groups))
        )
        is_nonempty = shrunk_ends > old_groups
        group_by_end[shrunk_ends[is_nonempty]] = old_groups[is_nonempty]
        group_by_end[new_groups + sizes] = new_groups
        group_sizes[new_groups] = buffer_counts[new_groups] = sizes
        buffer_starts[new_groups] = n_used + run_starts
        group_ids[predecessors] = new_groups.repeat(sizes)
        member_buffer[n_used : n_used + len(predecessors)] = predecessors
        n_used += len(predecessors)
    return steps, prefix_ends


def _order_within_groups(
    steps: list[tuple], prefix_ends: np.ndarray, n: int
) -> np.ndarray:
    """Build the suffix array by sorting each group's members, processing groups in ascending order.

    Each member consists of repetitions of its Lyndon prefix followed by a suffix from a lower group, whose rank
    is already known. Members are sorted by repetition count and then by that rank.
    """
    suffix_array = np.empty(n, np.int32)
    rank = np.zeros(len(prefix_ends), np.int32)
    while steps:
        groups, sizes, members = steps.pop()
        chain_starts, chain_lengths, chain_ends = _find_chains(members, prefix_ends)
        repetitions = (chain_starts + chain_lengths).repeat(chain_lengths) - np.arange(
            len(members)
        )
        keys = (groups.repeat(sizes) + repetitions) << 32 | rank.take(
            chain_ends
        ).repeat(chain_lengths)
        members = members.take(keys.argsort())
        slots = concat_ranges(groups, sizes)
        suffix_array[slots], rank[members] = members, slots + 1
    return suffix_array


def _find_chains(
    members: np.ndarray, prefix_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, length and end position of each run of members whose prefixes are contiguous."""
    member_ends = prefix_ends.take(members)
    is_boundary = np.ones(len(members) + 1, bool)
    np.not_equal(members[1:], member_ends[:-1], out=is_boundary[1:-1])
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1], member_ends.take(offsets[1:] - 1)

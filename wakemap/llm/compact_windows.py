"""Compact windows and their interval join (Peng, Wang and Deng 2023).

In the Cartesian tree of a text's token hashes, the node at ``centre`` has the minimum hash of its subtree, which
spans tokens ``start`` to ``end``. Every subsequence within that span that contains the centre has the node's hash
as its min-hash, so one compact window represents all of them. Only about ``2n / length`` of a text's ``n`` nodes
span at least ``length`` tokens.
"""

from typing import NamedTuple

import numpy as np

from wakemap.llm.arrays import run_start_mask, merge_intervals, sliding_reduce


class Windows(NamedTuple):
    start: np.ndarray
    centre: np.ndarray
    end: np.ndarray

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of start positions for each window's subsequences of ``length`` tokens."""
        return (
            np.maximum(self.start, self.centre - length + 1),
            np.minimum(self.centre, self.end - length) + 1,
        )


def compact_windows(hashes: np.ndarray, length: int) -> Windows:
    """Return the tree nodes that span at least ``length`` tokens, left to right. On ties, the leftmost hash sorts first.

    ``hashes`` holds the 32-bit token hashes of multiple texts, with a zero sentinel before and after each text.
    Token hashes must be nonzero.
    """
    sort_keys, positions, token_indices = _wide_nodes(hashes, length)
    left, right = _nearest_smaller_indices(sort_keys, token_indices)
    return Windows(positions[left] + 1, positions[token_indices], positions[right])


def window_centres(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return only the centres of :func:`compact_windows`, which is much faster than computing the spans."""
    _, positions, token_indices = _wide_nodes(hashes, length)
    return positions[token_indices]


def _wide_nodes(
    hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the distinct sliding minima over ``length`` hashes. Return sort keys, positions and non-sentinel indices.

    A node's ancestors span more tokens than it does, so these nodes alone form the top of the tree.
    """
    packed_keys = hashes.astype(np.uint64)
    packed_keys <<= 32
    packed_keys |= np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_reduce(np.minimum, packed_keys, length)
    sort_keys = minima[np.flatnonzero(run_start_mask(minima))]
    return (
        sort_keys,
        (sort_keys & 0xFFFFFFFF).view(np.int64),
        np.flatnonzero(sort_keys > 0xFFFFFFFF),
    )


def _nearest_smaller_indices(
    values: np.ndarray, query_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest smaller value to the left and right of each of ``query_indices``.

    Queried entries must lie between smaller, unqueried ones. The search uses binary lifting over a sparse table
    of range minima, so it takes few steps even on repetitive text.
    """
    is_boundary = np.ones(len(values), bool)
    is_boundary[query_indices] = False
    sparse_table = [values]
    for level in range(
        int(np.diff(np.flatnonzero(is_boundary)).max(initial=0)).bit_length() - 1
    ):
        sparse_table.append(
            np.minimum(
                sparse_table[-1][: -(1 << level)], sparse_table[-1][1 << level :]
            )
        )
    neighbours = query_indices - 1, query_indices + 1
    for nearest, direction in zip(neighbours, (-1, 1)):
        unresolved = np.flatnonzero(values[nearest] > values[query_indices])
        query_values = values[query_indices[unresolved]]
        positions = nearest[unresolved]
        for level, minima in reversed(list(enumerate(sparse_table))):
            range_starts = (
                positions if direction > 0 else positions - ((1 << level) - 1)
            )
            positions += (minima.take(range_starts, mode="clip") > query_values) * (
                direction << level
            )
        nearest[unresolved] = positions
    return neighbours


def interval_join(
    group_ids: np.ndarray,
    windows: Windows,
    votes: np.ndarray,
    min_votes: int,
    length: int,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Find the regions covered by subsequences whose windows within one group total at least ``min_votes`` votes.

    Checks subsequences of ``length`` tokens, then repeatedly doubles the length so that a long match can bridge a
    heavily edited section. Returns the regions' starts and ends, and for each window the index of
    the region containing its centre, or -1 if there is none.
    """
    group_offsets = group_ids.astype(np.int64) << 32
    intervals = [(np.array([-2]), np.array([-1]))]
    candidates, max_votes = Windows(
        *(group_offsets + positions for positions in windows)
    ), int(votes.max(initial=0))
    vote_bits = (2 * max_votes).bit_length()
    while len(eligible := np.flatnonzero(candidates.end - candidates.start >= length)):
        candidates, votes = (
            Windows(*(positions[eligible] for positions in candidates)),
            votes[eligible],
        )
        lower_bounds, upper_bounds = candidates.beginnings(length)
        # Pack each event's vote delta into its low bits so a plain sort orders positions and deltas together.
        events = np.concatenate(
            [
                lower_bounds << vote_bits | max_votes + votes,
                upper_bounds << vote_bits | max_votes - votes,
            ]
        )
        events.sort()
        events, running_votes = events >> vote_bits, np.cumsum(
            (events & (1 << vote_bits) - 1) - max_votes
        )
        matches = np.flatnonzero(
            (running_votes[:-1] >= min_votes) & (events[1:] > events[:-1])
        )
        intervals.append((events[matches], events[matches + 1] + length - 1))
        length *= 2
    starts, ends = map(np.concatenate, zip(*intervals))
    _, starts, ends = merge_intervals(np.zeros(len(starts), np.int8), starts, ends)
    region_indices = (
        np.searchsorted(starts, group_offsets + windows.centre, "right") - 1
    )
    region_indices[group_offsets + windows.centre >= ends[region_indices]] = 0
    return (starts[1:] & 0xFFFFFFFF, ends[1:] & 0xFFFFFFFF), region_indices - 1

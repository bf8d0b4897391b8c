"""NumPy helpers for ragged arrays: many short lists stored as a flat values array and an offsets array."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to floats in the open interval (0, 1)."""
    return ((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable sort order of integers. Packing indices into the low bits is faster than ``np.argsort``."""
    if len(values) < 2:
        return np.arange(len(values))
    min_value = values.min()
    index_bits = (len(values) - 1).bit_length()
    truncated_bits = max(
        0, (int(values.max()) - int(min_value)).bit_length() + index_bits - 64
    )
    keys = values.astype(np.uint64)
    keys -= min_value.astype(np.uint64)
    keys >>= truncated_bits
    keys <<= index_bits
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= (1 << index_bits) - 1
    order = keys.view(np.int64)
    if truncated_bits:
        # Only values that differ solely in the truncated bits can still be out of order.
        sorted_values = values[order]
        if (sorted_values[1:] < sorted_values[:-1]).any():
            return order[np.argsort(sorted_values, kind="stable")]
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct integers in ascending order, with the first index and count of each."""
    order = stable_argsort(values)
    sorted_values = values[order]
    starts, counts = runs(sorted_values)
    return sorted_values[starts], order[starts], counts


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank in lexicographic order. Columns must hold non-negative integers."""

    def max_bit_length(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    key = columns[0]
    for column in columns[1:]:
        # Sorting one packed integer key per row is several times faster than np.lexsort.
        if max_bit_length(key) + max_bit_length(column) > 63:
            key = dense_ranks(key)
        if max_bit_length(key) + max_bit_length(column) > 63:
            column = dense_ranks(column)
        key = key.astype(np.int64, copy=False) << max_bit_length(
            column
        ) | column.astype(np.int64, copy=False)
    order = stable_argsort(key)
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(run_start_mask(key[order])) - 1
    return ranks


def argmin_by_group(
    group_ids: np.ndarray, num_groups: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the index of the row with the smallest ``sort_keys`` in each group, breaking ties by row order."""
    rows = np.arange(len(group_ids))
    for column in (*sort_keys, rows):
        group_min = np.full(num_groups, np.iinfo(column.dtype).max, column.dtype)
        np.minimum.at(group_min, group_ids[rows], column[rows])
        rows = rows[column[rows] == group_min[group_ids[rows]]]
    return group_min


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over a sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open intervals within each group and return them in sorted order."""
    start_order = np.lexsort((starts, group_ids))
    end_order = np.lexsort((ends, group_ids))
    group_ids = group_ids[start_order]
    starts = starts[start_order]
    ends = ends[end_order]
    is_start = run_start_mask(group_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    return group_ids[is_start], starts[is_start], ends[np.roll(is_start, -1)]


def chunk_ranges(
    offsets: np.ndarray, max_values: int, max_lists: int = 4096
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges bounded by ``max_lists`` and ``max_values``. An oversized list gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(start + 1, max_stop), start + max_lists)
        yield start, stop
        start = stop


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given edges ``left[i]``-``right[i]``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent

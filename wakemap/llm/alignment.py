"""Vectorized verification of candidate passages against their sources using exact Jaccard similarity."""

import numpy as np

from wakemap.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    stable_argsort,
)

# Number of short passages verified per chunk.
_CHUNK_PASSAGES = 4096
_CHUNK_TOKENS = 1 << 16

# 32-bit token hashes, plus the start offset and length of each candidate's range within them.
Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]


def truncate_token_hashes(tokens: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each token hash, used to distinguish tokens within one candidate."""
    return (tokens >> 32).astype(np.uint32)


def near_passages_in_ranges(
    query: Ranges, source: Ranges, min_length: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Run :func:`near_passages` in chunks, returning first and last query indices, candidate IDs and similarities."""
    (tokens, starts, sizes), (source_tokens, source_starts, source_sizes) = (
        query,
        source,
    )
    results = [(*[np.zeros(0, np.int64)] * 3, np.zeros(0))]
    for start, stop in chunk_ranges(
        lengths_to_offsets(sizes + source_sizes), _CHUNK_TOKENS
    ):
        chunk = slice(start, stop)
        candidate_ids = np.arange(start, stop)
        query_idx = concat_ranges(starts[chunk], sizes[chunk])
        source_idx = concat_ranges(source_starts[chunk], source_sizes[chunk])
        query_keys = candidate_ids.repeat(sizes[chunk]) << 32 | tokens[query_idx]
        source_keys = (
            candidate_ids.repeat(source_sizes[chunk]) << 32 | source_tokens[source_idx]
        )
        first_idx, last_idx, similarity = near_passages(
            query_keys, source_keys, min_length, threshold
        )
        results.append(
            (
                query_idx[first_idx],
                query_idx[last_idx],
                query_keys[first_idx] >> 32,
                similarity,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def near_passages(
    query: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the first and last ``query`` index and similarity of near-duplicates of at least ``min_length`` tokens.

    Both arrays hold the 32-bit tokens of many candidates in order, with the candidate ID packed into the upper
    32 bits. A candidate scoring below ``threshold`` is repeatedly split at its largest gap. Any matches left
    uncovered are retried with minimum-length sliding windows, which may span a split point.
    """
    alignment = _Alignment(query, source)
    matched = alignment.matched
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    # Rank gaps between consecutive matches by distance in the query, breaking ties by distance in the source.
    gaps = np.append(np.diff(matched) << 32 | np.abs(np.diff(alignment.twin)), 0)
    uncovered = np.ones(len(matched), bool)

    starts, sizes = runs(query[matched] >> 32)
    while (
        is_long_enough := matched[starts + sizes - 1] - matched[starts] + 1
        >= min_length
    ).any():
        starts, sizes = starts[is_long_enough], sizes[is_long_enough]
        similarity = alignment.similarity(starts, sizes)
        accepted = similarity >= threshold
        results.append((starts[accepted], sizes[accepted], similarity[accepted]))
        uncovered[concat_ranges(starts[accepted], sizes[accepted])] = False
        starts, sizes = _split(starts[~accepted], sizes[~accepted], gaps)

    ends = lengths_to_offsets(alignment.common).take(
        matched + min_length - 1, mode="clip"
    )
    starts = np.flatnonzero(ends < len(matched))
    ends = ends[starts]
    uncovered_cumsum = lengths_to_offsets(uncovered)
    eligible = (uncovered_cumsum[ends + 1] > uncovered_cumsum[starts]) & (
        query[matched[starts]] >> 32 == query[matched[ends]] >> 32
    )
    eligible &= ends - starts + 1 >= threshold * (matched[ends] - matched[starts] + 1)
    starts, sizes = starts[eligible], (ends - starts + 1)[eligible]
    chunks = (
        np.array_split(column, len(starts) // _CHUNK_PASSAGES + 1)
        for column in (starts, sizes)
    )
    similarity = np.concatenate([*map(alignment.similarity, *chunks)])
    accepted = np.flatnonzero(similarity >= threshold)
    # Among a candidate's passages starting in the same min_length bucket, the first and last cover all the others.
    token_starts = matched[starts[accepted]]
    candidate_ids = query[token_starts] >> 32
    is_bucket_start = run_start_mask(
        candidate_ids,
        (token_starts - np.searchsorted(query >> 32, candidate_ids)) // min_length,
    )
    accepted = accepted[is_bucket_start | np.roll(is_bucket_start, -1)]
    results.append((starts[accepted], sizes[accepted], similarity[accepted]))

    starts, sizes, similarity = map(np.concatenate, zip(*results))
    return matched[starts], matched[starts + sizes - 1], similarity


def _split(
    starts: np.ndarray, sizes: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each range of matches at its largest gap, breaking ties in favour of the gap nearest the midpoint."""
    indices = concat_ranges(starts, sizes)
    offsets = lengths_to_offsets(sizes)
    widths = gaps[indices]
    widths[offsets[1:] - 1] = 0
    max_gap_idx = np.flatnonzero(
        widths == np.maximum.reduceat(widths, offsets[:-1]).repeat(sizes)
    )
    indices = indices[max_gap_idx]
    offsets = np.searchsorted(max_gap_idx, offsets)
    midpoint_distance = np.abs(indices - (starts + sizes // 2).repeat(np.diff(offsets)))
    left_sizes = (
        (
            np.minimum.reduceat(midpoint_distance << 32 | indices, offsets[:-1])
            & 0xFFFFFFFF
        )
        - starts
        + 1
    )
    return np.append(starts, starts + left_sizes), np.append(
        left_sizes, sizes - left_sizes
    )


class _Alignment:
    """Per-candidate token alignment: ``matched`` holds matching query indices and ``twin`` their source indices."""

    def __init__(self, query: np.ndarray, source: np.ndarray) -> None:
        source_order = stable_argsort(source)
        query_order = stable_argsort(query)
        (source_starts, source_counts), (query_starts, query_counts) = runs(
            source[source_order]
        ), runs(query[query_order])
        vocab = source[source_order[source_starts]]
        vocab_idx = np.empty(len(query), np.int64)
        vocab_idx[query_order] = np.searchsorted(
            vocab[:-1], query[query_order[query_starts]]
        ).repeat(query_counts)
        self.common = vocab[vocab_idx] == query
        self.matched = np.flatnonzero(self.common)
        previous = _previous_occurrence(query_order, query_starts)
        self._common_repeats = _Repeats(previous, self.common)
        self._other_repeats = _Repeats(previous, ~self.common)
        self._source_repeats = _Repeats(
            _previous_occurrence(source_order, source_starts), True
        )

        vocab_idx = vocab_idx[self.matched]
        self.twin = source_order[source_starts[vocab_idx]]
        unique = np.flatnonzero(source_counts[vocab_idx] == 1)
        ambiguous = np.flatnonzero(source_counts[vocab_idx] > 1)
        if len(unique):
            # If a token has several source matches, pick the one best aligned with the nearest unique match.
            positions = query[self.matched] >> 32 << 32 | self.matched
            anchors = unique[_nearest_index(positions[unique], positions[ambiguous])]
            has_anchor = positions[anchors] >> 32 == positions[ambiguous] >> 32
            ambiguous = ambiguous[has_anchor]
            anchors = anchors[has_anchor]
            expected_idx = (
                self.twin[anchors] + self.matched[ambiguous] - self.matched[anchors]
            )
            occurrences = (
                parent_indices(lengths_to_offsets(source_counts)) << 32 | source_order
            )
            self.twin[ambiguous] = source_order[
                _nearest_index(occurrences, (vocab_idx[ambiguous] << 32) + expected_idx)
            ]

    def similarity(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of the query and source tokens spanned by each range of matches."""
        source_idx = self.twin[concat_ranges(starts, sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        query_span = self.matched[starts], self.matched[starts + sizes - 1]
        source_span = np.minimum.reduceat(source_idx, offsets), np.maximum.reduceat(
            source_idx, offsets
        )
        duplicate_count = self._common_repeats.between(*query_span)
        query_only_count = (
            query_span[1]
            - query_span[0]
            + 1
            - sizes
            - self._other_repeats.between(*query_span)
        )
        source_distinct_count = (
            source_span[1]
            - source_span[0]
            + 1
            - self._source_repeats.between(*source_span)
        )
        return (sizes - duplicate_count) / (query_only_count + source_distinct_count)


class _Repeats:
    """Index of the entries selected by ``mask`` that duplicate an earlier value."""

    def __init__(self, previous: np.ndarray, mask: np.ndarray | bool) -> None:
        self._places = np.flatnonzero((previous >= 0) & mask)
        self._previous = previous[self._places]

    def between(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Count the duplicates in each inclusive range whose previous occurrence is also in that range."""
        starts = np.searchsorted(self._places, lower_bounds)
        sizes = np.searchsorted(self._places, upper_bounds, "right") - starts
        in_range = self._previous[concat_ranges(starts, sizes)] >= lower_bounds.repeat(
            sizes
        )
        counts = np.zeros(len(lower_bounds), np.int64)
        counts[sizes > 0] = np.add.reduceat(
            in_range, lengths_to_offsets(sizes[sizes > 0])[:-1]
        )
        return counts


def _nearest_index(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.searchsorted((sorted_values[:-1] + sorted_values[1:]) // 2, targets)


def _previous_occurrence(order: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1, given the stable sort order and its run starts."""
    previous = np.empty(len(order), np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[run_starts]] = -1
    return previous

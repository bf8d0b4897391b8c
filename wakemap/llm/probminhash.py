"""ProbMinHash signatures of weighted word shingles, and the probability Jaccard similarity they estimate (Ertl 2020)."""

from typing import NamedTuple

import numpy as np

from wakemap.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    uniform,
)
from wakemap.llm.texts import Texts, hash_shingles, split_words, tally

# Limit the shingles and texts per chunk so that one iteration's arrivals fit in the CPU cache.
_PORTION_SHINGLES, _PORTION_TEXTS = 1 << 15, 128


class Bags(NamedTuple):
    """Distinct shingles weighted by relative frequency. Those of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle_bags(texts: Texts, width: int) -> Bags:
    """Build weighted shingles of ``width`` words. A shorter text, even an empty one, yields a single shingle."""
    chunk_results = []
    for _, chunk in texts.parts():
        hashes, offsets = hash_shingles(split_words(chunk), width)
        unique_hashes, counts, unique_offsets = tally(hashes, offsets)
        chunk_results.append(
            (
                unique_hashes,
                counts / np.repeat(np.diff(offsets), np.diff(unique_offsets)),
                np.diff(unique_offsets),
            )
        )
    hashes, weights, sizes = map(np.concatenate, zip(*chunk_results))
    return Bags(hashes, weights, lengths_to_offsets(sizes))


def signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one signature, a row of shingle hashes, per text.

    The probability that two texts match in a slot equals their probability Jaccard similarity.

    Each shingle drives a Poisson process with its weight as the rate, and each arrival is assigned to a random slot,
    all seeded by the shingle alone. Each slot keeps the shingle with the earliest arrival.
    """
    signature_chunks = []
    for start, end in chunk_ranges(bags.offsets, _PORTION_SHINGLES, _PORTION_TEXTS):
        offsets = bags.offsets[start : end + 1]
        chunk = slice(offsets[0], offsets[-1])
        signature_chunks.append(
            _first_arrivals(
                Bags(bags.hashes[chunk], bags.weights[chunk], offsets - offsets[0]),
                num_slots,
            )
        )
    return np.concatenate(signature_chunks)


def _first_arrivals(bags: Bags, num_slots: int) -> np.ndarray:
    hashes = bags.hashes
    mean_wait = 1 / bags.weights
    text_idx = parent_indices(bags.offsets)
    min_times = np.full((len(bags.offsets) - 1) * num_slots, np.inf)
    slot_hashes = np.zeros(len(min_times), np.uint64)
    last_times = np.zeros(len(hashes))
    num_arrivals = 0
    while len(hashes):
        # Grow the step size, because the few shingles of a short text need hundreds of arrivals.
        step = 1 + num_arrivals // 2
        bits = mix64(
            hashes
            + np.arange(num_arrivals, num_arrivals + step, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        times = -np.log(uniform(bits)) * mean_wait
        times[0] += last_times
        times = np.cumsum(times, axis=0) if step > 1 else times
        slot_idx = text_idx * num_slots + ((bits & 0xFFFFFF) * num_slots >> 24).view(
            np.int64
        )
        np.minimum.at(min_times, slot_idx.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[slot_idx])
        slot_hashes[slot_idx.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
        # Drop a shingle once it can no longer lower the minimum arrival time of any slot of its text.
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        mean_wait = mean_wait[active]
        text_idx = text_idx[active]
        last_times = times[-1, active]
        num_arrivals += step
    return slot_hashes.reshape(-1, num_slots)


def band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash them, salting by position so that bands differ."""
    salted_hashes = mix64(
        signature_rows
        + np.arange(signature_rows.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(len(salted_hashes), num_bands, -1).sum(axis=2)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two distributions from their weights on shared shingles.

    It is the sum over shared ``i`` of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])`` (Moulton and Jiang
    2018), which reduces to the ordinary Jaccard similarity when no shingle repeats.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_bound(x: np.ndarray | float, y: np.ndarray | float) -> np.ndarray:
    """Return an upper bound on the similarity of two texts whose shared shingles have total weights ``x`` and ``y``."""
    return x * y / np.maximum(x + y - x * y, np.finfo(float).tiny)

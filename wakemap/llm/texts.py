"""Batches of texts stored as UTF-8 bytes, with vectorized word and shingle hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from wakemap.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
)

# Process text in chunks of this size so the working set fits in the CPU cache.
CHUNK_BYTES = 1 << 18
_CHUNK_LIMBS = CHUNK_BYTES // 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        unsliced = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return unsliced.part(column.offset, column.offset + len(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, start: int, end: int) -> "Texts":
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self) -> Iterator[tuple[int, "Texts"]]:
        """Yield cache-sized chunks of whole texts, each with the index of its first text."""
        for start, end in chunk_ranges(self.offsets, CHUNK_BYTES):
            yield start, self.part(start, end)

    def without(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Return a copy with disjoint byte ranges removed. Each range is relative to the text at its ``text_idx``."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(self.offsets[text_idx] + starts, ends - starts)] = False
        removed_lengths = np.bincount(text_idx, ends - starts, len(self)).astype(
            np.int64
        )
        return Texts(
            self.data[keep_mask], lengths_to_offsets(self.lengths - removed_lengths)
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class Words(NamedTuple):
    """Hashed words. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``; ``starts``/``ends`` are byte offsets."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sliding_int_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return the integer starting at each byte offset, including ``len(data)``. Bytes past the end read as zero."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span that depends only on the span's contents."""
    uint64_view = sliding_int_view(data, np.uint64)
    hashes = lengths.astype(np.uint64)
    limb_counts = np.maximum(1, (lengths + 7) >> 3)
    bounds = lengths_to_offsets(limb_counts)
    tail_masks = _LOW_BYTE_MASKS[lengths - ((limb_counts - 1) << 3)]
    for first, last in chunk_ranges(bounds, _CHUNK_LIMBS, _CHUNK_LIMBS):
        limb_idx = concat_ranges(0, limb_counts[first:last])
        ends = bounds[first + 1 : last + 1] - (bounds[first] + 1)
        values = uint64_view[
            np.repeat(starts[first:last], limb_counts[first:last]) + (limb_idx << 3)
        ]
        values[ends] &= tail_masks[first:last]
        sums = np.cumsum(mix64(values + limb_idx.view(np.uint64) * GOLDEN_GAMMA))[ends]
        hashes[first:last] += np.diff(sums, prepend=np.uint64(0))
    return mix64(hashes)


def split_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace and hash each word after lowercasing A-Z."""
    data = texts.data
    non_space = np.zeros(len(data) + 2, bool)
    non_space[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    inside_word = non_space[:-1] & non_space[1:]
    inside_word[texts.offsets] = False
    starts = np.flatnonzero(non_space[1:] & ~inside_word)
    ends = np.flatnonzero(non_space[:-1] & ~inside_word)
    lowercased = data | ((data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32))
    return Words(
        hash_spans(lowercased, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
        starts,
        ends,
    )


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of all ``width``-word shingles. Shorter texts, even empty ones, yield one shingle."""
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    combined = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(combined)]
    shingle_counts = np.diff(padded_offsets) - width + 1
    return mix64(
        combined[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def tally(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct hashes, their counts within the list, and the new offsets."""
    keys = hashes + mix64(parent_indices(offsets).view(np.uint64))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    counts = np.zeros(len(keys), np.int64)
    counts[order[starts]] = np.diff(starts, append=len(keys))
    unique_idx = np.flatnonzero(counts)
    return hashes[unique_idx], counts[unique_idx], np.searchsorted(unique_idx, offsets)

"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph digest is inserted into one cell in each of three subtables. Subtracting the tables of two versions
cancels their shared digests. The rest are decoded by peeling: recover the digest from a pure cell (one with a
single digest), remove it from its other cells, and repeat (Goodrich and Mitzenmacher 2011; Eppstein et al. 2011).

A paragraph is a non-blank line stripped of surrounding ASCII whitespace. Its digest is the XXH3 hash of its
UTF-8 bytes, seeded with the number of previous occurrences, so duplicates count but order does not.
Null text is treated as empty. All functions operate row by row and require no shuffle.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from wakemap.llm.arrays import mix64, lengths_to_offsets, parent_indices, concat_ranges
from wakemap.llm.batches import (
    to_byte_strings,
    to_list_array,
    to_struct_array,
    make_text_udf,
)

CELLS = 48
_NUM_SUBTABLES = 3
_CELL_DTYPE = np.dtype([("count", "<u4"), ("digest", "<u8"), ("check", "<u4")])
_DIFFERENCE_SCHEMA = "struct<likeness: double, removed: array<long>, added: array<long>, cells: long, complete: boolean>"


class _PeelResult(NamedTuple):
    """Recovered digests and their row indices. ``sign`` is 1 for removed digests and -1 for added ones."""

    row: np.ndarray
    digest: np.ndarray
    sign: np.ndarray


def fingerprint(text: Column | str, cells: int = CELLS) -> Column:
    """Return the text's IBLT as Base64. The result is deterministic and its size depends only on ``cells``."""
    _validate_cell_count(cells)

    def compute(texts: pa.Array) -> pa.Array:
        sketches = _build_sketches(*_paragraph_digests(texts), cells)
        return pa.array(
            [base64.b64encode(sketch.tobytes()) for sketch in sketches], pa.string()
        )

    return make_text_udf(compute, "string", 1 << 22)(text)


def subtract_fingerprints(
    old: Column | str, new: Column | str, cells: int = CELLS
) -> Column:
    """Compute the :func:`compare_versions` diff from two stored fingerprints, each with ``cells`` cells.

    An IBLT can decode up to about two thirds as many digests as it has cells. Beyond that, ``complete`` is false,
    the lists are partial and ``likeness`` is null. A null fingerprint represents empty text.
    """
    _validate_cell_count(cells)

    def deserialize(column: pa.Array) -> np.ndarray:
        buffers = [
            base64.b64decode(value) or bytes(cells * _CELL_DTYPE.itemsize)
            for value in to_byte_strings(column)
        ]
        if any(len(buffer) != cells * _CELL_DTYPE.itemsize for buffer in buffers):
            raise ValueError(f"a fingerprint does not have {cells} cells")
        return np.frombuffer(b"".join(buffers), _CELL_DTYPE).reshape(-1, cells)

    def compute(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        old_sketches = deserialize(old_batch)
        peeled, complete = _peel(old_sketches, deserialize(new_batch))
        old_counts = old_sketches["count"].sum(axis=1, dtype=np.int64) // _NUM_SUBTABLES
        return _build_difference_structs(
            peeled, old_counts, np.full(len(old_batch), cells), complete
        )

    return make_text_udf(compute, _DIFFERENCE_SCHEMA, 1 << 22)(old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = CELLS
) -> Column:
    """Return the digests of the paragraphs ``removed`` from and ``added`` to a text, as signed integers.

    Rows that fail to decode are retried with twice as many cells, so the result is always ``complete``.
    The ``cells`` field is the size that succeeded. ``likeness`` is the Jaccard similarity of the
    paragraphs, or 1 if neither text has any.
    """
    _validate_cell_count(cells)

    def compute(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        versions = _paragraph_digests(old_batch), _paragraph_digests(new_batch)
        pending, size, sizes, recovered = (
            np.arange(len(old_batch)),
            cells,
            np.zeros(len(old_batch), np.int64),
            [],
        )
        while len(pending):
            peeled, complete = _peel(
                *(
                    _build_sketches(*_select_digests(*version, pending), size)
                    for version in versions
                )
            )
            is_decoded = complete[peeled.row]
            recovered.append(
                (
                    pending[peeled.row[is_decoded]],
                    peeled.digest[is_decoded],
                    peeled.sign[is_decoded],
                )
            )
            sizes[pending] = size
            pending, size = pending[~complete], size * 2
        peeled = _PeelResult(*map(np.concatenate, zip(*recovered)))
        return _build_difference_structs(
            peeled, np.diff(versions[0][1]), sizes, np.ones(len(old_batch), bool)
        )

    return make_text_udf(compute, _DIFFERENCE_SCHEMA, 1 << 22)(old, new)


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_SUBTABLES}")


def _paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    digests, offsets = [], [0]
    for text in to_byte_strings(texts):
        seen: dict[int, int] = {}
        for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
            digest = xxh3_64_intdigest(paragraph)
            occurrence = seen[digest] = seen.get(digest, -1) + 1
            digests.append(
                xxh3_64_intdigest(paragraph, occurrence) if occurrence else digest
            )
        offsets.append(len(digests))
    return np.array(digests, np.uint64), np.array(offsets)


def _select_digests(
    digests: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(offsets)[rows]
    return digests[concat_ranges(offsets[rows], counts)], lengths_to_offsets(counts)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _insert(
    sketches: np.ndarray, row: np.ndarray, digests: np.ndarray, sign: np.ndarray
) -> None:
    width = sketches.shape[1] // _NUM_SUBTABLES
    for subtable in range(_NUM_SUBTABLES):
        # Salt the hash with the table size so that a retry does not hit the same collisions.
        slot = (
            mix64(digests + np.uint64(width * _NUM_SUBTABLES + subtable))
            % np.uint64(width)
        ).view(np.int64)
        cell_idx = (row * _NUM_SUBTABLES + subtable) * width + slot
        for field, values in (
            ("count", 1),
            ("digest", digests),
            ("check", _checksum(digests)),
        ):
            np.add.at(
                sketches.reshape(-1)[field],
                cell_idx,
                sign.astype(_CELL_DTYPE[field]) * values,
            )


def _build_sketches(digests: np.ndarray, offsets: np.ndarray, cells: int) -> np.ndarray:
    sketches = np.zeros((len(offsets) - 1, cells), _CELL_DTYPE)
    _insert(sketches, parent_indices(offsets), digests, np.ones(len(digests), np.int64))
    return sketches


def _peel(old: np.ndarray, new: np.ndarray) -> tuple[_PeelResult, np.ndarray]:
    """Decode each row's IBLT difference. Return the recovered digests and a mask of fully decoded rows."""
    residual = old.copy()
    for field in _CELL_DTYPE.names:
        residual[field] -= new[field]
    subtables = np.split(residual, _NUM_SUBTABLES, axis=1)
    recovered = []
    idle_steps = 0
    # Each pass over the subtables permanently clears a cell, so the iteration cap only guards against corrupt input.
    while (
        idle_steps < _NUM_SUBTABLES
        and len(recovered) <= _NUM_SUBTABLES * residual.shape[1]
    ):
        subtable = subtables[len(recovered) % _NUM_SUBTABLES]
        row, slot = np.nonzero(np.abs(subtable["count"].astype(np.int32)) == 1)
        candidates = subtable[row, slot]
        sign = candidates["count"].astype(np.int32).astype(np.int64)
        digests = candidates["digest"] * sign.astype(np.uint64)
        is_pure = _checksum(digests) == candidates["check"] * sign.astype(np.uint32)
        _insert(residual, row[is_pure], digests[is_pure], -sign[is_pure])
        recovered.append((row[is_pure], digests[is_pure], sign[is_pure]))
        idle_steps = 0 if is_pure.any() else idle_steps + 1
    return _PeelResult(*map(np.concatenate, zip(*recovered))), ~residual.view(
        np.uint8
    ).any(axis=1)


def _build_difference_structs(
    peeled: _PeelResult, old_counts: np.ndarray, cells: np.ndarray, complete: np.ndarray
) -> pa.Array:
    def collect_digests(sign: int) -> tuple[np.ndarray, pa.Array]:
        row = peeled.row[peeled.sign == sign]
        digests = peeled.digest[peeled.sign == sign].view(np.int64)
        counts = np.bincount(row, minlength=len(old_counts))
        return counts, to_list_array(
            lengths_to_offsets(counts), digests[np.lexsort((digests, row))]
        )

    (n_removed, removed), (n_added, added) = collect_digests(1), collect_digests(-1)
    n_union = old_counts + n_added
    jaccard = pa.array(
        np.where(n_union > 0, (old_counts - n_removed) / np.maximum(n_union, 1), 1.0),
        mask=~complete,
    )
    return to_struct_array(
        likeness=jaccard, removed=removed, added=added, cells=cells, complete=complete
    )

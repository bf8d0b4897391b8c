"""Exact substring deduplication with a suffix array (Lee et al. 2022).

A window is a substring of ``length`` bytes within one document. Sorting a suffix for every byte of a corpus would
shuffle about fifty times its size, so the text is first filtered in two steps that miss no duplicates:

- A window's anchor is its minimizer, the substring with the smallest hash, so equal windows have equal anchors.
  A window whose anchor occurs once in the corpus is unique and need not be sorted.
- Consecutive windows with the same anchor form a piece. Identical pieces are deduplicated so that only the
  first occurrence is sorted, and it is skipped too if no different piece has the same anchor. This keeps even
  a passage shared by a third of the corpus out of the sort.

The suffix array of the remaining pieces then identifies which of their windows have an earlier occurrence.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wakemap.llm.arrays import (
    dense_ranks,
    argmin_by_group,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    sliding_reduce,
)
from wakemap.llm.batches import to_list_array, to_struct_array
from wakemap.llm.blocks import (
    BlockConfig,
    build_document_blocks,
    earliest_entry,
    is_shared,
    map_blocks,
    reply_to_senders,
    shuffle_by_key,
    text_arrays,
    blocks_to_df,
)
from wakemap.llm.documents import deduplicate_by_key
from wakemap.llm.packing import Arrays
from wakemap.llm.scratch import Scratch, materialize_result
from wakemap.llm.suffix_array import first_occurrences
from wakemap.llm.texts import CHUNK_BYTES, hash_spans, sliding_int_view

SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"
# Number of blocks per shard when shuffling anchors.
_BLOCKS_PER_SHARD = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def repeated_spans(
    docs: DataFrame, length: int = 100, blocking: BlockConfig = BlockConfig()
) -> DataFrame:
    """Find the maximal UTF-8 byte ranges covered by substrings of ``length`` bytes that have an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Occurrences may
    overlap but never cross document boundaries. Returns ``doc_id`` and half-open ``spans`` for the documents that
    have any; use :func:`~wakemap.llm.documents.remove_spans` to remove them.

    Texts that are null, empty or shorter than ``length`` have no spans. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if length < 12:
        raise ValueError("length must be at least 12")
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], SPANS_SCHEMA)
    with Scratch() as scratch:
        blocks = build_document_blocks(docs, text_arrays, blocking).stored(scratch)
        num_shards = blocks.count // _BLOCKS_PER_SHARD + 1
        shared_flags = reply_to_senders(
            is_shared,
            shuffle_by_key(partial(_distinct_anchors, length), num_shards, blocks),
        ).stored(scratch)
        pieces = map_blocks(
            partial(_filter_shared_pieces, length), blocks, shared_flags
        ).stored(scratch)
        scratch.release(blocks.table, shared_flags.table)

        variant_flags = reply_to_senders(
            _merge_anchor_variants,
            shuffle_by_key(_local_anchor_variants, num_shards, pieces),
        ).stored(scratch)
        original_flags = reply_to_senders(
            _flag_originals, shuffle_by_key(_first_copies, num_shards, pieces)
        ).stored(scratch)
        sort_input = map_blocks(
            partial(_prepare_suffix_sort_input, length),
            pieces,
            variant_flags,
            original_flags,
        ).stored(scratch)
        scratch.release(pieces.table, variant_flags.table, original_flags.table)

        return materialize_result(
            blocks_to_df(
                partial(_build_spans, length),
                SPANS_SCHEMA,
                sort_input,
                first_occurrences(sort_input, length, scratch),
            )
        )


def _split_into_pieces(
    length: int, block: Arrays
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's start offset in the block, its window count, and its anchor hash."""
    anchor_length = length * 2 // 3
    chunk_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    tail_lengths = np.minimum(np.diff(block["offsets"]), length - 1)
    is_valid_start = np.ones(len(block["data"]), bool)
    is_valid_start[concat_ranges(block["offsets"][1:] - tail_lengths, tail_lengths)] = (
        False
    )
    for chunk_start in range(0, len(is_valid_start) - length + 1, CHUNK_BYTES):
        data = block["data"][chunk_start : chunk_start + CHUNK_BYTES + length - 1]
        hashes = sliding_int_view(data, np.uint32)[:-4] * _HASH_MULTIPLIER
        hashed_length = 4
        while hashed_length < anchor_length:
            step = min(hashed_length, anchor_length - hashed_length)
            hashes ^= hashes >> 15
            hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
            hashed_length = hashed_length + step
        hash_and_offset = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_anchors = sliding_reduce(
            np.minimum, hash_and_offset, length - anchor_length + 1
        ).astype(np.int32)
        window_anchors[
            ~is_valid_start[chunk_start : chunk_start + len(window_anchors)]
        ] = -1
        starts, counts = runs(window_anchors)
        is_valid_run = window_anchors[starts] >= 0
        anchor_offsets = window_anchors[starts[is_valid_run]]
        uint64_view = sliding_int_view(data, np.uint64)
        # Anchor hash collisions only add sorting work, so mixing in the first and last 8 bytes widens the hash enough.
        keys = mix64(
            mix64(
                mix64(uint64_view[anchor_offsets])
                + uint64_view[anchor_offsets + anchor_length - 8]
            )
            + hashes[anchor_offsets]
        )
        chunk_results.append(
            (chunk_start + starts[is_valid_run], counts[is_valid_run], keys)
        )
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _distinct_anchors(length: int, _: int, block: Arrays) -> Arrays:
    keys, counts = np.unique(_split_into_pieces(length, block)[2], return_counts=True)
    return {"key": keys, "again": counts > 1}


def _filter_shared_pieces(
    length: int, _: int, block: Arrays, answers: Arrays
) -> Arrays:
    """Keep the pieces whose anchor occurs more than once, and zero out the rest of the block's text."""
    starts, counts, anchors = _split_into_pieces(length, block)
    shared_mask = answers["shared"].astype(bool)[dense_ranks(anchors)]
    starts = starts[shared_mask]
    counts = counts[shared_mask]
    anchors = anchors[shared_mask]
    _, merged_starts, merged_ends = merge_intervals(
        np.zeros_like(starts), starts, starts + counts + length - 1
    )
    data = np.zeros_like(block["data"])
    byte_idx = concat_ranges(merged_starts, merged_ends - merged_starts)
    data[byte_idx] = block["data"][byte_idx]
    digests = hash_spans(data, starts, counts + length - 1)
    return {
        **block,
        "data": data,
        "start": starts,
        "count": counts,
        "anchor": anchors,
        "digest": digests,
    }


def _local_anchor_variants(_: int, pieces: Arrays) -> Arrays:
    """Return a representative piece digest for each anchor, and whether the anchor has other distinct pieces."""
    return _group_by_anchor(pieces["anchor"], pieces["digest"], False)[1]


def _merge_anchor_variants(_: int, asked: Arrays) -> Arrays:
    anchor_idx, merged = _group_by_anchor(
        asked["key"], asked["digest"], asked["rivals"]
    )
    return {"rivals": merged["rivals"][anchor_idx]}


def _group_by_anchor(
    anchors: np.ndarray, digests: np.ndarray, has_local_variants: np.ndarray | bool
) -> tuple[np.ndarray, Arrays]:
    keys, anchor_idx = np.unique(anchors, return_inverse=True)
    first_digests = digests[argmin_by_group(anchor_idx, len(keys))]
    has_variants = (
        np.bincount(
            anchor_idx[has_local_variants | (digests != first_digests[anchor_idx])],
            minlength=len(keys),
        )
        > 0
    )
    return anchor_idx, {"key": keys, "digest": first_digests, "rivals": has_variants}


def _find_document_index(block: Arrays, byte_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(block["offsets"], byte_offsets, "right") - 1


def _deduplicate_pieces(pieces: Arrays) -> np.ndarray:
    """Return the index of each distinct piece's first occurrence in the block, ordered by digest."""
    piece_ranks = dense_ranks(pieces["digest"], pieces["anchor"])
    return argmin_by_group(piece_ranks, piece_ranks.max(initial=-1) + 1)


def _first_copies(_: int, pieces: Arrays) -> Arrays:
    first_idx = _deduplicate_pieces(pieces)
    doc_id = pieces["doc_id"][_find_document_index(pieces, pieces["start"])[first_idx]]
    return {
        "key": pieces["digest"][first_idx],
        "anchor": pieces["anchor"][first_idx],
        "doc_id": doc_id,
    }


def _flag_originals(_: int, asked: Arrays) -> Arrays:
    earliest_idx = earliest_entry(
        dense_ranks(asked["key"], asked["anchor"]), asked["doc_id"]
    )
    return {"original": earliest_idx == np.arange(len(earliest_idx))}


def _prepare_suffix_sort_input(
    length: int, _: int, pieces: Arrays, rivalry: Arrays, priority: Arrays
) -> Arrays:
    """Concatenate the text of the pieces that need sorting, and record the spans of all duplicate pieces.

    A piece needs sorting if it is a first occurrence (``priority``) and a different piece shares its anchor
    (``rivalry``).
    """
    starts, counts = pieces["start"], pieces["count"]
    doc_idx = _find_document_index(pieces, starts)
    is_original = np.zeros(len(starts), bool)
    is_original[_deduplicate_pieces(pieces)] = priority["original"]
    needs_sort = (
        is_original & rivalry["rivals"].astype(bool)[dense_ranks(pieces["anchor"])]
    )
    ends = starts + counts + length - 1
    _, merged_starts, merged_ends = merge_intervals(
        doc_idx[needs_sort], starts[needs_sort], ends[needs_sort]
    )
    byte_idx = concat_ranges(merged_starts, merged_ends - merged_starts)
    window_starts = concat_ranges(starts[needs_sort], counts[needs_sort])
    window_doc_idx = np.repeat(doc_idx[needs_sort], counts[needs_sort])
    copy_doc_idx, copy_start, copy_end = merge_intervals(
        doc_idx[~is_original], starts[~is_original], ends[~is_original]
    )
    return {
        "data": pieces["data"][byte_idx],
        "wanted": np.searchsorted(byte_idx, window_starts),
        "doc_id": pieces["doc_id"][window_doc_idx],
        "start": window_starts - pieces["offsets"][window_doc_idx],
        "copy_doc_id": pieces["doc_id"][copy_doc_idx],
        "copy_start": copy_start - pieces["offsets"][copy_doc_idx],
        "copy_end": copy_end - pieces["offsets"][copy_doc_idx],
    }


def _build_spans(length: int, _: int, block: Arrays, firsts: Arrays) -> tuple:
    doc_id = np.delete(block["doc_id"], firsts["index"])
    starts = np.delete(block["start"], firsts["index"])
    doc_id, starts, ends = merge_intervals(
        np.append(doc_id, block["copy_doc_id"]),
        np.append(starts, block["copy_start"]),
        np.append(starts + length, block["copy_end"]),
    )
    first_idx, counts = runs(doc_id)
    return doc_id[first_idx], to_list_array(
        lengths_to_offsets(counts), to_struct_array(start=starts, end=ends)
    )

"""Detect passages that are near-duplicates of a passage in an earlier document, using compact windows.

Tokens are word shingles. Each text is split into compact windows under each of several hash functions.

1. Keep only the regions where enough windows share a min-hash with another document.
2. Pair each remaining window with only the earliest window that has the same min-hash, so a passage shared by a
   third of the corpus costs no more than any other. Also pair each subsequence with the earliest one that has the
   same full signature, which finds passages whose parts each have an older source.
3. Generate candidates with an interval join over a document's windows that point to the same source. Candidates are
   the regions whose subsequences collide with that source under enough hash functions.
4. Verify each candidate by its exact Jaccard similarity to the source, as a whole or, failing that, in parts.
5. Verify the tokens that remain uncovered against every other earlier region that could cover them; see
   :mod:`~wakemap.llm.other_sources`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wakemap.llm.alignment import near_passages_in_ranges, truncate_token_hashes
from wakemap.llm.arrays import (
    run_start_mask,
    dense_ranks,
    distinct,
    argmin_by_group,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    stable_argsort,
)
from wakemap.llm.batches import to_list_array, to_struct_array
from wakemap.llm.blocks import (
    BlockConfig,
    build_document_blocks,
    earliest_entry,
    is_shared,
    map_blocks,
    reply_to_senders,
    shuffle_entries,
    shuffle_by_key,
    text_arrays,
    blocks_to_df,
)
from wakemap.llm.compact_windows import (
    Windows,
    compact_windows,
    interval_join,
    window_centres,
)
from wakemap.llm.documents import deduplicate_by_key
from wakemap.llm.other_sources import (
    PASSAGE_COLUMNS,
    PassageThresholds,
    with_other_sources,
)
from wakemap.llm.packing import Arrays
from wakemap.llm.scratch import Scratch, materialize_result
from wakemap.llm.texts import Texts, hash_shingles, split_words

SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long, source_id: long, similarity: double>>"
# Number of input blocks per shard when shuffling windows by key.
_BLOCKS_PER_SHARD = 4
_CHUNK_TOKENS = 1 << 16
_TOKEN_COLUMNS = ("doc_id", "token", "first_byte", "end_byte")


@dataclass(frozen=True)
class PassageMatch:
    """Matching criteria for near-duplicate passages, including the required number of min-hash collisions."""

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 12
    collisions: int = 6

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


def near_duplicate_spans(
    docs: DataFrame,
    match: PassageMatch = PassageMatch(),
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Find passages that are near-duplicates of a passage in a document with a smaller ``doc_id``.

    Returns ``doc_id`` and ``spans`` for documents with at least one match. A span is a half-open range of UTF-8 bytes
    with its ``source_id`` and the exact ``similarity`` of the two passages' shingle sets; spans with different sources
    may overlap. Use :func:`~wakemap.llm.documents.remove_spans` to remove them. Words are split on ASCII whitespace
    and compared with A-Z lowercased.

    Null texts, empty texts and texts shorter than ``match.min_words`` produce no spans, nor do repeats within one
    document. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if match.min_tokens < 2 or not 0 < match.collisions <= match.hashes:
        raise ValueError(
            "a passage must be longer than a shingle, and collide under some of the hash functions"
        )
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], SPANS_SCHEMA)
    with Scratch() as scratch:
        texts = build_document_blocks(docs, text_arrays, blocking).stored(scratch)
        num_shards = texts.count // _BLOCKS_PER_SHARD + 1
        shared = reply_to_senders(
            is_shared,
            shuffle_by_key(partial(_distinct_min_hashes, match), num_shards, texts),
        ).stored(scratch)
        regions = map_blocks(
            partial(_filter_shared_regions, match), texts, shared
        ).stored(scratch)
        scratch.release(texts.table, shared.table)

        sources = reply_to_senders(
            _resolve_earliest_window,
            shuffle_by_key(_first_window_per_key, num_shards, regions),
        ).stored(scratch)
        windows = map_blocks(_select_window_columns, regions)
        candidates = map_blocks(
            partial(_find_candidates, match), windows, sources
        ).stored(scratch)
        tokens = map_blocks(_select_token_columns, regions).stored(scratch)
        scratch.release(regions.table, sources.table)

        source_tokens = shuffle_entries(
            _serve_source_tokens,
            tokens.count,
            shuffle_entries(_request_source_tokens, tokens.count, candidates),
            tokens,
        ).stored(scratch)
        verified = map_blocks(
            partial(_verify_candidates, match), candidates, tokens, source_tokens
        ).stored(scratch)
        scratch.release(candidates.table, tokens.table, source_tokens.table)

        verified = with_other_sources(
            verified,
            PassageThresholds(match.min_tokens, match.threshold),
            num_shards,
            scratch,
        )
        return materialize_result(blocks_to_df(_build_spans, SPANS_SCHEMA, verified))


def _tokens(match: PassageMatch, block: Arrays) -> Arrays:
    """Return shingle hashes and byte ranges for texts of at least ``min_words`` words, with zeros delimiting each text."""
    parts = [
        [np.zeros(1, dtype) for dtype in (np.int64, np.uint64, np.int64, np.int64)]
    ]
    for first_doc, texts in Texts(block["data"], block["offsets"]).parts():
        words = split_words(texts)
        hashes, offsets = hash_shingles(words, match.shingle_words)
        eligible_docs = np.flatnonzero(np.diff(words.offsets) >= match.min_words)
        counts = np.diff(offsets)[eligible_docs]
        output_offsets = lengths_to_offsets(counts + 1)
        word_idx = concat_ranges(words.offsets[eligible_docs], counts)
        text_starts = texts.offsets[eligible_docs].repeat(counts)
        positions = concat_ranges(output_offsets[:-1], counts)
        part = [np.zeros(output_offsets[-1], column.dtype) for column in parts[0]]
        part[0][:] = block["doc_id"][first_doc + eligible_docs].repeat(counts + 1)
        part[1][positions] = hashes[concat_ranges(offsets[eligible_docs], counts)] | 1
        part[2][positions], part[3][positions] = (
            words.starts[word_idx] - text_starts,
            words.ends[word_idx + match.shingle_words - 1] - text_starts,
        )
        parts.append(part)
    return dict(zip(_TOKEN_COLUMNS, map(np.concatenate, zip(*parts))))


def _iter_chunk_hashes(
    match: PassageMatch, tokens: np.ndarray
) -> Iterator[tuple[int, np.uint64, np.ndarray]]:
    """Yield the start offset, salt and hashes for each cache-sized chunk of whole texts and each hash function."""
    salts = mix64(np.arange(match.hashes, dtype=np.uint64)) | 1
    separators = np.flatnonzero(tokens == 0)
    bounds = separators[run_start_mask(separators // _CHUNK_TOKENS)].tolist()
    for first, last in zip(bounds, [*bounds[1:], len(tokens) - 1]):
        chunk = tokens[first : last + 1]
        is_token = (chunk != 0).astype(np.uint32)
        for salt in salts:
            yield first, salt, (chunk * salt >> 32).astype(np.uint32) | is_token


def _build_compact_windows(
    match: PassageMatch, tokens: np.ndarray
) -> tuple[Windows, np.ndarray]:
    """Build the compact windows for all hash functions, each keyed by its hash function and min-hash token."""
    parts = []
    for offset, salt, hashes in _iter_chunk_hashes(match, tokens):
        windows = Windows(
            *(
                offset + positions
                for positions in compact_windows(hashes, match.min_tokens)
            )
        )
        parts.append((*windows, mix64(tokens[windows.centre] + salt)))
    *window_columns, keys = map(np.concatenate, zip(*parts))
    return Windows(*window_columns), keys


def _distinct_min_hashes(match: PassageMatch, _: int, block: Arrays) -> Arrays:
    """Return a block's distinct window keys, with ``again`` flagging those found in more than one of its documents."""
    tokens, parts = _tokens(match, block), []
    for offset, salt, hashes in _iter_chunk_hashes(match, tokens["token"]):
        centres = offset + window_centres(hashes, match.min_tokens)
        parts.append(
            (mix64(tokens["token"][centres] + salt), tokens["doc_id"][centres])
        )
    keys, doc_id = map(np.concatenate, zip(*parts))
    order = stable_argsort(keys)
    keys, doc_id = keys[order], doc_id[order]
    starts, counts = runs(keys)
    doc_run_ids = np.cumsum(run_start_mask(doc_id))
    return {
        "key": keys[starts],
        "again": doc_run_ids[starts + counts - 1] != doc_run_ids[starts],
    }


def _signature_windows(
    match: PassageMatch, windows: Windows, keys: np.ndarray, num_tokens: int
) -> tuple[Windows, np.ndarray]:
    """Return runs of minimum-length subsequences that lie in one window per hash function, keyed by full signature."""
    signature = np.zeros(num_tokens + 1, np.uint64)
    count_deltas = np.zeros(num_tokens + 1, np.int64)
    for bound, ufunc in zip(
        windows.beginnings(match.min_tokens), (np.add, np.subtract)
    ):
        ufunc.at(signature, bound, keys)
        ufunc.at(count_deltas, bound, 1)
    signature = np.cumsum(signature) * (np.cumsum(count_deltas) == match.hashes)
    starts, lengths = runs(signature)
    starts, last_starts = (
        starts[signature[starts] != 0],
        (starts + lengths - 1)[signature[starts] != 0],
    )
    return Windows(starts, last_starts, last_starts + match.min_tokens), mix64(
        signature[starts]
    )


def _filter_shared_regions(
    match: PassageMatch, _: int, block: Arrays, answers: Arrays
) -> Arrays:
    """Filter a block to the tokens and windows of the regions that could match another document."""
    tokens = _tokens(match, block)
    windows, keys = _build_compact_windows(match, tokens["token"])
    shared = np.flatnonzero(answers["shared"].astype(bool)[dense_ranks(keys)])
    windows, keys = Windows(*(positions[shared] for positions in windows)), keys[shared]
    signature_windows, signatures = _signature_windows(
        match, windows, keys, len(tokens["token"])
    )
    votes = np.repeat([1, match.collisions], [len(keys), len(signatures)])
    windows, keys = Windows(
        *map(np.concatenate, zip(windows, signature_windows))
    ), np.concatenate([keys, signatures])

    (starts, ends), region = interval_join(
        np.zeros(len(keys)), windows, votes, match.collisions, match.min_tokens
    )
    window_idx = np.flatnonzero(region >= 0)
    window_idx = window_idx[stable_argsort(windows.centre[window_idx])]
    region = region[window_idx]
    centre = windows.centre[window_idx]
    token_idx = concat_ranges(starts, ends - starts + 1)
    tokens["token"][ends] = 0
    return {
        **{name: values[token_idx] for name, values in tokens.items()},
        "key": keys[window_idx],
        "votes": votes[window_idx],
        "centre": centre
        + (lengths_to_offsets(ends - starts + 1)[:-1] - starts)[region],
        "before": centre - np.maximum(windows.start[window_idx], starts[region]),
        "after": np.minimum(windows.end[window_idx], ends[region]) - centre,
    }


def _first_window_per_key(_: int, block: Arrays) -> Arrays:
    keys, first, _ = distinct(block["key"])
    window_columns = {
        name: block[name][first] for name in ("centre", "before", "after")
    }
    return {
        "key": keys,
        "doc_id": block["doc_id"][window_columns["centre"]],
        **window_columns,
    }


def _resolve_earliest_window(_: int, asked: Arrays) -> Arrays:
    earliest = earliest_entry(dense_ranks(asked["key"]), asked["doc_id"])
    window_columns = {
        name: asked[name][earliest] for name in ("doc_id", "centre", "before", "after")
    }
    return {"block": asked["sender"][earliest], **window_columns}


def _select_window_columns(_: int, block: Arrays) -> Arrays:
    windows = {
        name: values for name, values in block.items() if name not in _TOKEN_COLUMNS
    }
    return {**windows, "doc_id": block["doc_id"][block["centre"]]}


def _select_token_columns(_: int, block: Arrays) -> Arrays:
    return {name: block[name] for name in _TOKEN_COLUMNS}


def _find_candidates(
    match: PassageMatch, _: int, block: Arrays, answers: Arrays
) -> Arrays:
    """Find candidate regions from a block's windows, each with the source token range to verify it against."""
    key_idx = dense_ranks(block["key"])
    doc_id = block["doc_id"]
    matched_idx = np.flatnonzero(answers["doc_id"][key_idx] != doc_id)
    source = {
        name: answers[name][key_idx[matched_idx]]
        for name in ("block", "doc_id", "centre", "before", "after")
    }
    centre = block["centre"][matched_idx]
    pair = dense_ranks(dense_ranks(doc_id[matched_idx]), dense_ranks(source["doc_id"]))
    windows = Windows(
        centre - block["before"][matched_idx],
        centre,
        centre + block["after"][matched_idx],
    )
    (starts, ends), region = interval_join(
        pair, windows, block["votes"][matched_idx], match.collisions, match.min_tokens
    )

    # Clip each source window to the candidate's extent around the shared centre, with padding for insertions.
    in_region = region >= 0
    region, centre, source = (
        region[in_region],
        centre[in_region],
        {name: values[in_region] for name, values in source.items()},
    )
    lows = source["centre"] - np.minimum(
        source["before"], centre - starts[region] + match.min_tokens
    )
    highs = source["centre"] + np.minimum(
        source["after"], ends[region] - centre + match.min_tokens
    )
    lowest = argmin_by_group(region, len(starts), lows)
    highest = argmin_by_group(region, len(starts), -highs)
    return {
        "start": starts,
        "end": ends,
        "source_id": source["doc_id"][lowest],
        "source_block": source["block"][lowest],
        "source_start": lows[lowest],
        "source_end": highs[highest],
    }


def _request_source_tokens(_: int, block: Arrays) -> tuple[np.ndarray, Arrays]:
    source_block, starts, ends = merge_intervals(
        block["source_block"], block["source_start"], block["source_end"]
    )
    return source_block, {"start": starts, "end": ends}


def _serve_source_tokens(
    _: int, asked: Arrays, block: Arrays
) -> tuple[np.ndarray, Arrays]:
    lengths = asked["end"] - asked["start"]
    return asked["sender"].repeat(lengths), {
        "token": truncate_token_hashes(
            block["token"][concat_ranges(asked["start"], lengths)]
        )
    }


def _verify_candidates(
    match: PassageMatch, address: int, block: Arrays, tokens: Arrays, lent: Arrays
) -> Arrays:
    """Verify candidates against the source tokens in ``lent`` and return the block's tokens and matching passages."""
    source_block, requests = _request_source_tokens(address, block)
    lookup_keys = block["source_block"] << 32 | block["source_start"]
    request_idx = (
        np.searchsorted(source_block << 32 | requests["start"], lookup_keys, "right")
        - 1
    )
    source_start = (
        lengths_to_offsets(requests["end"] - requests["start"])[request_idx]
        + block["source_start"]
        - requests["start"][request_idx]
    )
    query_sizes = block["end"] - block["start"]
    source_sizes = block["source_end"] - block["source_start"]
    query = truncate_token_hashes(tokens["token"]), block["start"], query_sizes
    source = lent["token"], source_start, source_sizes
    lows, highs, candidate, similarity = near_passages_in_ranges(
        query, source, match.min_tokens, match.threshold
    )
    passages = lows, highs, block["source_id"][candidate], similarity
    return {**tokens, **dict(zip(PASSAGE_COLUMNS, passages))}


def _build_spans(_: int, block: Arrays) -> tuple:
    lows, highs, source_id, similarity = (block[name] for name in PASSAGE_COLUMNS)
    # Drop passages fully contained in another, since they add no coverage.
    order = np.lexsort((source_id, -highs, lows))
    order = order[run_start_mask(np.maximum.accumulate(highs[order]))]
    doc_starts, counts = runs(block["doc_id"][lows[order]])
    spans = to_struct_array(
        start=block["first_byte"][lows[order]],
        end=block["end_byte"][highs[order]],
        source_id=source_id[order],
        similarity=similarity[order],
    )
    return block["doc_id"][lows[order][doc_starts]], to_list_array(
        lengths_to_offsets(counts), spans
    )

"""Search all earlier documents for passages that matching on the earliest min-hash source missed.

A near-duplicate passage starts and ends with tokens of its source and shares a known minimum fraction of tokens with
it. This limits the search to a few segments with open tokens: tokens that could be covered but are not yet. Each
segment is sent as a request to the blocks that contain one of its probe tokens (its hosts), where it is verified
against the earlier regions containing that token.

1. Probe the earliest source of every open token. This resolves copies of a common passage in one or two requests.
2. For segments that still have open tokens, probe all sources of their rarest tokens. Enough tokens are selected that
   a document with none of them cannot cover an open token, so no source is missed. Each open token is assigned the
   earliest source that covers it.

For step 2, regions are repartitioned by min-hash, so a segment reaches a cluster of near-duplicates in a few requests
rather than one per member. Requests run in bounded batches (waves), and overloaded hosts are replicated to limit skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from wakemap.execution import union
from wakemap.llm.alignment import near_passages_in_ranges, truncate_token_hashes
from wakemap.llm.arrays import (
    run_start_mask,
    dense_ranks,
    distinct,
    argmin_by_group,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    stable_argsort,
)
from wakemap.llm.blocks import (
    Blocks,
    earliest_entry,
    map_blocks,
    replicate,
    reply_to_senders,
    shuffle_entries,
    shuffle_by_key,
    blocks_to_df,
)
from wakemap.llm.packing import Arrays
from wakemap.llm.scratch import Scratch

# First and last token positions of each matched passage, with its source document and similarity.
PASSAGE_COLUMNS = ("low", "high", "source_id", "similarity")
# Chunk sizes for the tokens and probe matches that a block processes at a time.
_CHUNK_ENTRIES = 1 << 19
_CHUNK_TOKENS = 1 << 15
# The block size in bytes is divided by these to budget, respectively: the tokens per near-duplicate cluster on a
# host, the request tokens per task, and the probe-to-host matches per shard in each wave.
_BYTES_PER_GROUP_TOKEN = 32
_BYTES_PER_VISITOR = 4
_BYTES_PER_MATCH = 2
# Per-token columns that a host needs in a probe request.
_PROBE_COLUMNS = ("token", "doc_id", "open", "fresh", "since")
# Fixed-point scale for summing fractions as integers. The scaled threshold is rounded down.
_PARTS = 1 << 10


class PassageThresholds(NamedTuple):
    """Minimum token count and minimum similarity of a passage."""

    length: int
    threshold: float


def with_other_sources(
    blocks: Blocks, near: PassageThresholds, num_shards: int, scratch: Scratch
) -> Blocks:
    """Append passages to ``PASSAGE_COLUMNS`` wherever an earlier region covers a token that is still uncovered.

    Each block must contain the 64-bit ``token``, ascending ``doc_id`` and ``first_byte`` of its regions, with a zero
    token terminating each region. ``blocks`` must be stored in ``scratch`` and is released by this function.
    """
    earliest = reply_to_senders(
        _find_earliest_source_block,
        shuffle_by_key(_count_block_tokens, num_shards, blocks),
    ).stored(scratch)
    marked = map_blocks(partial(_mark_uncovered_tokens, near), blocks, earliest).stored(
        scratch
    )
    scratch.release(blocks.table, earliest.table)

    covers = _probe_source_blocks(
        near, False, map_blocks(_build_earliest_host_requests, marked), marked, scratch
    )
    remaining = map_blocks(partial(_mark_rare_probes, near), marked, covers).stored(
        scratch
    )
    scratch.release(marked.table, covers.table)

    group_tokens = remaining.blocking.block_bytes // _BYTES_PER_GROUP_TOKEN + 1
    hosts = map_blocks(
        _merge_host_regions,
        shuffle_entries(
            partial(_partition_by_min_hash, remaining.count, group_tokens),
            remaining.count,
            remaining,
        ),
    ).stored(scratch)
    probes = shuffle_by_key(_get_probe_tokens, num_shards, remaining)
    host_tokens = shuffle_by_key(_count_block_tokens, num_shards, hosts)
    matches = map_blocks(_match_probes_to_hosts, probes, host_tokens).stored(scratch)
    max_matches = (
        blocks_to_df(lambda _, shard: [[shard["count"].sum()]], "hosts long", matches)
        .groupBy()
        .max()
        .first()[0]
    )
    waves = (max_matches or 0) * _BYTES_PER_MATCH // remaining.blocking.block_bytes + 1
    cover_tables = []
    for wave in range(min(waves, hosts.count)):
        probe_hosts = shuffle_entries(
            partial(_route_probe_hosts, wave, waves), remaining.count, matches
        )
        covers = _probe_source_blocks(
            near,
            True,
            map_blocks(_build_all_host_requests, remaining, probe_hosts),
            hosts,
            scratch,
        )
        cover_tables.append(covers.table)
    scratch.release(hosts.table, matches.table)
    return map_blocks(
        _with_earliest_covers, remaining, covers._replace(table=union(*cover_tables))
    )


def _probe_source_blocks(
    near: PassageThresholds,
    all_holders: bool,
    guests: Blocks,
    hosts: Blocks,
    scratch: Scratch,
) -> Blocks:
    """Send the probe requests in ``guests`` to their hosts, then store and return the covering passages."""
    guests = guests.stored(scratch)
    replica_counts = np.zeros(hosts.count, np.int64)
    loads = (
        blocks_to_df(_compute_host_loads, "host long, tokens long", guests)
        .groupBy("host")
        .sum("tokens")
        .toArrow()
    )
    replica_counts[loads[0].to_numpy()] = (
        loads[1].to_numpy() * _BYTES_PER_VISITOR // hosts.blocking.block_bytes + 1
    )
    # The response shuffle needs at least one sender, even when there are no requests.
    replica_counts[0] = max(replica_counts[0], 1)
    hosts = replicate(hosts, replica_counts)
    requests = shuffle_entries(
        partial(_route_probe_requests, all_holders, lengths_to_offsets(replica_counts)),
        hosts.count,
        guests,
    )
    covers = shuffle_entries(
        partial(_receive, near, all_holders), guests.count, requests, hosts
    ).stored(scratch)
    scratch.release(guests.table)
    return covers


def _count_block_tokens(_: int, block: Arrays) -> Arrays:
    keys, first, counts = distinct(block["token"])
    return {"key": keys, "doc_id": block["doc_id"][first], "count": counts}


def _find_earliest_source_block(_: int, asked: Arrays) -> Arrays:
    """Return the block of each token's earliest document and the bit length of the token's total count."""
    key = dense_ranks(asked["key"])
    _, count_bits = np.frexp(np.bincount(key, asked["count"]))
    return {
        "block": asked["sender"][earliest_entry(key, asked["doc_id"])],
        "digits": count_bits.astype(np.uint8)[key],
    }


def _mark_uncovered_tokens(
    near: PassageThresholds, address: int, block: Arrays, answers: Arrays
) -> Arrays:
    """Add masks for the block's ``open`` tokens and the segments that contain them (``stretch``).

    ``digits`` is the bit length of a token's count, and is zero if no earlier document contains the token.
    Each region also gets the ``min_hash`` of its recurring tokens and the bit length of that token's count.
    """
    tokens = block["token"]
    region = lengths_to_offsets(block["token"] == 0)[:-1]
    order = stable_argsort(tokens)
    key = np.empty(len(tokens), np.int64)
    fresh = np.empty(len(tokens), bool)
    is_new_key = run_start_mask(tokens[order])
    distance = np.diff(order, prepend=0)
    since = np.empty(len(tokens), np.uint8)
    key[order], fresh[order] = np.cumsum(is_new_key) - 1, is_new_key | run_start_mask(
        region[order]
    )
    since[order] = distance * (
        ~fresh[order] & (distance <= min(near.length, np.iinfo(since.dtype).max))
    )
    source_block = answers["block"][key]
    count_bits = answers["digits"][key]
    seen = (tokens != 0) & (
        (source_block != address)
        | (block["doc_id"][order[is_new_key]][key] != block["doc_id"])
    )
    # Segments include runs of repeated tokens as context for verification, even where they cannot be covered.
    context = _coverable_mask(near, region, seen, fresh, np.zeros_like(since))
    uncovered = context & ~_interval_mask(block["low"], block["high"], len(tokens))
    is_open = np.zeros(len(tokens), bool)
    positions = np.flatnonzero(_runs_with_uncovered_tokens(context, uncovered))
    is_open[positions] = uncovered[positions] & _coverable_mask(
        near, region[positions], seen[positions], fresh[positions], since[positions]
    )
    in_segment = _runs_with_uncovered_tokens(context, is_open)
    min_hash_idx = argmin_by_group(
        region,
        (tokens == 0).sum(),
        np.where((tokens != 0) & (count_bits > 1), tokens, ~np.uint64(0)),
    )
    return {
        **block,
        "open": is_open,
        "fresh": fresh,
        "since": since * in_segment,
        "digits": count_bits * (seen & in_segment),
        "probe": uncovered & seen & in_segment,
        "holder": source_block[uncovered & seen & in_segment],
        "stretch": in_segment,
        "min_hash": tokens[min_hash_idx],
        "min_hash_digits": count_bits[min_hash_idx],
    }


def _coverable_mask(
    near: PassageThresholds,
    group: np.ndarray,
    held: np.ndarray,
    fresh: np.ndarray,
    since: np.ndarray,
) -> np.ndarray:
    """Return a mask of the tokens that could be part of a near-duplicate passage within their ``group``.

    ``held`` marks the only tokens the source may contain. Similarity is set-based, so a missing token counts only at
    its first occurrence in the region (``fresh``). A shared token that also occurs ``since`` positions earlier counts
    only for passages that start after that occurrence.
    """
    scaled_threshold = int(near.threshold * _PARTS)
    prefix_scores = lengths_to_offsets(
        np.where(
            held, (_PARTS - scaled_threshold) * (since == 0), -scaled_threshold * fresh
        )
    )
    positions = np.flatnonzero(held)
    repeats = np.flatnonzero(held & (since > 0))
    # Offset each group's scores far enough below the previous group's that no passage can span both.
    group_offset = group[positions] * ((len(held) + 1) * _PARTS)
    start_scores = group_offset - prefix_scores[positions]
    if len(repeats):
        start_scores += (_PARTS - scaled_threshold) * _coverage_depth(
            np.maximum(repeats - since[repeats] + 1, 0), repeats, len(held)
        )[positions]
    suffix_max = np.maximum.accumulate(
        (prefix_scores[positions + 1] - group_offset)[::-1]
    )[::-1]
    min_end_idx = lengths_to_offsets(held).take(
        positions + near.length - 1, mode="clip"
    )
    valid_starts = np.flatnonzero(
        (min_end_idx < len(positions))
        & (suffix_max.take(min_end_idx, mode="clip") + start_scores >= 0)
    )
    return _interval_mask(
        positions[valid_starts],
        positions[
            np.searchsorted(-suffix_max, start_scores[valid_starts], "right") - 1
        ],
        len(held),
    )


def _coverage_depth(lows: np.ndarray, highs: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(
        np.bincount(lows, minlength=size + 1)
        - np.bincount(highs + 1, minlength=size + 1)
    )[:-1]


def _interval_mask(lows: np.ndarray, highs: np.ndarray, size: int) -> np.ndarray:
    return _coverage_depth(lows, highs, size) > 0


def _runs_with_uncovered_tokens(
    coverable: np.ndarray, is_open: np.ndarray
) -> np.ndarray:
    """Return a mask of the runs of coverable tokens that contain at least one open token."""
    starts, lengths = runs(coverable)
    return np.logical_or.reduceat(coverable & is_open, starts).repeat(lengths)


def _with_earliest_covers(
    _: int, block: Arrays, covers: Arrays
) -> dict[str, np.ndarray]:
    """Append the earliest covering passage for each open token and update the ``open`` mask."""
    order = np.lexsort(
        (-covers["high"], covers["low"], covers["source_byte"], covers["source_id"])
    )
    order = order[
        _select_first_covers(block["open"], covers["low"][order], covers["high"][order])
    ]
    return {
        **block,
        **{
            name: np.append(block[name], covers[name][order])
            for name in PASSAGE_COLUMNS
        },
        "open": block["open"]
        & ~_interval_mask(covers["low"], covers["high"], len(block["open"])),
    }


def _select_first_covers(
    is_open: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the indices of the passages that are the first to cover at least one open token."""
    open_offsets = lengths_to_offsets(is_open)
    starts = open_offsets[lows]
    sizes = open_offsets[highs + 1] - open_offsets[lows]
    first_cover = np.full(open_offsets[-1], len(lows))
    for a, b in chunk_ranges(lengths_to_offsets(sizes), _CHUNK_ENTRIES):
        np.minimum.at(
            first_cover,
            concat_ranges(starts[a:b], sizes[a:b]),
            np.arange(a, b).repeat(sizes[a:b]),
        )
    return np.unique(first_cover[first_cover < len(lows)])


def _mark_rare_probes(
    near: PassageThresholds, address: int, block: Arrays, covers: Arrays
) -> Arrays:
    """Mark each segment's tokens as ``probe``, rarest first, until the rest could not cover an open token."""
    block = _with_earliest_covers(address, block, covers)
    positions = np.flatnonzero(
        _runs_with_uncovered_tokens(block["stretch"], block["open"])
    )
    count_bits, fresh, since, is_open = (
        block[name][positions] for name in ("digits", "fresh", "since", "open")
    )
    del block["digits"], block["holder"]
    group = np.cumsum(run_start_mask(block["stretch"]))[positions]
    is_probe = np.zeros(len(block["open"]), bool)
    unselected = count_bits > 0
    while (
        candidates := unselected
        & _runs_with_uncovered_tokens(
            _coverable_mask(near, group, unselected, fresh, since), is_open
        )
    ).any():
        rarest = candidates & (count_bits == count_bits[candidates].min())
        is_probe[positions[rarest]], unselected[rarest] = True, False
    return {**block, "probe": is_probe}


def _region_offsets(tokens: np.ndarray) -> np.ndarray:
    """Return the region offsets. Each region includes its zero terminator."""
    return np.append(0, np.flatnonzero(tokens == 0) + 1)


def _partition_by_min_hash(
    hosts: int, group_tokens: int, _: int, block: Arrays
) -> tuple[np.ndarray, Arrays]:
    """Partition regions by min-hash, salting hot keys with one bucket per ``group_tokens`` tokens."""
    bounds = _region_offsets(block["token"])
    starts, sizes = bounds[:-1], np.diff(bounds)
    salt_buckets = ((sizes << block["min_hash_digits"]) // group_tokens + 1).astype(
        np.uint64
    )
    host = mix64(
        block["min_hash"]
        + mix64(block["doc_id"][starts].view(np.uint64)) % salt_buckets
    ) % np.uint64(hosts)
    payload = {
        "token": block["token"],
        "doc_id": block["doc_id"],
        "first_byte": block["first_byte"][starts].repeat(sizes),
    }
    return host.repeat(sizes), payload


def _merge_host_regions(_: int, sent: Arrays) -> Arrays:
    """Sort a host's regions by document and deduplicate them, since only the earliest copy can be a source."""
    bounds = _region_offsets(sent["token"])
    starts, sizes = bounds[:-1], np.diff(bounds)
    digest = np.add.reduceat(
        mix64(sent["token"] + concat_ranges(0, sizes).view(np.uint64)), starts
    )
    order = np.lexsort((sent["first_byte"][starts], sent["doc_id"][starts]))
    order = order[np.sort(np.unique(digest[order], return_index=True)[1])]
    positions = concat_ranges(starts[order], sizes[order])
    return {name: sent[name][positions] for name in ("token", "doc_id", "first_byte")}


def _get_probe_tokens(_: int, block: Arrays) -> Arrays:
    """Return each distinct probe token with the latest document that uses it as a probe."""
    probes = np.flatnonzero(block["probe"])[::-1]
    keys, last = np.unique(block["token"][probes], return_index=True)
    return {"key": keys, "doc_id": block["doc_id"][probes[last]]}


def _match_probes_to_hosts(_: int, probes: Arrays, held: Arrays) -> Arrays:
    """Join a shard's probe tokens to their hosts. ``first`` and ``count`` give each probe's slice of the hosts."""
    order = stable_argsort(held["key"])
    starts, ends = (
        np.searchsorted(held["key"][order], probes["key"], side)
        for side in ("left", "right")
    )
    is_matched = _interval_mask(starts, ends - 1, len(order))
    return {
        "key": probes["key"],
        "guest": probes["sender"],
        "prober": probes["doc_id"],
        "first": lengths_to_offsets(is_matched)[starts],
        "count": ends - starts,
        "host": held["sender"][order[is_matched]],
        "holder": held["doc_id"][order[is_matched]],
    }


def _route_probe_hosts(
    wave: int, waves: int, _: int, matches: Arrays
) -> tuple[np.ndarray, Arrays]:
    """Send each block the hosts in this wave that contain its probe tokens in an earlier document."""
    in_wave = matches["host"] % waves == wave
    starts, ends = lengths_to_offsets(in_wave)[
        np.stack([matches["first"], matches["first"] + matches["count"]])
    ]
    probe_idx = parent_indices(lengths_to_offsets(ends - starts))
    host_idx = np.flatnonzero(in_wave)[concat_ranges(starts, ends - starts)]
    is_earlier = matches["holder"][host_idx] < matches["prober"][probe_idx]
    probe_idx = probe_idx[is_earlier]
    host_idx = host_idx[is_earlier]
    return matches["guest"][probe_idx], {
        "key": matches["key"][probe_idx],
        "host": matches["host"][host_idx],
    }


def _build_earliest_host_requests(_: int, block: Arrays) -> Arrays:
    segment_ids = np.cumsum(run_start_mask(block["stretch"]))[block["probe"]] - 1
    requests = _build_probe_requests(block, block["holder"] << 32 | segment_ids)
    source_block = np.full(len(requests["probe"]), -1)
    source_block[requests["probe"]] = block["holder"]
    return {**requests, "holder": source_block}


def _build_all_host_requests(_: int, block: Arrays, holders: Arrays) -> Arrays:
    order = np.argsort(holders["key"])
    segment_ids = np.cumsum(run_start_mask(block["stretch"]))[block["probe"]] - 1
    keys = holders["key"][order]
    tokens = block["token"][block["probe"]]
    request_keys = [np.zeros(0, np.int64)]
    starts = np.searchsorted(keys, tokens)
    counts = np.searchsorted(keys, tokens, "right") - starts
    for a, b in chunk_ranges(lengths_to_offsets(counts), _CHUNK_ENTRIES):
        hosts = holders["host"][order[concat_ranges(starts[a:b], counts[a:b])]]
        request_keys.append(
            np.unique(hosts << 32 | segment_ids[a:b].repeat(counts[a:b]))
        )
    return _build_probe_requests(block, np.concatenate(request_keys))


def _build_probe_requests(block: Arrays, visits: np.ndarray) -> Arrays:
    """Return only the segments to send, plus each request's ``host`` and its segment's ``start`` and ``size``.

    Each value in ``visits`` packs the host into the high 32 bits and the ``stretch`` run index into the low 32 bits.
    """
    (host, run), (starts, sizes) = np.divmod(np.unique(visits), 1 << 32), runs(
        block["stretch"]
    )
    positions = concat_ranges(starts[np.unique(run)], sizes[np.unique(run)])
    tokens = {name: block[name][positions] for name in (*_PROBE_COLUMNS, "probe")}
    return {
        **tokens,
        "place": positions,
        "host": host,
        "start": np.searchsorted(positions, starts[run]),
        "size": sizes[run],
    }


def _compute_host_loads(_: int, guests: Arrays) -> tuple[np.ndarray, np.ndarray]:
    starts, _ = runs(guests["host"])
    return guests["host"][starts], np.add.reduceat(guests["size"], starts)


def _route_probe_requests(
    all_holders: bool, first_copy: np.ndarray, address: int, guests: Arrays
) -> tuple[np.ndarray, Arrays]:
    """Route each segment to one replica of every block that hosts one of its probe tokens."""
    host, sizes = guests["host"], guests["size"]
    positions = concat_ranges(guests["start"], sizes)
    payload = {name: guests[name][positions] for name in (*_PROBE_COLUMNS, "place")}
    is_probe = (
        guests["probe"][positions]
        if all_holders
        else guests["holder"][positions] == host.repeat(sizes)
    )
    replica = first_copy[host] + address % (first_copy[host + 1] - first_copy[host])
    return replica.repeat(sizes), {
        **payload,
        "begins": concat_ranges(0, sizes) == 0,
        "probe": is_probe,
    }


def _receive(
    near: PassageThresholds, all_holders: bool, _: int, visits: Arrays, block: Arrays
) -> tuple[np.ndarray, Arrays]:
    """Match incoming segments against this block's regions and reply with the passages that cover open tokens."""
    results = [(*[np.zeros(0, np.int64)] * 5, np.zeros(0))]
    if len(visits["sender"]):
        index = _RegionIndex(block, all_holders)
        bounds = np.append(np.flatnonzero(visits["begins"]), len(visits["sender"]))
        probes = np.flatnonzero(visits["probe"])
        posting_starts, posting_ends = index.holders(
            visits["token"][probes], visits["doc_id"][probes]
        )
        for a, b in chunk_ranges(
            bounds
            + lengths_to_offsets(posting_ends - posting_starts)[
                np.searchsorted(probes, bounds)
            ],
            _CHUNK_ENTRIES,
        ):
            results += index.covers(
                near,
                {
                    name: values[bounds[a] : bounds[b]]
                    for name, values in visits.items()
                },
            )
    senders, *passages = map(np.concatenate, zip(*results))
    return senders, dict(zip(("source_byte", *PASSAGE_COLUMNS), passages))


class _RegionIndex:
    """Inverted index from tokens to the regions of a block.

    A probe matches all regions in earlier documents that contain it if ``all_holders`` is set, otherwise the first.
    """

    def __init__(self, block: Arrays, all_holders: bool) -> None:
        tokens = block["token"]
        self._all_holders = all_holders
        bounds = _region_offsets(tokens)
        self._tokens = truncate_token_hashes(tokens)
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds) - 1
        self._doc_id, self._first_byte = (
            block["doc_id"][self._starts],
            block["first_byte"][self._starts],
        )
        order = stable_argsort(tokens)
        is_new_key = run_start_mask(tokens[order])
        postings = np.cumsum(is_new_key) - 1 << 32 | parent_indices(bounds)[order]
        self._keys = tokens[order[is_new_key]]
        self._entries = postings[run_start_mask(postings)]
        self._bounds = np.append(
            np.flatnonzero(run_start_mask(self._entries >> 32)), len(self._entries)
        )
        # Single-hash Bloom filter over (token, region) pairs: false positives are possible, false negatives are not.
        self._flags = np.zeros(16 << len(tokens).bit_length(), bool)
        self._flags[self._flag(self._tokens, parent_indices(bounds))] = True

    def _flag(self, tokens: np.ndarray, region: np.ndarray) -> np.ndarray:
        return (tokens + region) & (len(self._flags) - 1)

    def _hopeful(
        self,
        near: PassageThresholds,
        visits: Arrays,
        starts: np.ndarray,
        sizes: np.ndarray,
        source: np.ndarray,
    ) -> np.ndarray:
        """Cheaply check whether each ``source`` may share enough tokens with its segment to cover an open token."""
        is_candidate = np.zeros(len(source), bool)
        for a, b in chunk_ranges(lengths_to_offsets(sizes), _CHUNK_TOKENS):
            positions = concat_ranges(starts[a:b], sizes[a:b])
            pair = np.arange(a, b).repeat(sizes[a:b])
            maybe_in_source = self._flags[
                self._flag(
                    truncate_token_hashes(visits["token"][positions]), source[pair]
                )
            ]
            coverable = _coverable_mask(
                near,
                pair,
                maybe_in_source,
                visits["fresh"][positions],
                visits["since"][positions],
            )
            is_candidate[pair[coverable & visits["open"][positions]]] = True
        return is_candidate

    def holders(
        self, tokens: np.ndarray, doc_id: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of each token's postings in documents before ``doc_id``."""
        # Searching in ascending order is several times faster.
        order = stable_argsort(tokens)
        key = np.empty(len(tokens), np.int64)
        (starts, counts), (doc_starts, sizes) = runs(tokens[order]), runs(doc_id)
        key[order] = np.searchsorted(self._keys[:-1], tokens[order[starts]]).repeat(
            counts
        )
        region_limit = np.searchsorted(self._doc_id, doc_id[doc_starts]).repeat(
            sizes
        ) * (self._keys[key] == tokens)
        posting_starts = self._bounds[key]
        limit = key << 32 | region_limit
        posting_ends = np.where(
            self._entries[posting_starts] < limit, self._bounds[key + 1], posting_starts
        )
        truncated = order[
            (
                (posting_ends > posting_starts)
                & (self._entries[posting_ends - 1] >= limit)
            )[order]
        ]
        posting_ends[truncated] = np.searchsorted(self._entries, limit[truncated])
        return posting_starts, posting_ends

    def covers(
        self, near: PassageThresholds, visits: Arrays
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield covering passages, scanning regions in order in exponentially growing batches.

        Stops once the remaining regions cannot cover an open token.
        """
        request_ids = np.cumsum(visits["begins"]) - 1
        is_open = visits["open"]
        query_tokens = truncate_token_hashes(visits["token"])
        (starts, sizes), (posting_starts, posting_ends) = runs(
            request_ids
        ), self.holders(visits["token"], visits["doc_id"])
        last_region = np.where(
            posting_ends > posting_starts,
            self._entries[posting_ends - 1] & 0xFFFFFFFF,
            -1,
        )
        posting_ends = (
            posting_ends
            if self._all_holders
            else np.minimum(posting_ends, posting_starts + 1)
        )
        probes = np.flatnonzero(visits["probe"])
        region_limit = 0
        while len(probes := probes[posting_starts[probes] < posting_ends[probes]]):
            is_open = is_open & _coverable_mask(
                near,
                request_ids,
                last_region >= region_limit,
                visits["fresh"],
                visits["since"],
            )
            probes = probes[
                np.logical_or.reduceat(is_open, starts)[request_ids[probes]]
            ]
            region_limit = 4 * region_limit + 4
            stops = np.searchsorted(
                self._entries,
                self._entries[posting_starts[probes]] >> 32 << 32 | region_limit,
            )
            counts = np.minimum(stops, posting_ends[probes]) - posting_starts[probes]
            regions = (
                self._entries[concat_ranges(posting_starts[probes], counts)]
                & 0xFFFFFFFF
            )
            posting_starts[probes] += counts
            pairs = np.sort(regions << 32 | request_ids[probes].repeat(counts))
            source, request = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            is_candidate = self._hopeful(
                near,
                {**visits, "open": is_open},
                starts[request],
                sizes[request],
                source,
            )
            source = source[is_candidate]
            request = request[is_candidate]
            lows, highs, pair, similarity = near_passages_in_ranges(
                (query_tokens, starts[request], sizes[request]),
                (self._tokens, self._starts[source], self._sizes[source]),
                *near,
            )
            order = np.lexsort((-highs, lows, pair))
            order = order[_select_first_covers(is_open, lows[order], highs[order])]
            lows = lows[order]
            highs = highs[order]
            source = source[pair[order]]
            is_open = is_open & ~_interval_mask(lows, highs, len(is_open))
            passages = (
                visits["place"][lows],
                visits["place"][highs],
                self._doc_id[source],
                similarity[order],
            )
            yield visits["sender"][lows], self._first_byte[source], *passages

"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt 2006).

1. Sort the symbol triples at positions 1 and 2 modulo 3, and use each triple's rank as its lexicographic name.
2. Recurse on the string of names to rank the suffixes at those positions.
3. Merge in the suffixes at 0 modulo 3: any two suffixes reach ranked positions after at most two symbols.

Each block holds its own string, and every sort is a sample sort across all blocks, so names and ranks
are global. Suffixes are ordered by their first ``depth`` bytes only. A name covers three times as many
bytes at each level, so the recursion ends after a few levels regardless of repeat length. Only the suffixes
requested by the parent level are merged.
"""

from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from wakemap.llm.arrays import (
    run_start_mask,
    dense_ranks,
    argmin_by_group,
    lengths_to_offsets,
)
from wakemap.llm.blocks import (
    Blocks,
    map_blocks,
    reply_to_senders,
    shuffle_entries,
    blocks_to_df,
)
from wakemap.llm.packing import Arrays
from wakemap.llm.scratch import Scratch
from wakemap.llm.texts import Texts, hash_spans

# Samples per range partition. With this many, a partition rarely reaches twice its expected size.
_OVERSAMPLING = 16
# A range partition holds one entry per this many bytes of block size.
_BYTES_PER_ENTRY = 8
# Cap on the expected samples per sort, which bounds the collect and broadcast size. Past it, partitions grow instead.
_MAX_SAMPLES = 1 << 21
# Once this many names cover the depth, sort suffixes by them directly instead of recursing.
_DIRECT_SYMBOLS = 4
_SUFFIX_KEYS = ("phase", "first", "second", "rank1", "rank2")

Columns = Sequence[np.ndarray]


class _SortSpec(NamedTuple):
    """A sort order: the number of key ``columns``, a block's ``keys`` extractor and a dense ``rank`` function."""

    columns: int
    keys: Callable[[Arrays], Columns]
    rank: Callable[..., np.ndarray]


class _JobContext(NamedTuple):
    """State shared by all recursion levels. ``sample_rate`` is the fraction of entries sampled to pick splitters."""

    depth: int
    sample_rate: float
    scratch: Scratch


def first_occurrences(strings: Blocks, depth: int, scratch: Scratch) -> Blocks:
    """Find the first occurrence of each distinct ``depth``-byte prefix among the requested suffixes.

    Each block holds its bytes in ``data``, the ascending start offsets of the requested suffixes in ``wanted``, and
    their ``doc_id``. Each suffix must be at least ``depth`` bytes long. Occurrences are ordered by ``doc_id``, then
    by start offset. Every block receives the ``index`` into ``wanted`` of its first occurrences. Adjacent suffixes
    in sort order are compared by a 64-bit prefix hash, which avoids shuffling the prefixes themselves.
    """

    def pad_block(block: Arrays) -> Arrays:
        # Pad so that every suffix requested at any level has a full depth of defined bytes.
        return {
            "symbols": np.pad(block["data"], (0, 3 * depth + 9)),
            "wanted": block["wanted"],
        }

    def pack_byte_triples(_: int, block: Arrays) -> Arrays:
        # Three packed bytes already form an order-preserving name.
        level = pad_block(block)
        first, second, third = (
            column.astype(np.uint32) for column in _sampled_triples(level)
        )
        return _build_next_level(first << 16 | second << 8 | third, level)

    def add_suffix_keys(sample_ranks: np.ndarray, _: Arrays, block: Arrays) -> Arrays:
        passthrough = {name: block[name] for name in ("data", "wanted", "doc_id")}
        return {**passthrough, **_suffix_keys(sample_ranks, pad_block(block))}

    size = (
        blocks_to_df(
            lambda _, block: [[len(pad_block(block)["symbols"])]], "size long", strings
        )
        .groupBy()
        .sum()
        .first()[0]
    )
    sample_rate = min(
        1.0,
        _OVERSAMPLING * _BYTES_PER_ENTRY / strings.blocking.block_bytes,
        _MAX_SAMPLES / size,
    )
    names = map_blocks(pack_byte_triples, strings).stored(scratch)
    suffixes = _rank_suffixes(
        _JobContext(depth, sample_rate, scratch), names, 3, add_suffix_keys, strings
    )

    def get_prefixes(block: Arrays, index: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(block["data"], (0, depth)), depth
        )
        return windows[block["wanted"][index]].view(f"S{depth}")[:, 0]

    def sample_prefixes(
        block: Arrays, sample_indices: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        return get_prefixes(block, sample_indices(len(block["wanted"])))[:, None]

    # Range-partition the final merge by prefix, so equal prefixes always land in the same partition.
    bounds = np.sort(
        _sample_sort_keys(suffixes, sample_rate, sample_prefixes).view(f"S{depth}")
    )[_OVERSAMPLING::_OVERSAMPLING]
    splitters = strings.table.sparkSession.sparkContext.broadcast(bounds)

    def partition_by_range(_: int, block: Arrays) -> tuple[np.ndarray, Arrays]:
        entries = {name: block[name] for name in (*_SUFFIX_KEYS, "doc_id")}
        entries["index"] = np.arange(len(block["wanted"]))
        entries["prefix"] = hash_spans(
            block["data"], block["wanted"], np.full(len(block["wanted"]), depth)
        )
        earliest_idx = _earliest_per_prefix(entries)
        partition_ids = np.searchsorted(
            splitters.value, get_prefixes(block, earliest_idx)
        )
        return partition_ids, {
            name: values[earliest_idx] for name, values in entries.items()
        }

    def route_to_source_blocks(_: int, entries: Arrays) -> tuple[np.ndarray, Arrays]:
        earliest_idx = np.sort(_earliest_per_prefix(entries))
        return entries["sender"][earliest_idx], {
            "index": entries["index"][earliest_idx]
        }

    return shuffle_entries(
        route_to_source_blocks,
        strings.count,
        shuffle_entries(partition_by_range, len(bounds) + 1, suffixes),
    )


def _rank_suffixes(
    job: _JobContext,
    level: Blocks,
    width: int,
    finalize: Callable[..., Arrays],
    parent: Blocks,
) -> Blocks:
    """Rank a level's ``wanted`` suffixes for its ``parent`` level. Each symbol represents ``width`` bytes."""
    num_symbols = -(-job.depth // width)

    def get_leading_symbols(block: Arrays) -> Columns:
        return [
            block["symbols"].take(block["wanted"] + offset, mode="clip")
            for offset in range(num_symbols)
        ]

    if num_symbols <= _DIRECT_SYMBOLS:
        blocks = level
        sort_spec = _SortSpec(num_symbols, get_leading_symbols, dense_ranks)
    else:
        names = _sample_sort(
            job, level, _SortSpec(3, _sampled_triples, dense_ranks), _build_next_level
        )
        blocks = _rank_suffixes(
            job,
            names,
            3 * width,
            lambda ranks, _, block: _suffix_keys(ranks, block),
            level,
        )
        job.scratch.release(level.table)
        sort_spec = _SortSpec(len(_SUFFIX_KEYS), itemgetter(*_SUFFIX_KEYS), _merge)
    result = _sample_sort(job, blocks, sort_spec, finalize, parent)
    job.scratch.release(blocks.table)
    return result


def _sampled_triples(level: Arrays) -> Columns:
    """Return the triples at positions 1 modulo 3, followed by those at 2 modulo 3."""
    num_triples = len(level["symbols"]) // 3
    symbols = np.pad(level["symbols"], (0, 2))
    return [
        np.concatenate([symbols[phase + offset :: 3][:num_triples] for phase in (1, 2)])
        for offset in range(3)
    ]


def _next_samples(level: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Map each requested suffix's next positions at 1 and 2 modulo 3 to indices in the string of names."""
    starts = level["wanted"]
    return (starts + 1) // 3, starts // 3 + len(level["symbols"]) // 3


def _build_sample_mask(level: Arrays) -> np.ndarray:
    mask = np.zeros(len(level["symbols"]), bool)
    mask[np.concatenate(_next_samples(level))] = True
    return mask


def _build_next_level(names: np.ndarray, level: Arrays) -> Arrays:
    return {"symbols": names, "wanted": np.flatnonzero(_build_sample_mask(level))}


def _suffix_keys(sample_ranks: np.ndarray, level: Arrays) -> Arrays:
    """Build the sort keys needed to compare a requested suffix with any other."""
    starts = level["wanted"]
    symbols = level["symbols"]
    rank_idx = np.cumsum(_build_sample_mask(level)) - 1
    phase = (starts % 3).astype(np.uint8)
    rank1, rank2 = (sample_ranks[rank_idx[sample]] for sample in _next_samples(level))
    return dict(
        zip(
            _SUFFIX_KEYS,
            (phase, symbols[starts], symbols[starts + 1] * (phase != 1), rank1, rank2),
        )
    )


def _merge(
    phase: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    rank1: np.ndarray,
    rank2: np.ndarray,
) -> np.ndarray:
    """Compute dense ranks for suffixes of all three phases by counting the sampled suffixes preceding each."""
    sampled = phase != 0
    num_preceding = np.zeros(len(phase), np.int64)
    unsampled_ranks = np.zeros(len(phase), np.int64)

    def count_preceding(ranks: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(np.bincount(ranks[mask], minlength=len(ranks)))[ranks]

    ranks = dense_ranks(np.where(phase == 1, rank1, rank2)[sampled])
    num_preceding[sampled] = count_preceding(ranks, sampled[sampled])
    rank_after_one = np.where(sampled, rank2, rank1)
    rank_after_two = np.where(sampled, rank1, rank2)
    for comparable, keys in (
        (phase != 2, (first, rank_after_one)),
        (phase != 1, (first, second, rank_after_two)),
    ):
        ranks = dense_ranks(*(key[comparable] for key in keys))
        num_preceding[~sampled] += count_preceding(ranks, sampled[comparable])[
            ~sampled[comparable]
        ]
        unsampled_ranks[~sampled] = ranks[~sampled[comparable]]
    return dense_ranks(num_preceding * 2 + sampled, unsampled_ranks)


def _earliest_per_prefix(entries: Arrays) -> np.ndarray:
    """Return the index of the earliest entry in each run of equal prefixes, in suffix order."""
    order = np.argsort(_merge(*(entries[name] for name in _SUFFIX_KEYS)))
    is_run_start = run_start_mask(entries["prefix"][order])
    return order[
        argmin_by_group(
            np.cumsum(is_run_start) - 1,
            is_run_start.sum(),
            entries["doc_id"][order],
            entries["index"][order],
        )
    ]


def _sample_sort_keys(
    blocks: Blocks, sample_rate: float, sampler: Callable[..., np.ndarray]
) -> np.ndarray:
    """Collect the keys that ``sampler`` draws from each block, as bytes. They only affect partition balance."""

    def sample_block(block_id: int, block: Arrays) -> list:
        rng = np.random.default_rng(block_id)
        rows = sampler(
            block, lambda n: rng.integers(max(n, 1), size=rng.binomial(n, sample_rate))
        )
        return [[rows.tobytes()] if len(rows) else []]

    return Texts.of(
        blocks_to_df(sample_block, "rows binary", blocks).toArrow()["rows"].sort()
    ).data


def _columns_to_dict(columns: Columns) -> Arrays:
    return {str(i): column for i, column in enumerate(columns)}


def _sample_sort(
    job: _JobContext,
    blocks: Blocks,
    sort_spec: _SortSpec,
    finalize: Callable[..., Arrays],
    *side_inputs: Blocks,
) -> Blocks:
    """Rank entries globally with a sample sort and store ``finalize(ranks, block, *side_inputs)`` for each block.

    Each block deduplicates its entries before shuffling them to the range partitions that rank them.
    """
    _, key_fn, rank_fn = sort_spec

    def sample_keys(
        block: Arrays, sample_indices: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        columns = key_fn(block)
        indices = sample_indices(len(columns[0]))
        return np.stack([column[indices] for column in columns], axis=1, dtype=np.int64)

    samples = (
        _sample_sort_keys(blocks, job.sample_rate, sample_keys)
        .view(np.int64)
        .reshape(-1, sort_spec.columns)
        .T
    )
    splitter_idx = np.argsort(rank_fn(*samples), kind="stable")[
        _OVERSAMPLING::_OVERSAMPLING
    ]
    splitters = blocks.table.sparkSession.sparkContext.broadcast(
        [column[splitter_idx] for column in samples]
    )

    def rank_locally(
        block: Arrays,
    ) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray]:
        columns = key_fn(block)
        ranks = rank_fn(*map(np.concatenate, zip(columns, splitters.value)))
        local_ranks, bounds = np.split(ranks, [len(columns[0])])
        return (
            columns,
            local_ranks,
            np.sort(bounds),
            np.bincount(local_ranks, minlength=1) > 0,
        )

    def partition_by_range(_: int, block: Arrays) -> tuple[np.ndarray, Arrays]:
        columns, local_ranks, bounds, present = rank_locally(block)
        unique_idx = argmin_by_group(local_ranks, len(present))[present]
        return np.searchsorted(bounds, local_ranks[unique_idx]), _columns_to_dict(
            [column[unique_idx] for column in columns]
        )

    def rank_partition(partition_id: int, entries: Arrays) -> Arrays:
        return {
            "rank": partition_id << 32
            | rank_fn(*(values for name, values in entries.items() if name != "sender"))
        }

    def apply_global_ranks(
        _: int, block: Arrays, replies: Arrays, *side_blocks: Arrays
    ) -> Arrays:
        _, local_ranks, _, present = rank_locally(block)
        return finalize(
            replies["rank"][(np.cumsum(present) - 1)[local_ranks]], block, *side_blocks
        )

    ranks = reply_to_senders(
        rank_partition,
        shuffle_entries(partition_by_range, len(splitter_idx) + 1, blocks),
    )
    return map_blocks(apply_global_ranks, blocks, ranks, *side_inputs).stored(
        job.scratch
    )

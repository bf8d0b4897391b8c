"""Group and join entries that are too small and numerous to store as Spark rows, such as one per token.

One row per token costs about 50 bytes and a microsecond in every shuffle. As in block matrix algorithms,
documents are instead hash-partitioned into blocks of a few megabytes, and all entries from one block to one
key shard are shuffled as a single row of packed arrays. Every step is a ``groupBy(address).applyInArrow`` with
a deterministic function, so Spark can safely retry any task. Blocks pre-aggregate to one entry per key before
the shuffle, which avoids hot keys.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakemap.llm.arrays import (
    dense_ranks,
    argmin_by_group,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from wakemap.llm.batches import tune_allocator, freeze_gc_once
from wakemap.llm.packing import Arrays, pack, unpack
from wakemap.llm.scratch import Scratch
from wakemap.llm.texts import Texts

_PACKED_SCHEMA = "address long, origin long, data binary"
# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 64
_RUN_COLUMNS = ("run_address", "run_sender", "run_length")


class BlockConfig(NamedTuple):
    """Block partitioning settings. A task needs about 50 times ``block_bytes`` of memory.

    A block writes to at most ``fan_out`` addresses. Wider shuffles use multiple hops, so rows stay
    large regardless of the number of blocks.
    """

    block_bytes: int = 4 << 20
    fan_out: int = 512


class Blocks(NamedTuple):
    """Packed arrays for addresses in ``[0, count)``. For shuffle output, ``senders`` is the number of source blocks."""

    table: DataFrame
    count: int
    blocking: BlockConfig
    senders: int = 0

    def stored(self, scratch: Scratch) -> "Blocks":
        return self._replace(table=scratch.store(self.table, packed=True))


def build_document_blocks(
    docs: DataFrame, prepare: Callable[[pa.Table], Arrays], blocking: BlockConfig
) -> Blocks:
    """Hash-partition documents into blocks and apply ``prepare`` to each block's rows, sorted by ``doc_id``."""
    total_bytes = docs.selectExpr(
        f"nvl(sum(nvl(octet_length(text), 0) + {_ROW_BYTES}L), 0)"
    ).first()[0]
    num_blocks = total_bytes // blocking.block_bytes + 1
    schema = _arrow_schema(_PACKED_SCHEMA)

    def build_block(rows: pa.Table) -> pa.Table:
        tune_allocator()
        address = rows["address"][0].as_py()
        return pa.table(
            [[address], [address], [pack(prepare(rows.sort_by("doc_id")))]],
            schema=schema,
        )

    addressed_df = docs.withColumn("address", pmod(xxhash64("doc_id"), lit(num_blocks)))
    return Blocks(
        addressed_df.groupBy("address").applyInArrow(build_block, _PACKED_SCHEMA),
        num_blocks,
        blocking,
    )


def text_arrays(rows: pa.Table) -> Arrays:
    """Convert documents to block arrays: ``doc_id``, plus the text bytes as ``data`` and ``offsets``."""
    texts = Texts.of(rows["text"])
    return {
        "doc_id": rows["doc_id"].to_numpy().astype(np.int64),
        "data": texts.data,
        "offsets": texts.offsets,
    }


def blocks_to_df(
    step: Callable[..., Iterable], schema: str, *inputs: Blocks
) -> DataFrame:
    """Build a DataFrame from the columns ``step(address, *arrays)`` returns, given each input's arrays at that address.

    Shuffled entries are ordered by ``sender`` and keep their send order within each sender.
    """
    arrow_schema = _arrow_schema(schema)
    shuffled_flags = [bool(blocks.senders) for blocks in inputs]

    def apply_step(rows: pa.Table) -> pa.Table:
        tune_allocator()
        freeze_gc_once()
        parts = (
            rows.filter(pc.equal(rows["input"], index))
            for index in range(len(shuffled_flags))
        )
        arrays = [
            _unpack_received(part) if shuffled else unpack(part["data"][0].as_py())
            for part, shuffled in zip(parts, shuffled_flags)
        ]
        return pa.table(
            list(step(rows["address"][0].as_py(), *arrays)), schema=arrow_schema
        )

    def apply_step_per_row(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from apply_step(pa.table(batch.slice(row, 1))).to_batches()

    tagged_df = reduce(
        DataFrame.union,
        (blocks.table.withColumn("input", lit(i)) for i, blocks in enumerate(inputs)),
    )
    if shuffled_flags == [False]:
        return tagged_df.mapInArrow(apply_step_per_row, schema)
    return tagged_df.groupBy("address").applyInArrow(apply_step, schema)


def map_blocks(step: Callable[..., Arrays], *inputs: Blocks) -> Blocks:
    """Apply ``step`` at each address and pack the resulting arrays into new blocks."""
    table = blocks_to_df(
        lambda address, *arrays: ([address], [address], [pack(step(address, *arrays))]),
        _PACKED_SCHEMA,
        *inputs,
    )
    return Blocks(table, inputs[0].count, inputs[0].blocking)


def replicate(blocks: Blocks, replica_counts: np.ndarray) -> Blocks:
    """Copy block ``i`` to ``replica_counts[i]`` consecutive addresses so its work can be split across them."""
    source_addresses = parent_indices(lengths_to_offsets(replica_counts))
    spark = blocks.table.sparkSession
    replicas_df = spark.createDataFrame(
        pa.table(
            {"address": source_addresses, "copy": np.arange(len(source_addresses))}
        )
    )
    table = blocks.table.join(broadcast(replicas_df), "address").selectExpr(
        "copy AS address", "origin", "data"
    )
    return Blocks(table, len(source_addresses), blocks.blocking)


def shuffle_entries(
    step: Callable[..., tuple[np.ndarray, Arrays]], num_addresses: int, *inputs: Blocks
) -> Blocks:
    """Shuffle entries by address. ``step`` returns each entry's address in ``[0, num_addresses)``, then the columns."""
    blocking = inputs[0].blocking
    span, radix = _plan_route(num_addresses, blocking.fan_out)

    def pack_first_hop(sender: int, *arrays: Arrays) -> Iterable:
        destinations, columns = step(sender, *arrays)
        starts, lengths = runs(destinations)
        run_metadata = (
            destinations[starts].astype(np.int64),
            np.full(len(starts), sender),
            lengths,
        )
        return _pack_by_address_range(
            {**columns, **dict(zip(_RUN_COLUMNS, run_metadata))}, span, sender
        )

    table = _relay(blocks_to_df(pack_first_hop, _PACKED_SCHEMA, *inputs), span, radix)
    return Blocks(table, num_addresses, blocking, inputs[0].count)


def shuffle_by_key(
    step: Callable[..., Arrays], num_shards: int, *inputs: Blocks
) -> Blocks:
    """Range-partition entries into shards by ``key``, an unsigned 64-bit hash. Keys must be sorted ascending."""

    def assign_shards(address: int, *arrays: Arrays) -> tuple[np.ndarray, Arrays]:
        entries = step(address, *arrays)
        return (entries["key"] >> 32) * np.uint64(num_shards) >> 32, entries

    return shuffle_entries(assign_shards, num_shards, *inputs)


def reply_to_senders(
    respond: Callable[..., Arrays], requests: Blocks, *side_inputs: Blocks
) -> Blocks:
    """Send one response per entry back to its sender. Requests sent in address order get responses in that order."""

    def build_responses(
        address: int, asked: Arrays, *side_arrays: Arrays
    ) -> tuple[np.ndarray, Arrays]:
        return asked["sender"], (
            respond(address, asked, *side_arrays) if len(asked["sender"]) else {}
        )

    return shuffle_entries(build_responses, requests.senders, requests, *side_inputs)


def is_shared(_: int, asked: Arrays) -> Arrays:
    """Flag entries whose ``key`` is duplicated, either across blocks or within one (marked by ``again``)."""
    key_ranks = dense_ranks(asked["key"])
    return {"shared": (np.bincount(key_ranks) > 1)[key_ranks] | asked["again"]}


def earliest_entry(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """For each entry, return the index of its group's first entry by ``sort_keys``. ``group_ids`` must be dense."""
    return argmin_by_group(group_ids, group_ids.max(initial=-1) + 1, *sort_keys)[
        group_ids
    ]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _plan_route(num_addresses: int, fan_out: int) -> tuple[int, int]:
    """Return the number of addresses per row on the first hop, and the radix by which each hop splits a range.

    A relay merges rows from ``radix`` origins. That is roughly one sender's load only if every hop uses the same
    radix: if the first hop split just two ways, a relay would receive half of everything its origins sent.
    """
    hops, radix = 1, 1
    while fan_out**hops < num_addresses:
        hops += 1
    while radix**hops < num_addresses:
        radix += 1
    return radix ** (hops - 1), radix


def _relay(table: DataFrame, span: int, radix: int) -> DataFrame:
    """Merge rows from adjacent origins and split their ranges of ``span`` addresses until each row has one address."""
    if span == 1:
        return table
    schema = _arrow_schema(_PACKED_SCHEMA)

    def repack(rows: pa.Table) -> pa.Table:
        tune_allocator()
        return pa.table(
            list(
                _pack_by_address_range(
                    _joined(rows), span // radix, rows["team"][0].as_py()
                )
            ),
            schema=schema,
        )

    origin_groups = table.withColumn("team", expr(f"origin div {radix}")).groupBy(
        "address", "team"
    )
    return _relay(
        origin_groups.applyInArrow(repack, _PACKED_SCHEMA), span // radix, radix
    )


def _joined(rows: pa.Table) -> dict[str, np.ndarray]:
    parts = [unpack(data) for data in rows.sort_by("origin")["data"].to_pylist()]
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _sort_runs(entries: Arrays, by: str) -> Arrays:
    if (np.diff(entries[by]) >= 0).all():
        return entries
    run_order = np.argsort(entries[by], kind="stable")
    entry_order = concat_ranges(
        lengths_to_offsets(entries["run_length"])[run_order],
        entries["run_length"][run_order],
    )
    return {
        name: values[run_order if name in _RUN_COLUMNS else entry_order]
        for name, values in entries.items()
    }


def _pack_by_address_range(entries: Arrays, span: int, origin: int) -> tuple:
    """Pack entries into one row per range of ``span`` addresses and return the resulting columns."""
    entries = _sort_runs(entries, "run_address")
    range_ids = entries["run_address"] // span
    offsets = lengths_to_offsets(entries["run_length"]).tolist()
    starts, lengths = runs(range_ids)
    packed = [
        pack(
            {
                name: (
                    values[lo:hi]
                    if name in _RUN_COLUMNS
                    else values[offsets[lo] : offsets[hi]]
                )
                for name, values in entries.items()
            }
        )
        for lo, hi in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return range_ids[starts], np.full(len(starts), origin), packed


def _unpack_received(rows: pa.Table) -> Arrays:
    if not len(rows):
        return defaultdict(lambda: np.zeros(0, np.int64))
    entries = _sort_runs(_joined(rows), "run_sender")
    columns = {
        name: values for name, values in entries.items() if name not in _RUN_COLUMNS
    }
    return {
        **columns,
        "sender": np.repeat(entries["run_sender"], entries["run_length"]),
    }

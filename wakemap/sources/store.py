"""Partitioned storage that supports resuming, partial reprocessing, and reads during writes.

Each run writes its partitions to a separate directory, then commits a small manifest listing the
partitions it completed::

    pings/run=20250807T101500123456-9f2c41d0/region=bay/date=2025-08-07/part-*.parquet
    pings/_finished/20250807T101500123456-9f2c41d0.json

Readers take each partition from the latest run that committed it. As a result, an interrupted run has
no visible effect, a committed partition can be empty, and files are never overwritten or deleted. Tables
that must stay consistent share a manifest directory and are committed atomically by a single manifest.
"""

import csv
import io
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wakemap.execution import run_concurrently, create_local_df
from wakemap.functions.literals import is_in, any_of, in_dates, text
from wakemap.sources.folders import Folder

# Values of a table's partition keys, with dates in ISO format.
PartitionValues = tuple[str, ...]
# Approximate maximum number of rows that a task sorts and writes when row counts are known.
ROWS_PER_WRITE = 500_000

_RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"


def generate_run_id(after: Iterable[str] = ()) -> str:
    """Return a unique, time-ordered run ID that sorts after the given IDs even if the clock moved backwards."""
    previous_timestamps = (
        datetime.strptime(run_id.split("-")[0], _RUN_TIMESTAMP_FORMAT).replace(
            tzinfo=UTC
        )
        for run_id in after
    )
    timestamp = max(
        [
            datetime.now(UTC),
            *(previous + timedelta(microseconds=1) for previous in previous_timestamps),
        ]
    )
    return f"{timestamp.strftime(_RUN_TIMESTAMP_FORMAT)}-{uuid.uuid4().hex[:8]}"


def build_partition_filter(
    keys: Sequence[str], partitions: Iterable[PartitionValues]
) -> str:
    """Build a compact SQL predicate matching the partitions, using ranges for a final key named ``date``."""
    if len(keys) == 1:
        values = sorted({value for (value,) in partitions})
        return (
            in_dates("date", map(date.fromisoformat, values))
            if keys[0] == "date"
            else is_in(keys[0], values)
        )
    suffixes_by_prefix = defaultdict(set)
    for prefix, *suffix in partitions:
        suffixes_by_prefix[prefix].add(tuple(suffix))
    prefixes_by_suffixes = defaultdict(list)
    for prefix, suffixes in sorted(suffixes_by_prefix.items()):
        prefixes_by_suffixes[frozenset(suffixes)].append(prefix)
    return any_of(
        f"{is_in(keys[0], prefixes)} AND {build_partition_filter(keys[1:], suffixes)}"
        for suffixes, prefixes in prefixes_by_suffixes.items()
    )


def count_rows_by_partition(
    df: DataFrame, keys: Sequence[str]
) -> dict[PartitionValues, int]:
    """Return the row count of each non-empty partition."""
    return {
        tuple(map(str, partition)): row_count
        for *partition, row_count in df.groupBy(*keys).count().collect()
    }


def repartition_for_write(
    df: DataFrame,
    keys: Sequence[str],
    sizes: Mapping[PartitionValues, int] | None = None,
) -> DataFrame:
    """Repartition for a write by ``keys``: small partitions get one or two files, skewed ones several of even size.

    Each write task sorts all its rows. The rebalance hint sizes tasks by compressed bytes and cannot split a single
    map task's shuffle block. So when the row counts in ``sizes`` are known and large, partitions are assigned
    consecutive row ranges, which are split evenly across tasks. The counts only affect row placement: an incorrect
    or missing count never drops rows.
    """
    total_rows = sum(sizes.values()) if sizes else 0
    if total_rows <= ROWS_PER_WRITE:
        return df.hint("rebalance", *keys)
    num_tasks = math.ceil(total_rows / ROWS_PER_WRITE)
    partitions = sorted(
        partition for partition, row_count in sizes.items() if row_count
    )
    offsets = accumulate((sizes[partition] for partition in partitions), initial=0)
    row_ranges = [
        (list(partition), offset, sizes[partition])
        for partition, offset in zip(partitions, offsets)
    ]
    row_ranges = create_local_df(
        df.sparkSession, row_ranges, "_unit array<string>, _start bigint, _size bigint"
    )
    # Include the Spark partition ID in the salt so that identical rows from different input partitions are spread too.
    salted_df = df.selectExpr(
        "*",
        f"array({', '.join(f'string(`{key}`)' for key in keys)}) AS _unit",
        "xxhash64(spark_partition_id(), *) AS _draw",
    )
    task_id = expr(
        f"int((nvl(_start, 0) + pmod(_draw, nvl(_size, {total_rows}))) * {num_tasks} DIV {total_rows})"
    )
    assigned_df = salted_df.join(broadcast(row_ranges), "_unit", "left").select(
        *df.columns, task_id.alias("_task")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")


def _parse_column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class PartitionedTable:
    """A Parquet table partitioned by ``keys``, with commits tracked per partition.

    ``joint`` is the shared manifest directory for runs that commit this table together with others.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        joint: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.name = root.rpartition("/")[2]
        self.schema = schema
        self.keys = tuple(keys)
        self.joint = joint
        self.columns = _parse_column_names(schema)
        self._units_of: dict[str, list[PartitionValues]] = {}

    @cached_property
    def _records(self) -> list[Folder]:
        return [
            Folder(self.spark, path)
            for path in (f"{self.root}/_finished", self.joint)
            if path
        ]

    def runs(self) -> dict[str, list[PartitionValues]]:
        """Map each committed run ID to its partitions, oldest run first."""
        for folder in self._records:
            for file_name in folder.names():
                run_id = file_name.removesuffix(".json")
                if file_name != run_id and run_id not in self._units_of:
                    manifest = json.loads(folder.read_text(file_name))
                    partitions = (
                        manifest.get(self.name, [])
                        if isinstance(manifest, dict)
                        else manifest
                    )
                    self._units_of[run_id] = [
                        tuple(partition) for partition in partitions
                    ]
        return {
            run_id: partitions
            for run_id, partitions in sorted(self._units_of.copy().items())
            if partitions
        }

    def finished(self) -> dict[PartitionValues, str]:
        """Map each committed partition to the latest run that committed it."""
        return {
            partition: run_id
            for run_id, partitions in self.runs().items()
            for partition in partitions
        }

    def next_run(self) -> str:
        """Generate a run ID that sorts after all committed runs."""
        return generate_run_id(self.runs())

    def pending(
        self, partitions: Iterable[PartitionValues], force: bool = False
    ) -> list[PartitionValues]:
        """Return the given partitions that are not yet committed, or all of them if ``force`` is set."""
        committed = {} if force else self.finished()
        return [partition for partition in partitions if partition not in committed]

    def holders(
        self, partitions: Iterable[PartitionValues] | None = None
    ) -> tuple[list[str], str]:
        """Return the latest run IDs for the given partitions (default: all) and a predicate selecting their current rows."""
        run_by_partition = self.finished()
        partitions_by_run = defaultdict(list)
        for partition in (
            run_by_partition.keys()
            if partitions is None
            else run_by_partition.keys() & set(partitions)
        ):
            partitions_by_run[run_by_partition[partition]].append(partition)
        predicate = any_of(
            f"run = {text(run_id)} AND {build_partition_filter(self.keys, run_partitions)}"
            for run_id, run_partitions in partitions_by_run.items()
        )
        return list(partitions_by_run), predicate

    def read(self, partitions: Iterable[PartitionValues] | None = None) -> DataFrame:
        """Read the given partitions (default: all), skipping any that are not committed."""
        run_ids, predicate = self.holders(partitions)
        if not run_ids:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, run string").option(
            "basePath", self.root
        )
        return (
            reader.parquet(*map(self.run_folder, run_ids))
            .filter(predicate)
            .selectExpr(*self.columns)
        )

    def write(
        self,
        df: DataFrame,
        partitions: Sequence[PartitionValues],
        run_id: str | None = None,
        sizes: Mapping[PartitionValues, int] | None = None,
    ) -> str:
        """Stage the partitions as a new run and return its ID. Readers cannot see the run until it is committed.

        The optional row counts in ``sizes`` limit the size of write tasks; see :func:`repartition_for_write`.
        """
        run_id = run_id or self.next_run()
        repartitioned_df = repartition_for_write(
            df.filter(build_partition_filter(self.keys, partitions)).selectExpr(
                *self.columns
            ),
            self.keys,
            sizes,
        )
        repartitioned_df.write.partitionBy(*self.keys).parquet(self.run_folder(run_id))
        return run_id

    def publish(self, run_id: str, partitions: Sequence[PartitionValues]) -> None:
        """Atomically commit a run's partitions. Those with no rows in the run become empty."""
        self._records[0].create_text(f"{run_id}.json", json.dumps(sorted(partitions)))

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[PartitionValues],
        sizes: Mapping[PartitionValues, int] | None = None,
    ) -> None:
        """Replace the given partitions by writing and committing a new run."""
        self.publish(self.write(df, partitions, sizes=sizes), partitions)

    def run_folder(self, run_id: str) -> str:
        """Return the directory containing a run's partitions."""
        return f"{self.root}/run={run_id}"

    def superseded(self) -> list[str]:
        """Return the directories of runs whose partitions have all been replaced, for a retention job to delete."""
        active_run_ids = set(self.finished().values())
        return [
            self.run_folder(run_id)
            for run_id in self.runs()
            if run_id not in active_run_ids
        ]


def overwrite_partitions_atomically(
    tables: Sequence[PartitionedTable],
    dfs: Sequence[DataFrame],
    partitions: Sequence[PartitionValues],
    counted: bool = False,
) -> None:
    """Write the same partitions to tables that share a ``joint`` manifest directory, and commit them atomically.

    Set ``counted`` to size the write tasks by counting rows first. Use it only for inputs that are cheap to read twice.
    """
    (manifest_dir,), spark = {table.joint for table in tables}, tables[0].spark
    run_id = generate_run_id(run_id for table in tables for run_id in table.runs())

    def write_table(table: PartitionedTable, df: DataFrame) -> None:
        table.write(
            df,
            partitions,
            run_id,
            count_rows_by_partition(df, table.keys) if counted else None,
        )

    run_concurrently(
        spark,
        *(
            partial(write_table, table, df)
            for table, df in zip(tables, dfs, strict=True)
        ),
    )
    Folder(spark, manifest_dir).create_text(
        f"{run_id}.json",
        json.dumps({table.name: sorted(partitions) for table in tables}),
    )


class Ledger:
    """An append-only CSV audit log with one directory per run.

    If ``table`` is given, only runs committed to that table are visible, so interrupted runs are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        table: PartitionedTable | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.table = table
        self.columns = _parse_column_names(schema)

    def append(self, run_id: str, entries_df: DataFrame) -> None:
        """Append a run's entries, all with the same ``ran_at`` timestamp (UTC, second precision)."""
        entries_df.selectExpr(f"{text(_utc_now_iso())} AS ran_at", *self.columns).hint(
            "rebalance"
        ).write.csv(
            f"{self.root}/run={run_id}",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def append_rows(self, run_id: str, entries: Iterable[Sequence]) -> None:
        """Append a few in-memory entries like :meth:`append`, but without running a Spark job."""
        buffer, ran_at = io.StringIO(), _utc_now_iso()
        rows = [("ran_at", *self.columns), *((ran_at, *entry) for entry in entries)]
        csv.writer(buffer, lineterminator="\n").writerows(rows)
        Folder(self.spark, f"{self.root}/run={run_id}").create_text(
            "entries.csv", buffer.getvalue()
        )

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the entries of the given runs (default: all), including the ``ran_at`` and ``run`` columns."""
        schema = f"ran_at timestamp, {self.schema}, run string"
        available_run_ids = {
            name.removeprefix("run=") for name in Folder(self.spark, self.root).names()
        }
        available_run_ids &= (
            self.table.runs().keys() if self.table else available_run_ids
        )
        paths = [
            f"{self.root}/run={run_id}"
            for run_id in sorted(
                available_run_ids
                if run_ids is None
                else available_run_ids.intersection(run_ids)
            )
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.option("basePath", self.root).csv(
            paths, schema=schema, header=True, escape='"'
        )

    def current(self, partitions: Iterable[PartitionValues] | None = None) -> DataFrame:
        """Read the entries for the current version of the given table partitions (default: all)."""
        run_ids, predicate = self.table.holders(partitions)
        return self.read(run_ids).filter(predicate)


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")

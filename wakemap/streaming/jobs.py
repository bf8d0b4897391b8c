"""Streaming jobs. Each stores its table and checkpoint under its own root directory and resumes from there."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakemap.execution import BROADCAST_ROWS
from wakemap.functions.literals import text
from wakemap.operators import cleaning
from wakemap.operators.grid import CELL_KEY
from wakemap.settings import Study
from wakemap.sources.schemas import CLEAN_PINGS_SCHEMA
from wakemap.streaming import running
from wakemap.streaming.sinks import CounterTable, UpsertTable


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer and a ``read`` function that returns the output stored so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per interval."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def ingest(reports: DataFrame, study: Study, root: str) -> StreamingJob:
    """Build a job that appends clean pings by region and date. The file sink's log ensures exactly-once output."""
    pings_df = cleaning.clean_pings(reports, study).hint("rebalance", "region", "date")
    table_path = f"{root}/table"
    writer = pings_df.writeStream.format("parquet").partitionBy("region", "date")
    return StreamingJob(
        writer.options(path=table_path, checkpointLocation=f"{root}/checkpoint"),
        lambda: reports.sparkSession.read.schema(CLEAN_PINGS_SCHEMA)
        .parquet(table_path)
        .select(*pings_df.columns),
    )


def _build_upsert_job(
    reports: DataFrame,
    aggregate: running.IncrementalAggregate,
    keys: Sequence[str],
    root: str,
) -> StreamingJob:
    """Build a job that reads each batch once, stores its partial aggregates, and recomputes the affected results."""
    spark = reports.sparkSession
    empty_partials_df = aggregate.tally(spark.createDataFrame([], reports.schema))
    partials_table = CounterTable(
        spark, f"{root}/tallies", empty_partials_df.schema, aggregate.counts
    )
    results_table = UpsertTable(
        spark, f"{root}/table", aggregate.finish(empty_partials_df).schema, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_table.add(aggregate.tally(batch_df), batch_id)
        scope_filter = _build_scope_filter(
            partials_table.newest().select(*aggregate.scope).distinct()
        )
        results_table.upsert(
            aggregate.finish(partials_table.read(scope_filter)), batch_id
        )

    writer = reports.writeStream.foreachBatch(process_batch)
    return StreamingJob(
        writer.option("checkpointLocation", f"{root}/checkpoint"), results_table.read
    )


def _build_scope_filter(scope_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on ``scope_df``. A range predicate on its last column lets scans skip older segments."""
    column, data_type = scope_df.dtypes[-1]
    row_count, min_value, max_value = scope_df.selectExpr(
        "count(*)", f"string(min({column}))", f"string(max({column}))"
    ).first()
    range_predicate = (
        f"{column} BETWEEN CAST({text(min_value)} AS {data_type}) AND CAST({text(max_value)} AS {data_type})"
        if row_count
        else "false"
    )
    lookup_df = broadcast(scope_df) if row_count <= BROADCAST_ROWS else scope_df
    return lambda df: df.filter(range_predicate).join(
        lookup_df, scope_df.columns, "left_semi"
    )


def funnel(reports: DataFrame, study: Study, root: str) -> StreamingJob:
    """Build a job that maintains the ingest funnel per region and day."""
    return _build_upsert_job(
        reports, running.build_funnel_aggregate(study), ("region", "date"), root
    )


def grid_cells(reports: DataFrame, study: Study, root: str) -> StreamingJob:
    """Build a job that maintains the exact density grid per region and window."""
    return _build_upsert_job(reports, running.grid_cells(study), CELL_KEY, root)


def hourly_fleet(reports: DataFrame, study: Study, root: str) -> StreamingJob:
    """Build a job that maintains ping, fix and vessel counts per region and clock hour."""
    return _build_upsert_job(
        reports, running.hourly_fleet(study), ("region", "hour_start"), root
    )


def label_traffic(
    reports: DataFrame, study: Study, class_map_df: DataFrame, root: str
) -> StreamingJob:
    """Build a job that maintains daily commercial traffic counts for each class in a precomputed class map."""
    return _build_upsert_job(
        reports,
        running.label_traffic(study, class_map_df),
        ("region", "date", "label"),
        root,
    )

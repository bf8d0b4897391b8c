"""Export the current pings, grids and classes as plain partitioned Parquet that any tool can read with a glob::

pings/region=bay/date=2025-08-07/part-*.parquet
cells/region=bay/window=august/part-*.parquet
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import run_concurrently, create_local_df, sql, union
from wakemap.functions.literals import text
from wakemap.plans.warehouse import Warehouse
from wakemap.sources.folders import Folder
from wakemap.sources.store import (
    PartitionedTable,
    repartition_for_write,
    generate_run_id,
    count_rows_by_partition,
)

TABLES = ("pings", "cells", "cells_by_type", "cells_by_hour", "cells_classified")
_EXPORT_MARKER = "_exported"
_SUMMARY_SCHEMA = "table_name string, region string, period string, n_rows bigint, pings bigint, vessels bigint"


def export_snapshot(warehouse: Warehouse, output_path: str) -> None:
    """Export the committed rows of :data:`TABLES` to ``output_path``, replacing any previous export.

    Tables are written to a staging folder and then renamed into place, so a glob never matches both old and new files.
    Previous exports are moved to ``_replaced``, never deleted. An existing table folder with no export marker is rejected.
    """
    folder = Folder(warehouse.spark, output_path)
    run_id = generate_run_id()
    if unmanaged_folders := [
        name
        for name in TABLES
        if folder.exists(name) and not folder.exists(f"{name}/{_EXPORT_MARKER}")
    ]:
        raise FileExistsError(
            f"{folder.uri}/{unmanaged_folders[0]} is not part of an export"
        )

    def stage_table(table: PartitionedTable) -> None:
        partition_cols = [
            "window" if key == "window_name" else key for key in table.keys
        ]
        staging_path = f"{output_path}/_drafts/{run_id}-{table.name}"
        df = table.read().withColumnRenamed("window_name", "window")
        repartition_for_write(
            df, partition_cols, count_rows_by_partition(df, partition_cols)
        ).write.partitionBy(*partition_cols).parquet(staging_path)
        Folder(warehouse.spark, staging_path).create_text(_EXPORT_MARKER, run_id)

    tables = (
        warehouse.pings,
        warehouse.cells,
        warehouse.cells_by_type,
        warehouse.cells_by_hour,
        warehouse.classified,
    )
    run_concurrently(
        warehouse.spark, *(partial(stage_table, table) for table in tables)
    )
    for name in TABLES:
        if folder.exists(name):
            folder.move(name, f"_replaced/{run_id}/{name}")
        folder.move(f"_drafts/{run_id}-{name}", name)


def describe_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Return row, ping and vessel counts per partition of an export, reading directly from its Parquet paths."""
    summaries = [create_local_df(spark, [], _SUMMARY_SCHEMA)]
    for name in TABLES:
        if name == "pings":
            data_schema = "mmsi bigint"
            period_col = "date"
            agg_exprs = ("count(*) AS pings", "count(DISTINCT mmsi) AS vessels")
        else:
            data_schema = "pings bigint, vessels bigint"
            period_col = "window"
            agg_exprs = "sum(pings) AS pings", "sum(vessels) AS vessels"
        df = spark.read.schema(
            f"{data_schema}, region string, {period_col} string"
        ).parquet(f"{snapshot_path}/{name}")
        by_partition = df.groupBy(
            *sql(f"{text(name)} AS table_name", "region", f"`{period_col}` AS period")
        )
        summaries.append(by_partition.agg(*sql("count(*) AS n_rows", *agg_exprs)))
    return union(*summaries)

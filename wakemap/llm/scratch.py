"""Intermediate tables written to the cluster's shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode

from wakemap.execution import BROADCAST_ROWS, new_scratch_path
from wakemap.sources.folders import ManagedParquetFolders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLAIN_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}
# Packed rows are about 1 MB and already compressed. Small row groups let readers load only a few at a time.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 2,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


class Scratch:
    """Manage a job's intermediate tables. Deletes only the folders it wrote, on release or on context exit."""

    def __init__(self) -> None:
        self._written: dict[int, tuple[DataFrame, ManagedParquetFolders, str]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, *_ in self._written.values()))

    def store(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Materialize ``df`` as a Parquet table and clean up the shuffle files used to compute it."""
        spark = df.sparkSession
        folder_manager = ManagedParquetFolders(spark)
        path = new_scratch_path(spark, "corpus")
        with _shuffle_cleanup_enabled(spark):
            folder_manager.write(
                df, path, **(_PACKED_WRITE_OPTIONS if packed else _PLAIN_WRITE_OPTIONS)
            )
        table = spark.read.schema(df.schema).parquet(path)
        self._written[id(table)] = table, folder_manager, path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            _, folder_manager, path = self._written.pop(id(table))
            folder_manager.remove(path)


def materialize_result(df: DataFrame, packed: bool = False) -> DataFrame:
    """Materialize ``df`` as a table that is not cleaned up, because the job's result is read from it."""
    return Scratch().store(df, packed)


def broadcast_if_small(df: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Each row counts as ``weight_expr`` rows."""
    weighted_count = df.selectExpr(f"nvl(sum({weight_expr}), 0)").first()[0]
    return broadcast(df) if weighted_count <= BROADCAST_ROWS else df


def prepare_for_skew_join(agg_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate by ``key`` to be joined back to rows that may be skewed on that key.

    Spark would otherwise reuse the aggregate's partitioning for the join and be unable to split skewed partitions.
    Passing the join key through a generator forces a new shuffle.
    """
    return agg_df.withColumn(key, explode(array(key)))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

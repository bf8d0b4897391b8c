"""Spark execution helpers: shared scratch storage, checkpointing and size-aware broadcast joins."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakemap.sources.folders import ManagedParquetFolders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# At roughly 100 bytes per row, this caps a broadcast at about 100 MB.
BROADCAST_ROWS = 1_000_000


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors and ensure Spark checkpoints to it.

    The directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="wakemap-")
    scratch_dir = scratch_dir.rstrip("/")
    # SparkContext only reads this config at startup, so a later value must be applied explicitly.
    if f"{urlsplit(scratch_dir).path}/" not in f"{checkpoint_dir}/":
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory so the result survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


class IterationStateStore:
    """Stores the latest state of an iterative job as Parquet in the scratch directory.

    A checkpoint inherits the planner's size estimate, which every join multiplies until the estimate
    itself is too large to compute with. A Parquet round trip resets it to the actual size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own = ManagedParquetFolders(spark)
        self._current = ""

    def write(self, rows: DataFrame) -> DataFrame:
        """Write the new state, delete the previous one and return the new state read from Parquet."""
        path = new_scratch_path(self._spark, "step")
        self._own.write(rows, path)
        self.release()
        self._current = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the current state. Call only when nothing will read it again."""
        self._own.remove(self._current)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so downstream reads benefit from column pruning."""
    return IterationStateStore(rows.sparkSession).write(rows)


def partition_by_size(
    rows: DataFrame, keys: Sequence[str], size: int, per_task: int
) -> DataFrame:
    """Repartition by ``keys``, splitting a workload of ``size`` into tasks of at most roughly ``per_task``.

    Adaptive query execution (AQE) sizes tasks by input bytes, which underestimates the work when rows fan out
    after the shuffle. The partition count is left to AQE only if the workload fits in one task.
    """
    if size <= per_task:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * math.ceil(size / (per_task * parallelism)), *keys
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join's lookup side and add a broadcast hint if it fits within ``BROADCAST_ROWS``.

    A larger lookup is shuffled, and adaptive query execution handles skewed join keys.
    """
    materialized_df = materialize(rows)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], weight: str = "1"
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, using the lookup's measured size to minimize the shuffle.

    ``weight`` is a SQL expression for the size of a lookup row relative to a typical row. If the lookup is too
    large to broadcast but its join keys are not, a broadcast semi join drops unmatched rows before the shuffle.
    """
    materialized_df = materialize(lookup_df)
    row_count, weighted_size = materialized_df.selectExpr(
        "count(*)", f"nvl(sum({weight}), 0)"
    ).first()
    if weighted_size <= BROADCAST_ROWS:
        return rows.join(broadcast(materialized_df), keys)
    if row_count <= BROADCAST_ROWS:
        rows = rows.join(broadcast(materialized_df.select(*keys)), keys, "left_semi")
    return rows.join(materialized_df, keys)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. settings or ledger entries) via Arrow, so reads need no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    On failure, wait for running actions and cancel pending ones.
    """
    pool = ThreadPoolExecutor(at_once or len(actions) or 1)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def union(*tables: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sql(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``agg``."""
    return [expr(expression) for expression in expressions]

"""Merge-on-read sink tables that streaming jobs update on each micro-batch."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakemap.execution import create_local_df, sql
from wakemap.sources.folders import Folder, ManagedParquetFolders

# Number of segments, each spanning the same number of batches, that are compacted into one.
MERGE_WIDTH = 4


class _Segment(NamedTuple):
    """A directory containing the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int
    name: str


class MergedTable:
    """A keyed Parquet table to which each batch appends a segment. ``combine`` builds a column's merge expression.

    Tiered compaction limits both the number of segments a reader opens and how often a row is rewritten.
    A segment is visible only once it is committed, and batches replayed after a restart are ignored.
    Superseded segments written by this instance are deleted at the next compaction, giving readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[str], str],
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = f"{schema.toNullable().toDDL()}, batch_id bigint"
        self.keys = tuple(keys)
        self._merged = [
            f"{combine(column)} AS {column}"
            for column in schema.names
            if column not in keys
        ]
        self._own = ManagedParquetFolders(spark)
        self._superseded: list[_Segment] = []

    def segments(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded by compaction, oldest first."""
        folder = Folder(self.spark, self.root)
        active_segments = []
        all_segments = [
            _Segment(*map(int, name.split("-")[:2]), name)
            for name in folder.names()
            if name[0].isdigit()
        ]
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if (
                not active_segments or segment.last > active_segments[-1].last
            ) and folder.exists(f"{segment.name}/_finished"):
                active_segments.append(segment)
        return active_segments

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch as a new segment. ``df`` must have at most one row per key."""
        active_segments = self.segments()
        if active_segments and active_segments[-1].last >= batch_id:
            return
        # Compact before writing so that the latest batch can always be read on its own.
        while (
            len(active_segments) >= MERGE_WIDTH
            and len(
                {
                    segment.last - segment.first
                    for segment in active_segments[-MERGE_WIDTH:]
                }
            )
            == 1
        ):
            self._own.remove(
                *(f"{self.root}/{segment.name}" for segment in self._superseded)
            )
            active_segments, self._superseded = (
                active_segments[:-MERGE_WIDTH],
                active_segments[-MERGE_WIDTH:],
            )
            compacted_df = self._merge(self._versions(self._superseded))
            active_segments.append(
                self._write(
                    compacted_df, self._superseded[0].first, self._superseded[-1].last
                )
            )
        self._write(df, batch_id, batch_id)

    def newest(self) -> DataFrame:
        """Return the rows added by the latest batch."""
        return self._versions(self.segments()[-1:]).drop("batch_id")

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one merged row per key, optionally applying ``key_filter`` before merging."""
        return self._merge(key_filter(self._versions(self.segments())))

    def _versions(self, segments: Sequence[_Segment]) -> DataFrame:
        paths = [f"{self.root}/{segment.name}" for segment in segments]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(*self.keys).agg(*sql(*self._merged))

    def _write(self, df: DataFrame, first: int, last: int) -> _Segment:
        segment = _Segment(first, last, f"{first}-{last}-{uuid.uuid4().hex[:8]}")
        self._own.write(
            df.selectExpr("*", f"{last}L AS batch_id"), f"{self.root}/{segment.name}"
        )
        Folder(self.spark, f"{self.root}/{segment.name}").create_text("_finished", "")
        return segment


class UpsertTable(MergedTable):
    """A table that keeps the row with the highest batch ID for each key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema, keys, "max_by({}, batch_id)".format)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows changed by a batch."""
        self.add(updates_df, batch_id)


class CounterTable(MergedTable):
    """A table that sums the ``counts`` columns, using all other columns as the key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, counts: Sequence[str]
    ) -> None:
        super().__init__(
            spark,
            root,
            schema,
            [column for column in schema.names if column not in counts],
            "sum({})".format,
        )

"""Checksum registry for downloaded files, stored as ``PATH SHA256`` text lines."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import create_local_df, sql
from wakemap.functions.literals import text
from wakemap.sources.folders import Folder
from wakemap.sources.store import generate_run_id

_ENTRY_PATTERN = text(r"(?U)^\s*([^\s#]\S*)\s+(\S+)\s*\z")


def entries(lines_df: DataFrame) -> DataFrame:
    """Parse each valid ``line`` into ``path`` and ``sha256``, keeping the entry with the highest ``line_no`` per path."""
    return (
        lines_df.filter(f"line RLIKE {_ENTRY_PATTERN}")
        .groupBy(*sql(f"regexp_extract(line, {_ENTRY_PATTERN}, 1) AS path"))
        .agg(
            *sql(
                f"max_by(regexp_extract(line, {_ENTRY_PATTERN}, 2), line_no) AS sha256"
            )
        )
    )


def _create_empty_entries(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], "path string, sha256 string")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read entries from a registry file or directory, returning an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return _create_empty_entries(spark)
    line_order_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    return entries(
        spark.read.text(path).selectExpr(
            f"{line_order_expr} AS line_no", "value AS line"
        )
    )


class ChecksumRegistry:
    """Registry maintained by verification. Each update writes a new version; readers use the latest committed one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def editions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        folder = Folder(self.spark, self.root)
        return [name for name in folder.names() if folder.exists(f"{name}/_finished")]

    def read(self) -> DataFrame:
        """Read the entries of the latest committed version."""
        versions = self.editions()
        return (
            read_entries(self.spark, f"{self.root}/{versions[-1]}")
            if versions
            else _create_empty_entries(self.spark)
        )

    def update(self, entries_df: DataFrame) -> None:
        """Write ``path`` and ``sha256`` as a new version, sorted by path, unless the current one has all the entries."""
        versions = self.editions()
        if versions and entries_df.subtract(self.read()).isEmpty():
            return
        version_path = f"{self.root}/{generate_run_id(versions)}"
        entries_df.orderBy("path").selectExpr("concat(path, ' ', sha256)").write.text(
            version_path
        )
        Folder(self.spark, version_path).create_text("_finished", "")

"""Reader for daily report files: Zstandard-compressed CSV with canonical or legacy headers in any column order.

Spark's CSV source binds columns by position and cannot detect a truncated file without failing the job.
Instead, tasks decompress each file into blocks of lines, and Spark SQL classifies the header,
resolves the column positions, and splits and casts the fields.
All files are read in a single scan, regardless of how many distinct headers they have.
"""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import create_local_df, materialize, sql
from wakemap.functions import planar
from wakemap.functions.literals import text, texts
from wakemap.sources import zstd_files
from wakemap.sources.folders import Folder
from wakemap.sources.schemas import (
    IDENTITY_COLUMNS,
    LEGACY_COLUMNS,
    PING_COLUMNS,
    PING_FIELDS,
    POSITION_COLUMNS,
)

ACCEPTED_SCHEMA_FILTER = "kind IN ('canonical', 'legacy')"

_BYTES_PER_TASK = 64 << 20
_FILE_PATTERN = "ais-????-??-??.csv.zst"
_TIMESTAMP_PATTERN = text(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z")
_INTEGER_PATTERN = text(r"^\s*[+-]?\d+(\.0*)?\s*\z")
_NUMBER_PATTERN = text(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z")
_PLAIN_INTEGER_PATTERN = text(r"^-?\d{1,18}\z")
_PLAIN_NUMBER_PATTERN = text(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z")
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def file_name(date_expr: str) -> str:
    """Return an SQL expression that builds a daily file's name from its date."""
    return f"concat('ais-', string({date_expr}), '.csv.zst')"


def file_date_expr(path_expr: str) -> str:
    """Return an SQL expression that extracts the date from a daily file's path."""
    return f"try_cast(substr({path_expr}, -18, 10) AS date)"


def _to_arrow_uri(folder: Folder) -> str:
    return quote(folder.uri, safe=":/@").replace("s3a://", "s3://", 1)


def list_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the daily files under ``folder``, with their relative ``path``, ``date`` and ``length``.

    Listing is distributed across tasks by feed folder and reads no file contents. Each file is opened later,
    by the task that processes its row.
    """
    uri = _to_arrow_uri(Folder(spark, folder))
    list_entries = partial(zstd_files.list_folders, folder=uri, pattern=_FILE_PATTERN)
    schema = zstd_files.LISTING_SCHEMA
    top_level_entries = create_local_df(spark, [("", None)], schema).mapInArrow(
        partial(list_entries, deep=False), schema
    )
    feeds = top_level_entries.repartition(spark.sparkContext.defaultParallelism, "path")
    files = feeds.mapInArrow(partial(list_entries, deep=True), schema)
    return materialize(files).selectExpr(
        f"{text(uri)} AS folder", "path", f"{file_date_expr('path')} AS date", "length"
    )


def with_version_columns(files: DataFrame) -> DataFrame:
    """Add any missing columns that identify a file version: ``length``, ``sha256`` (as null) and ``date``."""
    defaults = {
        "length": "bigint(length(content))",
        "sha256": "string(NULL)",
        "date": file_date_expr("path"),
    }
    missing_columns = (
        f"{expr} AS {name}"
        for name, expr in defaults.items()
        if name not in files.columns
    )
    return files.selectExpr("*", *missing_columns)


def unpack(files: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to its ``path`` under a new shared folder, and return the folder path."""
    target = Folder(files.sparkSession, folder)
    target.create()
    write_files = partial(zstd_files.save, folder=_to_arrow_uri(target))
    files.select("path", "content").mapInArrow(write_files, "path string").write.format(
        "noop"
    ).mode("append").save()
    return folder


class _FileWorkload:
    """A file listing or table of file contents, with partition counts derived from file count and total size."""

    def __init__(self, files: DataFrame) -> None:
        self._files = with_version_columns(files)
        file_count, total_bytes = self._files.selectExpr(
            "count(*)", "nvl(sum(length), 0)"
        ).first()
        self._shares = max(
            files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        )
        self._tasks = max(min(file_count, self._shares), 1)

    def map(self, func: Callable, schema: str) -> DataFrame:
        """Apply a :mod:`zstd_files` function to the files. Inline ``content`` is processed without a shuffle."""
        if "folder" not in self._files.columns:
            return self._files.select("path", "content").mapInArrow(func, schema)
        repartitioned = self._files.select("path", "folder").repartitionByRange(
            self._tasks, *sql("xxhash64(path)")
        )
        return repartitioned.mapInArrow(func, schema)

    def blocks(self, **options: object) -> DataFrame:
        """Decompress the files into text blocks. A file must be decompressed by one task but can be parsed by many.

        Compressed size is a poor estimate for highly repetitive files, so the blocks are always repartitioned.
        """
        blocks = self.map(
            partial(zstd_files.decompress, **options), zstd_files.BLOCK_SCHEMA
        )
        return blocks.repartition(self._shares, "path", "block_no")


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's ``path`` and the ``sha256`` of its compressed bytes."""
    return _FileWorkload(files).map(zstd_files.digest, "path string, sha256 string")


def _classify_headers(blocks: DataFrame) -> DataFrame:
    """Parse the header into column ``names`` and a schema ``kind``, preferring canonical if both layouts match."""
    kind_expr = f"""CASE WHEN names IS NULL THEN 'unreadable'
        WHEN size(array_except({texts(PING_COLUMNS)}, names)) = 0 THEN 'canonical'
        WHEN size(array_except({texts(LEGACY_COLUMNS)}, names)) = 0 THEN 'legacy'
        ELSE 'unknown' END"""
    blocks_with_names = blocks.selectExpr(
        "* EXCEPT (header)", "split(string(header), ',') AS names"
    )
    return blocks_with_names.selectExpr("*", f"{kind_expr} AS kind")


def read_line_blocks(
    files: DataFrame,
    block_bytes: int = zstd_files.BLOCK_BYTES,
    boxes: Sequence[planar.Box] | None = None,
) -> DataFrame:
    """Read each file's non-empty data ``lines`` in blocks, with ``path``, ``names`` and ``kind``.

    Most of a national feed lies outside any study region. If ``boxes`` is given, lines that are definitely
    outside every bounding box are dropped and counted in ``screened_out``.
    """
    prefilter = (
        None
        if boxes is None
        else zstd_files.BoundingBoxPrefilter(boxes, POSITION_COLUMNS)
    )
    blocks = _FileWorkload(files).blocks(block_bytes=block_bytes, screen=prefilter)
    return _classify_headers(blocks).selectExpr(
        "* EXCEPT (block)", r"array_remove(split(string(block), '\n'), '') AS lines"
    )


def audit_file_schemas(files: DataFrame) -> DataFrame:
    """Return each file's schema ``kind`` and column count, plus missing and unexpected columns for unknown headers."""

    def column_list_expr(names_expr: str) -> str:
        return f"if(kind = 'unknown', array_join(sort_array({names_expr}), ','), NULL)"

    missing = column_list_expr(f"array_except({texts(PING_COLUMNS)}, names)")
    unexpected = column_list_expr(
        f"array_except(names, {texts(PING_COLUMNS + IDENTITY_COLUMNS)})"
    )
    headers = _FileWorkload(files).map(
        partial(zstd_files.decompress, headers_only=True), zstd_files.BLOCK_SCHEMA
    )
    return _classify_headers(headers.filter("block_no = 0")).selectExpr(
        "path",
        "kind",
        "array_size(names) AS n_columns",
        f"{missing} AS missing",
        f"{unexpected} AS unexpected",
    )


def _split_csv_expr(line: str) -> str:
    """Return an SQL expression that splits a CSV line. Only the few lines with quotes need regex extraction."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {text(f'((?:{_QUOTED_FIELD_PATTERN})?[^,]*),')}, 1)"
    unquoted = f"""replace(regexp_replace(piece, {text("^" + _QUOTED_FIELD_PATTERN)}, '$1'), '""', '"')"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, piece -> if(piece LIKE '"%', {unquoted}, piece)),
        split({line}, ','))"""


def _parse_field_expr(field: str, data_type: str) -> str:
    """Return an SQL expression that casts a field to ``data_type``, or to null if it is empty, missing or malformed."""
    return {
        "bigint": f"if({field} RLIKE {_INTEGER_PATTERN}, try_cast(substring_index({field}, '.', 1) AS bigint), NULL)",
        "double": f"if({field} RLIKE {_NUMBER_PATTERN}, try_cast({field} AS double), NULL)",
        "timestamp_ntz": f"if({field} RLIKE {_TIMESTAMP_PATTERN}, try_cast({field} AS timestamp_ntz), NULL)",
        "string": f"nullif({field}, '')",
    }[data_type]


def _with_column_positions(blocks: DataFrame) -> DataFrame:
    """Add ``date`` and the canonical columns' 1-based positions (``places``), and clear rejected files' ``lines``."""
    expected_columns = (
        f"if(kind = 'legacy', {texts(LEGACY_COLUMNS)}, {texts(PING_COLUMNS)})"
    )
    return blocks.selectExpr(
        *(
            "path",
            f"{file_date_expr('path')} AS date",
            "block_no",
            "kind",
            "screened_out",
        ),
        f"transform({expected_columns}, name -> int(array_position(names, name))) AS places",
        f"if({ACCEPTED_SCHEMA_FILTER}, lines, array()) AS lines",
    )


def _parse_lines(lines: DataFrame, *passthrough: str) -> DataFrame:
    columns = (
        f"{_parse_field_expr(f'get(fields, places[{index}] - 1)', data_type)} AS {name}"
        for index, (name, _, data_type) in enumerate(PING_FIELDS)
    )
    return lines.selectExpr(
        *passthrough, "places", f"{_split_csv_expr('line')} AS fields"
    ).selectExpr(*passthrough, *columns)


def parse_reports(blocks: DataFrame) -> DataFrame:
    """Parse each line of the accepted files into ``path``, ``date`` and the typed canonical columns."""
    lines = _with_column_positions(blocks).selectExpr(
        "path", "date", "places", "explode_outer(lines) AS line"
    )
    return _parse_lines(lines.filter("line IS NOT NULL"), "path", "date")


def parse_reports_with_stats(blocks: DataFrame) -> DataFrame:
    """Parse reports like :func:`parse_reports`, attaching read statistics to each block's first row.

    That row holds the block's line count in ``rows_raw``. An empty block yields a row of null fields with
    ``is_line`` false. ``opens_file`` marks the first row of each file, for reporting on files and their ``kind``.
    """
    is_first_row = "nvl(line_no, 0) = 0"
    lines = (
        _with_column_positions(blocks)
        .selectExpr("*", "size(lines) + screened_out AS block_lines")
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (line_no, line)")
        .selectExpr(
            "*",
            f"block_no = 0 AND {is_first_row} AS opens_file",
            f"if({is_first_row}, block_lines, 0) AS rows_raw",
        )
        .selectExpr("*", "line IS NOT NULL AS is_line")
    )
    return _parse_lines(
        lines, "path", "date", "kind", "opens_file", "rows_raw", "is_line"
    )


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Return the non-empty value count and the narrowest type that fits all values, per file and column."""
    # Bitmask of the types a value is compatible with; an integer is also a valid double.
    type_mask = f"""CASE WHEN value IS NULL THEN NULL
        WHEN value RLIKE {_PLAIN_INTEGER_PATTERN} THEN 3
        WHEN value RLIKE {_PLAIN_NUMBER_PATTERN} THEN 2
        WHEN {_parse_field_expr("value", "timestamp_ntz")} IS NOT NULL THEN 4
        ELSE 0 END"""
    narrowest_type = (
        "decode(bit_and(fits), 3, 'BIGINT', 2, 'DOUBLE', 4, 'TIMESTAMP', 'VARCHAR')"
    )
    return (
        blocks.selectExpr("path", "names", "explode_outer(lines) AS line")
        .selectExpr("path", "names", f"{_split_csv_expr('line')} AS fields")
        .selectExpr(
            "path", "fields", "posexplode(names) AS (column_index, column_name)"
        )
        .selectExpr(
            "* EXCEPT (fields)", "nullif(get(fields, column_index), '') AS value"
        )
        .selectExpr("* EXCEPT (value)", f"{type_mask} AS fits")
        .groupBy("path", "column_index", "column_name")
        .agg(*sql("count(fits) AS filled", f"{narrowest_type} AS inferred_type"))
    )

"""Helpers for building small test datasets and comparing results."""

from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakemap import Region, Study, StudyWindow
from wakemap.sources import schemas

TABLES = {
    "position_reports": schemas.POSITION_REPORTS_SCHEMA,
    "raw_files": schemas.RAW_FILES_SCHEMA,
    "hash_registry": schemas.HASH_REGISTRY_SCHEMA,
    "chart_files": schemas.CHART_FILES_SCHEMA,
    "transit_pixels": schemas.TRANSIT_PIXELS_SCHEMA,
    "vessel_types": schemas.VESSEL_TYPES_SCHEMA,
    "study_regions": schemas.STUDY_REGIONS_SCHEMA,
    "study_windows": schemas.STUDY_WINDOWS_SCHEMA,
}

MONDAY = date(2025, 3, 3)
BAY = Region("bay", 10.0, 50.0, 11.0, 51.0)
DOCKS = Region("docks", 10.4, 50.4, 10.6, 50.6, 10)
WEEK = StudyWindow("week", MONDAY, date(2025, 3, 9))
NEXT_WEEK = StudyWindow("0310", date(2025, 3, 10), date(2025, 3, 16))
STUDY = Study((BAY, DOCKS), (WEEK, NEXT_WEEK))


def report(**overrides) -> dict:
    """Build a valid position report for a synthetic cargo ship, by default inside BAY and outside DOCKS."""
    return {
        "mmsi": 200000001,
        "base_date_time": datetime(2025, 3, 3, 12),
        "longitude": 10.2,
        "latitude": 50.2,
        "sog": 10.0,
        "cog": 90.0,
        "heading": 90,
        "vessel_type": 70,
        "status": 0,
        "length": 200,
        "width": 30,
        "draft": 9.5,
        "transceiver": "A",
        "file_date": MONDAY,
    } | overrides


def arrow_table(rows, schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples using a DDL schema."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def reports(spark, rows) -> DataFrame:
    return create_df(spark, rows, schemas.POSITION_REPORTS_SCHEMA).withColumnRenamed(
        "file_date", "date"
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write each table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the folder's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(values) -> list:
    exact = [
        (value is None, value)
        for value in values
        if not isinstance(value, float) and value is not None
    ]
    return [
        repr(exact),
        [round(value, 6) for value in values if isinstance(value, float)],
        repr(values),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.selectExpr(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match in any order, comparing doubles within a relative or absolute tolerance."""
    actual, expected = (
        collect_records(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])
    left, right = (
        sorted(([row[name] for name in columns] for row in side), key=_sort_key)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))

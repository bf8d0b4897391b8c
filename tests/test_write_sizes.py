"""Tests that sort and write tasks stay bounded in size regardless of table partition size."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    MONDAY,
    STUDY,
    assert_same,
    create_df,
    report,
    reports,
    collect_sorted_tuples,
)
from wakemap.operators import classify, layers
from wakemap.plans import gridding, ingest, labelling, maps, snapshot
from wakemap.plans.warehouse import Warehouse
from wakemap.sources import store

LIMIT = 100
# Hash partitioning is not perfectly even, so a task may exceed the target row count.
LIMIT_WITH_TOLERANCE = 1.5 * LIMIT
# Synthetic data: 600 vessels, each in its own cell, skewed towards one day.
ROWS = [
    report(
        mmsi=200000000 + n,
        longitude=10.01 + n % 30 * 0.03,
        latitude=50.01 + n // 30 * 0.015,
        file_date=MONDAY + timedelta(days=7 * (n % 10 == 0)),
    )
    for n in range(600)
]


def rows_per_task(folder) -> list[int]:
    """Count the rows written by each task, using the task number in the part file names."""
    row_counts = Counter()
    for path in Path(folder).rglob("part-*.parquet"):
        row_counts[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return list(row_counts.values())


@pytest.fixture(scope="module")
def usual(spark, tmp_path_factory):
    """Build a baseline warehouse for the study with the default task sizes."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("usual"))
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    gridding.build_grids(warehouse, STUDY)
    labelling.classify_grids(warehouse, STUDY)
    return warehouse


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_WRITE", LIMIT)
    monkeypatch.setattr(gridding, "ROWS_PER_WRITE", LIMIT)


def test_snapshot_export_limits_rows_per_task(spark, usual, small_tasks, tmp_path):
    snapshot.export_snapshot(usual, str(tmp_path))
    for table in (
        usual.pings,
        usual.cells,
        usual.cells_by_type,
        usual.cells_by_hour,
        usual.classified,
    ):
        assert max(rows_per_task(tmp_path / table.name)) <= LIMIT_WITH_TOLERANCE
        exported_df = spark.read.schema(
            table.schema.replace("window_name", "window")
        ).parquet(str(tmp_path / table.name))
        assert_same(
            exported_df.withColumnRenamed("window", "window_name"), table.read()
        )


@pytest.mark.parametrize(
    "sizes", [None, {}, {("a",): 1000}, {("a",): 1, ("b",): 0, ("gone",): 500}]
)
def test_repartition_preserves_rows_with_wrong_or_missing_sizes(
    spark, small_tasks, sizes
):
    df = create_df(
        spark,
        [(name, n % 3 or None) for name in ("a", "b", None) for n in range(9)],
        "name string, n int",
    )
    assert collect_sorted_tuples(
        store.repartition_for_write(df, ["name"], sizes)
    ) == collect_sorted_tuples(df)


def test_repartition_balances_identical_rows_from_many_partitions(spark, small_tasks):
    df = spark.range(0, 4 * LIMIT, 1, LIMIT).selectExpr("'a' AS name")
    task_row_counts = Counter(
        collect_sorted_tuples(
            store.repartition_for_write(
                df, ["name"], store.count_rows_by_partition(df, ["name"])
            ),
            "spark_partition_id()",
        )
    )
    assert (
        len(task_row_counts) == 4
        and max(task_row_counts.values()) <= LIMIT_WITH_TOLERANCE
    )


def test_ping_and_grid_writes_limit_rows_per_task(spark, usual, small_tasks, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    gridding.build_grids(warehouse, STUDY)
    for name in ("pings", *gridding.GRID_TABLES):
        assert max(rows_per_task(tmp_path / name)) <= LIMIT_WITH_TOLERANCE
        assert_same(getattr(warehouse, name).read(), getattr(usual, name).read())


def test_single_grid_write_limits_rows_per_task(spark, usual, small_tasks, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    gridding.build_grids(
        warehouse,
        STUDY,
        tables=["cells"],
        source=gridding.OnDemandPings(reports(spark, ROWS), STUDY),
    )
    assert max(rows_per_task(warehouse.cells.root)) <= LIMIT_WITH_TOLERANCE
    assert_same(warehouse.cells.read(), usual.cells.read())


def test_cell_merge_and_classification_limit_rows_per_task(
    spark, usual, small_tasks, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    captured_dfs = []
    original_strata = classify.strata
    warehouse.cells, warehouse.cells_by_type = usual.cells, usual.cells_by_type
    monkeypatch.setattr(labelling, "ROWS_PER_MERGE", LIMIT)
    monkeypatch.setattr(
        classify,
        "strata",
        lambda cells, by_type: captured_dfs.append(by_type)
        or original_strata(cells, by_type),
    )
    labelling.classify_grids(warehouse, STUDY)
    assert (
        max(
            Counter(
                collect_sorted_tuples(
                    classify.commercial_stratum(captured_dfs[0]), "spark_partition_id()"
                )
            ).values()
        )
        <= LIMIT_WITH_TOLERANCE
    )
    assert max(rows_per_task(warehouse.classified.root)) <= LIMIT_WITH_TOLERANCE
    assert_same(warehouse.classified.read(), usual.classified.read())


def test_layer_write_limits_rows_per_task(spark, usual, small_tasks, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.cells, warehouse.classified = usual.cells, usual.classified
    maps.build_layers(warehouse, STUDY)
    assert max(rows_per_task(warehouse.layers.root)) <= LIMIT_WITH_TOLERANCE
    assert_same(
        warehouse.layers.read(),
        layers.map_layers(usual.cells.read(), usual.classified.read()),
    )

"""Tests for query plan properties that affect performance and reliability at scale."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import BAY, STUDY, create_df, report, reports, collect_sorted_tuples
from wakemap import Region, execution
from wakemap.functions.codebook import Codebook
from wakemap.operators import cleaning, grid, hexindex, rankings, raster, scope, spatial
from wakemap.plans import ingest
from wakemap.plans.warehouse import Warehouse
from wakemap.queries import charts, density, files, intake, transits, vessels
from wakemap.queries.traffic import TrafficDataset

JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's full query plan as text, with AQE disabled."""

    def get_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_cleaning_and_indexing_run_in_scan_stage(spark, tiny_folder, explain):
    plan = explain(
        TrafficDataset(spark, tiny_folder).commercial_cell_pings.select(*grid.CELL_KEY)
    )
    (pushed_filters,), (read_schema,) = re.findall(
        r"PushedFilters: .*", plan
    ), re.findall(r"ReadSchema: .*", plan)
    assert all(
        column in pushed_filters
        for column in ("file_date", "longitude", "sog", "mmsi", "In(vessel_type")
    )
    assert "base_date_time" not in read_schema and "heading" not in read_schema
    assert not re.search("Exchange|Join|Python|Arrow", plan)


@pytest.mark.parametrize("regions", [1, scope.INLINE_LIMIT, 32, 300])
def test_grid_codegen_stays_under_jit_method_size_limit(
    spark, tiny_folder, explain, regions
):
    dataset = TrafficDataset(spark, tiny_folder)
    study_regions = tuple(
        Region(f"r{n}", n / 2, 0, n / 2 + 1, 1, 15 - n % 16) for n in range(regions)
    )
    dataset.study = replace(dataset.study, regions=study_regions)
    cells_df = grid.grid(dataset.cell_pings, dataset.study, "category")
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(cells_df, "codegen")),
            )
        )
        < JVM_COMPILE_LIMIT
    )
    assert not re.search("NestedLoop|Cartesian", explain(cells_df))


def test_cell_filter_does_not_inline_index_expression(spark, tiny_folder, explain):
    pings_df = TrafficDataset(spark, tiny_folder).indexed_pings
    assert len(explain(pings_df.filter("cell = 1"))) < 1.1 * len(explain(pings_df))


def test_chart_layer_filter_is_pushed_down_before_parsing(spark, tiny_folder, explain):
    plan = explain(
        TrafficDataset(spark, tiny_folder).features.filter(
            "layer = 'land' AND geometry_type = 'Polygon'"
        )
    )
    assert "EqualTo(layer,land)" in plan
    assert plan.count('{"document":') == 1


def test_top_cells_applies_window_group_limit_before_shuffle(
    spark, tiny_folder, explain
):
    dataset = TrafficDataset(spark, tiny_folder)
    assert "row_number(), 10, Partial" in explain(
        rankings.top_cells(grid.grid(dataset.cell_pings, dataset.study))
    )


@pytest.mark.parametrize("others", [0, 2 * scope.INLINE_LIMIT])
def test_ingest_funnel_scans_reports_once(spark, tiny_folder, explain, others):
    study = replace(
        STUDY,
        regions=(
            BAY,
            *(Region(f"far{n}", -n - 2, 0, -n - 1, 1) for n in range(others)),
        ),
    )
    assert (
        explain(
            cleaning.ingest_health(TrafficDataset(spark, tiny_folder).reports, study)
        ).count("ReadSchema")
        == 1
    )
    counts_df = cleaning.ingest_funnel(
        reports(spark, [report(), report(sog=None), report(latitude=None)]), study
    )
    assert collect_sorted_tuples(counts_df, *cleaning.FUNNEL_COUNTS) == [
        (3, 0, 0)
    ] * others + [(3, 2, 1)]


def test_pings_are_preaggregated_before_window_expansion(spark, tiny_folder, explain):
    downstream, upstream = explain(
        density.grid_cells_by_type(spark, tiny_folder), "simple"
    ).rsplit("HashAggregate", 1)
    assert (
        "window_name" in downstream
        and "_split" in downstream
        and "window_name" not in upstream
        and "_split" not in upstream
    )


def test_grid_partition_count_scales_with_preaggregated_rows_and_windows(
    spark, explain, monkeypatch
):
    def get_partition_counts(num_pings: int, num_windows: int) -> list[int]:
        study = replace(
            STUDY,
            windows=tuple(
                replace(STUDY.windows[0], name=f"w{n}") for n in range(num_windows)
            ),
        )
        reports_df = reports(
            spark, [report(mmsi=200000000 + n) for n in range(num_pings)]
        )
        (cells_df,) = grid.grids(
            grid.index_pings(cleaning.clean_pings(reports_df, study), study),
            study,
            [()],
        )
        assert (
            collect_sorted_tuples(cells_df, "vessels", "pings")
            == [(num_pings, num_pings)] * num_windows
        )
        return [
            int(count)
            for count in re.findall(
                r"(\d+)\), REPARTITION_BY_NUM", explain(cells_df, "simple")
            )
        ]

    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(grid, "TALLIES_PER_TASK", 10)
    assert get_partition_counts(5, 1) == []
    assert get_partition_counts(10 * cores, 1) == [2 * cores] * 2
    assert get_partition_counts(15 * cores, 2) == [6 * cores] * 2


def test_preaggregation_scales_partitions_and_avoids_hot_cell_skew(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(grid, "PINGS_PER_TASK", 50)
    for num_pings in (100 * cores, 300 * cores):
        reports_df = reports(
            spark, [report(mmsi=200000000 + n) for n in range(num_pings)]
        ).repartition(num_pings // 25)
        counts_df = grid.compute_tallies(
            grid.index_pings(cleaning.clean_pings(reports_df, STUDY), STUDY),
            STUDY,
            pings=num_pings,
        )
        counts_df = execution.materialize(counts_df)
        pings_per_partition = (
            counts_df.selectExpr("spark_partition_id() AS task", "pings")
            .groupBy("task")
            .sum("pings")
            .collect()
        )
        assert counts_df.rdd.getNumPartitions() == num_pings // 50
        assert sum(count for _, count in pings_per_partition) == 2 * num_pings
        assert max(count for _, count in pings_per_partition) <= 2 * 5 * 50


def test_per_partition_preaggregation_produces_same_grids(spark, explain, monkeypatch):
    reports_df = reports(
        spark, [report(mmsi=200000000 + n % 7, sog=float(n % 4)) for n in range(40)]
    ).repartition(5)
    indexed_df = grid.index_pings(cleaning.clean_pings(reports_df, STUDY), STUDY)
    splits = [(), ("category",), ("hour",)]
    expected = [
        sorted(cells_df.collect()) for cells_df in grid.grids(indexed_df, STUDY, splits)
    ]
    monkeypatch.setattr(grid, "PINGS_PER_TASK", 10)
    assert [
        sorted(cells_df.collect()) for cells_df in grid.grids(indexed_df, STUDY, splits)
    ] == expected
    (cells_df,) = grid.grids(indexed_df, STUDY, [()])
    assert re.search(
        r"_origin#\d+, \d+\), REPARTITION_BY_NUM", explain(cells_df, "simple")
    )
    assert "ENSURE_REQUIREMENTS" not in explain(cells_df, "simple")
    assert set(collect_sorted_tuples(cells_df, *grid.METRICS)) == {(7, 40, 1.5, 1.5)}


def test_cell_bounds_are_pushed_down_to_raster_scan(spark, tiny_folder, explain):
    dataset = TrafficDataset(spark, tiny_folder)
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            explain(raster.sample(dataset.commercial, dataset.transit_pixels)),
        )
    )
    assert all(
        f"{bound}ThanOrEqual({axis}," in pushed_filters
        for bound in ("Greater", "Less")
        for axis in ("px", "py")
    )


def test_only_features_near_a_cell_are_tiled(spark, tiny_folder, monkeypatch):
    ports_df = TrafficDataset(spark, tiny_folder).features.filter(
        "geometry_type = 'Point'"
    )
    captured_dfs = []
    tile_features = spatial.tile_features
    monkeypatch.setattr(
        spatial,
        "tile_features",
        lambda df, size: captured_dfs.append(df) or tile_features(df, size),
    )
    position = collect_sorted_tuples(
        ports_df, "parts[0][0][0].lon + 0.008", "parts[0][0][0].lat"
    )[:1]
    cell_df = hexindex.with_cell(
        create_df(spark, position, "longitude double, latitude double"), "8"
    )
    assert not spatial.footprint_distances(cell_df, ports_df, 0.008).isEmpty()
    assert captured_dfs[0].count() < ports_df.count() / 2


def test_covering_boxes_contain_all_points_and_respect_inline_limit(spark):
    points = [
        (float(x), float(y)) for x in range(-179, 180, 23) for y in range(-89, 90, 31)
    ]
    boxes = scope.covering_boxes(
        create_df(spark, [*points, (None, None)], "x double, y double"),
        "x",
        "y",
        "x",
        "y",
        360,
    )
    assert len(boxes) <= scope.INLINE_LIMIT
    assert all(
        any(
            west <= x <= east and south <= y <= north
            for west, south, east, north in boxes
        )
        for x, y in points
    )


@pytest.mark.parametrize("names", [3, 300])
def test_codebook_rejects_unknown_name_regardless_of_size(spark, names):
    codebook = Codebook(["region"], {"region": [f"r{n}" for n in range(names)]})
    assert (
        len(
            collect_sorted_tuples(
                create_df(spark, [("r1",), (None,)], "region string"), codebook.pack()
            )
        )
        == 2
    )
    with pytest.raises(PySparkException, match="region is not in the study"):
        create_df(spark, [("elsewhere",)], "region string").selectExpr(
            codebook.pack()
        ).collect()


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (charts.ports_in_bbox, "chart_files study_regions"),
        (transits.raster_clip, "transit_pixels study_regions"),
        (files.verify_raw_files, "raw_files hash_registry study_windows"),
        (vessels.vessel_type_conflicts, "position_reports vessel_types"),
        (intake.ingest_funnel, "position_reports study_regions study_windows"),
        (density.grid_cells_by_hour, "position_reports study_regions study_windows"),
    ],
)
def test_query_reads_only_required_tables(spark, tiny_folder, tmp_path, query, tables):
    for name in tables.split():
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_folder}/{name}.parquet")
    assert not query(spark, str(tmp_path)).isEmpty()


def test_reading_selected_partitions_uses_partition_pruning(
    spark, tiny_folder, explain
):
    dataset = TrafficDataset(spark, tiny_folder)
    warehouse = Warehouse.scratch(spark)
    ingested_partitions = ingest.ingest_reports(
        warehouse, dataset.reports, dataset.study
    )
    (partition_filters,) = re.findall(
        r"PartitionFilters: .*", explain(warehouse.pings.read(ingested_partitions[-1:]))
    )
    assert all(key in partition_filters for key in ingested_partitions[-1])


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, explain, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", limit)
    lookup_df = execution.broadcast_if_small(
        create_df(spark, [(1,), (2,), (3,)], "n int")
    )
    assert ("strategy=broadcast" in explain(lookup_df, "extended")) == broadcast


def test_materialization_uses_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get(
        execution.CHECKPOINT_DIR_KEY, None
    ) or execution.get_scratch_dir(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(execution.CHECKPOINT_DIR_KEY, str(tmp_path))
    try:
        assert (
            execution.materialize(spark.range(3)).count()
            == execution.materialize_as_parquet(spark.range(3)).count()
            == 3
        )
    finally:
        spark.conf.set(execution.CHECKPOINT_DIR_KEY, original_dir)
    assert list(tmp_path.glob("*/rdd-*")) and list(tmp_path.glob("step-*/*.parquet"))


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))

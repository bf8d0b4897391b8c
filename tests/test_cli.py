"""Tests for running pipeline stages from the CLI with a settings file and a directory of daily files."""

import json

import pytest

from tests.support import collect_sorted_tuples
from tests.test_daily_files import CANONICAL_HEADER, LINE, compress_lines
from wakemap.cli import main
from wakemap.plans.warehouse import Warehouse

SETTINGS = """
windows.first = { start = 2025-03-03, end = 2025-03-04 }
windows.second = { start = 2025-03-05, end = 2025-03-05 }
regions.bay.bbox = [10, 50, 11, 51]
"""


def test_full_run_then_refresh_with_late_arriving_file(spark, tmp_path):
    (tmp_path / "study.toml").write_text(SETTINGS)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day in (3, 5):
        (landing_dir / f"ais-2025-03-0{day}.csv.zst").write_bytes(
            compress_lines(CANONICAL_HEADER, LINE)
        )
    warehouse = Warehouse(spark, tmp_path / "out")
    common_args = [
        "--settings",
        str(tmp_path / "study.toml"),
        "--warehouse",
        warehouse.root,
    ]

    main(["all", "--landing", str(landing_dir), *common_args])
    assert collect_sorted_tuples(warehouse.differences.read(), "va", "vb") == [(1, 1)]

    (landing_dir / "ais-2025-03-04.csv.zst").write_bytes(
        compress_lines(CANONICAL_HEADER, LINE.replace("200000001", "200000002"))
    )
    main(["ingest", "--landing", str(landing_dir), *common_args])
    main(["refresh", *common_args])
    assert collect_sorted_tuples(warehouse.differences.read(), "va", "vb") == [(2, 1)]
    assert (
        collect_sorted_tuples(warehouse.layers.read(), "window_name", "vessels")
        == [("first", 2)] * 4 + [("second", 1)] * 4
    )

    main(["export", "--output", str(tmp_path / "maps"), *common_args])
    (overview,) = (tmp_path / "maps").glob("overviews/region=bay/part-*")
    assert [
        json.loads(line)["properties"]["label"]
        for line in overview.read_text().splitlines()
    ] == ["shipping lane"]

    main(["ask", "grid_totals", "--save", str(tmp_path / "totals"), *common_args])
    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    assert collect_sorted_tuples(totals_df, "window_name", "total_pings") == [
        ("first", 2),
        ("second", 1),
    ]
    main(["snapshot", "--target", str(tmp_path / "plain"), *common_args])
    assert len(list(tmp_path.glob("plain/pings/region=bay/date=*/*.parquet"))) == 3


def test_invalid_settings_exit_with_error_message(tmp_path, capsys):
    (tmp_path / "study.toml").write_text(SETTINGS.replace("[10, 50", "[12, 50"))
    with pytest.raises(SystemExit):
        main(
            [
                "grid",
                "--settings",
                str(tmp_path / "study.toml"),
                "--warehouse",
                str(tmp_path / "out"),
            ]
        )
    assert "region bay: box" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, tiny_folder, tmp_path, capsys):
    main(["list"])
    assert "ports_in_bbox" in capsys.readouterr().out
    main(
        [
            "query",
            "ports_in_bbox",
            "--data",
            tiny_folder,
            "--output",
            str(tmp_path / "ports"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "ports")).isEmpty()

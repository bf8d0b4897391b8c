"""Tests for reading daily files. The corrupt files and malformed values are synthetic."""

import hashlib
import random
import re
from datetime import datetime

import pytest
import zstandard

from tests import brute_force
from tests.support import (
    BAY,
    DOCKS,
    assert_same,
    create_df,
    read_table,
    collect_records,
    collect_sorted_tuples,
)
from wakemap.operators.scope import assign_regions
from wakemap.queries import files as file_queries
from wakemap.sources import daily_files, schemas, zstd_files
from wakemap.sources.schemas import LEGACY_COLUMNS, PING_COLUMNS

CANONICAL_HEADER = ",".join(PING_COLUMNS)
LINE = "200000001,2025-03-03 12:00:00,10.2,50.2,10.0,90.0,90,70,0,200,30,9.5,A"


def compress_lines(*lines: str, end: str = "\n") -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(
        end.join(lines).encode()
    )


def random_position_lines(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        LINE.replace("10.2,50.2", f"{rng.uniform(9, 12):.1f},{rng.uniform(49, 52):.1f}")
        for _ in range(count)
    ]


CONTENTS = {
    "plain": compress_lines(CANONICAL_HEADER, LINE, LINE, "", ""),
    "legacy": compress_lines(
        ",".join(LEGACY_COLUMNS[::-1]),
        ",".join(LINE.split(",")[::-1]),
        "",
        "",
        end="\r\n",
    ),
    "both": compress_lines(
        f"{','.join(LEGACY_COLUMNS)},{CANONICAL_HEADER}", "," * 13 + LINE
    ),
    "quoted": compress_lines(
        f"vessel_name,{CANONICAL_HEADER}",
        f'"Ærø, ""the"" 2nd",{LINE}',
        f'5" gun,{LINE[:-1]}"A,""B"""',
        f'"",{LINE}',
    ),
    "ragged": compress_lines(
        CANONICAL_HEADER,
        "200000001,,10.5",
        f"{LINE},surplus,fields",
        ",",
        " ",
        CANONICAL_HEADER,
    ),
    "dirty": compress_lines(
        CANONICAL_HEADER,
        "n/a,2025-03-09T02:30:00,1e1,+50.5,.5,NaN,511.0,511.5,-3,1234567890123456789,1f,2d, b",
        "1.,2025-02-30 00:00:00,10,50,n/a,,,,,,,,",
        "1,2025-03-03,10,50,1,,,,,,,,",
    ),
    "two frames": compress_lines(CANONICAL_HEADER, LINE[:20])
    + compress_lines(LINE[20:], LINE),
    "long": compress_lines(CANONICAL_HEADER, *random_position_lines(500), end="\r\n"),
    "header only": compress_lines(CANONICAL_HEADER),
    "shouting": compress_lines(
        CANONICAL_HEADER.replace("sog", "SOG").replace("cog", " cog") + ",imo", LINE
    ),
    "lacking": compress_lines(CANONICAL_HEADER.replace(",draft", ""), LINE),
    "foreign": compress_lines("foo,bar", "1,2"),
    "cut short": compress_lines(CANONICAL_HEADER, *random_position_lines(5000))[:-200],
    "no checksum": compress_lines(CANONICAL_HEADER, LINE)[:-2],
    "junk behind": compress_lines(CANONICAL_HEADER, LINE) + b"junk",
    "not zstd": b"<html>404</html>",
    "no text": compress_lines(),
    "no bytes": b"",
}
FILES = [
    {"path": f"{name}/ais-2025-03-03.csv.zst", "content": content}
    for name, content in CONTENTS.items()
]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("files") / "land ing")
    return daily_files.list_daily_files(
        spark,
        daily_files.unpack(
            create_df(spark, FILES, schemas.RAW_FILES_SCHEMA), landing_dir
        ),
    )


def expected_probe_results(raw_files: list[dict]) -> list[dict]:
    type_checks = {
        "BIGINT": re.compile(r"-?[0-9]{1,18}").fullmatch,
        "DOUBLE": re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?").fullmatch,
        "TIMESTAMP": lambda value: brute_force.typed(value, "timestamp_ntz"),
    }
    expected = []
    for file in raw_files:
        if lines := brute_force.read_file_lines(file["content"]):
            records = brute_force.read_file_records(file["content"])
            for index, name in enumerate(lines[0].split(",")):
                values = [record[name] for record in records if record.get(name)]
                inferred_type = next(
                    (
                        dtype
                        for dtype, check in type_checks.items()
                        if values and all(map(check, values))
                    ),
                    "VARCHAR",
                )
                column_info = {
                    "path": file["path"],
                    "column_index": index,
                    "column_name": name,
                }
                expected.append(
                    column_info
                    | {"filled": len(values), "inferred_type": inferred_type}
                )
    return expected


def test_lists_and_checksums_all_files_including_empty_ones(files):
    expected = sorted(
        (file["path"], hashlib.sha256(file["content"]).hexdigest()) for file in FILES
    )
    assert collect_sorted_tuples(daily_files.compute_checksums(files)) == expected


def test_missing_file_fails_job_instead_of_being_rejected(files):
    missing_files_df = files.selectExpr(
        "* EXCEPT (path)", "concat('gone/', path) AS path"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        daily_files.audit_file_schemas(missing_files_df).collect()


def test_unpack_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    traversal_df = create_df(
        spark, [("../ais-2025-03-03.csv.zst", b"x")], schemas.RAW_FILES_SCHEMA
    )
    with pytest.raises(FileExistsError):
        daily_files.unpack(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="points outside"):
        daily_files.unpack(traversal_df, str(tmp_path / "new"))


def test_schema_audit_requires_exact_column_names(files):
    audit = {
        row.pop("path").split("/")[0]: tuple(row.values())
        for row in collect_records(daily_files.audit_file_schemas(files))
    }
    assert {name: row[0] for name, row in audit.items()} == {
        n: brute_force.detect_file_format(c) for n, c in CONTENTS.items()
    }
    assert audit["legacy"] == ("legacy", 13, None, None)
    assert audit["both"] == ("canonical", 26, None, None)
    assert audit["shouting"] == ("unknown", 14, "cog,sog", " cog,SOG")
    assert audit["lacking"] == ("unknown", 12, "draft", "")
    assert audit["foreign"] == ("unknown", 2, ",".join(sorted(PING_COLUMNS)), "bar,foo")
    for name in (
        "cut short",
        "no checksum",
        "junk behind",
        "not zstd",
        "no text",
        "no bytes",
    ):
        assert audit[name] == ("unreadable", None, None, None)


@pytest.mark.parametrize("block_bytes", [7, 1000, 1 << 20])
def test_parsing_matches_csv_reader_regardless_of_block_size(files, block_bytes):
    parsed_df = daily_files.parse_reports(
        daily_files.read_line_blocks(files, block_bytes)
    )
    assert_same(parsed_df, brute_force.parse_reports(FILES))


def test_malformed_values_become_null_and_timestamps_are_not_shifted(files):
    parsed_df = daily_files.parse_reports(daily_files.read_line_blocks(files)).filter(
        "transceiver = ' b'"
    )
    timestamp = datetime(2025, 3, 9, 2, 30)
    expected = (
        None,
        timestamp,
        10.0,
        50.5,
        0.5,
        None,
        511,
        None,
        -3,
        1234567890123456789,
        None,
        None,
        " b",
    )
    assert collect_sorted_tuples(parsed_df, *PING_COLUMNS) == [expected]


def test_large_file_is_parsed_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    skewed_files = [
        file for file in FILES if file["path"].split("/")[0] in ("long", "plain")
    ]
    parsed_df = daily_files.parse_reports(
        daily_files.read_line_blocks(
            create_df(spark, skewed_files, schemas.RAW_FILES_SCHEMA), 1000
        )
    )
    assert_same(parsed_df, brute_force.parse_reports(skewed_files))
    assert (
        len(
            set(
                collect_sorted_tuples(
                    parsed_df.filter("path LIKE 'long%'"), "spark_partition_id()"
                )
            )
        )
        > 1
    )


def test_prefilter_keeps_reports_in_bbox_and_counts_all_raw_rows(files):
    unfiltered_df = daily_files.parse_reports(daily_files.read_line_blocks(files))
    prefiltered_df = daily_files.parse_reports_with_stats(
        daily_files.read_line_blocks(files, 5000, [BAY.box, DOCKS.box])
    )
    assert_same(
        assign_regions(prefiltered_df.select(unfiltered_df.columns), [BAY, DOCKS]),
        assign_regions(unfiltered_df, [BAY, DOCKS]),
    )
    assert collect_sorted_tuples(
        prefiltered_df, "sum(rows_raw)", "count_if(opens_file)"
    ) == [(unfiltered_df.count(), len(FILES))]
    assert prefiltered_df.count() < unfiltered_df.count() / 3


@pytest.mark.parametrize(
    "odd_lines",
    [
        [""],
        ["", f"{LINE}\r{LINE}"],
        [LINE[:-1] + '"', LINE + '"'],
        ["1,2"],
        [LINE.replace("10.2", "ten")],
    ],
    ids=["blank", "stray return", "open quote", "ragged", "not a number"],
)
def test_prefilter_passes_through_blocks_it_cannot_parse_reliably(odd_lines):
    prefilter = zstd_files.BoundingBoxPrefilter([BAY.box], schemas.POSITION_COLUMNS)
    header = CANONICAL_HEADER.encode()
    well_formed_lines = [LINE.replace("10.2", "9.9"), LINE.replace("10.2", "n/a"), LINE]
    assert prefilter.apply(header, "\n".join(well_formed_lines).encode()) == (
        LINE.encode(),
        2,
    )
    block = "\n".join([*odd_lines, *well_formed_lines]).encode()
    assert prefilter.apply(header, block) == (block, 0)


def test_types_are_inferred_from_all_values(files):
    assert_same(
        daily_files.infer_column_types(daily_files.read_line_blocks(files, 1000)),
        expected_probe_results(FILES),
    )


def test_type_inference_distinguishes_bigint_from_double(spark):
    file_df = create_df(
        spark,
        [("ais-2025-03-03.csv.zst", compress_lines("mmsi,latitude", "123456789,33.7"))],
        schemas.RAW_FILES_SCHEMA,
    )
    types_df = daily_files.infer_column_types(daily_files.read_line_blocks(file_df))
    assert collect_sorted_tuples(types_df, "column_name", "inferred_type") == [
        ("latitude", "DOUBLE"),
        ("mmsi", "BIGINT"),
    ]


def test_file_queries_match_reference_on_sample_data(spark, sample_folder):
    raw_files = read_table(sample_folder, "raw_files")
    expected_formats = sorted(
        (file["path"], brute_force.detect_file_format(file["content"]))
        for file in raw_files
    )
    assert (
        collect_sorted_tuples(
            file_queries.schema_audit(spark, sample_folder), "path", "kind"
        )
        == expected_formats
    )
    assert_same(
        file_queries.column_type_probe(spark, sample_folder),
        expected_probe_results(raw_files),
    )
    assert_same(
        file_queries.raw_csv_scan(spark, sample_folder),
        brute_force.parse_reports(raw_files),
    )

"""Command-line interface. See ``python -m wakemap --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wakemap.plans import (
    analyses,
    end_to_end,
    gridding,
    ingest,
    labelling,
    maps,
    snapshot,
    verify,
)
from wakemap.plans.warehouse import Warehouse
from wakemap.queries import (
    charts,
    classes,
    density,
    estimates,
    evidence,
    files,
    intake,
    live,
    stored,
    transits,
    vessels,
)
from wakemap.session import build_session
from wakemap.settings import Study
from wakemap.sources import daily_files, dataset, geojson, registry, schemas

_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder with the daily files ais-YYYY-MM-DD.csv.zst, at any depth",
    },
    "--reports": {"required": True, "help": "Parquet table of typed position reports"},
    "--registry": {
        "help": "text file of 'PATH SHA256' lines that came with the daily files"
    },
    "--vessel-types": {
        "help": "CSV file with code,label,category; without it, categories go by code range"
    },
    "--region": {"help": "work on this region only"},
    "--compare": {
        "nargs": 2,
        "metavar": "WINDOW",
        "help": "windows of the difference layer; by default the first two",
    },
    "--chart": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("LAYER", "PATH"),
        "help": "GeoJSON files of land, anchorage_harbour, anchorage_approach, wharf or dredged; may be repeated",
    },
    "--output": {"required": True, "help": "new folder for the GeoJSON files"},
    "--target": {
        "required": True,
        "help": "folder of the export; it takes the place of an earlier one",
    },
    "--raster": {"help": "Parquet table of px, py and transits"},
    "--save": {
        "help": "new Parquet folder for the answer; without it, the first rows are shown"
    },
    "analysis": {
        "choices": analyses.ANALYSES,
        "metavar": "ANALYSIS",
        "help": ", ".join(analyses.ANALYSES),
    },
    "--force": {"action": "store_true", "help": "redo work that is already finished"},
}
_STAGES = {
    "all": (
        "run every stage, from daily files to map layers",
        "--landing",
        "--registry",
        "--vessel-types",
        "--force",
    ),
    "verify": ("check the daily files against their hashes", "--landing", "--registry"),
    "ingest": (
        "store the clean pings of the daily files",
        "--landing",
        "--region",
        "--force",
    ),
    "ingest-reports": (
        "store the clean pings of typed reports",
        "--reports",
        "--region",
        "--force",
    ),
    "grid": (
        "aggregate the stored pings onto hexagons",
        "--vessel-types",
        "--region",
        "--force",
    ),
    "summarise": (
        "store mergeable daily summaries of the pings",
        "--region",
        "--force",
    ),
    "classify": ("label the stored grids", "--region", "--force"),
    "layers": (
        "store the map layers and the difference of two windows",
        "--compare",
        "--region",
        "--force",
    ),
    "export": (
        "write overview maps and land masks as GeoJSON",
        "--chart",
        "--output",
        "--region",
    ),
    "refresh": (
        "redo the windows that newly ingested days have made stale",
        "--vessel-types",
    ),
    "ask": (
        "answer a question from the stored tables",
        "analysis",
        "--chart",
        "--raster",
        "--region",
        "--save",
    ),
    "snapshot": (
        "write the current pings, grids and classes as plain partitioned Parquet",
        "--target",
    ),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (
            files,
            intake,
            vessels,
            density,
            classes,
            charts,
            transits,
            evidence,
            live,
            estimates,
            stored,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakemap", description="Vessel-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (description, *options) in _STAGES.items():
        stage_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        stage_parser.add_argument(
            "--settings",
            required=True,
            help="TOML, JSON or YAML file with regions and windows",
        )
        stage_parser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables and ledgers"
        )
        for option in options:
            stage_parser.add_argument(option, **_OPTIONS[option])
        stage_parser.set_defaults(
            region=None, registry=None, vessel_types=None, compare=None
        )
    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of input tables"
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables as NAME.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser


def _study(args: argparse.Namespace) -> Study:
    study = dataset.read_study(args.settings).for_region(args.region)
    if unknown_windows := set(args.compare or ()) - {
        window.name for window in study.windows
    }:
        raise ValueError(f"no window is named {min(unknown_windows)}")
    return (
        replace(study, vessel_types=dataset.read_vessel_types(args.vessel_types))
        if args.vessel_types
        else study
    )


def _run_stage(spark: SparkSession, study: Study, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    registry_entries = (
        registry.read_entries(spark, args.registry) if args.registry else None
    )

    match args.command:
        case "all":
            end_to_end.run_all(
                warehouse,
                args.landing,
                study,
                delivered=registry_entries,
                force=args.force,
            )
        case "verify":
            verify.verify_files(
                warehouse,
                daily_files.list_daily_files(spark, args.landing),
                study.days,
                registry_entries,
            )
        case "ingest":
            ingest.ingest_files(
                warehouse,
                daily_files.list_daily_files(spark, args.landing),
                study,
                force=args.force,
            )
        case "ingest-reports":
            ingest.ingest_reports(
                warehouse,
                dataset.read_reports(spark, args.reports),
                study,
                force=args.force,
            )
        case "grid":
            gridding.build_grids(warehouse, study, force=args.force)
        case "summarise":
            gridding.build_summaries(warehouse, study, force=args.force)
        case "classify":
            labelling.classify_grids(warehouse, study, force=args.force)
        case "layers":
            maps.build_layers(warehouse, study, force=args.force)
            maps.build_difference(
                warehouse, study, windows=args.compare, force=args.force
            )
        case "export":
            maps.export_maps(
                warehouse, geojson.read_layers(spark, args.chart), study, args.output
            )
        case "refresh":
            end_to_end.refresh(warehouse, study)
        case "snapshot":
            snapshot.export_snapshot(warehouse, args.target)
        case "ask":
            pixels_df = (
                spark.read.schema(schemas.TRANSIT_PIXELS_SCHEMA).parquet(args.raster)
                if args.raster
                else None
            )
            stored_study = analyses.StoredStudy(
                warehouse, study, geojson.read_layers(spark, args.chart), pixels_df
            )
            _write_or_show(analyses.ANALYSES[args.analysis](stored_study), args.save)


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Settings are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in named_queries().items():
            print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")
        return

    study = None
    if args.command in _STAGES:
        try:
            study = _study(args)
        except KeyError as error:
            parser.error(f"{args.settings} lacks {error}")
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakemap").setLevel(logging.INFO)
    spark = build_session(f"wakemap {args.command}")
    if study:
        _run_stage(spark, study, args)
    else:
        _write_or_show(named_queries()[args.name](spark, args.data), args.output)

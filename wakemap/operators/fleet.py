"""Fleet composition metrics: ship categories, transceiver classes and fleet size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import sql
from wakemap.functions import ship_types
from wakemap.functions.literals import text
from wakemap.operators.scope import REGION_WINDOW, assign_windows
from wakemap.operators.type_names import with_type_names
from wakemap.settings import Study, StudyWindow, VesselType


def _vessel_days(pings: DataFrame) -> DataFrame:
    """Flag the transceiver classes reported per region, day, type code and vessel."""
    return pings.groupBy("region", "date", "vessel_type", "mmsi").agg(
        *sql(
            "bool_or(transceiver = 'A') AS class_a",
            "bool_or(transceiver = 'B') AS class_b",
        )
    )


def daily_transceiver_split(pings: DataFrame) -> DataFrame:
    """Count vessels with class A (mostly commercial) and class B (mostly leisure) transceivers per day."""
    return (
        _vessel_days(pings)
        .groupBy("region", "date")
        .agg(
            *sql(
                "count(DISTINCT if(class_a, mmsi, NULL)) AS class_a",
                "count(DISTINCT if(class_b, mmsi, NULL)) AS class_b",
                "count(DISTINCT vessel_type) AS vessel_type_cnt",
            )
        )
    )


def daily_type_composition(pings: DataFrame) -> DataFrame:
    """Count vessels per day and type code, in total and by transceiver class."""
    return (
        _vessel_days(pings)
        .groupBy("region", "date", "vessel_type")
        .agg(
            *sql(
                "count_if(class_a) AS class_a",
                "count_if(class_b) AS class_b",
                "count(*) AS cnt",
            )
        )
    )


def _compute_composition(pings: DataFrame, study: Study, group_col: str) -> DataFrame:
    """Count vessels and pings by ``group_col``, pre-aggregating so each type code is looked up once per vessel."""
    ping_counts_df = (
        assign_windows(pings, study.windows)
        .groupBy(*REGION_WINDOW, "vessel_type", "mmsi")
        .agg(*sql("count(*) AS n"))
    )
    enriched_df = with_type_names(
        ping_counts_df,
        study.vessel_types,
        unknown="concat('Unknown (code ', vessel_type, ')')",
    )
    return enriched_df.groupBy(*REGION_WINDOW, group_col).agg(
        *sql("count(DISTINCT mmsi) AS vessels", "sum(n) AS pings")
    )


def label_composition(pings: DataFrame, study: Study) -> DataFrame:
    """Count vessels and pings per ship-type label. Missing and unlisted codes are grouped under a null label."""
    return _compute_composition(pings, study, "type_label")


def category_composition(pings: DataFrame, study: Study) -> DataFrame:
    """Count vessels and pings per category. Each code outside the known ranges is reported separately."""
    return _compute_composition(pings, study, "category")


def daily_fleet_size(pings: DataFrame, windows: Sequence[StudyWindow]) -> DataFrame:
    """Count total and first-seen vessels per day, with uplift over the study window's Monday-Wednesday mean.

    Both window functions process at most one row per day in each partition, however many pings an MMSI has.
    """
    baseline_expr = "avg(if(weekday(date) <= 2, vessels, NULL)) OVER (PARTITION BY region, window_name)"
    vessel_days_df = pings.groupBy("region", "date", "mmsi").agg(
        *sql("count(*) AS pings")
    )
    return (
        assign_windows(vessel_days_df, windows)
        .selectExpr(
            "*", "min(date) OVER (PARTITION BY region, window_name, mmsi) AS first_seen"
        )
        .groupBy(*REGION_WINDOW, "date")
        .agg(
            *sql(
                "count(*) AS vessels",
                "sum(pings) AS pings",
                "count_if(date = first_seen) AS new_vessels",
            )
        )
        .selectExpr("*", f"{baseline_expr} AS baseline")
        .selectExpr("*", "vessels / baseline AS uplift")
    )


def vessel_type_conflicts(
    reports_df: DataFrame, vessel_types: Sequence[VesselType]
) -> DataFrame:
    """Return vessels that report two or more categories, along with their most frequent category."""
    return (
        with_type_names(reports_df.select("mmsi", "vessel_type"), vessel_types)
        .filter(f"category != {text(ship_types.NOT_AVAILABLE)}")
        .groupBy("mmsi", "category")
        .agg(*sql("count(*) AS n"))
        .groupBy("mmsi")
        .agg(
            *sql(
                "count(*) AS categories",
                "sum(n) AS pings",
                "min(struct(-n, category)).category AS main_category",
                "max(n) / sum(n) AS main_share",
                "bool_or(lower(category) = 'cargo') AND bool_or(lower(category) = 'tanker') AS cargo_and_tanker",
            )
        )
        .filter("categories >= 2")
    )

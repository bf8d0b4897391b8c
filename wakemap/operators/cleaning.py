"""Clean raw reports into pings and compute ingestion and data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import create_local_df, sql
from wakemap.functions.literals import text, texts
from wakemap.functions.reports import MAX_SOG, VALID, VALID_MMSI
from wakemap.operators.scope import GLOBAL_REGION, date_in_windows_expr, assign_regions
from wakemap.settings import Region, Study
from wakemap.sources.daily_files import file_name
from wakemap.sources.schemas import PING_COLUMNS

FUNNEL_COUNTS = ("rows_raw", "rows_bbox", "rows_clean")
FUNNEL_COLUMNS = ("region", "date", *FUNNEL_COUNTS)
_EXTENT_COLUMNS = {
    "min_lon": "longitude",
    "max_lon": "longitude",
    "min_lat": "latitude",
    "max_lat": "latitude",
}


def valid_reports(reports_df: DataFrame) -> DataFrame:
    """Return reports with valid coordinates, a plausible speed and a nine-digit MMSI."""
    return reports_df.filter(VALID)


def filter_study_days(reports_df: DataFrame, study: Study) -> DataFrame:
    """Return reports whose ``date`` falls in at least one study window."""
    return reports_df.filter(date_in_windows_expr(study.windows))


def clean_pings(reports_df: DataFrame, study: Study) -> DataFrame:
    """Return valid reports within the study windows, once per matching region. Duplicates are kept."""
    regional_df = assign_regions(
        valid_reports(filter_study_days(reports_df, study)), study.regions
    )
    return regional_df.selectExpr("region", "date", *PING_COLUMNS)


def compute_funnel(
    reports_df: DataFrame, regions: Sequence[Region], weight_expr: str = "1L"
) -> DataFrame:
    """Compute raw, bounding-box and clean counts and the clean positions' extent per region and day in one scan.

    ``weight_expr`` is the number of raw reports each row represents, so reports outside all regions
    can be filtered out upstream. Regions without traffic get zero counts.
    """
    flagged_df = reports_df.selectExpr(
        "date", "longitude", "latitude", f"{VALID} AS valid", f"{weight_expr} AS raw"
    )
    counts_df = (
        assign_regions(flagged_df, regions, everywhere=True)
        .groupBy("date", "region")
        .agg(
            *sql("sum(raw) AS raw", "count(*) AS located", "count_if(valid) AS clean"),
            *sql(
                *(
                    f"{name[:3]}(if(valid, {axis}, NULL)) AS {name}"
                    for name, axis in _EXTENT_COLUMNS.items()
                )
            ),
        )
    )
    is_global = f"region = {text(GLOBAL_REGION)}"
    region_names = texts(region.name for region in regions)
    return (
        counts_df.selectExpr(
            "*",
            f"NOT {is_global} AS own",
            f"explode(if({is_global}, {region_names}, array(region))) AS name",
        )
        .groupBy(*sql("name AS region", "date"))
        .agg(
            *sql(
                "sum(if(own, 0, raw)) AS rows_raw",
                "sum(if(own, located, 0)) AS rows_bbox",
            ),
            *sql("sum(if(own, clean, 0)) AS rows_clean"),
            *sql(
                *(f"max(if(own, {name}, NULL)) AS {name}" for name in _EXTENT_COLUMNS)
            ),
        )
    )


def _study_funnel(reports_df: DataFrame, study: Study) -> DataFrame:
    return compute_funnel(filter_study_days(reports_df, study), study.regions)


def ingest_funnel(reports_df: DataFrame, study: Study) -> DataFrame:
    """Count the reports received, inside the bounding box and retained after cleaning, per region and day."""
    return _study_funnel(reports_df, study).selectExpr(*FUNNEL_COLUMNS)


def ingest_health(reports_df: DataFrame, study: Study) -> DataFrame:
    """Compute retention and drop rates per region and day, flagging drop rates above 5%."""
    return _study_funnel(reports_df, study).selectExpr(
        "region",
        "date",
        "rows_bbox / rows_raw AS bbox_retention",
        "try_divide(rows_bbox - rows_clean, rows_bbox) AS drop_share",
        "20 * (rows_bbox - rows_clean) > rows_bbox AS over_5_percent",
        *_EXTENT_COLUMNS,
    )


def drop_reasons(reports_df: DataFrame, study: Study) -> DataFrame:
    """Count dropped reports within each region's bounding box by the first validation rule they fail."""
    reason_expr = f"""CASE
        WHEN mmsi IS NULL THEN 'mmsi_null'
        WHEN NOT {VALID_MMSI} THEN 'mmsi_range'
        WHEN sog IS NULL THEN 'sog_null'
        WHEN sog < 0 THEN 'sog_negative'
        WHEN sog > {MAX_SOG} THEN 'sog_over_{MAX_SOG}' END"""
    dropped_df = (
        filter_study_days(reports_df, study)
        .selectExpr("*", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )
    return (
        assign_regions(dropped_df, study.regions)
        .groupBy("region", "date", "reason")
        .agg(*sql("count(*) AS reports", "count(DISTINCT mmsi) AS vessels"))
    )


def region_daily_rows(pings: DataFrame) -> DataFrame:
    """Count clean pings per region and day."""
    return pings.groupBy("region", "date").agg(*sql("count(*) AS rows_clean"))


def window_coverage(reports_df: DataFrame, study: Study) -> DataFrame:
    """List the expected file, its arrival status and each region's clean ping count for every day of every window."""
    window_rows = [(window.name, window.start, window.end) for window in study.windows]
    calendar_df = (
        create_local_df(
            reports_df.sparkSession,
            window_rows,
            "window_name string, first_day date, last_day date",
        )
        .selectExpr("window_name", "explode(sequence(first_day, last_day)) AS date")
        .selectExpr(
            f"explode({texts(region.name for region in study.regions)}) AS region", "*"
        )
    )
    return calendar_df.join(
        ingest_funnel(reports_df, study), ["region", "date"], "left"
    ).selectExpr(
        "region",
        "window_name",
        "date",
        f"{file_name('date')} AS file_name",
        "rows_raw IS NOT NULL AS arrived",
        "nvl(rows_clean, 0) AS pings",
        "sum(nvl(rows_clean, 0)) OVER (PARTITION BY region, window_name) AS window_pings",
    )


def quality_profile(reports_df: DataFrame) -> DataFrame:
    """Profile daily counts, nulls and min/max values of raw reports to justify and monitor the validation rules.

    A vessel's self-reported attributes rarely change, so pre-aggregating on them lets the four
    distinct counts process a few rows per vessel and day instead of every report.
    """
    profiled_cols = {"lon": "longitude", "lat": "latitude", "sog": "sog", "cog": "cog"}
    vessel_stats_df = reports_df.groupBy(
        "date", "mmsi", "vessel_type", "status", "transceiver"
    ).agg(
        *sql("count(*) AS n", f"count_if(sog > {MAX_SOG}) AS too_fast"),
        *sql(
            *(
                f"count_if({column} IS NULL) AS null_{name}"
                for name, column in profiled_cols.items()
            )
        ),
        *sql(
            *(
                f"{agg_func}({column}) AS {agg_func}_{name}"
                for name, column in profiled_cols.items()
                for agg_func in ("min", "max")
            )
        ),
    )

    def build_min_max_exprs(name: str) -> list[str]:
        return [f"min(min_{name}) AS min_{name}", f"max(max_{name}) AS max_{name}"]

    def build_null_count_expr(name: str) -> str:
        return f"sum(null_{name}) AS null_{name}"

    agg_exprs = sql(
        "sum(n) AS n_rows",
        "count(DISTINCT mmsi) AS vessels",
        "sum(if(mmsi IS NULL, n, 0)) AS null_mmsi",
        f"sum(if(NOT {VALID_MMSI}, n, 0)) AS bad_mmsi",
        *build_min_max_exprs("lon"),
        *build_min_max_exprs("lat"),
        build_null_count_expr("lon"),
        build_null_count_expr("lat"),
        *build_min_max_exprs("sog"),
        build_null_count_expr("sog"),
        f"sum(too_fast) AS sog_over_{MAX_SOG}",
        *build_min_max_exprs("cog"),
        build_null_count_expr("cog"),
        "sum(if(nvl(vessel_type, 0) = 0, n, 0)) AS no_vtype",
        "count(DISTINCT vessel_type) AS cnt_vessel_type",
        "min(vessel_type) AS min_vtype",
        "max(vessel_type) AS max_vtype",
        "sum(if(transceiver = 'B', n, 0)) AS class_b_pings",
        "count(DISTINCT transceiver) AS cnt_transceiver",
        "count(DISTINCT status) AS cnt_status",
        "min(status) AS min_status",
        "max(status) AS max_status",
    )
    return (
        vessel_stats_df.groupBy("date")
        .agg(*agg_exprs)
        .withColumnRenamed("date", "file_date")
    )

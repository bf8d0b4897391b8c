"""Per-vessel time series analysis: reporting gaps, position jumps and stationary stays.

A default MMSI shared by many transponders can heavily skew the data, so no operator sorts such a
vessel in a single task. Each partitions the reports into short time slices and then merges only the
slice boundaries.
"""

from pyspark.sql import DataFrame

from wakemap.execution import (
    broadcast_if_small,
    materialize,
    partition_by_size,
    sql,
    union,
)
from wakemap.functions import clock
from wakemap.functions.earth import KM_PER_DEGREE, great_circle_km
from wakemap.functions.literals import double
from wakemap.functions.numeric import sorted_median
from wakemap.functions.reports import MAX_SOG, STATIONARY_SOG

# A vessel with no reports for longer than this is considered out of coverage.
GAP_SECONDS = 1800
KM_PER_NAUTICAL_MILE = 1.852
# Distance tolerance between two fixes, to allow for position error.
POSITION_SLACK_KM = 1.0
# Steps beyond this latitude are not rendered in the Mercator projection.
MAX_TRACK_LATITUDE = 85
# Keeps a slice at about 60 MB even if one MMSI accounts for 10% of 100 TB.
SLICE_SECONDS = 15
# Target number of reports per task when building tracks. Vessels with more are split into time slices.
REPORTS_PER_TASK = 250_000

_FIX_COLUMNS = ("second", "latitude", "longitude")
_SLICES_PER_SPAN = 4096
_DAY_SECONDS = 86_400
_SECOND = f"{clock.epoch_seconds('base_date_time')} AS second"
_IS_VALID_STEP = f"""nvl(jump_km IS NULL AND second - last_second <= {GAP_SECONDS}
    AND abs(longitude - last_longitude) <= 180
    AND greatest(abs(latitude), abs(last_latitude)) <= {MAX_TRACK_LATITUDE}, false) AS sailed"""


def reporting_gaps(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Compute the distinct timestamp count, median and maximum interval, and gap count per vessel and fix date.

    Timestamps have one-second precision, so each vessel-day is a set of at most 86,400 values that
    is partially aggregated before the shuffle.
    """
    second_of_day = "hour(base_date_time) * 3600 + minute(base_date_time) * 60 + second(base_date_time)"
    intervals = "zip_with(slice(times, 1, instants - 1), slice(times, 2, instants - 1), (a, b) -> b - a)"
    return (
        reports.filter("base_date_time IS NOT NULL")
        .selectExpr(
            "mmsi", "date(base_date_time) AS date", f"{second_of_day} AS second"
        )
        .groupBy("mmsi", "date")
        .agg(*sql("sort_array(collect_set(second)) AS times"))
        .selectExpr("*", "size(times) AS instants")
        .selectExpr("mmsi", "date", "instants", f"sort_array({intervals}) AS intervals")
        .selectExpr(
            "mmsi",
            "date",
            "bigint(instants) AS instants",
            f"{sorted_median('intervals')} AS median_interval_s",
            "bigint(array_max(intervals)) AS max_interval_s",
            f"bigint(size(filter(intervals, seconds -> seconds > {gap_seconds}))) AS gaps",
        )
    )


def _jump_km(from_prefix: str, to_prefix: str) -> str:
    """Build the distance expression for two fixes given by column prefix; null if the move is physically plausible."""
    km = great_circle_km(
        f"{from_prefix}latitude",
        f"{from_prefix}longitude",
        f"{to_prefix}latitude",
        f"{to_prefix}longitude",
    )
    hours = f"({to_prefix}second - {from_prefix}second) / 3600"
    max_km = f"{double(POSITION_SLACK_KM)} + {double(MAX_SOG * KM_PER_NAUTICAL_MILE)} * {hours}"
    # Manhattan distance is a cheap upper bound that lets nearly every step skip the trigonometry.
    manhattan_deg = " + ".join(
        f"abs({to_prefix}{axis} - {from_prefix}{axis})"
        for axis in ("latitude", "longitude")
    )
    return f"if({double(KM_PER_DEGREE)} * ({manhattan_deg}) > {max_km} AND {km} > {max_km}, {km}, NULL)"


def steps(reports: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Pair each distinct fix with the vessel's previous fix (``last_*``), setting ``jump_km`` for impossible moves.

    The lag is computed hierarchically: fixes within a time slice, slices within a span, then spans within the vessel.
    At each level, a partition's first fix is passed to the next level with its last fix attached as ``tail_*``.
    """
    fixes = (
        reports.filter("base_date_time IS NOT NULL")
        .selectExpr("mmsi", _SECOND, "latitude", "longitude")
        .distinct()
    )
    heads = fixes.selectExpr(
        "*", *(f"{column} AS tail_{column}" for column in _FIX_COLUMNS)
    )
    linked_dfs = []
    for seconds in (slice_seconds, slice_seconds * _SLICES_PER_SPAN, None):
        # Put the slice first in the key so that the sort prefix resolves most comparisons.
        window = f"PARTITION BY {f'floor(second / {seconds}), ' if seconds else ''}mmsi ORDER BY {', '.join(_FIX_COLUMNS)}"
        unbounded_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        lagged = heads.selectExpr(
            *("mmsi", *_FIX_COLUMNS),
            *(
                f"lag(tail_{column}) OVER ({window}) AS last_{column}"
                for column in _FIX_COLUMNS
            ),
            *(
                f"last(tail_{column}) OVER ({unbounded_window}) AS tail_{column}"
                for column in _FIX_COLUMNS
            ),
        )
        linked_dfs.append(
            lagged.filter("last_second IS NOT NULL") if seconds else lagged
        )
        heads = lagged.filter("last_second IS NULL")
    columns = ("mmsi", *_FIX_COLUMNS, *(f"last_{column}" for column in _FIX_COLUMNS))
    return union(*linked_dfs).selectExpr(
        *columns, f"{_jump_km('last_', '')} AS jump_km"
    )


def position_jumps(reports: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Find vessels with consecutive fixes further apart than the maximum valid speed allows."""
    aggregations = sql(
        "count(*) AS fixes", "count(jump_km) AS jumps", "max(jump_km) AS max_jump_km"
    )
    return (
        steps(reports, slice_seconds)
        .groupBy("mmsi")
        .agg(*aggregations)
        .filter("jumps > 0")
    )


def track_steps(
    reports: DataFrame,
    slice_seconds: int = SLICE_SECONDS,
    rows_per_task: int = REPORTS_PER_TASK,
) -> DataFrame:
    """Return the valid :func:`steps`, each with a per-vessel ``track`` number.

    A track breaks at a position jump, at a coverage gap, near the poles and at the antimeridian. The track number is
    the running count of the vessel's breaks.

    Time slicing costs several shuffles, and a typical vessel has only one fix per slice. Only skewed vessels with more
    than ``rows_per_task`` reports are therefore sliced; the rest are shuffled once and each sorted in a single task.
    """
    valid_reports = reports.filter("mmsi IS NOT NULL AND base_date_time IS NOT NULL")
    report_counts = materialize(valid_reports.groupBy("mmsi").count())
    total_count, max_count = report_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if max_count <= rows_per_task:
        return _unsliced_track_steps(valid_reports, total_count, rows_per_task)
    skewed_keys = broadcast_if_small(
        report_counts.filter(f"count > {rows_per_task}").select("mmsi")
    )
    unsliced = _unsliced_track_steps(
        valid_reports.join(skewed_keys, "mmsi", "left_anti"), total_count, rows_per_task
    )
    return union(
        unsliced,
        _sliced_track_steps(
            valid_reports.join(skewed_keys, "mmsi", "left_semi"), slice_seconds
        ),
    )


def _unsliced_track_steps(
    reports: DataFrame, max_rows: int, rows_per_task: int
) -> DataFrame:
    """Compute :func:`track_steps` for at most ``max_rows`` reports from vessels that each fit in one task."""
    window = f"PARTITION BY mmsi ORDER BY {', '.join(_FIX_COLUMNS)}"
    return (
        partition_by_size(
            reports.selectExpr("mmsi", _SECOND, "latitude", "longitude"),
            ["mmsi"],
            max_rows,
            rows_per_task,
        )
        .selectExpr(
            "*",
            *(
                f"lag({column}) OVER ({window}) AS last_{column}"
                for column in _FIX_COLUMNS
            ),
        )
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM last_{column}" for column in _FIX_COLUMNS
            )
        )
        .selectExpr("*", f"{_jump_km('last_', '')} AS jump_km")
        .selectExpr("* EXCEPT (jump_km)", _IS_VALID_STEP)
        .selectExpr("*", f"{_run_number('sailed', window)} AS track")
        .filter("sailed")
        .drop("sailed")
    )


def _sliced_track_steps(reports: DataFrame, slice_seconds: int) -> DataFrame:
    """Compute :func:`track_steps` for any report count, using a prefix sum of breaks by slice, span and vessel."""
    buckets = (
        f"floor(second / {slice_seconds * _SLICES_PER_SPAN}) AS span",
        f"floor(second / {slice_seconds}) AS slice",
    )
    flagged = materialize(
        steps(reports, slice_seconds).selectExpr(
            "* EXCEPT (jump_km)", _IS_VALID_STEP, *buckets
        )
    )
    slices = flagged.groupBy("mmsi", "span", "slice").agg(
        *sql("count_if(NOT sailed) AS breaks")
    )
    spans = slices.groupBy("mmsi", "span").agg(*sql("sum(breaks) AS breaks"))
    spans = spans.selectExpr(
        "mmsi",
        "span",
        "sum(breaks) OVER (PARTITION BY mmsi ORDER BY span) - breaks AS earlier",
    )
    slices = slices.join(spans, ["mmsi", "span"]).selectExpr(
        "mmsi",
        "slice",
        "earlier + sum(breaks) OVER (PARTITION BY mmsi, span ORDER BY slice) - breaks AS earlier",
    )
    track = f"earlier + {_run_number('sailed', f'PARTITION BY slice, mmsi ORDER BY {", ".join(_FIX_COLUMNS)}')} AS track"
    numbered = flagged.join(slices, ["slice", "mmsi"]).selectExpr("*", track)
    return numbered.filter("sailed").drop("span", "slice", "earlier", "sailed")


def stationary_stays(pings: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessionize pings into continuous stationary periods per region and vessel.

    Runs are first found per day, which has at most 86,400 distinct timestamps. Only runs containing
    a day's first or last timestamp can cross a day boundary, so only those are compared across days.
    """
    motion_states = (
        pings.filter("base_date_time IS NOT NULL")
        .groupBy("region", "mmsi", "base_date_time")
        .agg(*sql(f"max(sog) < {STATIONARY_SOG} AS resting"))
        .selectExpr("region", "mmsi", _SECOND, "resting")
        .selectExpr("*", f"floor(second / {_DAY_SECONDS}) AS day")
    )
    day_window = "PARTITION BY region, mmsi, day ORDER BY second"
    runs = (
        motion_states.selectExpr(
            "*",
            f"lag(resting) OVER ({day_window}) AS was_resting",
            f"second - lag(second) OVER ({day_window}) AS silence",
            f"lead(second) OVER ({day_window}) IS NULL AS closes_day",
        )
        .filter("resting")
        .selectExpr(
            "*",
            f"{_run_number(f'was_resting AND silence <= {gap_seconds}', day_window)} AS run",
        )
        .groupBy("region", "mmsi", "day", "run")
        .agg(
            *sql(
                "min(second) AS started", "max(second) AS ended", "count(*) AS instants"
            ),
            *sql(
                "bool_or(silence IS NULL) AS opens_day",
                "bool_or(closes_day) AS closes_day",
            ),
        )
        .selectExpr("*", "if(opens_day OR closes_day, NULL, day) AS inner_day")
    )
    run_window = "PARTITION BY region, mmsi, inner_day ORDER BY started"
    is_continuation = f"opens_day AND lag(closes_day) OVER ({run_window}) AND started - lag(ended) OVER ({run_window}) <= {gap_seconds}"
    return (
        runs.selectExpr("*", f"{is_continuation} AS continues")
        .selectExpr("*", f"{_run_number('continues', run_window)} AS stay")
        .groupBy("region", "mmsi", "inner_day", "stay")
        .agg(
            *sql(
                f"{clock.from_epoch_seconds('min(started)')} AS started",
                f"{clock.from_epoch_seconds('max(ended)')} AS ended",
                "max(ended) - min(started) AS duration_s",
                "sum(instants) AS instants",
            )
        )
        .drop("inner_day", "stay")
    )


def _run_number(is_continuation: str, window: str) -> str:
    """Build a gaps-and-islands run id that increments on each row where ``is_continuation`` is false or null."""
    return f"count_if(({is_continuation}) IS NOT TRUE) OVER ({window} ROWS UNBOUNDED PRECEDING)"

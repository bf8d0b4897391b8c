"""Queries on fleet composition and individual vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.operators import fleet, tracks
from wakemap.queries.traffic import TrafficDataset


def daily_transceiver_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count class A and class B vessels and type codes per day, to separate commercial and leisure trends."""
    return fleet.daily_transceiver_split(
        TrafficDataset(spark, folder, typed=False).pings
    )


def daily_type_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each day's fleet by ship-type code and transceiver class."""
    return fleet.daily_type_composition(
        TrafficDataset(spark, folder, typed=False).pings
    )


def label_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Count vessels and pings per human-readable ship-type label."""
    data = TrafficDataset(spark, folder)
    return fleet.label_composition(data.pings, data.study)


def category_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Count vessels and pings per broad ship category, reporting unknown codes separately."""
    data = TrafficDataset(spark, folder)
    return fleet.category_composition(data.pings, data.study)


def daily_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and first-seen vessels per day against an early-week baseline, to detect holiday increases."""
    data = TrafficDataset(spark, folder, typed=False)
    return fleet.daily_fleet_size(data.pings, data.study.windows)


def vessel_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels that report multiple categories; some are double-counted in the commercial stratum."""
    data = TrafficDataset(spark, folder)
    return fleet.vessel_type_conflicts(data.valid_reports, data.vessel_types)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each vessel's sampling interval and coverage gaps per day, which bias ping density."""
    return tracks.reporting_gaps(TrafficDataset(spark, folder).valid_reports)


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spoofed, faulty or shared vessel IDs from impossible jumps between consecutive positions."""
    return tracks.position_jumps(TrafficDataset(spark, folder).valid_reports)


def stationary_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize pings into stationary stays, to distinguish sustained anchoring from brief stops."""
    return tracks.stationary_stays(TrafficDataset(spark, folder, typed=False).pings)

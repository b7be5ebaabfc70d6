"""Service quality queries: wait times, bunching, service gaps, delays and trips."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import delays, history, regularity
from stopclock.plans import inputs
from stopclock.sources.scratch import materialize


def ordered_arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all arrivals, newest first, with a stable row number for pagination."""
    return history.rank_by_recency(inputs.arrivals(spark, folder))


def rolling_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling seven-day on-time percentages per route."""
    return history.compute_rolling_on_time_rate(inputs.arrivals(spark, folder))


def arrival_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next three predicted arrivals at each stop as of the start of every hour."""
    return history.build_arrival_board(inputs.read_snapshots(spark, folder))


def headway_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact headway percentiles per stop, route and mode."""
    return regularity.compute_headway_percentiles(inputs.headways(spark, folder))


def rider_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected wait for a randomly arriving rider and the excess wait caused by irregular headways."""
    return regularity.compute_rider_wait_time(inputs.headways(spark, folder))


def vehicle_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Detect vehicles arriving less than a quarter of the typical headway after the previous vehicle."""
    return regularity.detect_vehicle_bunching(inputs.arrivals(spark, folder))


def service_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find service gaps longer than two hours and their overlap with collection gaps."""
    return regularity.find_service_gaps(
        inputs.arrivals(spark, folder), inputs.read_logs(spark, folder)
    )


def all_route_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute combined headways across all routes per stop and hour."""
    return regularity.compute_combined_headways(inputs.arrivals(spark, folder))


def worst_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five stops with the highest 90th percentile headway on each route."""
    return regularity.rank_worst_stops(inputs.headways(spark, folder))


def weekly_headway_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the week-over-week change in mean headway per stop."""
    return regularity.compute_weekly_headway_change(inputs.headways(spark, folder))


def headway_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect headways that are unusually long for their stop, hour and day type."""
    return regularity.detect_headway_anomalies(inputs.headways(spark, folder))


def delay_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive arrivals flagged as delayed at each stop."""
    return delays.find_delay_episodes(inputs.arrivals(spark, folder))


def delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Trace where each delay originated and how far it propagated to later stops and following vehicles."""
    return delays.compute_delay_propagation(inputs.arrivals(spark, folder))

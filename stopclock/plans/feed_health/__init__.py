"""Data quality queries for the feeds and their collection."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import feed_health
from stopclock.plans import inputs


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows per day by staging outcome: kept, or the rejection reason."""
    return feed_health.count_staging_rejects(inputs.read_logs(spark, folder))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals in which an entire feed delivered no data."""
    return feed_health.find_collection_gaps(inputs.read_logs(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate rows, stale predictions and clock skew per route and day."""
    return feed_health.compute_feed_freshness(inputs.read_logs(spark, folder))


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the error of early predictions against each visit's final prediction, by route and lead time."""
    return feed_health.compute_prediction_accuracy(inputs.read_snapshots(spark, folder))


def vanished_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles that dropped out of the feed well before they were due, although their stop was polled again."""
    return feed_health.find_dropped_arrivals(
        inputs.arrivals(spark, folder), inputs.read_logs(spark, folder)
    )


def stop_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dated version history of each stop's name; a rename splits the stop's rows in the marts."""
    return feed_health.build_stop_name_history(inputs.read_logs(spark, folder))

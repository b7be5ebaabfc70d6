"""Queries for the dashboard's catalogs and panels."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import marts
from stopclock.operators import dashboard
from stopclock.operators.dashboard import SELECTION_KEY, Filters, Selection
from stopclock.operators.headways import headway_stats
from stopclock.plans import inputs
from stopclock.sources.scratch import materialize

HUB_SELECTION = Selection(
    mode="bus", route="17", destination="Northbound", stop_name="Grand Interchange"
)

_TODAY = inputs.AS_OF.date()
ALL_TIME = Filters(as_of=_TODAY)
WORKING_DAYS = Filters("last_30_days", "weekdays", _TODAY, hours=(6, 18))
LAST_WEEKEND = Filters("last_7_days", "weekends", _TODAY)
MORNING_PEAKS = Filters(
    "last_30_days", as_of=_TODAY, days_of_week=(1, 2, 3, 4, 5), hours=(7, 9)
)


def headway_heatmap(
    spark: SparkSession, folder: str, filters: Filters = ALL_TIME
) -> DataFrame:
    """Return the weekday-by-hour headway heatmap for each selectable stop."""
    return dashboard.heatmap(
        dashboard.get_stats_for_all_selections(
            _materialize_stats(spark, folder), filters
        ),
        SELECTION_KEY,
    )


def headway_summary(
    spark: SparkSession, folder: str, filters: Filters = LAST_WEEKEND
) -> DataFrame:
    """Return the four summary metrics for each selectable stop."""
    return dashboard.summarise_all_selections(
        _materialize_stats(spark, folder), filters
    )


def headway_trend(
    spark: SparkSession, folder: str, filters: Filters = MORNING_PEAKS
) -> DataFrame:
    """Return the daily headway trend for each selectable stop."""
    return dashboard.trend(
        dashboard.get_stats_for_all_selections(
            _materialize_stats(spark, folder), filters
        ),
        SELECTION_KEY,
    )


def heatmap_pivot(
    spark: SparkSession, folder: str, filters: Filters = ALL_TIME
) -> DataFrame:
    """Pivot each stop's heatmap into a matrix of weekdays by 24 hours for each of the four metrics."""
    return dashboard.pivot_heatmap(
        headway_heatmap(spark, folder, filters), SELECTION_KEY
    )


def mode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the modes that have headway data."""
    return dashboard.mode_catalog(_compute_stats(spark, folder))


def route_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the modes and routes that have headway data, with labels and in natural sort order."""
    return dashboard.route_catalog(_compute_stats(spark, folder))


def destination_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the destinations that have headway data for each route."""
    return dashboard.destination_catalog(_compute_stats(spark, folder))


def stop_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each route's destinations and stop names, with the stop IDs that are queried together."""
    return dashboard.stop_catalog(_compute_stats(spark, folder))


def _compute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return headway_stats(inputs.headways(spark, folder))


def _materialize_stats(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(_compute_stats(spark, folder))

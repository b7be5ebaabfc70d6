"""Timetable queries: loading, validation and comparison with observed service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import timetable, timetable_versions
from stopclock.jobs.timetables import load_timetables, read_scheduled_arrivals
from stopclock.plans import inputs
from stopclock.sources.dataset import Dataset

# Default range of service dates over which the timetable is expanded.
FIRST_DATE = date(2024, 3, 4)
LAST_DATE = date(2024, 3, 10)

_OBSERVATION_COLUMNS = (
    "route",
    "destination",
    "stop_name",
    "collected_at",
    "is_delayed",
)


def gtfs_zip_extract(spark: SparkSession, folder: str) -> DataFrame:
    """List each zip archive's contents, limited to the six GTFS timetable files."""
    return timetable_versions.list_archive_contents(_read_archives(spark, folder))


def gtfs_static_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archives into the six GTFS tables and return the scheduled arrivals for all feeds."""
    store = inputs.create_empty_store(spark)
    load_timetables(store, _read_archives(spark, folder))
    return read_scheduled_arrivals(store)


def gtfs_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stops, routes and trips added, removed or changed by each new archive."""
    return timetable_versions.diff_versions(_read_archives(spark, folder))


def gtfs_scheduled_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each stop time with the stop's name and location and the trip's route, direction and service."""
    return timetable.build_scheduled_arrivals(inputs.timetable(spark, folder))


def gtfs_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the timetable's orphaned records and malformed values per integrity check."""
    return timetable.run_integrity_checks(inputs.timetable(spark, folder))


def service_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which each service runs, based on the weekly calendars and their exceptions."""
    return timetable.count_trips_by_service_date(inputs.timetable(spark, folder))


def dated_timetable(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DATE,
    end_date: date = LAST_DATE,
) -> DataFrame:
    """Expand scheduled stop times into timestamps for a range of service dates."""
    return timetable.build_dated_timetable(
        inputs.timetable(spark, folder), start_date, end_date
    )


def scheduled_headways(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DATE,
    end_date: date = LAST_DATE,
) -> DataFrame:
    """Aggregate scheduled headways per stop, date and hour."""
    return timetable.summarize_scheduled_headways(
        dated_timetable(spark, folder, start_date, end_date)
    )


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("gtfs_archives")

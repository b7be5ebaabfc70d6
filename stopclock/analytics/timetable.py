"""Timetable analytics: dated stop times, scheduled headways and integrity checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    every,
    explode,
    expr,
    get,
    lag,
    lit,
    shiftright,
    weekday,
    when,
    zeroifnull,
)

from stopclock.functions import clock, parsing
from stopclock.operators.headways import is_valid_headway
from stopclock.operators.relational import repartition_for_parallelism, union_all
from stopclock.operators.sequences import with_running_aggregate
from stopclock.schemas import WEEKDAY_COLUMNS
from stopclock.sources.dataset import Timetable

# GTFS exception types.
DATE_ADDED = "1"
DATE_REMOVED = "2"

SCHEDULED_SERIES_KEY = ("route_id", "stop_id", "direction_id")


def build_scheduled_arrivals(
    timetable: Timetable, within: Sequence[str] = ()
) -> DataFrame:
    """Join stop times to their stops and trips, dropping orphans. All columns remain strings.

    `within` lists extra join keys that scope the IDs, such as `feed_name` when feeds share the tables.
    """
    stop_columns = ("stop_name", "stop_lat", "stop_lon")
    trip_columns = ("route_id", "direction_id", "service_id")
    stop_times = timetable.stop_times.select(
        *within,
        "trip_id",
        "stop_id",
        col("arrival_time").alias("scheduled_arrival_time"),
        col("departure_time").alias("scheduled_departure_time"),
        "stop_sequence",
    )
    return (
        stop_times.join(
            timetable.stops.select(*within, "stop_id", *stop_columns),
            [*within, "stop_id"],
        )
        .join(
            timetable.trips.select(*within, "trip_id", *trip_columns),
            [*within, "trip_id"],
        )
        .select(*stop_times.columns, *stop_columns, *trip_columns)
    )


def expand_service_calendar(timetable: Timetable) -> DataFrame:
    """Return one row per `service_id` and active `service_date`. Removal exceptions take precedence."""
    start = parsing.calendar_date("start_date")
    end = parsing.calendar_date("end_date")
    expanded = timetable.calendar.withColumn(
        "service_date", explode(when(start <= end, F.sequence(start, end)))
    )
    runs_on_weekday = get(array(*WEEKDAY_COLUMNS), weekday("service_date")) == "1"
    regular = expanded.where(runs_on_weekday).withColumn(
        "exception_type", lit(DATE_ADDED)
    )
    exceptions = timetable.calendar_dates.withColumn(
        "service_date", parsing.calendar_date("date")
    )
    entries = union_all(
        df.select("service_id", "service_date", "exception_type")
        for df in (regular, exceptions)
    )
    return (
        entries.dropna()
        .where(col("exception_type").isin(DATE_ADDED, DATE_REMOVED))
        .groupBy("service_id", "service_date")
        .agg(every(col("exception_type") == DATE_ADDED).alias("runs"))
        .where("runs")
        .drop("runs")
    )


def count_trips_by_service_date(timetable: Timetable) -> DataFrame:
    """Return the trip count for each service and active date."""
    trip_counts = timetable.trips.groupBy("service_id").agg(
        count("*").alias("trip_count")
    )
    return (
        expand_service_calendar(timetable)
        .join(trip_counts, "service_id", "left")
        .fillna({"trip_count": 0})
    )


def get_valid_stop_times(timetable: Timetable, *trip_columns: str) -> DataFrame:
    """Return stop times with a known trip, a known stop and a valid `stop_sequence`, cast to long.

    `seconds` is the offset from midnight on the service date, or null if the arrival time is invalid.
    """
    trips = timetable.trips.select("trip_id", "route_id", "service_id", *trip_columns)
    parsed = timetable.stop_times.select(
        "trip_id",
        "stop_id",
        parsing.sequence_number("stop_sequence").alias("stop_sequence"),
        parsing.service_seconds("arrival_time").alias("seconds"),
    )
    return (
        parsed.dropna(subset=["stop_sequence"])
        .join(timetable.stops, "stop_id", "left_semi")
        .join(trips, "trip_id")
    )


def get_daily_stop_times(timetable: Timetable, *trip_columns: str) -> DataFrame:
    """Return deduplicated stop times with a valid arrival time, before expansion to service dates."""
    return (
        get_valid_stop_times(timetable, *trip_columns)
        .dropna(subset=["seconds"])
        .distinct()
    )


def expand_to_service_dates(
    stop_times: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Expand daily stop times to one row per service date, adding `service_date` and `scheduled_at`."""
    scheduled_at = clock.add_micros(
        clock.start_of_day("service_date"), col("seconds") * clock.SECOND
    )
    expanded = repartition_for_parallelism(
        stop_times, "trip_id", "stop_id", "seconds"
    ).join(service_dates, "service_id")
    return expanded.withColumn("scheduled_at", scheduled_at)


def build_dated_timetable(
    timetable: Timetable, start_date: date, end_date: date
) -> DataFrame:
    """Return stop times for an inclusive range of service dates. 25:10:00 rolls over to 01:10 the next day."""
    service_dates = expand_service_calendar(timetable).where(
        col("service_date").between(start_date, end_date)
    )
    return expand_to_service_dates(
        get_daily_stop_times(timetable, "direction_id"), service_dates
    ).select(
        "service_date",
        "trip_id",
        "stop_sequence",
        "stop_id",
        "scheduled_at",
        "route_id",
        "direction_id",
    )


def compute_scheduled_headways(stop_times: DataFrame) -> DataFrame:
    """Compute headways between consecutive dated stop times. `scheduled_minute` is the later of each pair.

    Deduplicating by minute limits the window to 1,440 rows a day per route, stop and direction.
    """
    minutes = stop_times.select(
        *SCHEDULED_SERIES_KEY,
        clock.period("scheduled_at", clock.MINUTE).alias("minute"),
    ).distinct()
    series_window = Window.partitionBy("stop_id", "route_id", "direction_id").orderBy(
        "minute"
    )
    return minutes.select(
        *SCHEDULED_SERIES_KEY,
        clock.period_start("minute", clock.MINUTE).alias("scheduled_minute"),
        (col("minute") - lag("minute").over(series_window)).alias("headway_minutes"),
    ).where(is_valid_headway("headway_minutes"))


def summarize_scheduled_headways(stop_times: DataFrame) -> DataFrame:
    """Return the count, mean and maximum of scheduled headways per route, stop, direction and hour."""
    hour = clock.floor_to("scheduled_minute", clock.HOUR).alias("arrival_hour")
    return (
        compute_scheduled_headways(stop_times)
        .groupBy(*SCHEDULED_SERIES_KEY, hour)
        .agg(
            count("*").alias("headway_count"),
            avg("headway_minutes").alias("avg_headway_minutes"),
            F.max("headway_minutes").alias("max_headway_minutes"),
        )
    )


def parse_coordinates() -> tuple[Column, Column]:
    """Parse a stop's latitude and longitude. Each is null if invalid."""
    return parsing.parse_degrees("stop_lat", 90), parsing.parse_degrees("stop_lon", 180)


def sequence_bucket(sequence_column: str) -> Column:
    """Bucket sequence numbers into ranges of 4,096 to bound window partition size for very large trips."""
    return shiftright(sequence_column, 12)


def run_integrity_checks(timetable: Timetable) -> DataFrame:
    """Count the orphan rows and malformed values that the joined view would silently drop or pass through."""
    stop_times = timetable.stop_times
    trips = timetable.trips
    sequence = parsing.sequence_number("stop_sequence")
    seconds = parsing.service_seconds("arrival_time")
    services = timetable.calendar.select("service_id").union(
        timetable.calendar_dates.select("service_id")
    )
    latitude, longitude = parse_coordinates()

    # Aggregate to one row per trip and sequence number, then compute the running maximum in buckets.
    sequence_key = ["trip_id", "sequence"]
    parsed = stop_times.select(
        "trip_id", sequence.alias("sequence"), seconds.alias("seconds")
    ).dropna(subset=sequence_key)
    sequence_stats = parsed.groupBy(sequence_key).agg(
        count("*").alias("count"),
        F.min("seconds").alias("earliest"),
        F.max("seconds").alias("latest"),
    )
    window_args = {
        "keys": ["trip_id"],
        "order": ["sequence"],
        "block": sequence_bucket("sequence"),
    }
    running_max = with_running_aggregate(
        sequence_stats,
        "latest_before",
        F.max,
        col("latest"),
        **window_args,
        inclusive=False,
    )
    out_of_order = running_max.where("earliest < latest_before")
    value_checks = {
        "bad_time": col("arrival_time").isNotNull() & seconds.isNull(),
        "bad_sequence": sequence.isNull(),
    }
    return union_all(
        [
            _count_orphans("unknown_trip", stop_times, trips, "trip_id"),
            _count_orphans("unknown_stop", stop_times, timetable.stops, "stop_id"),
            _count_orphans("unknown_route", trips, timetable.routes, "route_id"),
            _count_orphans("unknown_service", trips, services, "service_id"),
            _count_orphans(
                "empty_trip", trips, stop_times.select("trip_id").distinct(), "trip_id"
            ),
            _count_failures(stop_times, value_checks, lit(1)),
            _count_failures(
                sequence_stats, {"repeated_sequence": col("count") > 1}, col("count")
            ),
            _count_failures(
                parsed.join(out_of_order, sequence_key),
                {"time_backwards": expr("seconds < latest_before")},
                lit(1),
            ),
            _count_failures(
                timetable.stops,
                {"bad_position": latitude.isNull() | longitude.isNull()},
                lit(1),
            ),
        ]
    )


def _count_orphans(
    check_name: str, df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    """Count rows with no match in `reference_df`, pre-aggregating to avoid join skew from hot or null keys."""
    unmatched = df.groupBy(join_key).count().join(reference_df, join_key, "left_anti")
    return _count_failures(unmatched, {check_name: lit(True)}, col("count"))


def _count_failures(
    df: DataFrame, checks: dict[str, Column], weight: Column
) -> DataFrame:
    totals = df.agg(
        *(
            zeroifnull(F.sum(when(is_failure, weight))).alias(name)
            for name, is_failure in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "failing_rows")

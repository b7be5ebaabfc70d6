"""Feed data quality metrics: rejected rows, outages, freshness, prediction accuracy and ghost vehicles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    when,
)

from stopclock.functions import clock
from stopclock.functions.arithmetic import integer_divide
from stopclock.modes import Mode, RawLogs
from stopclock.operators import staging, visits
from stopclock.operators.quantiles import exact_median
from stopclock.operators.relational import first_per_key, null_safe_join, union_all
from stopclock.operators.sequences import with_running_aggregate
from stopclock.sources.scratch import materialize

# One poll is expected in each clock-aligned slot.
SLOT_DURATION = 10 * clock.MINUTE

# A visit's final prediction is used as ground truth only if made within this many minutes of the arrival.
FINAL_WITHIN_MINUTES = 10
# Predictions with a larger error are assumed to refer to a different trip by the same vehicle.
MAX_ERROR_SECONDS = 1800

ROUTE_DAY_KEY = ("mode", "route", "collected_date")


def collected_date() -> Column:
    return clock.date_of("collected_at").alias("collected_date")


def collected_slot() -> Column:
    return clock.period("collected_at", SLOT_DURATION).alias("slot")


def get_active_slots(logs: RawLogs) -> DataFrame:
    """Return the distinct polling slots in which each mode's feed delivered data."""
    return logs.stack(
        lambda raw, _: raw.dropna(subset=["collected_at"]).select(collected_slot())
    ).distinct()


def count_staging_rejects(logs: RawLogs) -> DataFrame:
    """Count raw rows by mode, date and staging outcome (kept, or the rejection reason)."""
    outcomes = logs.stack(
        lambda raw, mode: raw.select(
            collected_date(), staging.outcome(mode).alias("outcome")
        )
    )
    return outcomes.groupBy("mode", "collected_date", "outcome").agg(
        count("*").alias("row_count")
    )


def find_collection_gaps(logs: RawLogs) -> DataFrame:
    """Find runs of slots in which a feed delivered no data. The window input is one row per slot, 144 per day."""
    polls = logs.stack(
        lambda raw, mode: raw.dropna(subset=["collected_at"]).select(
            collected_slot(), raw[mode.place].alias("place")
        )
    )
    slots = polls.groupBy("mode", "slot").agg(
        count_distinct("place").alias("places_before")
    )
    with_next_slot = slots.withColumn(
        "next_slot", lead("slot").over(Window.partitionBy("mode").orderBy("slot"))
    )
    return with_next_slot.select(
        "mode",
        clock.period_start(col("slot") + 1, SLOT_DURATION).alias("gap_start"),
        clock.period_start("next_slot", SLOT_DURATION).alias("gap_end"),
        (col("next_slot") - col("slot") - 1).alias("missed_polls"),
        "places_before",
    ).where("missed_polls > 0")


def compute_feed_freshness(
    logs: RawLogs, stale_after: int = SLOT_DURATION
) -> DataFrame:
    """Compute duplicate, stale and future-dated row counts and median age at collection, per route and date."""
    age = clock.elapsed_micros("prediction_made_at", "collected_at").alias("age")

    def deduplicate_with_counts(raw: DataFrame, mode: Mode) -> DataFrame:
        return (
            raw.groupBy(*mode.schema.names)
            .count()
            .select("route", collected_date(), age, "count")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    totals = (
        logs.stack(deduplicate_with_counts)
        .groupBy(*ROUTE_DAY_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_rows_where(col("age") > stale_after).alias("stale_rows"),
            count_rows_where(col("age") < 0).alias("future_rows"),
        )
    )
    ages = logs.stack(lambda raw, _: raw.select("route", collected_date(), age))
    medians = exact_median(ages, ROUTE_DAY_KEY, "age", bin_width=clock.SECOND)
    median_seconds = medians.select(
        *ROUTE_DAY_KEY, (col("median") / clock.SECOND).alias("median_age_seconds")
    )
    return null_safe_join(totals, median_seconds, ROUTE_DAY_KEY, "left")


def compute_prediction_errors(snapshots: DataFrame) -> DataFrame:
    """Return non-final snapshots with their visit's `final_arrival` and `error_seconds` (positive if it was later).

    Visits are computed on hourly spans and joined back to avoid running a window over individual snapshots.
    """
    valid_snapshots = snapshots.dropna(subset=["vehicle", "stop_id"])
    join_keys = ["span", *visits.VISIT_KEY]
    visit_spans = visits.with_visit_numbers(
        visits.aggregate_hourly_spans(visits.repartition_by_vehicle(valid_snapshots))
    )
    with_final_snapshot = visit_spans.withColumn(
        "snapshot",
        F.min("snapshot").over(Window.partitionBy(*visits.NUMBERED_VISIT_KEY)),
    )
    final_predictions = (
        visits.unpack_snapshot(with_final_snapshot)
        .where(staging.minutes_away() <= FINAL_WITHIN_MINUTES)
        .selectExpr(
            *join_keys,
            "predicted_arrival AS final_arrival",
            "prediction_made_at AS final_made_at"
        )
    )
    errors = (
        valid_snapshots.select("*", visits.span_number())
        .join(final_predictions, join_keys)
        .withColumn(
            "error_seconds", clock.elapsed_seconds("predicted_arrival", "final_arrival")
        )
        .where(col("prediction_made_at") < col("final_made_at"))
        .where(F.abs("error_seconds") <= MAX_ERROR_SECONDS)
    )
    return staging.with_dimensions(errors.drop("span", "final_made_at"))


def compute_prediction_accuracy(snapshots: DataFrame) -> DataFrame:
    """Aggregate errors against the final prediction by route and five-minute forecast horizon bucket."""
    horizon = (integer_divide("minutes_away", 5) * 5).alias("horizon_minutes")
    return (
        compute_prediction_errors(snapshots)
        .groupBy("mode", "route", horizon)
        .agg(
            count("*").alias("prediction_count"),
            avg("error_seconds").alias("mean_error_seconds"),
            avg(F.abs("error_seconds")).alias("mean_abs_error_seconds"),
            count_if(F.abs("error_seconds") <= 120).alias("within_two_minutes"),
        )
    )


def find_dropped_arrivals(
    arrivals: DataFrame, logs: RawLogs, margin: int = 5 * clock.MINUTE
) -> DataFrame:
    """Find arrivals that were missing from a later poll of their stop, well before they were due.

    That poll must be at least `margin` after the arrival was last seen and `margin` before its predicted time.
    """
    output_cols = [
        "mode",
        "vehicle",
        "stop_id",
        "predicted_arrival",
        "route",
        "destination",
    ]
    candidates = materialize(
        arrivals.dropna(subset=["vehicle", "stop_id"])
        .where(clock.elapsed_micros("collected_at", "predicted_arrival") >= 2 * margin)
        .select(*output_cols, col("collected_at").alias("last_seen_at"))
        .withColumn("at", clock.to_micros("last_seen_at") + margin)
    )
    polls = logs.stack(
        lambda raw, _: raw.select("stop_id", "collected_at").dropna()
    ).distinct()
    timeline = union_all(
        [candidates, polls.withColumn("at", clock.to_micros("collected_at"))]
    )
    with_next_poll = with_running_aggregate(
        timeline,
        "next_poll_at",
        F.min,
        col("collected_at"),
        keys=["stop_id", "mode"],
        order=[desc("at"), desc_nulls_last("collected_at")],
        block=-integer_divide("at", 4 * clock.HOUR),
    )
    dropped = with_next_poll.where(
        clock.elapsed_micros("next_poll_at", "predicted_arrival") >= margin
    )
    return dropped.select(*output_cols, "last_seen_at", "next_poll_at")


def build_stop_name_history(logs: RawLogs) -> DataFrame:
    """Build an SCD Type 2 history of stop names, using each stop's most frequent name per date."""
    stop_names = logs.stack(staging.conform).select(
        "mode", "stop_id", collected_date(), "stop_name"
    )
    stop_key = ["mode", "stop_id"]
    name_counts = (
        stop_names.dropna().groupBy(*stop_key, "collected_date", "stop_name").count()
    )
    daily_names = first_per_key(
        name_counts, [*stop_key, "collected_date"], [desc("count"), "stop_name"]
    )

    date_window = Window.partitionBy(*stop_key).orderBy("collected_date")
    versions = (
        daily_names.withColumn(
            "renamed", ~col("stop_name").eqNullSafe(lag("stop_name").over(date_window))
        )
        .withColumn("version", count_if("renamed").over(date_window))
        .groupBy(*stop_key, "version", "stop_name")
        .agg(F.min("collected_date").alias("valid_from"), count("*").alias("days_seen"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(*stop_key).orderBy("version"))
    return versions.select(
        *stop_key, "valid_from", valid_to.alias("valid_to"), "stop_name", "days_seen"
    )

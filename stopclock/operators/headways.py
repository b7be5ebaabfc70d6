"""Headways: the minutes between consecutive arrivals of a route and destination at a stop."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from stopclock import schemas
from stopclock.functions import clock
from stopclock.functions.arithmetic import rounded_ratio, integer_divide
from stopclock.modes import RawLogs
from stopclock.operators import visits
from stopclock.operators.buckets import BucketLayout
from stopclock.operators.relational import (
    first_per_key,
    repartition_unless_skewed,
    nulls_last,
)
from stopclock.operators.sequences import with_previous_row
from stopclock.sources.scratch import materialize

# Longer gaps are interruptions in service or data collection, not headways.
MAX_HEADWAY_MINUTES = 120
# An incremental run recomputes this many days before the latest stored date, to pick up late-arriving snapshots.
LOOKBACK_DAYS = 1

SERIES_KEY = ("mode", "route", "stop_id", "destination")
# Upsert key for stored statistics. It excludes stop_name so that a renamed stop's old row is replaced too.
STATS_KEY = (*SERIES_KEY, "hour_of_day", "day_of_week", "collected_date")

# The same columns as SERIES_KEY, in the order that is cheapest to sort by.
_SERIES_SORT = ("stop_id", "route", "destination", "mode")


def is_valid_headway(minutes_col: str) -> Column:
    return col(minutes_col).between(1, MAX_HEADWAY_MINUTES)


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition stored arrivals by series unless skewed, so headways and their statistics share one shuffle."""
    return repartition_unless_skewed(df, _SERIES_SORT, "predicted_arrival")


def plan_series_buckets(df: DataFrame) -> BucketLayout:
    """Plan a bucket layout that avoids shuffles for headways and their statistics. A hub's routes span many buckets."""
    return BucketLayout.of(df, _SERIES_SORT)


def headways(arrivals_df: DataFrame, by_date: bool = False) -> DataFrame:
    """Return arrivals 1 to 120 minutes after the previous one in their series, counting minute boundaries crossed.

    Only the first arrival in each minute can qualify, so arrivals are deduplicated by minute before the shuffle.
    This caps a series at 1,440 rows per day, regardless of how many vehicles report on it.

    With `by_date`, a single shuffle range-partitions arrivals by date and series, ready for a date-partitioned table.
    Arrivals within the maximum headway before midnight are also replicated to the next date.
    """
    minutes_df = arrivals_df.withColumn(
        "minute", clock.period("predicted_arrival", clock.MINUTE)
    )
    keys, is_original = _SERIES_SORT, lit(True)
    if by_date:
        minutes_per_day = clock.DAY // clock.MINUTE
        arrival_day, lookahead_day = (
            integer_divide(col("minute") + offset, minutes_per_day)
            for offset in (0, MAX_HEADWAY_MINUTES)
        )
        minutes_df = minutes_df.withColumn(
            "day", explode(sequence(arrival_day, lookahead_day))
        ).repartitionByRange("day", *keys)
        keys = (*keys, "day")
        is_original = col("day") == arrival_day
    deduplicated_df = first_per_key(
        minutes_df, ["minute", *keys], ["predicted_arrival", *_tiebreak_order()]
    )
    gap = col("minute") - lag("minute").over(
        Window.partitionBy(*keys).orderBy("minute")
    )
    gaps_df = deduplicated_df.withColumns(
        {"headway_minutes": gap, "collected_date": clock.date_of("collected_at")}
    )
    return gaps_df.where(is_original & is_valid_headway("headway_minutes")).select(
        *schemas.HEADWAYS.names
    )


def headway_stats(headway_rows: DataFrame) -> DataFrame:
    """Compute headway count, mean, exact 90th percentile and maximum per stop, hour, day of week and date.

    The percentile is interpolated at position 0.9 * (n - 1), which is an integer when expressed in tenths. Each group
    is one hour of a series, so window partitions are small and need no shuffle beyond the one in `headways`.
    """
    group_keys = [
        *_SERIES_SORT,
        "stop_name",
        "hour_of_day",
        "day_of_week",
        "collected_date",
    ]
    minutes = col("headway_minutes")
    count = col("observation_count")
    rank_window = Window.partitionBy(*group_keys).orderBy(minutes)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = headway_rows.select(
        *group_keys,
        minutes,
        (row_number().over(rank_window) - 1).alias("rank"),
        zeroifnull(lead(minutes).over(rank_window) - minutes).alias("step_to_next"),
        F.count("*").over(unbounded_window).alias("observation_count"),
        F.sum(minutes).over(unbounded_window).alias("total_minutes"),
        F.max(minutes).over(unbounded_window).alias("max_headway_minutes"),
    )
    rank_offset_tenths = 9 * (count - 1) - 10 * col("rank")
    derived_cols = {
        "day_name": clock.day_name("day_of_week"),
        "avg_headway_minutes": rounded_ratio(col("total_minutes"), count),
        "p90_headway_minutes": (10 * minutes + rank_offset_tenths * col("step_to_next"))
        / 10,
    }
    return (
        ranked_df.where(rank_offset_tenths.between(0, 9))
        .withColumns(derived_cols)
        .select(*schemas.HEADWAY_STATS.names)
    )


def compute_headways_from_logs(logs: RawLogs, prepartition: bool = False) -> DataFrame:
    """Compute headways from raw logs. `prepartition` materializes arrivals eagerly and cuts four shuffles to two."""
    arrivals_df = visits.arrivals(logs, prepartition)
    if prepartition:
        required_cols = [
            name
            for name in arrivals_df.columns
            if name in (*schemas.HEADWAYS.names, "vehicle")
        ]
        arrivals_df = repartition_by_series(
            materialize(arrivals_df.select(required_cols))
        )
    return headways(arrivals_df)


def with_previous_arrival(arrivals_df: DataFrame, *carry_cols: str) -> DataFrame:
    """Add the `previous` arrival in the series and the `gap_minutes` since it, including gaps of zero.

    Both are null when the gap is well above the maximum headway.
    """
    max_lookback = (MAX_HEADWAY_MINUTES + 1) * clock.MINUTE
    pairs_df = with_previous_row(
        arrivals_df,
        _SERIES_SORT,
        "predicted_arrival",
        reach=max_lookback,
        ties=_tiebreak_order(),
        carry=carry_cols,
    )
    gap = clock.minute_diff("previous.predicted_arrival", "predicted_arrival")
    return pairs_df.withColumn("gap_minutes", gap)


def get_lookback_start(latest_stored_date: date) -> date:
    """Return the first date that an incremental run recomputes."""
    return latest_stored_date - timedelta(days=LOOKBACK_DAYS)


def _tiebreak_order() -> list[Column]:
    return nulls_last("collected_at", "vehicle")

"""Service regularity metrics: headway percentiles, wait times, bunching, service gaps and anomalies.

`headways` is the output of `operators.headways.headways`; `arrivals` is the output of `operators.visits.arrivals`.
Headways are integers from 1 to 120, so exact percentiles need only 120 counters regardless of row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping,
    lag,
    lit,
    median,
    percentile,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from stopclock.analytics.feed_health import SLOT_DURATION, get_active_slots
from stopclock.functions import clock
from stopclock.functions.arithmetic import to_tenths, integer_divide
from stopclock.modes import RawLogs
from stopclock.operators.headways import (
    MAX_HEADWAY_MINUTES,
    SERIES_KEY,
    is_valid_headway,
    with_previous_arrival,
)
from stopclock.operators.relational import null_safe_join, top_n_per_key, union_all
from stopclock.operators.sequences import with_previous_row
from stopclock.sources.scratch import materialize


def day_type(day_of_week: Column | str = "day_of_week") -> Column:
    return when(clock.is_weekday(day_of_week), "weekday").otherwise("weekend")


def expected_wait() -> Column:
    """Return the mean wait for randomly arriving riders. Longer headways affect more riders, so they weigh more."""
    minutes = col("headway_minutes")
    return F.sum(minutes * minutes) / (2 * F.sum(minutes))


def compute_headway_percentiles(headways: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of individual headways at the series, route and mode levels."""
    levels = {"series": SERIES_KEY, "route": SERIES_KEY[:2], "mode": SERIES_KEY[:1]}
    level = (
        when(grouping("route") == 1, "mode")
        .when(grouping("stop_id") == 1, "route")
        .otherwise("series")
    )
    histogram = headways.groupBy(*SERIES_KEY, "headway_minutes").count()
    aggregated = histogram.groupingSets(list(levels.values()), *SERIES_KEY).agg(
        level.alias("level"),
        F.sum("count").alias("observation_count"),
        percentile("headway_minutes", [0.5, 0.9, 0.99], col("count")).alias(
            "percentiles"
        ),
    )
    percentile_cols = [
        col("percentiles")[index].alias(f"p{percent}_minutes")
        for index, percent in enumerate((50, 90, 99))
    ]
    return aggregated.select(
        "level", *SERIES_KEY, "observation_count", *percentile_cols
    )


def compute_rider_wait_time(headways: DataFrame) -> DataFrame:
    """Compute the expected wait and the excess wait caused by uneven headways, per series, day type and hour."""
    minutes = col("headway_minutes")
    count, total = F.count("*"), F.sum(minutes)
    # Variance scaled by count squared. Integer arithmetic ensures that equal headways give exactly zero.
    scaled_variance = count * F.sum(minutes * minutes) - total * total
    return headways.groupBy(
        *SERIES_KEY, day_type().alias("day_type"), "hour_of_day"
    ).agg(
        count.alias("observation_count"),
        (total / count).alias("mean_headway_minutes"),
        expected_wait().alias("expected_wait_minutes"),
        (scaled_variance / (2 * count * total)).alias("excess_wait_minutes"),
        (sqrt(scaled_variance) / total).alias("headway_cv"),
    )


def rank_worst_stops(
    headways: DataFrame, top_n: int = 5, min_headways: int = 20
) -> DataFrame:
    """Return the `top_n` stops with the highest p90 headway on each route."""
    candidates = (
        headways.dropna(subset=list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observation_count"),
            (to_tenths(percentile("headway_minutes", 0.9)) / 10).alias(
                "p90_headway_minutes"
            ),
        )
        .where(col("observation_count") >= min_headways)
    )
    order_cols = [
        desc("p90_headway_minutes"),
        desc("observation_count"),
        "stop_id",
        "destination",
    ]
    return top_n_per_key(candidates, ["mode", "route"], order_cols, top_n).select(
        "mode",
        "route",
        "position",
        "stop_id",
        "destination",
        "observation_count",
        "p90_headway_minutes",
    )


def compute_weekly_headway_change(headways: DataFrame) -> DataFrame:
    """Compute the week-over-week change in mean headway per series. Weeks start on Monday."""
    week_start = trunc("collected_date", "week").alias("week_start")
    weekly = (
        headways.dropna(subset=["collected_date"])
        .groupBy(*SERIES_KEY, week_start)
        .agg(
            F.count("*").alias("observation_count"),
            avg("headway_minutes").alias("avg_headway_minutes"),
        )
    )
    previous_week_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous_week = weekly.withColumn(
        "previous_avg_minutes", F.max("avg_headway_minutes").over(previous_week_window)
    )
    return with_previous_week.withColumn(
        "change_ratio", col("avg_headway_minutes") / col("previous_avg_minutes")
    )


def detect_headway_anomalies(
    headways: DataFrame,
    min_group_size: int = 10,
    min_score: float = 5,
    min_mad_minutes: float = 2,
) -> DataFrame:
    """Find headways far above the median for their series, hour and day type, in median absolute deviations (MAD).

    A series has at most 60 headways per hour, so window partition size is bounded by the date range.
    """
    group_window = Window.partitionBy(*SERIES_KEY, "hour_of_day", "day_type")
    deviation = col("headway_minutes") - col("median_minutes")
    return (
        headways.withColumn("day_type", day_type())
        .withColumns(
            {
                "median_minutes": median("headway_minutes").over(group_window),
                "peers": F.count("*").over(group_window),
            }
        )
        .where(col("peers") >= min_group_size)
        .withColumn("mad_minutes", median(F.abs(deviation)).over(group_window))
        .withColumn("score", deviation / greatest("mad_minutes", lit(min_mad_minutes)))
        .where(col("score") > min_score)
        .select(
            *SERIES_KEY,
            "predicted_arrival",
            "headway_minutes",
            "median_minutes",
            "mad_minutes",
            "score",
        )
    )


def detect_vehicle_bunching(
    arrivals: DataFrame, threshold_ratio: float = 0.25
) -> DataFrame:
    """Find consecutive vehicles whose gap is less than `threshold_ratio` times their series' median headway."""
    pairs = with_previous_arrival(arrivals, "vehicle")
    medians = (
        pairs.where(is_valid_headway("gap_minutes"))
        .groupBy(*SERIES_KEY, "gap_minutes")
        .count()
        .groupBy(*SERIES_KEY)
        .agg(
            percentile("gap_minutes", 0.5, col("count")).alias("median_headway_minutes")
        )
    )
    candidates = pairs.where(col("gap_minutes") < MAX_HEADWAY_MINUTES * threshold_ratio)
    return (
        null_safe_join(candidates, medians, SERIES_KEY)
        .where(col("gap_minutes") < col("median_headway_minutes") * threshold_ratio)
        .withColumns({"leader": col("previous.vehicle"), "follower": col("vehicle")})
        .select(
            *SERIES_KEY,
            "leader",
            "follower",
            "predicted_arrival",
            "gap_minutes",
            "median_headway_minutes",
        )
    )


def find_service_gaps(arrivals: DataFrame, logs: RawLogs) -> DataFrame:
    """Find gaps above the maximum headway, with the number of polling slots in each and how many had no data."""
    # These gaps always cross an hour boundary, so only the first and last arrival of each hour are needed.
    hourly = arrivals.groupBy(
        *SERIES_KEY, clock.period("predicted_arrival", clock.HOUR)
    ).agg(
        F.min("predicted_arrival").alias("gap_end"),
        F.max("predicted_arrival").alias("last_arrival"),
    )
    gaps = materialize(
        hourly.withColumn(
            "gap_start",
            lag("last_arrival").over(
                Window.partitionBy(*SERIES_KEY).orderBy("gap_end")
            ),
        )
        .withColumn("gap_minutes", clock.minute_diff("gap_start", "gap_end"))
        .where(col("gap_minutes") > MAX_HEADWAY_MINUTES)
        .withColumn(
            "first_slot",
            integer_divide(
                clock.to_micros("gap_start") + (SLOT_DURATION - 1), SLOT_DURATION
            ),
        )
        .withColumn("end_slot", clock.period("gap_end", SLOT_DURATION))
    )

    # A prefix sum of active slots (144 rows per day) reduces each range count to two lookups.
    bounds = gaps.select("mode", explode(array("first_slot", "end_slot")).alias("slot"))
    slots = union_all([bounds, get_active_slots(logs).withColumn("active", lit(True))])
    preceding_window = (
        Window.partitionBy("mode")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_slots = slots.groupBy("mode", "slot").agg(F.max("active").alias("active"))
    running_counts = distinct_slots.select(
        "mode", "slot", F.count("active").over(preceding_window)
    )
    for bound in ("first_slot", "end_slot"):
        gaps = gaps.join(
            running_counts.toDF("mode", bound, f"active_before_{bound}"),
            ["mode", bound],
        )

    slot_count = col("end_slot") - col("first_slot")
    active_count = col("active_before_end_slot") - col("active_before_first_slot")
    return gaps.select(
        *SERIES_KEY,
        "gap_start",
        "gap_end",
        "gap_minutes",
        slot_count.alias("slots"),
        (slot_count - active_count).alias("silent_slots"),
    )


def compute_combined_headways(arrivals: DataFrame) -> DataFrame:
    """Aggregate the gaps between consecutive arrivals across all routes, per stop and hour.

    Simultaneous arrivals are pre-aggregated before the shuffle; all but the first have a gap of zero.
    """
    minute = clock.floor_to("predicted_arrival", clock.MINUTE).alias("minute")
    arrival_counts = (
        arrivals.dropna(subset=["stop_id"])
        .groupBy("stop_id", "mode", minute, "route")
        .count()
    )
    with_previous = with_previous_row(
        arrival_counts,
        ["stop_id", "mode"],
        "minute",
        reach=MAX_HEADWAY_MINUTES * clock.MINUTE,
    )
    gaps = with_previous.withColumn(
        "gap", clock.minute_diff("previous.minute", "minute")
    )
    gap_count = F.count("gap") + F.sum(col("count") - 1)
    return gaps.groupBy(
        "mode", "stop_id", clock.floor_to("minute", clock.HOUR).alias("arrival_hour")
    ).agg(
        F.sum("count").alias("arrivals"),
        count_distinct("route").alias("route_count"),
        gap_count.alias("gap_count"),
        try_divide(F.sum(zeroifnull("gap")), gap_count).alias("avg_gap_minutes"),
        when(gap_count > 0, F.max(zeroifnull("gap"))).alias("max_gap_minutes"),
    )

"""Historical arrival queries: pagination, daily on-time rates and arrival board reconstruction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    pmod,
    unix_date,
)

from stopclock.functions import clock
from stopclock.functions.arithmetic import percentage
from stopclock.operators.relational import first_per_key, nulls_last, top_n_per_key
from stopclock.operators.sequences import with_global_row_number
from stopclock.operators.visits import latest_snapshot_order


def rank_by_recency(arrivals: DataFrame) -> DataFrame:
    """Assign each arrival a deterministic `position`, most recently collected first."""
    output_cols = ("mode", "vehicle", "route", "stop_id", "stop_name", "destination")
    order_cols = [
        desc_nulls_last("collected_at"),
        *nulls_last("mode", "vehicle", "stop_id", "predicted_arrival"),
    ]
    return with_global_row_number(
        arrivals.select(
            *output_cols, "predicted_arrival", "collected_at", "is_delayed"
        ),
        order_cols,
    )


def compute_rolling_on_time_rate(
    arrivals: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute each route's percentage of arrivals not flagged as delayed, daily and over the last `window_days`."""
    daily = arrivals.groupBy(
        "mode", "route", clock.date_of("predicted_arrival").alias("arrival_date")
    ).agg(
        count("*").alias("arrivals"),
        count_if(~col("is_delayed")).alias("on_time_count"),
    )
    rolling_window = (
        Window.partitionBy("mode", "route")
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_arrivals, rolling_on_time = (
        F.sum(name).over(rolling_window) for name in ("arrivals", "on_time_count")
    )
    return daily.withColumns(
        {
            "pct_on_time": percentage("on_time_count", "arrivals"),
            "rolling_arrivals": rolling_arrivals,
            "rolling_pct_on_time": percentage(rolling_on_time, rolling_arrivals),
        }
    )


def build_arrival_board(
    snapshots: DataFrame, top_n: int = 3, lookback: int = 15 * clock.MINUTE
) -> DataFrame:
    """List the next `top_n` vehicles per stop on each hour, using snapshots collected within `lookback` before it."""
    board_key = ["board_time", "stop_id", "mode"]
    micros_to_hour = pmod(-clock.to_micros("collected_at"), lit(clock.HOUR))
    recent_snapshots = (
        snapshots.dropna(subset=["vehicle", "stop_id"])
        .where(micros_to_hour < lookback)
        .withColumn("board_time", clock.add_micros("collected_at", micros_to_hour))
    )
    latest = first_per_key(
        recent_snapshots, [*board_key, "vehicle"], latest_snapshot_order()
    )
    upcoming = latest.where(col("predicted_arrival") >= col("board_time"))
    return top_n_per_key(
        upcoming, board_key, ["predicted_arrival", "vehicle"], top_n
    ).select(
        "board_time",
        "mode",
        "stop_id",
        "position",
        "vehicle",
        "route",
        "destination",
        "predicted_arrival",
        "is_delayed",
    )

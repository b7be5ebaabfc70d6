"""Delay episode detection and delay propagation analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from stopclock.functions import clock
from stopclock.operators.graphs import find_forest_roots
from stopclock.operators.headways import (
    MAX_HEADWAY_MINUTES,
    SERIES_KEY,
    with_previous_arrival,
)
from stopclock.operators.relational import nulls_last
from stopclock.operators.sequences import as_of_join, with_running_aggregate
from stopclock.sources.scratch import materialize

# Maximum lookback when attributing a delay to an earlier arrival.
MAX_PROPAGATION_GAP = 30 * clock.MINUTE

_ARRIVAL_KEY = ("mode", "vehicle", "stop_id", "predicted_arrival")


def find_delay_episodes(arrivals: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive delayed arrivals, numbered from 1 within each series."""
    pairs = with_previous_arrival(arrivals, "is_delayed").where("is_delayed")
    continues_run = col("previous.is_delayed") & (
        col("gap_minutes") <= MAX_HEADWAY_MINUTES
    )
    order_cols = ["predicted_arrival", "collected_at", "vehicle"]
    delayed = materialize(
        pairs.select(
            *SERIES_KEY,
            *order_cols,
            (~continues_run.eqNullSafe(True)).alias("starts_run"),
        )
    )

    def with_running_count(
        df: DataFrame, name: str, increment: Column, order_by: Sequence[str]
    ) -> DataFrame:
        block = clock.period(order_by[0], 4 * clock.HOUR)
        return with_running_aggregate(
            df,
            name,
            F.sum,
            increment.cast("long"),
            keys=SERIES_KEY,
            order=nulls_last(*order_by),
            block=block,
        )

    aggregations = {
        "started_at": F.min("predicted_arrival"),
        "ended_at": F.max("predicted_arrival"),
        "arrivals": count("*"),
        "vehicle_count": count_distinct("vehicle"),
    }
    runs = with_running_count(delayed, "run", col("starts_run"), order_cols).groupBy(
        *SERIES_KEY, "run"
    )
    episodes = runs.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).where("arrivals >= 2")
    numbered = with_running_count(
        episodes, "episode_number", lit(1), ["started_at", "run"]
    )
    return numbered.select(*SERIES_KEY, "episode_number", *aggregations)


def compute_delay_propagation(arrivals: DataFrame) -> DataFrame:
    """Return one row per root delay, with the size and depth of its propagation tree.

    A delayed arrival's parent is the same vehicle's previous delayed arrival, falling back to the previous
    delayed arrival on the same route at the same stop.
    """
    columns = [*_ARRIVAL_KEY, "route"]
    delayed = materialize(arrivals.where("is_delayed").select(columns).dropna())
    as_of_time = clock.add_micros("predicted_arrival", -1)

    linked = delayed
    for name, join_keys in (
        ("on_vehicle", ["vehicle", "mode"]),
        ("in_queue", ["stop_id", "route", "mode"]),
    ):
        matched = as_of_join(
            linked,
            delayed,
            join_keys,
            as_of_time,
            "predicted_arrival",
            back=MAX_PROPAGATION_GAP - 1,
        )
        candidate_parent = struct(
            *(col(c if c in join_keys else f"earlier.{c}").alias(c) for c in columns)
        )
        linked = matched.withColumn(
            name, when(col("earlier").isNotNull(), candidate_parent)
        ).drop("earlier")
    parent = coalesce("on_vehicle", "in_queue")
    nodes = materialize(
        linked.select(struct(*columns).alias("node"), parent.alias("parent"))
    )

    roots = nodes.where("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    trees = roots.unionByName(find_forest_roots(nodes.where("parent IS NOT NULL")))
    return trees.groupBy(
        *(col("root")[column].alias(column) for column in columns)
    ).agg(
        count("*").alias("arrivals"),
        count_distinct("node.vehicle").alias("vehicle_count"),
        count_distinct("node.stop_id").alias("stop_count"),
        F.max("depth").alias("depth"),
        F.max("node.predicted_arrival").alias("ended_at"),
    )

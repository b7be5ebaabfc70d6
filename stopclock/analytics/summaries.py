"""Compact, mergeable summaries that support queries over any date range after the raw rows have expired."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BinaryType, MapType

from stopclock.analytics.feed_health import ROUTE_DAY_KEY, collected_date
from stopclock.modes import RawLogs
from stopclock.schemas import DATE, LONG, schema

HEADWAY_SUMMARY_SCHEMA = schema(
    "mode",
    "route",
    hour_of_day=LONG,
    collected_date=DATE,
    histogram=MapType(LONG, LONG),
)
FLEET_SUMMARY_SCHEMA = schema(
    "mode",
    "route",
    collected_date=DATE,
    row_count=LONG,
    vehicles=BinaryType(),
    stops=BinaryType(),
)

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# Shard each mode's frequent-items sketch so that no single task merges all partial sketches.
NUM_SHARDS = 32

_ROUTE_HOUR_KEY = ("mode", "route", "hour_of_day")


def headway_summaries(headways: DataFrame) -> DataFrame:
    """Build an exact headway histogram per route, hour and date. With at most 120 bins, it is as small as a sketch."""
    counts = headways.groupBy(
        *_ROUTE_HOUR_KEY, "collected_date", "headway_minutes"
    ).count()
    histogram = map_from_entries(collect_list(struct("headway_minutes", "count")))
    return counts.groupBy(*_ROUTE_HOUR_KEY, "collected_date").agg(
        histogram.alias("histogram")
    )


def percentiles_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge histograms across dates and compute the p50, p90 and p99 headway per route and hour."""
    bins = summaries.select(
        *_ROUTE_HOUR_KEY, explode("histogram").alias("minutes", "count")
    )
    merged = bins.groupBy(*_ROUTE_HOUR_KEY, "minutes").agg(
        F.sum("count").alias("count")
    )
    percentiles = percentile("minutes", [0.5, 0.9, 0.99], col("count"))
    return merged.groupBy(*_ROUTE_HOUR_KEY).agg(
        F.sum("count").alias("observation_count"),
        *(
            percentiles[index].alias(f"p{percent}_minutes")
            for index, percent in enumerate((50, 90, 99))
        ),
    )


def fleet_summaries(logs: RawLogs) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of vehicles and stops per route and date."""
    observations = logs.where(col("collected_at").isNotNull()).stack(
        lambda raw, mode: raw.select(
            "route", collected_date(), raw[mode.vehicle].alias("vehicle"), "stop_id"
        )
    )
    # The sketch ignores empty strings, so add a prefix to ensure that empty ids are counted.
    sketches = [
        hll_sketch_agg(concat(lit("#"), column), SKETCH_PRECISION).alias(name)
        for name, column in (("vehicles", "vehicle"), ("stops", "stop_id"))
    ]
    return observations.groupBy(*ROUTE_DAY_KEY).agg(
        count("*").alias("row_count"), *sketches
    )


def merge_fleet_summaries(summaries: DataFrame) -> DataFrame:
    """Merge fleet summaries into one row per route and date."""
    sketches = [hll_union_agg(name).alias(name) for name in ("vehicles", "stops")]
    return summaries.groupBy(*ROUTE_DAY_KEY).agg(
        F.sum("row_count").alias("row_count"), *sketches
    )


def fleet_counts_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and stops per route and date, plus a rollup row per route with a null date."""
    return summaries.groupingSets(
        [ROUTE_DAY_KEY, ROUTE_DAY_KEY[:2]], *ROUTE_DAY_KEY
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("vehicle_count"),
        hll_sketch_estimate(hll_union_agg("stops")).alias("stop_count"),
    )


def find_delay_hotspots(snapshots: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find (route, stop) pairs with at least `min_share` of a mode's delayed predictions, in a single pass.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to overcount by less
    than half of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    delayed = snapshots.where("is_delayed").dropna(subset=["route", "stop_id"])
    pairs = delayed.select("mode", to_json(struct("route", "stop_id")).alias("pair"))
    shards = pairs.groupBy("mode", pmod(xxhash64("pair"), lit(NUM_SHARDS))).agg(
        expr(f"approx_top_k(pair, {top_k}, {4 * top_k})").alias("frequent"),
        count("*").alias("rows"),
    )
    return (
        shards.withColumn("mode_total", F.sum("rows").over(Window.partitionBy("mode")))
        .select("mode", "mode_total", inline("frequent"))
        .where(col("count") / col("mode_total") >= min_share)
        .withColumn("pair", from_json("item", "route string, stop_id string"))
        .select("mode", "pair.*", col("count").alias("delayed_estimate"), "mode_total")
    )

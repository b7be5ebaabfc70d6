"""Test the block-partitioned operators against single-window or pure Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    row_number,
    struct,
    when,
)

from stopclock.functions import clock
from stopclock.operators import sequences
from stopclock.operators.quantiles import exact_median
from stopclock.operators.relational import upsert
from tests.support import assert_same_rows, at, create_df, to_sorted_tuples

SCHEMA = "id long, key string, time timestamp_ntz"


def generate_events(seed: int, count: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 4 + ["cold", None]
    return [
        (n, rng.choice(keys), at("22:00") + timedelta(minutes=5 * rng.randrange(150)))
        for n in range(count)
    ]


def test_with_previous_row_matches_lag_within_lookback(spark):
    events_df = create_df(spark, generate_events(1), SCHEMA)
    previous = lag(struct("time", "id")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    expected_df = events_df.select(
        "id",
        when(
            clock.elapsed_micros(previous["time"], "time") <= 10 * clock.MINUTE,
            previous["id"],
        ),
    )
    actual_df = sequences.with_previous_row(
        events_df, ["key"], "time", reach=10 * clock.MINUTE, ties=["id"], carry=["id"]
    )
    assert_same_rows(actual_df.selectExpr("id", "previous.id AS before"), expected_df)


def test_as_of_join_finds_nearest_event_in_each_direction(spark):
    left_events = generate_events(2)
    right_events = generate_events(3, 120)

    def find_nearest_id(key, time, direction, tolerance_minutes):
        matches = [
            (direction * (right_time - time), event_id)
            for event_id, right_key, right_time in right_events
            if key
            and key == right_key
            and timedelta(0)
            <= direction * (right_time - time)
            <= timedelta(minutes=tolerance_minutes)
        ]
        return min(matches)[1] if matches else None

    input_dfs = [create_df(spark, rows, SCHEMA) for rows in (left_events, right_events)]
    joined_df = sequences.as_of_join(
        *input_dfs,
        ["key"],
        "time",
        "time",
        back=10 * clock.MINUTE,
        ahead=15 * clock.MINUTE,
    )
    expected = [
        (
            event_id,
            find_nearest_id(key, time, -1, 10),
            find_nearest_id(key, time, 1, 15),
        )
        for event_id, key, time in left_events
    ]
    assert (
        to_sorted_tuples(
            joined_df.selectExpr("id", "earlier.id AS before", "later.id AS after")
        )
        == expected
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregate_accumulates_across_blocks(spark, aggregate):
    events_df = create_df(spark, generate_events(4), SCHEMA)
    value = when(col("id") % 7 == 0, col("id"))
    expected_df = events_df.withColumn(
        "total", aggregate(value).over(Window.partitionBy("key").orderBy("time", "id"))
    )
    block = clock.period("time", clock.HOUR)
    actual_df = sequences.with_running_aggregate(
        events_df,
        "total",
        aggregate,
        value,
        keys=["key"],
        order=["time", "id"],
        block=block,
    )
    assert_same_rows(actual_df, expected_df)


def test_global_row_number_matches_unpartitioned_window(spark):
    sort_key_expr = "if(id % 3 = 0, NULL, xxhash64(id)) AS leading"
    df = spark.range(300_000).selectExpr(
        "id", sort_key_expr, "sha1(string(id)) AS padding"
    )
    order = [desc_nulls_last("leading"), col("id")]
    numbered_df = sequences.with_global_row_number(df, order).withColumn(
        "expected", row_number().over(Window.orderBy(*order))
    )
    assert tuple(
        numbered_df.agg(F.count("*"), count_if(expr("position = expected"))).first()
    ) == (300_000, 300_000)


def test_median_is_exact_regardless_of_bin_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (str(size) if size > 1 else None, rng.randint(-40, 40))
        for size in range(1, 30)
        for _ in range(size)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    with_nulls_df = create_df(
        spark, [*rows, ("2", None), ("none", None)], "key string, value long"
    )
    medians_df = exact_median(with_nulls_df, ["key"], "value", bin_width=10)
    assert dict(to_sorted_tuples(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_upsert_matches_null_keys_and_preserves_unmatched_rows(spark):
    target_df = create_df(
        spark, [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, value long"
    )
    updates_df = create_df(
        spark, [("a", 5), (None, 6), (None, 7)], "key string, value long"
    )
    assert to_sorted_tuples(upsert(target_df, updates_df, ["key"])) == [
        ("a", 5),
        ("b", 4),
        (None, 6),
        (None, 7),
    ]

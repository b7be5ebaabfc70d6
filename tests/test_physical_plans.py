"""Test the physical plan properties that determine scalability on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from stopclock.functions import clock
from stopclock.jobs import marts
from stopclock.operators import dashboard, headways, sequences, staging, visits
from stopclock.plans import inputs
from tests.support import at, bus, create_raw_logs


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_headway_mart_reduces_rows_before_shuffling(spark, small_sample):
    plan = get_physical_plan(
        headways.headway_stats(inputs.headways(spark, small_sample))
    )
    plan_nodes = re.findall(
        r"Exchange|partial_min\(predicted_arrival|WindowGroupLimit.*Partial", plan
    )[::-1]
    assert [node[:8] for node in plan_nodes] == [
        "partial_",
        "Exchange",
        "Exchange",
        "WindowGr",
        "Exchange",
        "Exchange",
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_sample, capsys):
    inputs.arrivals(spark, small_sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(prediction_type,A)" in plan
    assert not re.search(r"ReadSchema: .*(stop_desc|heading|dest_station_id)", plan)


def test_time_window_filter_prunes_mart_partitions(spark, small_sample, store):
    stats_df = marts.build_headway_stats(store, inputs.headways(spark, small_sample))
    recent_df = stats_df.where(
        dashboard.Filters("last_7_days", as_of=inputs.AS_OF.date()).condition()
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*collected_date#\d+ >= 2024-03-05",
        get_physical_plan(recent_df),
    )


def test_date_sets_are_pushed_down_as_range_filters(spark, small_sample, store, capsys):
    dates = {date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 7)}
    inputs.read_snapshots(spark, small_sample).where(
        clock.is_in_dates("predicted_arrival", dates)
    ).explain("formatted")
    headways_df = marts.build_headways(store, inputs.arrivals(spark, small_sample))
    headways_df.where(clock.is_in_dates("collected_date", dates)).explain("formatted")
    pushed_columns = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\((\w+),2024-03-01",
        capsys.readouterr().out,
    )
    assert pushed_columns == [
        "predicted_arrival",
        "predicted_arrival",
        "collected_date",
    ]


def make_single_key_week(spark):
    predicted_arrival = clock.add_micros(
        clock.timestamp_ntz_literal(at("00:00")), col("id") * 6 * clock.SECOND
    )
    base_row = (
        staging.stage_snapshots(create_raw_logs(spark, [bus("10:00")]))
        .drop("predicted_arrival")
        .first()
        .asDict()
    )
    literals = {
        name: clock.timestamp_ntz_literal(v) if name.endswith("_at") else lit(v)
        for name, v in base_row.items()
    }
    return spark.range(100_800).withColumns(
        literals | {"predicted_arrival": predicted_arrival}
    )


def test_hot_vehicle_stop_key_is_preaggregated_to_one_row_per_hour(spark):
    assert visits.aggregate_hourly_spans(make_single_key_week(spark)).count() == 7 * 24


def test_hot_key_is_distributed_across_partitions_by_time(spark):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        lagged_df = sequences.with_previous_row(
            make_single_key_week(spark),
            ["vehicle"],
            "predicted_arrival",
            reach=clock.HOUR,
        )
        partition_counts = (
            lagged_df.groupBy(spark_partition_id()).agg(count("previous")).collect()
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 100_799 and max(sizes) < 0.3 * sum(sizes)

"""Tests for the shuffle counts and disk footprint of jobs. All test data is synthetic."""

import re
from datetime import timedelta
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from stopclock import MODES
from stopclock.jobs import marts
from stopclock.models import delay_risk
from stopclock.operators import headways, relational, visits
from stopclock.plans import inputs, get_named_queries
from tests.support import at, bus, append_input_file, create_raw_logs, train, values
from tests.test_physical_plans import get_physical_plan

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS = [
    make_row(
        at(f"2024-03-{day:02d} 10:00")
        + timedelta(minutes=9 * vehicle + 3 * stop + drift_minutes),
        stop_id=str(stop),
    )
    | {mode.vehicle: str(vehicle), "is_delayed": vehicle == 1}
    for mode, make_row in zip(MODES, (train, bus), strict=True)
    for day in (1, 4, 8)
    for vehicle in range(3)
    for stop in range(2)
    for drift_minutes in range(2)
]


@pytest.fixture
def folder(tmp_path):
    for mode in MODES:
        append_input_file(
            tmp_path / "input",
            mode.raw_table,
            [row for row in ROWS if mode.vehicle in row],
        )
    return str(tmp_path / "input")


def shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range|RoundRobin)", get_physical_plan(df)))


class RecordedWrite(NamedTuple):
    path: str
    shuffles: int
    frees_shuffles: bool


@pytest.fixture
def writes():
    """Record every Parquet write the test starts."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def recording_write(writer, path, **options):
        recorded_writes.append(
            RecordedWrite(
                path,
                shuffles(writer._df),
                writer._df.sparkSession.conf.get(SHUFFLE_CLEANUP_KEY, None) == "true",
            )
        )
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", recording_write):
        yield recorded_writes


def test_repartition_is_skipped_for_skewed_key(spark):
    df = spark.range(4 * relational.HOT_KEY_ROWS).selectExpr(
        "id % 999 AS even", "if(id % 2 = 0, id, null) AS hot"
    )
    assert [
        shuffles(relational.repartition_unless_skewed(df, [key]))
        for key in ("even", "hot")
    ] == [1, 0]


def test_full_build_shuffles_each_mart_once(spark, folder, store, writes):
    marts.build_marts(store, inputs.read_logs(spark, folder))
    assert [write.shuffles for write in writes if "/marts/" in write.path] == [
        1,
        1,
        1,
        1,
    ]


def test_headways_by_date_look_back_exactly_two_hours_across_midnight(spark):
    times = [
        "22:00:00",
        "2024-01-09 00:00:59",
        "2024-01-09 21:59:59",
        "2024-01-10 00:00",
        "2024-01-10 23:00",
    ]
    times += ["2024-01-10 23:59", "2024-01-11 00:00"]
    arrivals_df = visits.arrivals(
        create_raw_logs(spark, [bus(time, vehicle_id=time) for time in times])
    )
    assert values(headways.headways(arrivals_df, by_date=True), "headway_minutes") == [
        1,
        59,
        120,
    ]


@pytest.mark.parametrize(("copies", "expected"), [(10, 1), (200_000, 0)])
def test_import_shuffles_only_to_avoid_small_files(
    spark, store, writes, tmp_path, copies, expected
):
    append_input_file(tmp_path, "raw_train_arrivals", [])
    append_input_file(tmp_path, "raw_bus_predictions", [bus("10:00")] * copies)
    store.import_logs(inputs.read_logs(spark, str(tmp_path)))
    assert [write.shuffles for write in writes if "raw_bus" in write.path] == [expected]
    assert store.raw_logs().bus.count() == copies


def test_each_recent_delay_feature_shuffles_once(spark, folder):
    arrivals_df = inputs.materialize_arrivals(
        spark, folder, "route", "is_delayed", "collected_at"
    )
    assert shuffles(delay_risk.with_delay_features(arrivals_df, arrivals_df)) == len(
        delay_risk.RECENT_FEATURE_KEYS
    )


def test_model_scores_query_computes_arrivals_once(spark, folder):
    with mock.patch.object(visits, "arrivals", wraps=visits.arrivals) as arrivals_spy:
        get_named_queries()["model_scores"](spark, folder)
    assert arrivals_spy.call_count == 1


def test_backfill_shuffles_once_for_visits_and_once_for_headways(
    spark, folder, store, writes
):
    day = at("2024-03-04 00:00").date()
    marts.backfill_headway_stats(store, inputs.read_logs(spark, folder), day, day)
    assert [write.shuffles for write in writes] == [1, 2]


def test_streamed_visits_are_written_to_history_without_shuffle(spark, folder, writes):
    get_named_queries()["stream_headways"](spark, folder)
    assert [
        write.shuffles for write in writes if "/arrival_history/" in write.path
    ] == [0]


def test_summaries_shuffle_visits_only_by_vehicle_and_by_date(spark, folder, writes):
    get_named_queries()["approx_headway_percentiles"](spark, folder)
    assert [write.shuffles for write in writes if "/visits/" in write.path] == [2]


def test_closing_initial_visits_does_not_persist_batch(spark, tmp_path):
    append_input_file(tmp_path, "raw_train_arrivals", [train("10:00")])
    append_input_file(tmp_path, "raw_bus_predictions", [bus("10:00")])
    with mock.patch.object(type(spark.range(0)), "persist", side_effect=AssertionError):
        assert (
            get_named_queries()["stream_closed_visits"](spark, str(tmp_path)).count()
            == 2
        )

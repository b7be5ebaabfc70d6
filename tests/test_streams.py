"""Test that streaming output matches a full batch build across micro-batches, late-arriving rows and restarts."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopclock import BUS, Dataset
from stopclock.sources.tables import Table
from stopclock.streaming import closed_visits, live_marts, monitoring
from tests.support import (
    at,
    bus,
    append_input_file,
    stopped_before_commit,
    values,
)


def append_half_of_rows(source_dir: str, target_dir: Path, tables, offset: int) -> None:
    for table in tables:
        append_input_file(
            target_dir,
            table,
            pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()[offset::2],
        )


def test_late_snapshots_merge_visits_and_update_headways_across_midnight(
    spark, store, tmp_path
):
    def process_batch(*rows):
        append_input_file(tmp_path, BUS.raw_table, rows)
        live_marts.stream_headways(Dataset(spark, str(tmp_path)).raw_streams(), store)
        return store.mart("arrival_history").read().count(), values(
            store.mart("headways").read(), "headway_minutes"
        )

    first_visit = bus("23:00")
    second_visit = bus("2024-01-09 00:50")
    assert process_batch(
        first_visit, second_visit, bus("2024-01-09 01:30", vehicle_id="next")
    ) == (3, [40, 110])
    assert process_batch(bus("23:40", vehicle_id="between")) == (4, [40, 40, 70])
    assert process_batch(bus("23:55", seen="2024-01-12 08:00")) == (3, [15, 95])


def test_multi_day_visit_produces_single_arrival(spark, store, tmp_path):
    for days in ((8, 12), (10, 11), (9,)):
        append_input_file(
            tmp_path,
            BUS.raw_table,
            [
                bus(f"2024-01-{day:02d} {hour:02d}:30")
                for day in days
                for hour in range(24)
            ],
        )
    live_marts.stream_visits(
        Dataset(spark, str(tmp_path), files_per_batch=1).raw_streams(), store
    )
    assert values(store.mart("arrival_history").read(), "predicted_arrival") == [
        at("2024-01-12 23:30")
    ]


def test_stream_handles_extreme_timestamps(spark, store, tmp_path):
    days = ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31")
    append_input_file(
        tmp_path,
        BUS.raw_table,
        [
            bus(f"{day} {eta}", vehicle_id=eta)
            for day in days
            for eta in ("10:00", "10:07")
        ],
    )
    live_marts.stream_headways(Dataset(spark, str(tmp_path)).raw_streams(), store)
    assert values(store.mart("headways").read(), "predicted_arrival") == [
        at(f"{day} 10:07") for day in days
    ]


def test_late_snapshots_of_on_time_vehicles_retract_delay_alerts(
    spark, store, tmp_path
):
    def process_batch(rows):
        append_input_file(tmp_path, BUS.raw_table, rows)
        monitoring.stream_delay_alerts(
            Dataset(spark, str(tmp_path)).raw_streams(), store
        )
        return values(monitoring.alert_table(store).read(), "period_start")

    window_starts = [at("2024-01-07 23:40"), at("2024-01-07 23:50"), at("00:00")]
    assert (
        process_batch(
            [
                bus("00:10", vehicle_id=vehicle_id, is_delayed=True)
                for vehicle_id in "ab"
            ]
        )
        == window_starts
    )
    assert process_batch([bus("00:20")] * 7) == window_starts[:1]


def test_visits_are_emitted_exactly_once_despite_clock_skew_and_late_rows(
    spark, store, tmp_path
):
    def process_batch(*rows):
        append_input_file(tmp_path, BUS.raw_table, rows)
        closed_visits.stream_closed_visits(
            Dataset(spark, str(tmp_path)).raw_streams(), store
        )
        return values(
            closed_visits.closed_visit_table(store).read(), "predicted_arrival"
        )

    one_day_ahead = "2024-01-09 10:00"
    three_days_late = "2024-01-05 09:00"
    assert (
        process_batch(bus("10:00"))
        == process_batch(bus(one_day_ahead, vehicle_id="fast"))
        == []
    )
    with stopped_before_commit("marts/closed_visits"):
        process_batch(bus("11:00"), bus("14:01"), bus("14:02"))
    emitted_before_flush = process_batch(
        bus(three_days_late), bus("11:05"), *[bus("14:03")] * 3
    )
    assert emitted_before_flush == [at(three_days_late), at("11:00")]
    assert values(
        closed_visits.late_snapshot_table(store).read(), "predicted_arrival"
    ) == [at("11:05")]
    for _ in range(2):
        closed_visits.flush(store)
    emitted_after_flush = values(
        closed_visits.closed_visit_table(store).read(), "predicted_arrival"
    )
    assert emitted_after_flush == [
        *emitted_before_flush,
        at("14:03"),
        at(one_day_ahead),
    ]

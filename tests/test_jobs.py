"""Test batch jobs across multiple runs with late-arriving rows, failed checks and interruptions between steps."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stopclock.analytics.summaries import fleet_counts_from_summaries
from stopclock.jobs import marts
from stopclock.jobs.summaries import update_fleet_summaries, update_headway_summaries
from stopclock.operators.headways import compute_headways_from_logs
from tests.support import at, bus, create_raw_logs, train, to_sorted_tuples, values

CUTOFF = at("12:00")
ONE_WEEK_LATER = datetime(2024, 1, 15, 12)


def load(store, *rows):
    for mode, raw_df in create_raw_logs(store.spark, rows).items():
        store.raw(mode).append_load(raw_df)


def make_train_pair(day: int, headway_minutes: int, **overrides) -> list[dict]:
    return [
        train(
            f"2024-01-{day:02d} 10:{10 + n * headway_minutes}",
            run_number=str(n),
            **overrides,
        )
        for n in (0, 1)
    ]


def get_max_headways_by_day(stats_df):
    return to_sorted_tuples(
        stats_df.select(F.day("collected_date"), "stop_id", "max_headway_minutes")
    )


def test_headway_stats_outside_lookback_window_change_only_on_backfill(spark, store):
    initial_rows = [
        *make_train_pair(8, 5),
        *make_train_pair(9, 5),
        *make_train_pair(10, 5),
        *make_train_pair(9, 5, stop_id="gone"),
    ]
    marts.update_headway_stats(
        store, compute_headways_from_logs(create_raw_logs(spark, initial_rows))
    )
    revised_logs = create_raw_logs(
        spark,
        [
            *make_train_pair(8, 7),
            *make_train_pair(9, 7, station_name="Renamed"),
            *make_train_pair(11, 7),
        ],
    )
    updated_df = marts.update_headway_stats(
        store, compute_headways_from_logs(revised_logs)
    )
    assert get_max_headways_by_day(updated_df) == [
        (8, "30", 5),
        (9, "30", 7),
        (9, "gone", 5),
        (10, "30", 5),
        (11, "30", 7),
    ]
    for _ in range(2):
        backfilled_df = marts.backfill_headway_stats(
            store, revised_logs, date(2024, 1, 8), date(2024, 1, 9)
        )
        assert get_max_headways_by_day(backfilled_df) == [
            (8, "30", 7),
            (9, "30", 7),
            (10, "30", 5),
            (11, "30", 7),
        ]

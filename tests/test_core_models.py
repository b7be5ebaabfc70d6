"""Tests with hand-computed results for staging, visits, headways, on-time rates and the dashboard."""

from datetime import date, timedelta

import pytest

from stopclock import BUS, TRAIN, schemas
from stopclock.operators import dashboard, headways, staging, visits
from stopclock.operators.dashboard import Filters, Selection
from tests.support import (
    at,
    bus,
    create_df,
    create_raw_logs,
    train,
    to_sorted_tuples,
    values,
)


def test_staging_keeps_predictions_from_zero_to_ninety_minutes_ahead(spark):
    prediction_times = ("12:01", "12:00:50", "10:30", "10:29:59")
    logs = create_raw_logs(
        spark,
        [
            make_row("12:00:10", made=time)
            for make_row in (train, bus)
            for time in prediction_times
        ],
    )
    for mode, raw_df in logs.items():
        assert values(staging.stage_predictions(raw_df, mode), "minutes_away") == [
            0,
            90,
        ]


def test_staging_drops_daytime_and_null_routes_after_midnight(spark):
    cases = [
        ("P", "00:30"),
        ("P", "01:00"),
        ("Red", "00:30"),
        (None, "00:30"),
        (None, "01:00"),
    ]
    staged_df = staging.stage_predictions(
        create_raw_logs(spark, [train(due, route=route) for route, due in cases]).train,
        TRAIN,
    )
    assert to_sorted_tuples(staged_df, "route", "hour_of_day") == [
        ("P", 1),
        ("Red", 0),
        (None, 1),
    ]


def test_time_dimensions_use_arrival_time_for_trains_and_prediction_time_for_buses(
    spark,
):
    logs = create_raw_logs(
        spark, [make_row("00:05", made="2024-01-07 23:55") for make_row in (train, bus)]
    )
    assert to_sorted_tuples(
        staging.stage_predictions(logs.train, TRAIN), "day_name", "hour_of_day"
    ) == [("Monday", 0)]
    assert to_sorted_tuples(
        staging.stage_predictions(logs.bus, BUS), "day_name", "hour_of_day"
    ) == [("Sunday", 23)]


def test_prediction_gap_over_one_hour_starts_new_visit(spark):
    logs = create_raw_logs(
        spark,
        [train(due) for due in ("10:00:00", "11:00:00", "12:00:00", "13:00:00.000001")],
    )
    summaries_df = visits.summarise_visits(staging.stage_snapshots(logs))
    assert to_sorted_tuples(summaries_df, "visit_number", "snapshot_count") == [
        (1, 3),
        (2, 1),
    ]


def test_arrival_uses_latest_collected_snapshot(spark):
    rows = [
        train("10:10", seen="09:50"),
        train("10:07", seen="10:00", route=None),
        train("10:07", seen="10:00", is_delayed=True),
        train("10:12", collected_at=None),
    ]
    arrivals_df = visits.arrivals(create_raw_logs(spark, rows))
    assert to_sorted_tuples(
        arrivals_df, "predicted_arrival", "route", "is_delayed"
    ) == [(at("10:07"), "Red", True)]


def test_arrivals_for_dates_handle_visits_extending_beyond_requested_dates(spark):
    def make_hourly_rows(start: str, hours: int, **columns):
        return [
            bus(at(start) + timedelta(hours=hour), **columns) for hour in range(hours)
        ]

    # If either long visit were truncated, its late-collected January 10 snapshot would be mistaken for the latest.
    rows = [
        *make_hourly_rows("2024-01-05 10:00", 122, vehicle_id=None),
        bus("2024-01-05 10:00", seen="2024-02-01 00:00", vehicle_id=None),
        bus("2024-01-10 10:00", seen="2024-01-20 00:00", vehicle_id=None),
        *make_hourly_rows("2024-01-10 23:00", 25, vehicle_id="just long enough"),
        bus("2024-01-12 00:00", seen="2024-02-01 00:00", vehicle_id="just long enough"),
        bus("2024-01-10 23:00", seen="2024-01-20 00:00", vehicle_id="just long enough"),
        *(bus(f"2024-01-{day:02d} 23:50") for day in (9, 10, 11)),
    ]
    arrivals_df = visits.compute_arrivals_for_dates(
        create_raw_logs(spark, rows), [date(2024, 1, 10)]
    )
    assert to_sorted_tuples(arrivals_df, "vehicle", "predicted_arrival") == [
        ("1201", at("2024-01-10 23:50"))
    ]


def test_arrival_without_headway_still_counts_as_previous_arrival(spark):
    times = ("10:00:10", "10:00:50", "10:01:00", "12:01:00", "14:02:00", "14:09:00")
    logs = create_raw_logs(spark, [train(due, run_number=due) for due in times])
    assert values(headways.compute_headways_from_logs(logs), "headway_minutes") == [
        1,
        7,
        120,
    ]


def test_headway_stats_interpolate_percentile(spark):
    logs = create_raw_logs(
        spark,
        [
            train(f"10:{minute}", run_number=minute)
            for minute in ("05", "10", "20", "35", "55")
        ],
    )
    assert to_sorted_tuples(
        headways.headway_stats(headways.compute_headways_from_logs(logs)),
        *dashboard.MEASURES,
    ) == [(4, 12.5, 18.5, 20)]


STOP_SELECTION = Selection("bus", "8", "North", "Main")


def make_headway_stats(spark, *rows):
    default_dimensions = {
        **vars(STOP_SELECTION),
        "stop_id": "5",
        "hour_of_day": 9,
        "day_of_week": 1,
        "day_name": "Monday",
    }
    default_measures = dict(zip(dashboard.MEASURES, (1, 10.0, 10.0, 10), strict=True))
    return create_df(
        spark,
        [default_dimensions | default_measures | row for row in rows],
        schemas.HEADWAY_STATS,
    )


def test_heatmap_weights_rounded_measures_by_observation_count(spark):
    stats_df = make_headway_stats(
        spark, {}, dict(zip(dashboard.MEASURES, (3, 20.0, 28.0, 30), strict=True))
    )
    assert to_sorted_tuples(dashboard.heatmap(stats_df), *dashboard.MEASURES) == [
        (4, 17.5, 23.5, 30)
    ]


def test_summary_rounds_half_to_even_and_handles_empty_input(spark):
    cells_df = make_headway_stats(
        spark, {}, {"avg_headway_minutes": 10.5, "p90_headway_minutes": 10.7}
    )
    assert to_sorted_tuples(dashboard.summary(cells_df)) == [(2, 10.2, 10.4, 10)]
    assert to_sorted_tuples(dashboard.summary(cells_df.limit(0))) == [
        (0, None, None, None)
    ]


@pytest.mark.parametrize(
    ("filters", "days"),
    [
        ({}, [1, 22, 23, 27, 31, None]),
        ({"time_window": "last_7_days"}, [23, 27, 31]),
        ({"time_window": "last_30_days", "day_type": "weekdays"}, [1, 22, 23, 31]),
        ({"day_type": "weekends"}, [27]),
        ({"day_type": "weekdays", "days_of_week": (2, 6)}, [23]),
        ({"hours": (10, 23)}, []),
    ],
)
def test_filters(spark, filters, days):
    dates = [date(2024, 1, day) for day in (1, 22, 23, 27, 31)]
    stats_df = make_headway_stats(
        spark,
        {},
        *(
            {"collected_date": day, "day_of_week": day.isoweekday() % 7}
            for day in dates
        ),
    )
    filtered_df = stats_df.where(
        Filters(as_of=date(2024, 1, 30), **filters).condition()
    )
    assert [day and day.day for day in values(filtered_df, "collected_date")] == days


def test_unknown_filter_error_lists_valid_choices():
    with pytest.raises(ValueError, match="last_7_days"):
        Filters("last_week")


def test_selection_includes_matching_stop_ids_under_any_name(spark):
    stats_df = make_headway_stats(
        spark,
        {},
        {"stop_name": "Old"},
        {"stop_id": "6"},
        {"stop_id": "7", "stop_name": "Other"},
    )
    assert values(
        dashboard.get_stats_for_selection(stats_df, STOP_SELECTION), "stop_id"
    ) == ["5", "5", "6"]


def test_pivoted_heatmap_starts_on_monday_and_leaves_empty_hours_null(spark):
    cells_df = make_headway_stats(
        spark, {"day_of_week": 0, "day_name": "Sunday", "hour_of_day": 8}, {}
    )
    pivoted_df = dashboard.pivot_heatmap(cells_df, metrics=["observation_count"])
    assert to_sorted_tuples(pivoted_df, "day_position", "day_name", "h08", "h09") == [
        (1, "Monday", None, 1),
        (2, "Sunday", 1, None),
    ]
    assert len(pivoted_df.columns) == 3 + 24

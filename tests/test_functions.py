from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from stopclock.functions import arithmetic, clock, labels, parsing
from tests.support import at, create_df, to_sorted_tuples


def assert_column_results(spark, data_type, column_fn, expected: dict):
    df = create_df(spark, [(value,) for value in expected], f"given {data_type}")
    assert (
        dict(to_sorted_tuples(df.withColumn("result", column_fn("given")))) == expected
    )


def test_feed_time_parses_only_two_formats(spark):
    invalid_inputs = [
        *(
            "20240107 10:05:10",
            "2024-01-07 10:05:10",
            "2024-01-07T10:05:10Z",
            "2024-01-07T10:05:10.5",
            "DUE",
            "",
        ),
        *(
            "20240230 10:05",
            "2024-01-07T24:00:00",
            "2024-01-07T10:05:60",
            "0000-01-07T10:05:10",
            "20240107 10:05\n",
        ),
    ]
    valid_cases = {
        "2024-01-07T10:05:10": datetime(2024, 1, 7, 10, 5, 10),
        "2024-1-7T8:5:1": datetime(2024, 1, 7, 8, 5, 1),
        "20240310 02:30": datetime(2024, 3, 10, 2, 30),
    }
    assert_column_results(
        spark,
        "string",
        parsing.feed_time,
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


def test_timetable_values_are_parsed_strictly(spark):
    invalid_times = dict.fromkeys(
        ["8:60:00", "8:5:00", "100:00:00", " 8:00:00", "８:00:00", None]
    )
    assert_column_results(
        spark,
        "string",
        parsing.service_seconds,
        {"25:10:00": 90600, "0:00:09": 9, "08:01:00": 28860} | invalid_times,
    )
    assert_column_results(
        spark,
        "string",
        parsing.sequence_number,
        {"007": 7, "1234567890": None, "-1": None, "1.0": None},
    )
    assert_column_results(
        spark,
        "string",
        parsing.calendar_date,
        {"20240229": date(2024, 2, 29), "20230229": None, "2024-06": None},
    )
    coordinates = {"-90": -90.0, "41.5": 41.5} | dict.fromkeys(
        ["90.1", "4e1", ".5", "5.", "+5", "NaN"]
    )
    assert_column_results(
        spark, "string", lambda column: parsing.parse_degrees(column, 90), coordinates
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("10:00:59", "10:01:00", 1),
        ("10:00:50", "10:00:10", 0),
        ("10:01:00", "10:00:59.999999", -1),
        ("2024-03-10 01:30", "2024-03-10 03:30", 120),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1),
    ],
)
def test_minute_diff_counts_wall_clock_minute_boundaries(spark, start, end, minutes):
    diff_col = clock.minute_diff(
        clock.timestamp_ntz_literal(at(start)), clock.timestamp_ntz_literal(at(end))
    )
    assert spark.range(1).select(diff_col).first()[0] == minutes


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 15, 1)
    assert_column_results(
        spark,
        "timestamp_ntz",
        lambda time: clock.floor_to(time, clock.HOUR),
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    assert_column_results(
        spark,
        "timestamp_ntz",
        lambda time: clock.from_micros(clock.to_micros(time)),
        {dst_gap_time: dst_gap_time, None: None},
    )
    dimensions_df = spark.range(1).withColumns(
        clock.time_dimensions(clock.timestamp_ntz_literal(dst_gap_time))
    )
    assert to_sorted_tuples(
        dimensions_df, "day_of_week", "hour_of_day", "day_name"
    ) == [(0, 2, "Sunday")]


def test_ratios_are_rounded_exactly(spark):
    pairs = [(a, b) for a in range(0, 420, 5) for b in (1, 3, 4, 20, 100)] + [
        (41 * 10**15 + 1, 4 * 10**15)
    ]
    a, b = col("a"), col("b")
    rounded_df = create_df(spark, pairs, "a long, b long").select(
        a, b, arithmetic.rounded_ratio(a, b), arithmetic.rounded_ratio_half_even(a, b)
    )
    for numerator, denominator, half_up, half_even in rounded_df.collect():
        tenths = Fraction(10 * numerator, denominator)
        assert (half_up, half_even) == (
            int(tenths + Fraction(1, 2)) / 10,
            round(tenths) / 10,
        )


def test_routes_sort_numbers_first_and_then_by_label(spark):
    expected_order = [
        "0",
        "8",
        "018",
        "18",
        "152",
        "9" * 45,
        "",
        "Brn",
        "P",
        "Red",
        "X9",
    ]
    routes_df = create_df(
        spark, [(route,) for route in sorted(expected_order)], "route string"
    )
    sorted_df = routes_df.orderBy(
        *labels.natural_sort_keys(labels.route_label("route"))
    )
    assert [row.route for row in sorted_df.collect()] == expected_order

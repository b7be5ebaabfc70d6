"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` convert TIMESTAMP_NTZ values through the session
time zone, which shifts times that fall in a DST transition. Subtracting two TIMESTAMP_NTZ values does not,
so these functions use offsets from a fixed origin.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr, get, hour, lit

from stopclock.functions.arithmetic import ColumnOrName, as_column, integer_divide

# Durations, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)

# Indexed by day_of_week.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the Python process's time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'")


def _interval(duration: int) -> Column:
    return expr(f"INTERVAL {duration} MICROSECONDS")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), _interval(1))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return elapsed_micros(start, end) / SECOND


def add_micros(timestamp: ColumnOrName, duration: Column | int) -> Column:
    """Add `duration` microseconds to a timestamp."""
    return as_column(timestamp) + (
        _interval(duration) if isinstance(duration, int) else _interval(1) * duration
    )


def to_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since `datetime.min`. The result is never negative, so integer division floors it."""
    return period(timestamp, 1)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since `datetime.min` to a timestamp. Inverse of `to_micros`."""
    return add_micros(timestamp_ntz_literal(datetime.min), as_column(micros))


def period(timestamp: ColumnOrName, duration: int) -> Column:
    """Return the index of the clock-aligned period of `duration` microseconds that contains the timestamp."""
    return integer_divide(
        as_column(timestamp) - timestamp_ntz_literal(datetime.min), _interval(duration)
    )


def period_start(period_index: ColumnOrName, duration: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return from_micros(as_column(period_index) * duration)


def floor_to(timestamp: ColumnOrName, duration: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other clock-aligned period."""
    return period_start(period(timestamp, duration), duration)


def minute_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed from `start` to `end`: 10:00:59 to 10:01:00 is 1."""
    return period(end, MINUTE) - period(start, MINUTE)


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a column's date is in `dates`. A None entry matches nulls.

    Consecutive dates are merged into a single range predicate on the column to allow predicate pushdown.
    """
    ordinals = {day.toordinal() for day in dates if day}
    starts, ends = (
        map(
            date.fromordinal,
            sorted(day for day in ordinals if day + step not in ordinals),
        )
        for step in (-1, 1)
    )
    predicates = [
        f"({column} >= TIMESTAMP_NTZ '{start}' AND {column} <= TIMESTAMP_NTZ '{end} 23:59:59.999999')"
        for start, end in zip(starts, ends, strict=True)
    ]
    return expr(
        " OR ".join([*predicates, f"{column} IS NULL" if None in dates else "false"])
    )


def pad_dates(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Pad each date with `before` preceding and `after` following days, within the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return hour(timestamp).cast("long")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(timestamp) - 1).cast("long")


def day_name(weekday: ColumnOrName) -> Column:
    """Return the English name for a `day_of_week` value."""
    return get(lit(list(DAY_NAMES)), as_column(weekday).cast("int"))


def is_weekday(weekday: ColumnOrName) -> Column:
    """Check whether a `day_of_week` value is Monday to Friday."""
    return as_column(weekday).between(1, 5)


def time_dimensions(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the hour and weekday columns used as grouping keys in the marts."""
    weekday = day_of_week(timestamp)
    return {
        "day_of_week": weekday,
        "hour_of_day": hour_of_day(timestamp),
        "day_name": day_name(weekday),
    }

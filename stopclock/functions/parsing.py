"""Parse feed and timetable strings into typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    overlay,
    substr,
    substring,
    substring_index,
    when,
)

from stopclock.functions.arithmetic import ColumnOrName, as_column

# Feed timestamp formats: 2024-03-12T08:05:10 (leading zeros optional) and 20240312 08:05.
ISO_TIME_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?"
COMPACT_TIME_PATTERN = r"(?!0000)\d{8} \d\d:\d\d"

# Timetable field formats. Hours may exceed 23 for trips that run past midnight.
COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"
SERVICE_TIME_PATTERN = r"\d\d?:[0-5]\d:[0-5]\d"
SEQUENCE_PATTERN = r"\d{1,9}"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Anchoring with `$` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return when(matches(text, pattern), as_column(text))


def _insert_date_dashes(text: Column) -> Column:
    return concat(
        substring(text, 1, 4), lit("-"), overlay(substr(text, lit(5)), lit("-"), 3, 0)
    )


def feed_time(text: ColumnOrName) -> Column:
    """Parse either feed format as TIMESTAMP_NTZ, returning null for other formats and invalid times."""
    iso_text = coalesce(
        _null_unless_matches(text, ISO_TIME_PATTERN),
        _insert_date_dashes(_null_unless_matches(text, COMPACT_TIME_PATTERN)),
    )
    return iso_text.try_cast("timestamp_ntz")


def calendar_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date, returning null if it is invalid."""
    return _insert_date_dashes(
        _null_unless_matches(text, COMPACT_DATE_PATTERN)
    ).try_cast("date")


def service_seconds(text: ColumnOrName) -> Column:
    """Parse H:MM:SS or HH:MM:SS as seconds since midnight on the service date."""
    hours = substring_index(text, ":", 1).try_cast("long")
    minutes, seconds = (
        substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    return when(
        matches(text, SERVICE_TIME_PATTERN), (hours * 60 + minutes) * 60 + seconds
    )


def sequence_number(text: ColumnOrName) -> Column:
    """Parse a stop sequence number of one to nine digits."""
    return _null_unless_matches(text, SEQUENCE_PATTERN).try_cast("long")


def parse_degrees(text: ColumnOrName, limit: int) -> Column:
    """Parse a coordinate in plain decimal degrees, returning null outside [-limit, limit]."""
    value = _null_unless_matches(text, DECIMAL_PATTERN).try_cast("double")
    return when(F.abs(value) <= limit, value)

"""Staging: validate raw predictions and add time dimensions.

All transformations are filters or projections, so they support both batch and streaming DataFrames.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit, when

from stopclock.functions import clock
from stopclock.modes import BUS, TRAIN, Mode, RawLogs

# Predictions beyond this horizon are unreliable.
MAX_MINUTES_AWAY = 90
# This route does not run in the hour after midnight, so its predictions for that hour are spurious.
DAYTIME_ROUTE = "P"


def minutes_away() -> Column:
    return clock.minute_diff("prediction_made_at", "predicted_arrival")


def get_validation_rules(mode: Mode) -> dict[str, Column]:
    """Return the predicates a raw row must satisfy, keyed by rejection reason. A null result is a failure."""
    arrival = col("predicted_arrival")
    made_at = col("prediction_made_at")
    lead_minutes = minutes_away()
    # The timestamp comparisons short-circuit for nearly all rows, skipping the costlier minute-boundary count.
    horizon = clock.add_micros(made_at, MAX_MINUTES_AWAY * clock.MINUTE)
    time_rules = {
        "missing_time": arrival.isNotNull() & made_at.isNotNull(),
        "in_past": (arrival >= made_at) | (lead_minutes >= 0),
        "too_far": (arrival <= horizon) | (lead_minutes <= MAX_MINUTES_AWAY),
    }
    if mode == BUS:
        return {"not_arrival": col("prediction_type") == "A", **time_rules}
    return {
        "scheduled": ~col("is_scheduled"),
        "fault": ~col("is_fault"),
        **time_rules,
        "midnight_route": (col("route") != DAYTIME_ROUTE)
        | (hour("predicted_arrival") != 0),
    }


def outcome(mode: Mode) -> Column:
    """Return a raw row's first rejection reason, or 'kept' if it passes validation."""
    reasons = [
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in get_validation_rules(mode).items()
    ]
    return coalesce(*reasons, lit("kept"))


def valid_rows(raw: DataFrame, mode: Mode) -> DataFrame:
    return raw.where(reduce(and_, get_validation_rules(mode).values()))


def stage_predictions(raw: DataFrame, mode: Mode) -> DataFrame:
    """Return a mode's valid predictions with the minutes until arrival and the reporting hour and weekday."""
    derived_cols = {
        "minutes_away": minutes_away(),
        "prediction_hour": clock.floor_to(mode.reporting_time, clock.HOUR),
        **clock.time_dimensions(mode.reporting_time),
    }
    # Keep the three timestamp columns adjacent in the staged models.
    selected_cols = [
        name
        for name in mode.schema.names
        if name not in ("dest_station_id", "collected_at")
    ]
    selected_cols.insert(selected_cols.index("prediction_made_at") + 1, "collected_at")
    return valid_rows(raw, mode).select(selected_cols).withColumns(derived_cols)


def conform(rows: DataFrame, mode: Mode) -> DataFrame:
    """Project raw or staged rows onto the schema shared by both modes."""
    return rows.select(
        col(mode.vehicle).alias("vehicle"),
        "route",
        "stop_id",
        col(mode.stop_name).alias("stop_name"),
        col(mode.destination).alias("destination"),
        "predicted_arrival",
        "prediction_made_at",
        "is_delayed",
        "collected_at",
    )


def stage_snapshots(logs: RawLogs) -> DataFrame:
    """Union the valid predictions of both modes under a common schema.

    Derived columns are omitted to reduce shuffle size; `with_dimensions` adds them downstream.
    """
    return logs.map(valid_rows).stack(conform)


def with_dimensions(rows: DataFrame) -> DataFrame:
    """Add `minutes_away` and the hour and weekday dimensions to snapshots of either mode."""
    is_train = col("mode") == TRAIN.name
    reporting_time = when(is_train, col(TRAIN.reporting_time)).otherwise(
        col(BUS.reporting_time)
    )
    return rows.withColumns(
        {**clock.time_dimensions(reporting_time), "minutes_away": minutes_away()}
    )

"""Visits: sessionize predictions by vehicle and stop, and reduce each visit to one arrival.

Actual arrivals are never reported, so the latest collected prediction is used as a proxy. Predictions
belong to the same visit as long as consecutive predicted times are at most an hour apart.

A *span* is a partial aggregate of snapshots from one visit: the earliest and latest predicted times and
the latest snapshot. Merging spans is order-independent and idempotent, which allows partial aggregation
in map tasks and streaming micro-batches.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from stopclock import schemas
from stopclock.functions import clock
from stopclock.modes import MODES, RawLogs
from stopclock.operators import staging
from stopclock.operators.buckets import BucketLayout
from stopclock.operators.relational import (
    repartition_unless_skewed,
    null_safe_join,
    nulls_last,
    nulls_last_fields,
)
from stopclock.sources.scratch import materialize

VISIT_GAP = clock.HOUR

# Keys start with their highest-cardinality column, which makes sorting cheaper.
VISIT_KEY = ("vehicle", "stop_id", "mode")
NUMBERED_VISIT_KEY = (*VISIT_KEY, "visit_number")
VEHICLE, STOP = ("vehicle", "mode"), ("stop_id",)

# The latest snapshot is chosen by these timestamps, with ties broken by the smallest detail values.
_TIME_COLUMNS = ("collected_at", "prediction_made_at", "predicted_arrival")
_DETAIL_COLUMNS = ("route", "stop_name", "destination", "is_delayed")


def latest_snapshot_order(*tiebreakers: str) -> list[Column]:
    """Return the sort order that puts the latest snapshot first, breaking ties by `tiebreakers`."""
    return [
        *(desc_nulls_last(name) for name in _TIME_COLUMNS),
        *nulls_last(*(tiebreakers or _DETAIL_COLUMNS)),
    ]


def pack_snapshot() -> Column:
    """Pack a snapshot into a struct that sorts like `latest_snapshot_order`, so `min` selects the latest."""
    # Negated timestamps are never positive, so 1 is a null sentinel that sorts last.
    time_fields = [
        coalesce(-clock.to_micros(name), lit(1)).alias(name) for name in _TIME_COLUMNS
    ]
    return struct(*time_fields, *nulls_last_fields(*_DETAIL_COLUMNS))


def unpack_snapshot(spans_df: DataFrame) -> DataFrame:
    """Replace the packed `snapshot` struct with its original columns."""
    packed = col("snapshot")
    time_cols = {
        name: when(packed[name] <= 0, clock.from_micros(-packed[name]))
        for name in _TIME_COLUMNS
    }
    return spans_df.withColumns(
        time_cols | {name: packed[name] for name in _DETAIL_COLUMNS}
    ).drop("snapshot")


def span_number() -> Column:
    """Return a prediction's hourly bucket. Predictions in one bucket are always within `VISIT_GAP` of each other."""
    return clock.period("predicted_arrival", VISIT_GAP).alias("span")


def aggregate_hourly_spans(snapshots_df: DataFrame) -> DataFrame:
    """Aggregate snapshots into one span per vehicle, stop and clock hour.

    This uses map-side partial aggregation before the shuffle. Regardless of input size, at most 24 rows
    per vehicle, stop and day reach the downstream window.
    """
    packed_df = snapshots_df.withColumns(
        {"span": span_number(), "snapshot": pack_snapshot()}
    )
    return packed_df.groupBy("span", *VISIT_KEY).agg(
        F.min("predicted_arrival").alias("earliest_predicted"),
        F.max("predicted_arrival").alias("latest_predicted"),
        F.min("snapshot").alias("snapshot"),
        count("*").alias("snapshot_count"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
    )


def with_visit_numbers(spans_df: DataFrame) -> DataFrame:
    """Add a 1-based `visit_number` per vehicle and stop. Input spans may overlap."""
    window = Window.partitionBy(*VISIT_KEY).orderBy("earliest_predicted")
    prior_max_end = F.max("latest_predicted").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_visit = coalesce(
        clock.elapsed_micros(prior_max_end, "earliest_predicted") > VISIT_GAP, lit(True)
    )
    flagged_df = spans_df.withColumn("starts_visit", starts_visit)
    return flagged_df.withColumn(
        "visit_number", count_if("starts_visit").over(window)
    ).drop("starts_visit")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans into one per visit."""
    grouped_spans = with_visit_numbers(spans_df).groupBy(*NUMBERED_VISIT_KEY)
    return grouped_spans.agg(
        F.min("earliest_predicted").alias("earliest_predicted"),
        F.max("latest_predicted").alias("latest_predicted"),
        F.min("snapshot").alias("snapshot"),
    ).drop("visit_number")


def summarise_visits(snapshots_df: DataFrame) -> DataFrame:
    """Return the snapshot count and the predicted and collected time ranges for each numbered visit."""
    grouped_spans = with_visit_numbers(aggregate_hourly_spans(snapshots_df)).groupBy(
        "mode", "vehicle", "stop_id", "visit_number"
    )
    return grouped_spans.agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        F.min("earliest_predicted").alias("earliest_predicted"),
        F.max("latest_predicted").alias("latest_predicted"),
        F.min("first_collected_at").alias("first_collected_at"),
        F.max("last_collected_at").alias("last_collected_at"),
    )


def repartition_by_vehicle(rows: DataFrame) -> DataFrame:
    """Repartition by vehicle unless skewed, so spans, visits, observations and trips share one shuffle."""
    return repartition_unless_skewed(rows, VEHICLE, "stop_id", "predicted_arrival")


def materialize_by_vehicle(snapshots_df: DataFrame) -> DataFrame:
    """Write snapshots to a scratch table bucketed by vehicle, so visits and observations need no shuffle."""
    # Each of the two logs gets half of the write tasks, even though one may contain nearly all the rows.
    return BucketLayout.of(snapshots_df, VEHICLE).hold(
        snapshots_df, "stop_id", "predicted_arrival", multiple=len(MODES)
    )


def arrivals(logs: RawLogs, gathered: bool = False) -> DataFrame:
    """Return one arrival per visit: its latest snapshot, with time dimensions and a single `vehicle` column.

    If `gathered` is set, `repartition_by_vehicle` runs first, which reads the logs eagerly but shuffles less.
    """
    snapshots_df = staging.stage_snapshots(logs)
    return compute_arrivals_from_snapshots(
        repartition_by_vehicle(snapshots_df) if gathered else snapshots_df
    )


def compute_arrivals_from_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Compute `arrivals` from already staged snapshots."""
    return staging.with_dimensions(
        unpack_snapshot(merge_spans(aggregate_hourly_spans(snapshots_df)))
    )


def compute_arrivals_for_dates(
    logs: RawLogs, dates: Collection[date], pruned_logs: RawLogs | None = None
) -> DataFrame:
    """Compute the exact `arrivals` predicted for the given dates without shuffling the full history.

    Visits are built from the dates padded by one day on each side. Only visits lasting about a day or more
    can extend past that range, so only their vehicle and stop keys are recomputed from the full history.
    `pruned_logs` is an optional subset of the logs that must contain every prediction within a day of the dates.
    """
    snapshots_df = staging.stage_snapshots(logs)
    is_in_range = clock.is_in_dates(
        "predicted_arrival", clock.pad_dates(dates, before=1, after=1)
    )
    in_range_df = staging.stage_snapshots(pruned_logs or logs).where(is_in_range)
    spans_df = materialize(
        merge_spans(aggregate_hourly_spans(repartition_by_vehicle(in_range_df)))
    )
    is_long_visit = (
        clock.elapsed_micros("earliest_predicted", "latest_predicted")
        >= clock.DAY - VISIT_GAP
    )
    if not spans_df.where(is_long_visit).isEmpty():
        keys_df = materialize(
            spans_df.where(is_long_visit).select(*VISIT_KEY).distinct()
        )
        rebuilt_df = merge_spans(
            aggregate_hourly_spans(
                null_safe_join(snapshots_df, keys_df, VISIT_KEY, "left_semi")
            )
        )
        spans_df = null_safe_join(
            spans_df, keys_df, VISIT_KEY, "left_anti"
        ).unionByName(rebuilt_df)
    return staging.with_dimensions(unpack_snapshot(spans_df)).where(
        clock.is_in_dates("predicted_arrival", dates)
    )


def to_history(arrivals_df: DataFrame) -> DataFrame:
    """Convert arrivals to the `arrival_history` mart schema, which has a separate vehicle column per mode."""
    vehicle_cols = {
        mode.vehicle: when(col("mode") == mode.name, col("vehicle")) for mode in MODES
    }
    return arrivals_df.withColumns(vehicle_cols).select(*schemas.ARRIVAL_HISTORY.names)


def from_history(history_df: DataFrame) -> DataFrame:
    """Invert `to_history` so that any analysis can use the stored mart as input."""
    vehicle_cols = [mode.vehicle for mode in MODES]
    return history_df.withColumn("vehicle", coalesce(*vehicle_cols)).drop(*vehicle_cols)

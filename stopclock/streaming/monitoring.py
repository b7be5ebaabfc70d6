"""Streaming jobs for service monitoring: delay alerts and vehicle status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    window,
)

from stopclock.functions import clock
from stopclock.functions.clock import is_in_dates, pad_dates
from stopclock.modes import RawLogs
from stopclock.operators import staging
from stopclock.operators.relational import nulls_last_fields, upsert
from stopclock.schemas import BOOLEAN, LONG, TIMESTAMP, schema
from stopclock.sources.scratch import cached
from stopclock.sources.store import Store
from stopclock.sources.tables import DatePartitionedTable, Table, collect_distinct_dates
from stopclock.streaming.batches import (
    Batch,
    caught_up,
    changed,
    pending_dates,
    run_stream,
)

ALERT_WINDOW_DURATION = "30 minutes"
ALERT_SLIDE_DURATION = "10 minutes"
ALERT_MIN_VEHICLES = 2
ALERT_MIN_SHARE = 0.25

_STEP_COUNTS_SCHEMA = schema(
    "mode",
    "route",
    "delayed_vehicle",
    step=TIMESTAMP,
    snapshot_count=LONG,
    delayed_count=LONG,
)
_ALERTS_SCHEMA = schema(
    "mode",
    "route",
    period_start=TIMESTAMP,
    period_end=TIMESTAMP,
    snapshot_count=LONG,
    delayed_count=LONG,
    delayed_vehicles=LONG,
)
_STATUS_SCHEMA = schema(
    "mode",
    "vehicle",
    "route",
    "destination",
    "stop_id",
    predicted_arrival=TIMESTAMP,
    prediction_made_at=TIMESTAMP,
    collected_at=TIMESTAMP,
    is_delayed=BOOLEAN,
    snapshot_count=LONG,
)


def alert_table(store: Store) -> DatePartitionedTable:
    return DatePartitionedTable(
        store.spark,
        f"{store.mart_root}/delay_alerts",
        _ALERTS_SCHEMA,
        "period_date",
        "period_start",
    )


def status_table(store: Store) -> Table:
    return Table(store.spark, f"{store.mart_root}/vehicle_status", _STATUS_SCHEMA)


def stream_delay_alerts(
    logs: RawLogs, store: Store, every_seconds: int | None = None
) -> None:
    """Maintain alerts for 30-minute sliding windows in which at least 25% of a route's predictions are flagged delayed.

    Each micro-batch appends its counts per 10-minute step, then recomputes the alerts for the affected dates,
    so late data can retract an alert as well as raise one.
    """

    def process_batch(snapshots_df: DataFrame, batch: Batch) -> None:
        step_table = DatePartitionedTable(
            store.spark,
            store.state_path("delay_steps"),
            _STEP_COUNTS_SCHEMA,
            "step_date",
            "step",
        )
        if not batch.is_in(step_table):
            with cached(_aggregate_step_counts(snapshots_df)) as counts_df:
                step_table.append(
                    counts_df,
                    batch.note
                    | changed(step_table, collect_distinct_dates(counts_df, "step")),
                )
        target = alert_table(store)
        if dates := pad_dates(pending_dates(step_table, target), before=1):
            alerts_df = _compute_alerts(
                step_table.read_dates(pad_dates(dates, after=1))
            ).where(is_in_dates("period_start", dates))
            target.replace_dates(alerts_df, dates, caught_up(step_table))

    delay_flags_df = staging.stage_snapshots(logs).select(
        "mode", "route", "vehicle", "collected_at", "is_delayed"
    )
    run_stream(
        delay_flags_df.dropna(subset=["route", "collected_at"]),
        store,
        "delay_alerts",
        process_batch,
        every_seconds,
    )


def stream_vehicle_status(
    logs: RawLogs, store: Store, every_seconds: int | None = None
) -> None:
    """Maintain a table of each vehicle's next stop and delay flag, based on its latest prediction.

    Spark's state store holds one row per vehicle and emits running totals, so the upsert is idempotent on batch replay.
    """
    sort_key = struct(
        (-clock.to_micros("prediction_made_at")).alias("made_last"),
        "predicted_arrival",
        (-clock.to_micros("collected_at")).alias("collected_last"),
        *nulls_last_fields("stop_id", "route", "destination", "is_delayed"),
        "prediction_made_at",
        "collected_at",
    )
    status_df = (
        staging.stage_snapshots(logs)
        .dropna(subset=["vehicle", "stop_id", "collected_at"])
        .withColumn("latest", sort_key)
        .groupBy("vehicle", "mode")
        .agg(F.min("latest").alias("latest"), count("*").alias("snapshot_count"))
        .select("mode", "vehicle", "latest.*", "snapshot_count")
    )

    def process_batch(updates_df: DataFrame, _) -> None:
        table = status_table(store)
        with cached(updates_df):
            table.replace(
                upsert(table.read(), updates_df, ["mode", "vehicle"]).hint("rebalance")
            )

    run_stream(
        status_df.select(*_STATUS_SCHEMA.names),
        store,
        "vehicle_status",
        process_batch,
        every_seconds,
        "update",
    )


def _aggregate_step_counts(snapshots_df: DataFrame) -> DataFrame:
    """Count snapshots per route and time step, also grouping by delayed vehicle to allow a distinct count later."""
    windowed_df = snapshots_df.withColumn(
        "step", window("collected_at", ALERT_SLIDE_DURATION)["start"]
    )
    delayed_vehicle = when(col("is_delayed"), col("vehicle")).alias("delayed_vehicle")
    return windowed_df.groupBy("mode", "route", "step", delayed_vehicle).agg(
        count("*").alias("snapshot_count"),
        count_if("is_delayed").alias("delayed_count"),
    )


def _compute_alerts(step_counts_df: DataFrame) -> DataFrame:
    window_counts_df = step_counts_df.groupBy(
        "mode", "route", window("step", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION)
    ).agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        F.sum("delayed_count").alias("delayed_count"),
        count_distinct("delayed_vehicle").alias("delayed_vehicles"),
    )
    is_alert = (col("delayed_vehicles") >= ALERT_MIN_VEHICLES) & (
        col("delayed_count") >= col("snapshot_count") * ALERT_MIN_SHARE
    )
    return window_counts_df.where(is_alert).withColumns(
        {"period_start": col("window.start"), "period_end": col("window.end")}
    )

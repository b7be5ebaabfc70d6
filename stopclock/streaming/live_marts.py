"""Incrementally maintained marts that exactly match a full rebuild, however late predictions arrive.

New snapshots are merged into two state tables, and each downstream table recomputes the date partitions that
changed upstream:

    visits        -> arrival_history -> headways -> headway_stats
    observations  -> daily counts    -> on_time_by_route_hour

Merges are idempotent, and a table that missed a change catches up on its next refresh, so a stream can safely
stop between any two writes. Each micro-batch reads only the partitions around its own dates, regardless of how
much history is stored.
"""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopclock.functions import clock
from stopclock.functions.clock import is_in_dates, pad_dates
from stopclock.modes import RawLogs
from stopclock.operators import headways, on_time, staging, visits
from stopclock.operators.buckets import BucketLayout
from stopclock.operators.relational import null_safe_join
from stopclock.schemas import DATE, BOOLEAN, LONG, TIMESTAMP, schema
from stopclock.sources.scratch import cached, releasing
from stopclock.sources.store import Store
from stopclock.sources.tables import (
    DatePartitionedTable,
    TableMetadata,
    estimate_writer_tasks,
    collect_distinct_dates,
)
from stopclock.streaming.batches import caught_up, changed, pending_dates, run_stream

# Number of most recently updated dates whose on-time counts are kept separate from the running total.
OPEN_DATES = 8

SNAPSHOT_SCHEMA = schema(
    "mode",
    "vehicle",
    "route",
    "stop_id",
    "stop_name",
    "destination",
    predicted_arrival=TIMESTAMP,
    prediction_made_at=TIMESTAMP,
    collected_at=TIMESTAMP,
    is_delayed=BOOLEAN,
)
_VISIT_SCHEMA = StructType(
    [
        *SNAPSHOT_SCHEMA,
        *schema(
            earliest_predicted=TIMESTAMP, latest_predicted=TIMESTAMP, end_date=DATE
        ),
    ]
)
_DAILY_COUNTS_SCHEMA = schema(
    "mode",
    "route",
    hour_of_day=LONG,
    day_of_week=LONG,
    arrival_date=DATE,
    observation_count=LONG,
    on_time_count=LONG,
    delayed_count=LONG,
    max_collected_at=TIMESTAMP,
)


def stream_visits(
    logs: RawLogs, store: Store, every_seconds: int | None = None
) -> None:
    """Incrementally update the `arrival_history` mart from raw prediction streams."""

    def process_batch(snapshots_df: DataFrame, _) -> None:
        merge_visits(store, snapshots_df)
        refresh_arrival_history(store)

    run_stream(
        staging.stage_snapshots(logs), store, "visits", process_batch, every_seconds
    )


def stream_headways(
    logs: RawLogs, store: Store, every_seconds: int | None = None
) -> None:
    """Incrementally update the `arrival_history` and `headways` marts from raw prediction streams."""

    def process_batch(snapshots_df: DataFrame, _) -> None:
        merge_visits(store, snapshots_df)
        refresh_arrival_history(store)
        refresh_headways(store)

    run_stream(
        staging.stage_snapshots(logs), store, "headways", process_batch, every_seconds
    )


def stream_on_time(
    logs: RawLogs, store: Store, every_seconds: int | None = None
) -> None:
    """Incrementally update the on-time mart from raw prediction streams, counting each observation once."""

    def process_batch(snapshots_df: DataFrame, _) -> None:
        merge_observations(store, snapshots_df)
        refresh_on_time(store)

    run_stream(
        staging.stage_snapshots(logs), store, "on_time", process_batch, every_seconds
    )


def visit_table(store: Store) -> DatePartitionedTable:
    """Return the state table with one span per visit, partitioned by end date.

    The few visits that last longer than a day are stored in the null partition.
    """
    return DatePartitionedTable(
        store.spark, store.state_path("visits"), _VISIT_SCHEMA, "end_date", "end_date"
    )


def read_visits_near_dates(store: Store, dates: Collection[date]) -> DataFrame:
    """Read the stored visits that may have a snapshot on any of the given dates."""
    return visit_table(store).read_dates({None, *pad_dates(dates, after=1)})


def observation_table(store: Store) -> DatePartitionedTable:
    """Return the state table with the latest snapshot of each on-time observation.

    All snapshots of an observation share the same predicted arrival date.
    """
    path = store.state_path("observations")
    return DatePartitionedTable(
        store.spark, path, SNAPSHOT_SCHEMA, "arrival_date", "predicted_arrival"
    )


def merge_visits(
    store: Store, snapshots_df: DataFrame, metadata: TableMetadata | None = None
) -> None:
    """Merge new snapshots into the visit table. A snapshot can start or extend a visit, update its arrival or merge two.

    Large batches are bucketed by vehicle instead of shuffled. A large initial load also skips the shuffle by date.
    """
    table = visit_table(store)
    span_columns = (
        *visits.VISIT_KEY,
        "earliest_predicted",
        "latest_predicted",
        "snapshot",
    )
    if not (dates := collect_distinct_dates(snapshots_df, "predicted_arrival")):
        return
    with ExitStack() as stack:
        if num_writers := estimate_writer_tasks(snapshots_df, "predicted_arrival"):
            partitioned_df = stack.enter_context(
                releasing(visits.materialize_by_vehicle(snapshots_df))
            )
        else:
            partitioned_df = visits.repartition_by_vehicle(snapshots_df)
        new_spans_df = visits.aggregate_hourly_spans(partitioned_df).select(
            *span_columns
        )
        spans_df, partition_dates, arrival_dates = (
            new_spans_df,
            {None, *dates},
            set(dates),
        )
        if table.folders:
            stack.enter_context(cached(new_spans_df))
            affected_df, unaffected_df = _split_affected_visits(
                table.read_dates({None, *pad_dates(dates, before=1, after=2)}),
                new_spans_df,
            )
            affected_end_dates, affected_arrival_dates = affected_df.agg(
                collect_set("end_date"), collect_set(clock.date_of("predicted_arrival"))
            ).first()
            partition_dates.update(affected_end_dates)
            arrival_dates.update(affected_arrival_dates)
            spans_df = affected_df.select(*span_columns).unionByName(new_spans_df)
        merged_df = visits.unpack_snapshot(visits.merge_spans(spans_df)).withColumn(
            "end_date", _end_date()
        )
        if table.folders:
            merged_df = merged_df.unionByName(
                unaffected_df.where(is_in_dates("end_date", partition_dates)).select(
                    merged_df.columns
                )
            )
        metadata = changed(table, arrival_dates) | (metadata or {})
        table.replace_dates(
            merged_df,
            partition_dates,
            metadata,
            writers=0 if table.folders else num_writers,
        )


def refresh_arrival_history(store: Store) -> None:
    """Incrementally refresh `arrival_history` from the visit table."""
    source = visit_table(store)
    target = store.dated_mart("arrival_history")
    if dates := pending_dates(source, target):
        arrivals_df = read_visits_near_dates(store, dates).where(
            is_in_dates("predicted_arrival", dates)
        )
        history_df = visits.to_history(staging.with_dimensions(arrivals_df))
        target.replace_dates(
            history_df, dates, caught_up(source) | changed(target, dates), by_date=True
        )


def refresh_headways(store: Store) -> None:
    """Incrementally refresh `headways`. A changed arrival also affects the next headway, which may end a day later.

    The table metadata maps each arrival date partition to the collection dates of its rows.
    """
    source = store.dated_mart("arrival_history")
    target = store.dated_mart("headways")
    if dates := pad_dates(pending_dates(source, target), after=1):
        arrivals_df = visits.from_history(source.read_dates(pad_dates(dates, before=1)))
        with ExitStack() as stack:
            if num_writers := estimate_writer_tasks(arrivals_df, "predicted_arrival"):
                projected_df = arrivals_df.drop("prediction_made_at", "minutes_away")
                partitioned_df = stack.enter_context(
                    releasing(
                        BucketLayout.of(projected_df, visits.STOP).hold(
                            projected_df, "predicted_arrival"
                        )
                    )
                )
            else:
                partitioned_df = headways.repartition_by_series(arrivals_df)
            headways_df = stack.enter_context(
                cached(
                    headways.headways(partitioned_df).where(
                        is_in_dates("predicted_arrival", dates)
                    )
                )
            )
            old_checksums = _collect_date_checksums(target.read_dates(dates))
            new_checksums = _collect_date_checksums(headways_df)
            collected_on = {
                str(day): sorted(
                    str(collected_date)
                    for arrival_date, collected_date, _ in new_checksums
                    if arrival_date == day
                )
                for day in dates
            }
            metadata = {
                "collected_on": target.notes.get("collected_on", {}) | collected_on
            }
            # Rows written by a batch job were never propagated downstream, so always treat them as changed.
            unchanged = {
                entry
                for entry in old_checksums & new_checksums
                if str(entry[0]) in target.notes.get("collected_on", {})
            }
            changed_dates = {
                collected_date
                for _, collected_date, _ in (old_checksums | new_checksums) - unchanged
            }
            target.replace_dates(
                headways_df,
                dates,
                caught_up(source) | changed(target, changed_dates) | metadata,
                writers=num_writers,
            )


def refresh_headway_summary(
    store: Store,
    target: DatePartitionedTable | None = None,
    aggregate_fn: Callable[[DataFrame], DataFrame] = headways.headway_stats,
) -> None:
    """Incrementally refresh `headway_stats`, or another summary partitioned by collection date.

    Changed partitions are fully overwritten, so groups that no longer have any rows are removed.
    """
    source = store.dated_mart("headways")
    target = target or store.dated_mart("headway_stats")
    if dates := pending_dates(source, target):
        target.replace_dates(
            aggregate_fn(read_headways_collected_on(source, dates)),
            dates,
            caught_up(source),
        )


def read_headways_collected_on(
    table: DatePartitionedTable, dates: Collection[date | None]
) -> DataFrame:
    """Read headways collected on the given dates, using table metadata to prune arrival date partitions.

    Partitions written by a batch job without that metadata are always scanned.
    """
    collected_on = table.notes.get("collected_on", {})
    requested_dates = set(map(str, dates))
    partition_dates = [
        day
        for day in table.dates()
        if requested_dates.intersection(collected_on.get(str(day), requested_dates))
    ]
    return table.read_dates(partition_dates).where(is_in_dates("collected_date", dates))


def merge_observations(
    store: Store, snapshots_df: DataFrame, metadata: TableMetadata | None = None
) -> None:
    """Upsert new snapshots into the observation table."""
    table = observation_table(store)
    if dates := collect_distinct_dates(snapshots_df, "predicted_arrival"):
        observations_df = on_time.observations(
            table.read_dates(dates).unionByName(snapshots_df)
        )
        table.replace_dates(
            observations_df, dates, changed(table, dates) | (metadata or {})
        )


def refresh_on_time(store: Store) -> None:
    """Recompute the daily counts for changed dates and roll them up into the on-time mart.

    Counts for all but the open dates are also stored as a running total in the null partition. A max timestamp
    cannot be subtracted, so the total is rebuilt in the rare case that one of its dates changes.
    """
    source = observation_table(store)
    mart = store.mart("on_time_by_route_hour")
    daily_table = DatePartitionedTable(
        store.spark,
        store.state_path("daily_counts"),
        _DAILY_COUNTS_SCHEMA,
        "arrival_date",
        "arrival_date",
    )

    def get_open_dates() -> list[date]:
        return list(
            map(
                date.fromisoformat,
                daily_table.notes.get("open_dates", map(str, daily_table.dates())),
            )
        )

    if dates := pending_dates(source, daily_table):
        counts_df = on_time.counts(
            source.read_dates(dates),
            clock.date_of("predicted_arrival").alias("arrival_date"),
        )
        is_total_valid = dates.intersection(daily_table.dates()) <= set(
            get_open_dates()
        )
        unchanged_dates = [
            day
            for day in (get_open_dates() if is_total_valid else daily_table.dates())
            if day not in dates
        ]
        metadata = (
            caught_up(source)
            | changed(daily_table, dates)
            | {"open_dates": list(map(str, unchanged_dates + sorted(dates)))}
        )
        daily_table.replace_dates(
            counts_df, dates if is_total_valid else {None, *dates}, metadata
        )
    if len(get_open_dates()) > OPEN_DATES:
        total_df = on_time.add_counts(
            daily_table.read_dates([None, *get_open_dates()[:-OPEN_DATES]])
        )
        metadata = {"open_dates": list(map(str, get_open_dates()[-OPEN_DATES:]))}
        daily_table.replace_dates(
            total_df.withColumn("arrival_date", lit(None).cast("date")),
            [None],
            metadata,
        )
    if pending_dates(daily_table, mart):
        mart.replace(
            on_time.rates(
                on_time.add_counts(daily_table.read_dates([None, *get_open_dates()]))
            ),
            caught_up(daily_table),
        )


def _end_date() -> Column:
    is_within_one_day = (
        clock.elapsed_micros("earliest_predicted", "latest_predicted") <= clock.DAY
    )
    return when(is_within_one_day, clock.date_of("latest_predicted"))


def _collect_date_checksums(headways_df: DataFrame) -> set[tuple]:
    """Collect an (arrival date, collection date, checksum) tuple for each pair of dates in the headways."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28)"))
    return set(
        map(
            tuple,
            headways_df.groupBy(clock.date_of("predicted_arrival"), "collected_date")
            .agg(checksum)
            .collect(),
        )
    )


def _split_affected_visits(
    existing_df: DataFrame, new_spans_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing visits into those within `VISIT_GAP` of the new spans for their vehicle and stop, and the rest."""
    bounds_df = new_spans_df.groupBy(*visits.VISIT_KEY).agg(
        clock.add_micros(F.min("earliest_predicted"), -visits.VISIT_GAP).alias(
            "reach_start"
        ),
        clock.add_micros(F.max("latest_predicted"), visits.VISIT_GAP).alias(
            "reach_end"
        ),
    )
    spans_df = null_safe_join(
        existing_df.withColumn("snapshot", visits.pack_snapshot()),
        bounds_df,
        visits.VISIT_KEY,
        "left",
    )
    overlaps_bounds = expr(
        "(latest_predicted >= reach_start AND earliest_predicted <= reach_end) IS TRUE"
    )
    return spans_df.where(overlaps_bounds), spans_df.where(~overlaps_bounds)

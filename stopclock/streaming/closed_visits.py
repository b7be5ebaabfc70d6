"""Append-only stream of arrivals, emitted once per visit, for consumers that cannot handle updates.

Visit state stays exact however late snapshots arrive, and no row is dropped for being late. The feed's event time
only determines when a visit is emitted.
"""

import logging
from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, percentile_approx, sequence

from stopclock import schemas
from stopclock.functions import clock
from stopclock.modes import RawLogs
from stopclock.operators import staging, visits
from stopclock.sources.scratch import cached
from stopclock.sources.store import Store
from stopclock.sources.tables import DatePartitionedTable, collect_distinct_dates
from stopclock.streaming import live_marts
from stopclock.streaming.batches import Batch, caught_up, pending_dates, run_stream

logger = logging.getLogger(__name__)


def closed_visit_table(store: Store) -> DatePartitionedTable:
    path = f"{store.mart_root}/closed_visits"
    return DatePartitionedTable(
        store.spark, path, schemas.ARRIVAL_HISTORY, "arrival_date", "predicted_arrival"
    )


def late_snapshot_table(store: Store) -> DatePartitionedTable:
    """Return the table of snapshots that arrived after their visit was emitted."""
    path = f"{store.mart_root}/late_snapshots"
    return DatePartitionedTable(
        store.spark,
        path,
        live_marts.SNAPSHOT_SCHEMA,
        "arrival_date",
        "predicted_arrival",
    )


def stream_closed_visits(
    logs: RawLogs,
    store: Store,
    every_seconds: int | None = None,
    patience: timedelta = timedelta(hours=2),
) -> None:
    """Append each visit's arrival once the feed's event time is `patience` past its latest predicted arrival.

    Event time is the earlier of the last two batches' median `prediction_made_at`, so neither a few skewed clocks nor
    one entirely bad batch can advance it. A visit that is already behind this watermark when first seen is emitted
    immediately.
    """

    def process_batch(snapshots_df: DataFrame, batch: Batch) -> None:
        late_table = late_snapshot_table(store)
        if not batch.is_in(late_table):
            live_marts.merge_visits(_get_workspace(store), snapshots_df)
            candidates_df = live_marts.read_visits_near_dates(
                _get_workspace(store),
                collect_distinct_dates(snapshots_df, "predicted_arrival"),
            )
            emitted_df = _filter_by_emission_status(
                candidates_df, store, "left_semi"
            ).alias("visit")
            median_time = snapshots_df.agg(
                percentile_approx(clock.to_micros("prediction_made_at"), 0.5)
            ).first()[0]
            feed_times = [
                *late_table.notes.get("feed_times", []),
                *filter(None, [median_time]),
            ][-2:]
            late_df = snapshots_df.alias("row").join(
                emitted_df, _is_row_in_visit(), "left_semi"
            )
            if late_count := late_table.append(
                late_df, batch.note | {"feed_times": feed_times}
            ).count():
                logger.warning(
                    "Batch %d has %d snapshots of visits that were emitted.",
                    batch.number,
                    late_count,
                )
        watermark = min(
            late_table.notes["feed_times"], default=0
        ) - patience // timedelta(microseconds=1)
        _emit_closed_visits(store, clock.to_micros("latest_predicted") < watermark)

    run_stream(
        staging.stage_snapshots(logs),
        store,
        "closed_visits",
        process_batch,
        every_seconds,
    )


def flush(store: Store) -> None:
    """Emit all remaining open visits. Call this after the feeds have ended."""
    _emit_closed_visits(store, lit(True))


def _get_workspace(store: Store) -> Store:
    return store.workspace("closed_visits")


def _emit_closed_visits(store: Store, is_closed: Column) -> None:
    source = live_marts.visit_table(_get_workspace(store))
    target = closed_visit_table(store)
    if dates := pending_dates(source, target).union(
        map(date.fromisoformat, target.notes.get("open_dates", []))
    ):
        candidates_df = live_marts.read_visits_near_dates(
            _get_workspace(store), dates
        ).where(clock.is_in_dates("predicted_arrival", dates))
        pending_df = _filter_by_emission_status(candidates_df, store, "left_anti")
        is_initial_load = not target.folders
        with nullcontext() if is_initial_load else cached(pending_df):
            open_dates = sorted(
                map(
                    str,
                    collect_distinct_dates(
                        pending_df.where(~is_closed), "predicted_arrival"
                    ),
                )
            )
            arrivals_df = visits.to_history(
                staging.with_dimensions(pending_df.where(is_closed))
            )
            target.append(
                arrivals_df,
                caught_up(source) | {"open_dates": open_dates},
                by_date=is_initial_load,
            )


def _filter_by_emission_status(
    spans_df: DataFrame, store: Store, join_type: str
) -> DataFrame:
    """Return the visits that contain an emitted arrival (`left_semi`) or those that do not (`left_anti`).

    A visit's span only grows, so it always contains the arrival that was emitted for it.
    """
    closed_table = closed_visit_table(store)
    if not closed_table.folders:
        return spans_df if join_type == "left_anti" else spans_df.limit(0)
    span_dates = sequence(
        clock.date_of("earliest_predicted"), clock.date_of("latest_predicted")
    )
    emitted_df = visits.from_history(
        closed_table.read_dates(
            collect_distinct_dates(
                spans_df.select(explode(span_dates).alias("day")), "day"
            )
        )
    )
    return spans_df.alias("visit").join(
        emitted_df.alias("row"), _is_row_in_visit(), join_type
    )


def _is_row_in_visit() -> Column:
    key_condition = " AND ".join(
        f"row.{column} <=> visit.{column}" for column in visits.VISIT_KEY
    )
    return expr(
        f"{key_condition} AND row.predicted_arrival BETWEEN visit.earliest_predicted AND visit.latest_predicted"
    )

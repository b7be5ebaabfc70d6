"""Full and incremental builds of the four marts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.functions.clock import date_of, timestamp_ntz_literal, pad_dates
from stopclock.jobs import retention
from stopclock.modes import RawLogs
from stopclock.operators import headways, on_time, staging, visits
from stopclock.operators.relational import upsert
from stopclock.session import run_concurrently
from stopclock.sources.scratch import cached, releasing
from stopclock.sources.store import Store
from stopclock.sources.tables import estimate_writer_tasks, collect_distinct_dates


def build_staging_models(logs: RawLogs) -> dict[str, DataFrame]:
    return {
        mode.staged_model: staging.stage_predictions(raw_df, mode)
        for mode, raw_df in logs.items()
    }


def register_staging_views(logs: RawLogs) -> None:
    """Register the two staging models as temporary SQL views."""
    for name, df in build_staging_models(logs).items():
        df.createOrReplaceTempView(name)


def build_arrival_history(store: Store, logs: RawLogs) -> DataFrame:
    return _write_arrivals(store, visits.arrivals(logs, gathered=True))


def build_headways(
    store: Store, arrivals: DataFrame, by_date: bool = False, writers: int = 0
) -> DataFrame:
    """Rebuild the headways mart. `by_date` saves a shuffle but scans arrivals twice, so it suits persisted input."""
    return _overwrite_mart(
        store,
        "headways",
        headways.headways(arrivals, by_date),
        by_date=by_date,
        writers=writers,
    )


def build_headway_stats(
    store: Store, headway_rows: DataFrame, by_date: bool = False, writers: int = 0
) -> DataFrame:
    """Rebuild the stats mart. `by_date` saves a shuffle but scans headways twice, so it suits persisted input."""
    df = (
        headway_rows.repartitionByRange("collected_date", *headways.SERIES_KEY)
        if by_date
        else headway_rows
    )
    return _overwrite_mart(
        store,
        "headway_stats",
        headways.headway_stats(df),
        by_date=by_date,
        writers=writers,
    )


def build_on_time(store: Store, logs: RawLogs) -> DataFrame:
    return _overwrite_mart(
        store,
        "on_time_by_route_hour",
        on_time.on_time_by_route_hour(staging.stage_snapshots(logs)),
    )


def update_headway_stats(
    store: Store, headway_rows: DataFrame, **layout: int
) -> DataFrame:
    """Recompute the mart starting one day before its latest date, and upsert the result.

    Earlier partitions are neither read nor written, so they are preserved after their raw rows expire.
    `headway_rows` must be derived from all retained rows: a visit or headway can start before the lookback window.
    """
    mart = store.dated_mart("headway_stats")
    if not mart.dates():
        return build_headway_stats(store, headway_rows, **layout)
    lookback_start = headways.get_lookback_start(mart.dates()[-1])
    lookback_dates = mart.dates(lookback_start)
    with cached(
        headways.headway_stats(
            headway_rows.where(col("collected_date") >= lookback_start)
        )
    ) as updates:
        mart.replace_dates(
            upsert(mart.read_dates(lookback_dates), updates, headways.STATS_KEY),
            lookback_dates,
        )
    return mart.read()


def backfill_headway_stats(
    store: Store, logs: RawLogs | None, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite an inclusive date range to match a full rebuild, leaving other partitions unchanged.

    Only the predicted arrival dates of rows collected in the range are processed, plus the day before each,
    when a headway may start. If `logs` is None, the store's archived and retained rows are used, and the
    archive scan is pruned to the date partitions containing those predictions.
    """
    mart = store.dated_mart("headway_stats")
    in_range = date_of("collected_at").between(start_date, end_date)
    logs_in_range = (
        logs or retention.logs_collected(store, start_date, end_date)
    ).where(in_range)
    dates = pad_dates(
        collect_distinct_dates(
            staging.stage_snapshots(logs_in_range), "predicted_arrival"
        ),
        before=1,
    )
    context_logs = logs or retention.logs_predicting(
        store, pad_dates(dates, before=1, after=1)
    )
    arrivals = visits.compute_arrivals_for_dates(
        logs or retention.whole_logs(store), dates, context_logs
    )
    headway_rows = headways.headways(headways.repartition_by_series(arrivals)).where(
        in_range
    )
    mart.replace_dates(
        headways.headway_stats(headway_rows), mart.dates(start_date, end_date)
    )
    return mart.read()


def update_on_time(store: Store, logs: RawLogs | None = None) -> DataFrame:
    """Merge in observations collected after the mart's high-water mark, using the store's logs by default.

    The high-water mark is a mart column committed with the counts, which makes the update idempotent.
    Late-arriving rows at or before the high-water mark are never counted.
    """
    mart = store.mart("on_time_by_route_hour")
    watermark = on_time.high_water_mark(mart.read())
    new_logs = (logs or store.raw_logs(since=watermark.date())).where(
        col("collected_at") > timestamp_ntz_literal(watermark)
    )
    mart.replace(on_time.merge_on_time(mart.read(), staging.stage_snapshots(new_logs)))
    return mart.read()


def build_marts(store: Store, logs: RawLogs | None = None) -> None:
    """Fully rebuild all four marts from `logs`, using the store's logs by default."""
    logs = logs or store.raw_logs()
    register_staging_views(logs)
    _rebuild_marts(store, logs, build_headway_stats, with_on_time=True)


def update_marts(store: Store) -> None:
    """Rebuild arrivals and headways from the retained logs, and incrementally update both aggregate marts.

    An aggregate that does not exist yet is built in full.
    """
    logs = store.raw_logs()
    register_staging_views(logs)
    rebuild = partial(_rebuild_marts, store, logs, update_headway_stats)
    if store.mart("on_time_by_route_hour").exists:
        run_concurrently(store.spark, [rebuild, partial(update_on_time, store)])
    else:
        rebuild(with_on_time=True)


def _rebuild_marts(
    store: Store,
    logs: RawLogs,
    store_stats: Callable[..., DataFrame],
    with_on_time: bool = False,
) -> None:
    """Overwrite the arrival history and headways marts, then pass the headways to `store_stats`.

    The data is shuffled twice: snapshots are bucketed by vehicle, then their arrivals are bucketed by series.
    """
    with releasing(
        visits.materialize_by_vehicle(staging.stage_snapshots(logs))
    ) as snapshots:
        if with_on_time:
            _overwrite_mart(
                store, "on_time_by_route_hour", on_time.on_time_by_route_hour(snapshots)
            )
        buckets = headways.plan_series_buckets(snapshots)
        materialized = buckets.hold(
            visits.compute_arrivals_from_snapshots(snapshots).select(snapshots.columns),
            "predicted_arrival",
        )
    with releasing(materialized):
        writers = estimate_writer_tasks(materialized, "predicted_arrival")
        history = _write_arrivals(store, materialized, writers)
        arrivals = staging.with_dimensions(materialized)
        if buckets.count:
            build_headways(store, arrivals, writers=writers)
            store_stats(store, headways.headways(arrivals), writers=writers)
        else:
            store_stats(store, _rebuild_headways(store, history), by_date=True)


def _write_arrivals(store: Store, arrivals: DataFrame, writers: int = 0) -> DataFrame:
    """Overwrite the arrival history mart, rebalancing by date if `writers` is not set.

    Derived columns are added after the rebalance to reduce shuffle size.
    """
    if not writers:
        arrivals = arrivals.withColumn("day", date_of("predicted_arrival")).hint(
            "rebalance", "day"
        )
    history = visits.to_history(staging.with_dimensions(arrivals))
    return _overwrite_mart(
        store, "arrival_history", history, by_date=True, writers=writers
    )


def _rebuild_headways(store: Store, history: DataFrame) -> DataFrame:
    return build_headways(store, visits.from_history(history), by_date=True)


def _overwrite_mart(store: Store, name: str, df: DataFrame, **layout: int) -> DataFrame:
    mart = store.mart(name)
    mart.replace(df, **layout)
    return mart.read()

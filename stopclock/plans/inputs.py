"""Shared inputs for the named queries."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopclock.functions.clock import timestamp_ntz_literal
from stopclock.modes import MODES, RawLogs
from stopclock.operators import staging, visits
from stopclock.operators.buckets import BucketLayout
from stopclock.operators.headways import compute_headways_from_logs
from stopclock.operators.scope import TRACKED_TRAIN_ROUTES, Scope
from stopclock.sources.dataset import Dataset, Timetable
from stopclock.sources.scratch import materialize, releasing, new_scratch_path
from stopclock.sources.store import Store

# Default reference time that queries use as "now".
AS_OF = datetime(2024, 3, 12, 8)
# Time of the first run for queries that replay two collector runs.
FIRST_COLLECTION = datetime(2024, 3, 12, 17)


def read_logs(spark: SparkSession, folder: str) -> RawLogs:
    return Dataset(spark, folder).raw_logs()


def timetable(spark: SparkSession, folder: str) -> Timetable:
    return Dataset(spark, folder).timetable()


def read_scope(
    spark: SparkSession,
    folder: str,
    train_routes: tuple[str, ...] = TRACKED_TRAIN_ROUTES,
) -> Scope:
    return Scope(Dataset(spark, folder).table("tracked_stops"), train_routes)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_snapshots(read_logs(spark, folder))


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return visits.arrivals(read_logs(spark, folder), gathered=True)


def materialize_arrivals(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Materialize the arrival keys and `columns` to avoid recomputation when an analysis reads them repeatedly."""
    return materialize(
        arrivals(spark, folder).select(
            "mode", "vehicle", "stop_id", "predicted_arrival", *columns
        )
    )


def materialize_arrivals_by_stop(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Materialize the same rows as `materialize_arrivals`, bucketed by stop for repeated joins on that key."""
    with releasing(
        visits.materialize_by_vehicle(read_snapshots(spark, folder))
    ) as snapshots_df:
        arrivals_df = visits.compute_arrivals_from_snapshots(snapshots_df).select(
            "mode", "vehicle", "stop_id", "predicted_arrival", *columns
        )
        return BucketLayout.of(snapshots_df, visits.STOP).hold(
            arrivals_df, "predicted_arrival"
        )


def headways(spark: SparkSession, folder: str) -> DataFrame:
    return compute_headways_from_logs(read_logs(spark, folder))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_loaded_store(spark: SparkSession, folder: str) -> Store:
    """Create a store and load both of the folder's raw tables into its raw logs."""
    store = create_empty_store(spark)
    store.import_logs(read_logs(spark, folder))
    return store


def replay_landings(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime]
) -> Iterator[Dataset]:
    """Append responses to one landing folder incrementally, yielding it as of each cutoff and then fully loaded."""
    source = Dataset(spark, folder)
    landing = Dataset(spark, new_scratch_path(spark, "landing"))
    is_landed = lit(False)
    for is_due in [
        *(col("collected_at") < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        lit(True),
    ]:
        for table_name in (mode.responses_table for mode in MODES):
            source.table(table_name).where(is_due & ~is_landed).write.mode(
                "append"
            ).parquet(landing.path(table_name))
        is_landed = is_due.eqNullSafe(True)
        yield landing

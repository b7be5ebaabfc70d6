"""Incrementally update the daily summary tables in the store.

Each run processes the raw loads that have not been summarized yet, regardless of their dates. Late-arriving rows
are therefore included, and the summaries remain after their source rows expire.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stopclock.analytics import summaries
from stopclock.jobs.retention import unseen_loads
from stopclock.modes import RawLogs
from stopclock.operators import staging
from stopclock.sources.scratch import cached
from stopclock.sources.store import Store
from stopclock.sources.tables import (
    DatePartitionedTable,
    TableMetadata,
    collect_distinct_dates,
)
from stopclock.streaming import live_marts


def update_headway_summaries(store: Store) -> DataFrame:
    """Update the daily headway histograms from unprocessed loads and return the full summary table."""
    return add_to_headway_summaries(
        store, *unseen_loads(store, live_marts.visit_table(_workspace(store)))
    )


def update_fleet_summaries(store: Store) -> DataFrame:
    """Update the daily vehicle and stop sketches from unprocessed loads and return the full summary table."""
    return add_to_fleet_summaries(store, *unseen_loads(store, _fleet_table(store)))


def add_to_headway_summaries(
    store: Store, new_logs: RawLogs, metadata: TableMetadata | None = None
) -> DataFrame:
    """Recompute the dates whose headways change. Visits are persisted because late data can shift an arrival."""
    workspace = _workspace(store)
    table = _summary_table(store, "headway_summaries", summaries.HEADWAY_SUMMARY_SCHEMA)
    live_marts.merge_visits(workspace, staging.stage_snapshots(new_logs), metadata)
    live_marts.refresh_arrival_history(workspace)
    live_marts.refresh_headways(workspace)
    live_marts.refresh_headway_summary(workspace, table, summaries.headway_summaries)
    return table.read()


def add_to_fleet_summaries(
    store: Store, new_logs: RawLogs, metadata: TableMetadata | None = None
) -> DataFrame:
    """Merge sketches of the new logs into the stored sketches for the same dates."""
    table = _fleet_table(store)
    with cached(summaries.fleet_summaries(new_logs)) as new_df:
        dates = collect_distinct_dates(new_df, "collected_date")
        table.replace_dates(
            summaries.merge_fleet_summaries(
                table.read_dates(dates).unionByName(new_df)
            ),
            dates,
            metadata,
        )
    return table.read()


def _workspace(store: Store) -> Store:
    return store.workspace("headway_summaries")


def _fleet_table(store: Store) -> DatePartitionedTable:
    return _summary_table(store, "fleet_summaries", summaries.FLEET_SUMMARY_SCHEMA)


def _summary_table(store: Store, name: str, schema: StructType) -> DatePartitionedTable:
    return DatePartitionedTable(
        store.spark,
        f"{store.mart_root}/{name}",
        schema,
        "collected_date",
        "collected_date",
    )

"""Storage layout for a deployment's raw logs, marts, exports, archive and streaming state."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from stopclock import schemas
from stopclock.modes import MODES, Mode, RawLogs
from stopclock.operators.relational import union_all
from stopclock.session import run_concurrently
from stopclock.sources.exports import Export
from stopclock.sources.files import OWNED_FILES, Folder
from stopclock.sources.tables import (
    LOAD_NUMBER,
    DatePartitionedTable,
    FeedTable,
    LogTable,
    Table,
    is_clustered_by_date,
    estimate_writer_tasks,
    list_tables,
)

MARTS = ("arrival_history", "headways", "headway_stats", "on_time_by_route_hour")
EXPORTED_MARTS = ("on_time_by_route_hour", "arrival_history", "headway_stats")

# Mart name -> (schema, partition column, source column for the partition date).
_DATED_MARTS = {
    "arrival_history": (schemas.ARRIVAL_HISTORY, "arrival_date", "predicted_arrival"),
    "headways": (schemas.HEADWAYS, "arrival_date", "predicted_arrival"),
    "headway_stats": (schemas.HEADWAY_STATS, "collected_date", "collected_date"),
}


class Store:
    """The tables under one root path. Exports and the archive may be stored elsewhere, such as in other buckets.

    Every method opens the table's current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export_root: str | None = None,
        archive_root: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.mart_root = f"{root}/marts"
        self.timetable_root = f"{root}/timetable"
        self.export_root = export_root or f"{root}/exports"
        self.archive_root = archive_root or f"{root}/archive"

    def raw(self, mode: Mode) -> LogTable:
        return LogTable(self.spark, f"{self.root}/raw/{mode.raw_table}", mode.schema)

    def archive(self, mode: Mode) -> LogTable:
        return LogTable(
            self.spark, f"{self.archive_root}/{mode.raw_table}", mode.schema
        )

    def quarantine(self, mode: Mode) -> LogTable:
        return LogTable(
            self.spark, f"{self.root}/quarantine/{mode.raw_table}", mode.schema
        )

    def mart(self, name: str) -> Table:
        if name == "on_time_by_route_hour":
            return Table(self.spark, f"{self.mart_root}/{name}", schemas.ON_TIME)
        return self.dated_mart(name)

    def dated_mart(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.mart_root}/{name}", *_DATED_MARTS[name]
        )

    def export(self, name: str) -> Export:
        return Export(self.spark, self.export_root, name, self.mart(name).schema)

    def timetable(self, name: str) -> FeedTable:
        return FeedTable(self.spark, f"{self.timetable_root}/{name}")

    def workspace(self, job: str) -> "Store":
        """Return a nested store for a job that maintains its own marts."""
        return Store(self.spark, f"{self.root}/workspaces/{job}")

    def state_path(self, name: str) -> str:
        """Return the path for a job's state table or streaming checkpoint."""
        return f"{self.root}/state/{name}"

    def raw_logs(self, since: date | None = None) -> RawLogs:
        """Read the retained raw rows, optionally only those collected on or after `since`."""

        def read_log(mode: Mode) -> DataFrame:
            log = self.raw(mode)
            return (
                log.read() if since is None else log.read_dates(log.dates(since))
            ).drop(LOAD_NUMBER)

        return RawLogs.of(read_log)

    def import_logs(self, logs: RawLogs) -> None:
        """Append externally collected rows to the raw logs, as one load per mode."""

        def import_log(mode: Mode, raw_df: DataFrame) -> None:
            if is_clustered_by_date(raw_df, "collected_at"):
                self.raw(mode).append_load(raw_df, by_date=True)
            else:
                self.raw(mode).append_load(
                    raw_df, writers=estimate_writer_tasks(raw_df, "collected_at")
                )

        run_concurrently(
            self.spark,
            [partial(import_log, mode, raw_df) for mode, raw_df in logs.items()],
        )

    def tables(self) -> dict[tuple[str, str], Table | Export]:
        """Return the tables that a refresh maintains, keyed by area and name."""
        log_getters = {
            "raw": self.raw,
            "quarantine": self.quarantine,
            "archive": self.archive,
        }
        return {
            **{
                (area, mode.raw_table): get_log(mode)
                for area, get_log in log_getters.items()
                for mode in MODES
            },
            **{("mart", name): self.mart(name) for name in MARTS},
            **{("export", name): self.export(name) for name in EXPORTED_MARTS},
        }

    def row_counts(self) -> DataFrame:
        """Compute `total_aggregates` for each table in `tables`. Tables that have not been written report 0 rows."""
        return union_all(
            table.read().agg(
                lit(area).alias("area"),
                lit(name).alias("table_name"),
                *total_aggregates(table.schema.names),
            )
            for (area, name), table in self.tables().items()
        )

    def free_superseded(self, grace_period: timedelta) -> None:
        """Delete the files that this run wrote to the store and that have been unused for `grace_period`."""
        for root in (self.root, self.export_root, self.archive_root):
            OWNED_FILES.free(self.spark, root, grace_period)

    def superseded_folders(self, grace_period: timedelta) -> list[str]:
        """List the data folders, across all tables, that have been unused for `grace_period` and can be deleted."""
        area_roots = [f"{self.root}/{area}" for area in ("raw", "quarantine", "state")]
        area_roots += [self.mart_root, self.timetable_root, self.archive_root]
        owners = [
            *(
                table
                for area_root in area_roots
                for table in list_tables(self.spark, area_root).values()
            ),
            *map(self.export, EXPORTED_MARTS),
            *map(
                self.workspace, Folder(self.spark, f"{self.root}/workspaces").names("*")
            ),
        ]
        return [
            folder
            for owner in owners
            for folder in owner.superseded_folders(grace_period)
        ]


def total_aggregates(columns: list[str]) -> list[Column]:
    """Return the `row_count` and `observation_total` aggregates. The latter is null without `observation_count`."""
    observation_total = (
        zeroifnull(F.sum("observation_count"))
        if "observation_count" in columns
        else lit(None)
    )
    return [
        count("*").alias("row_count"),
        observation_total.cast("long").alias("observation_total"),
    ]

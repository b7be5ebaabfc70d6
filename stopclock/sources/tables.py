"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is durable, and is impossible for a job
that reads the table it writes. Each write therefore goes to a new folder, and is committed by a small version
file that lists the folders making up the table:

    <table>/write=<id>/[<date column>=<date>/]*.parquet
    <table>/_version-0000000007.json

A job that fails before creating the version file leaves the table unchanged. The file also stores job metadata
(`notes`), such as the last micro-batch applied, so metadata and data are always consistent. A run can delete the
folders that it wrote and later replaced; `superseded_folders` lists the rest for cleanup.
"""

import json
import re
import time
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    pmod,
    sha1,
    spark_partition_id,
    substring,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from stopclock.functions.clock import EPOCH, date_of
from stopclock.schemas import LONG
from stopclock.session import default_settings
from stopclock.sources.files import OWNED_FILES, Folder
from stopclock.sources.scratch import WRITE_SETTINGS

TableMetadata = dict[str, Any]

# Each stored raw row is tagged with the load that ingested it. Raw rows have no key and may be duplicated or
# arrive late, so jobs use the load number to distinguish processed rows from identical new ones.
LOAD_NUMBER = "load_number"

# Compaction target size and small-file threshold. A partition is skipped if its total size is at least the
# threshold times one less than its file count.
TARGET_FILE_BYTES = 128_000_000
SMALL_FILE_BYTES = 16_000_000
# Files that average this many rows are not worth a shuffle to merge.
FAIR_FILE_ROWS = 50_000
# Maximum number of dates for which one task can sort enough rows to write a file of that size per date.
MAX_DATES_PER_TASK = 64

# Spark's folder name for a null partition value.
_NULL_DATE = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. The failed commit changed nothing, so the job is safe to retry."""


class Table:
    """A snapshot of a table at the time it was opened, plus any writes made through this instance.

    If no schema is declared, the table uses the schema of the last DataFrame written.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self._declared_schema = schema
        self._root = Folder(spark, path)
        self._state = self._latest_state()
        self.path = self._root.uri
        self.schema = (
            StructType.fromJson(self._state["schema"])
            if self.exists and schema is None
            else schema
        )

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> TableMetadata:
        return self._state["notes"]

    @property
    def folders(self) -> list[str]:
        """The plain Parquet folders in the current version, relative to `path`."""
        return self._state["folders"]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each of the table's data files, including unreferenced ones."""
        return self._root.sizes("write=*/*.parquet") + self._root.sizes(
            "write=*/*=*/*.parquet"
        )

    def read(self) -> DataFrame:
        return self.read_folders(self.folders)

    def read_folders(self, folders: list[str]) -> DataFrame:
        if self.schema is None:
            raise MissingTableError(f"No table has been written at {self.path}.")
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            self.schema.names
        )

    def note(self, notes: TableMetadata) -> None:
        """Commit a metadata-only update."""
        self._commit([], [], notes)

    def create_if_missing(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists:
            self._commit([], [], {})

    def replace(
        self, rows: DataFrame, notes: TableMetadata | None = None, **write_options: int
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.schema = self._declared_schema or rows.schema
        self._commit(self._write(rows, **write_options), self.folders, notes or {})

    def superseded_folders(self, retention: timedelta = timedelta(days=1)) -> list[str]:
        """List folders unreferenced for longer than `retention`, which must exceed any reader's or writer's run time."""
        cutoff = time.time() - retention.total_seconds()
        retained, state = set(self.folders), self._state
        while state["version"] > 1 and state["committed_at"] > cutoff:
            state = json.loads(
                self._root.read_text(_version_file(state["version"] - 1))
            )
            retained.update(state["folders"])
        partitions = set(self._root.names("write=*/*=*"))
        existing = partitions | set(self._root.names("write=*")).difference(
            folder.partition("/")[0] for folder in partitions
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(existing - retained)
            if folder < format_write_prefix(cutoff)
        ]

    def free_superseded(self, retention: timedelta = timedelta(0)) -> None:
        """Delete folders written by this run that have been unreferenced for `retention`."""
        OWNED_FILES.free(self.spark, self.path, retention)

    def _latest_state(self) -> dict[str, Any]:
        """Load the latest version's state. Versions are contiguous, so exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return {"version": 0, "folders": [], "notes": {}}
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return json.loads(self._root.read_text(_version_file(latest_version)))

    def _new_write(self) -> str:
        return new_write_name()

    def _write(
        self, rows: DataFrame, folder: str | None = None, **write_options: int
    ) -> list[str]:
        folder = folder or self._new_write()
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            self._save(
                rows.select(self.schema.names).to(self.schema),
                f"{self.path}/{folder}",
                **write_options,
            )
        return self._folders_of(folder)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _folders_of(self, write_folder: str) -> list[str]:
        return self._root.names(write_folder)

    def _commit(
        self, added: list[str], removed: list[str], notes: TableMetadata
    ) -> None:
        state = {
            "version": self.version + 1,
            "committed_at": time.time(),
            "folders": sorted(set(self.folders).difference(removed).union(added)),
            "notes": self.notes | notes,
            "schema": self.schema.jsonValue(),
        }
        state_json = json.dumps(state)
        try:
            self._root.create_text(_version_file(state["version"]), state_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job."
            ) from error
        self._state = json.loads(state_json)
        for folder in added:
            OWNED_FILES.add(f"{self.path}/{folder}")
        for folder in removed:
            OWNED_FILES.retire(f"{self.path}/{folder}")


class FeedTable(Table):
    """A multi-feed table whose schema evolves to include every column seen in any feed.

    Feeds are split into 16 partitions by the first hex digit of a hash of `feed_name`, so thousands of small feeds
    produce few files.
    """

    def replace_feeds(self, rows: DataFrame, feeds_df: DataFrame) -> None:
        """Atomically replace all rows of the feeds in `feeds_df` with `rows`, rewriting only their partitions."""
        old_schema = self.schema or StructType()
        self.schema = StructType(
            [
                *old_schema,
                *(field for field in rows.schema if field.name not in old_schema.names),
            ]
        )
        partition_keys = (
            {
                key
                for (key,) in feeds_df.select(_feed_partition_key())
                .distinct()
                .collect()
            }
            if self.folders
            else set()
        )
        # A partition keyed by a single feed's full hash is merged into the shared partition for its prefix.
        replaced_folders = [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2][0] in partition_keys
        ]
        retained_df = self.read_folders(replaced_folders).join(
            feeds_df, "feed_name", "left_anti"
        )
        self._commit(
            self._write(retained_df.unionByName(rows, allowMissingColumns=True)),
            replaced_folders,
            {},
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        keyed_df = rows.withColumn("feed-key", _feed_partition_key())
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        keyed_df.hint("rebalance", col("`feed-key`")).write.partitionBy(
            "feed-key"
        ).parquet(path)

    def _folders_of(self, write_folder: str) -> list[str]:
        return self._root.names(f"{write_folder}/*=*")


class DatePartitionedTable(Table):
    """A table partitioned by date, so that jobs read and rewrite only the partitions they need.

    The partition date is derived from the `dated_by` column, and nulls get their own partition. Writes skip the
    shuffle when `by_date` marks the input as already clustered by date (e.g. read from another date-partitioned
    table), or when `writers` is a nonzero task count from `estimate_writer_tasks`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        dated_by: str,
    ):
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self.dated_by = dated_by

    def dates(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """Return the sorted, non-null partition dates within an inclusive range."""
        return sorted(
            {
                day
                for day in map(_parse_partition_date, self.folders)
                if day and start_date <= day <= end_date
            }
        )

    def read_dates(self, dates: Iterable[date | None]) -> DataFrame:
        return self.read_folders(self._folders_on(dates))

    def append(
        self, rows: DataFrame, notes: TableMetadata | None = None, by_date: bool = False
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return them as read back from storage."""
        added = self._write(rows, by_date=by_date)
        self._commit(added, [], notes or {})
        return self.read_folders(added)

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Iterable[date | None],
        notes: TableMetadata | None = None,
        **write_options: int,
    ) -> None:
        """Atomically drop the given date partitions and add `rows`."""
        self._commit(
            self._write(rows, **write_options), self._folders_on(dates), notes or {}
        )

    def compact(self) -> None:
        """Compact each partition's small files, verifying the row count and checksum before committing."""
        while target_counts := self._files_wanted():
            old_folders = self._folders_on(target_counts)
            write_folder = self._new_write()
            source_df = self.read_folders(old_folders)
            count_rows = [
                ((day - EPOCH.date()).days if day else None, count)
                for day, count in target_counts.items()
            ]
            target_counts_df = broadcast(
                self.spark.createDataFrame(count_rows, "_day int, _files int").coalesce(
                    1
                )
            )
            compacted_df = (
                source_df.withColumn(self.date_column, date_of(self.dated_by))
                .join(
                    target_counts_df,
                    unix_date(self.date_column).eqNullSafe(col("_day")),
                )
                .repartition(
                    sum(target_counts.values()),
                    self.date_column,
                    pmod(xxhash64(*source_df.columns), "_files"),
                )
                .drop("_day", "_files")
                .sortWithinPartitions(self.date_column, self.dated_by)
            )
            with default_settings(self.spark, WRITE_SETTINGS):
                compacted_df.write.partitionBy(self.date_column).parquet(
                    f"{self.path}/{write_folder}"
                )
            new_folders = self._folders_of(write_folder)
            if _compute_checksum(self.read_folders(new_folders)) != _compute_checksum(
                source_df
            ):
                raise OSError(
                    f"The compacted files of {self.path} do not hold the rows that they should."
                )
            self._commit(new_folders, old_folders, {})

    def _files_wanted(self) -> dict[date | None, int]:
        """Return the target file count for each date partition that needs compaction."""
        sizes_by_date = defaultdict(list)
        for folder in self.folders:
            sizes_by_date[_parse_partition_date(folder)] += self._root.sizes(
                f"{folder}/*.parquet"
            )
        return {
            day: sum(sizes) // TARGET_FILE_BYTES + 1
            for day, sizes in sizes_by_date.items()
            if len(sizes) > sum(sizes) // SMALL_FILE_BYTES + 1
        }

    def _folders_on(self, dates: Iterable[date | None]) -> list[str]:
        requested_dates = set(dates)
        return [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) in requested_dates
        ]

    def _save(
        self, rows: DataFrame, path: str, by_date: bool = False, writers: int = 0
    ) -> None:
        output_df = rows.withColumn(self.date_column, date_of(self.dated_by))
        if writers:
            output_df = output_df.coalesce(writers)
        elif not by_date:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", self.date_column)
        output_df.write.partitionBy(self.date_column).parquet(path)

    def _folders_of(self, write_folder: str) -> list[str]:
        return self._root.names(f"{write_folder}/{self.date_column}=*")


class LogTable(DatePartitionedTable):
    """Raw rows partitioned by collection date and tagged with a `LOAD_NUMBER`.

    The collector may append while a refresh moves other rows out; concurrent commits conflict only if they change
    the same folders or metadata keys.
    """

    def __init__(self, spark: SparkSession, path: str, raw_schema: StructType):
        schema = StructType([*raw_schema, StructField(LOAD_NUMBER, LONG)])
        super().__init__(spark, path, schema, "collected_date", "collected_at")

    @property
    def last_load(self) -> int:
        return self.notes.get("last_load", 0)

    def append_load(
        self, rows: DataFrame, notes: TableMetadata | None = None, **write_options: int
    ) -> DataFrame:
        """Append raw rows as the next load, without deduplicating, and return them as read back from storage."""
        load_number = self.last_load + 1
        added = self._write(
            rows.withColumn(LOAD_NUMBER, lit(load_number)),
            self._new_write(load_number),
            **write_options,
        )
        self._commit(added, [], {"last_load": load_number, **(notes or {})})
        return self.read_folders(added)

    def read_after(self, load_number: int) -> DataFrame:
        """Read all loads after `load_number`, pruning folders by the maximum load number encoded in their names."""
        matches = {folder: re.search(r"-load(\d+)/", folder) for folder in self.folders}
        candidate_folders = [
            folder
            for folder, match in matches.items()
            if not match or int(match[1]) > load_number
        ]
        return self.read_folders(candidate_folders).where(
            col(LOAD_NUMBER) > load_number
        )

    def _new_write(self, load_number: int | None = None) -> str:
        max_load = load_number or self.last_load
        return f"{new_write_name()}-load{max_load}" if max_load else new_write_name()

    def _commit(
        self, added: list[str], removed: list[str], notes: TableMetadata
    ) -> None:
        try:
            super()._commit(added, removed, notes)
        except ConcurrentWriteError:
            latest_state = self._latest_state()
            metadata_unchanged = all(
                latest_state["notes"].get(key) == self.notes.get(key) for key in notes
            )
            if not (
                metadata_unchanged and set(removed) <= set(latest_state["folders"])
            ):
                raise
            self._state = latest_state
            self._commit(added, removed, notes)


def list_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the tables directly under a folder, keyed by name."""
    names = [
        path.partition("/")[0]
        for path in Folder(spark, folder).names(f"*/{_version_file(1)}")
    ]
    return {name: Table(spark, f"{folder}/{name}") for name in names}


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in rows.select(date_of(column)).distinct().collect()}


def is_clustered_by_date(rows: DataFrame, column: str) -> bool:
    """Return whether the rows can be written by date without a shuffle and without creating many small files."""
    rows_per_file_df = rows.groupBy(spark_partition_id(), date_of(column)).count()
    return (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= FAIR_FILE_ROWS


def estimate_writer_tasks(rows: DataFrame, column: str) -> int:
    """Estimate the task count for a shuffle-free write: up to one per core, or more if files stay large enough.

    Return 0 when shuffling by date is preferable because there are few rows or many dates.
    """
    row_counts = [count for _, count in rows.groupBy(date_of(column)).count().collect()]
    if not 0 < len(row_counts) <= MAX_DATES_PER_TASK:
        return 0
    num_files = sum(row_counts) // FAIR_FILE_ROWS
    return max(
        min(num_files, rows.sparkSession.sparkContext.defaultParallelism),
        num_files // len(row_counts),
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def format_write_prefix(seconds: float) -> str:
    """Return the write folder prefix for a Unix timestamp. Prefixes sort chronologically."""
    return f"write=t{int(seconds * 1000):015d}"


def new_write_name() -> str:
    return f"{format_write_prefix(time.time())}-{uuid4().hex[:12]}"


def _feed_partition_key() -> Column:
    return substring(sha1("feed_name"), 1, 1)


def _version_file(version: int) -> str:
    return f"_version-{version:010d}.json"


def _compute_checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(
            F.count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(28)"))
        ).first()
    )


def _parse_partition_date(folder: str) -> date | None:
    partition_value = folder.rpartition("=")[2]
    return (
        None if partition_value == _NULL_DATE else date.fromisoformat(partition_value)
    )

"""A folder of input tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopclock import schemas
from stopclock.modes import RawLogs


class Timetable(NamedTuple):
    """The six tables of one GTFS feed, with all columns as strings."""

    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame

    @classmethod
    def of(cls, read_table: Callable[[str], DataFrame]) -> Timetable:
        """Read each table by name, such as `gtfs_stops`, adding any missing standard columns as nulls."""

        def read_with_standard_columns(name: str) -> DataFrame:
            df = read_table(name)
            missing = [
                column
                for column in schemas.INPUT_SCHEMAS[name].names
                if column not in df.columns
            ]
            return (
                df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
                if missing
                else df
            )

        return cls(
            *(read_with_standard_columns(f"gtfs_{field}") for field in cls._fields)
        )


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at `<folder>/<name>.parquet`, each a single Parquet file or a landing folder.

    `files_per_batch` limits how many new files a stream reads from a table in each micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can be a single file or a landing folder that has no files yet.
        return reader.parquet(self.path(f"{{{name}}}"))

    def raw_logs(self) -> RawLogs:
        return RawLogs.of(lambda mode: self.table(mode.raw_table))

    def raw_streams(self) -> RawLogs:
        return RawLogs.of(lambda mode: self.stream(mode.raw_table))

    def timetable(self) -> Timetable:
        return Timetable.of(self.table)

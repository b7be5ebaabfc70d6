"""Export a mart as a flat folder of plain Parquet files at the stable path `<prefix>/<mart>`.

Each file name identifies the mart folder that its rows came from. This makes exports incremental and lets the next
run complete an interrupted one. New files are written to a staging folder and then moved into place. Replaced files
are retained under `<prefix>/_superseded`, because the library never deletes files written by an earlier run.
"""

import hashlib
from collections import defaultdict
from datetime import timedelta
from time import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract, sha1, substring
from pyspark.sql.types import StructType

from stopclock.sources.files import OWNED_FILES, Folder
from stopclock.sources.tables import (
    Table,
    create_empty_df,
    new_write_name,
    format_write_prefix,
)

# Present only while the export is complete. Contains the publish timestamp.
SUCCESS_MARKER = "_SUCCESS"


class Export:
    def __init__(self, spark: SparkSession, prefix: str, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._prefix = Folder(spark, prefix)
        self.path = f"{self._prefix.uri}/{name}"
        self._folder = Folder(spark, self.path)

    @property
    def exists(self) -> bool:
        return self._folder.exists(SUCCESS_MARKER)

    def changed_within(self, duration: timedelta) -> bool:
        return (
            self.exists
            and float(self._folder.read_text(SUCCESS_MARKER) or 0)
            > time() - duration.total_seconds()
        )

    def size_bytes(self) -> int:
        return self._folder.size("*.parquet")

    def read(self) -> DataFrame:
        if not self.exists:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def missing_folders(self, mart: Table) -> list[str]:
        """Return the mart folders that have not been fully exported."""
        complete_parts = self._whole_parts()
        return [
            folder
            for folder in mart.folders
            if _part_name(folder) not in complete_parts
        ]

    def stage(self, mart: Table) -> str:
        """Write the missing parts to a staging folder hidden from readers. Pass the returned path to `publish`."""
        staging_path = f"_staging/{self.name}/{new_write_name()}"
        if missing := self.missing_folders(mart):
            source_folder = regexp_extract(
                input_file_name(), "^.*/(write=.*)/[^/]*$", 1
            )
            parts_df = mart.read_folders(missing).withColumn(
                "part", substring(sha1(source_folder), 1, 16)
            )
            parts_df.write.partitionBy("part").parquet(
                f"{self._prefix.uri}/{staging_path}"
            )
        return staging_path

    def publish(self, mart: Table, staging_path: str) -> None:
        """Move stale files out before moving staged files in, so that readers never see duplicate rows."""
        complete_parts = self._whole_parts()
        retained_files = {
            name
            for folder in mart.folders
            for name in complete_parts.get(_part_name(folder), [])
        }
        staged_parts = defaultdict(list)
        for name in Folder(self.spark, f"{self._prefix.uri}/{staging_path}").names(
            "part=*/*.parquet"
        ):
            staged_parts[name.partition("/")[0].removeprefix("part=")].append(
                f"{staging_path}/{name}"
            )
        if not retained_files and not staged_parts:
            # Readers need at least one file to infer the schema.
            create_empty_df(self.spark, self.schema).write.parquet(
                f"{self._prefix.uri}/{staging_path}/empty"
            )
            staged_parts["empty"] = self._prefix.names(
                f"{staging_path}/empty/*.parquet"
            )

        superseded_path = f"_superseded/{self.name}/{new_write_name()}"
        for name in sorted(
            set(self._folder.names("*")) - retained_files,
            key=lambda name: name != SUCCESS_MARKER,
        ):
            self._prefix.move(f"{self.name}/{name}", f"{superseded_path}/{name}")
            OWNED_FILES.retire(
                f"{self.path}/{name}",
                moved_to=f"{self._prefix.uri}/{superseded_path}/{name}",
            )
        for part, files in staged_parts.items():
            for file_number, file in enumerate(files, start=1):
                name = f"{self.name}/{part}-{staging_path[-12:]}-{file_number}-of-{len(files)}.parquet"
                self._prefix.move(file, name)
                OWNED_FILES.add(f"{self._prefix.uri}/{name}")
        self._folder.create_text(SUCCESS_MARKER, str(time()))
        self._prefix.remove(staging_path)

    def superseded_folders(self, grace_period: timedelta) -> list[str]:
        cutoff = format_write_prefix(time() - grace_period.total_seconds())
        folders = self._prefix.names(f"_superseded/{self.name}/*") + self._prefix.names(
            f"_staging/{self.name}/*"
        )
        return [
            f"{self._prefix.uri}/{folder}"
            for folder in folders
            if folder.rpartition("/")[2] < cutoff
        ]

    def _whole_parts(self) -> dict[str, list[str]]:
        """Map each fully exported part to its file names."""
        parts = defaultdict(list)
        for name in self._folder.names("*-of-*.parquet"):
            parts[name.partition("-")[0]].append(name)
        return {
            part: names
            for part, names in parts.items()
            if names[0].endswith(f"-of-{len(names)}.parquet")
        }


def _part_name(folder: str) -> str:
    return hashlib.sha1(folder.encode()).hexdigest()[:16]

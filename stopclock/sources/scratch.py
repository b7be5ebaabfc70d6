"""Materialize intermediate results to the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stopclock.session import default_settings
from stopclock.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

WRITE_SETTINGS = {
    # A write's shuffle files are never reused, and they accumulate across steps if left to garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_application_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopclock-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is deleted when the application exits."""
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, parent).create_temporary_folder(
            "stopclock"
        )
    return f"{_application_folders[key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared folder and read it back.

    This truncates the lineage like `checkpoint()`, and also gives downstream steps column pruning and accurate
    size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    with default_settings(spark, WRITE_SETTINGS):
        rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_bucketed(
    rows: DataFrame, num_buckets: int, keys: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Like `materialize`, but write a bucketed table. Its files are sorted to improve compression."""
    spark = rows.sparkSession
    name = f"stopclock_{uuid4().hex}"
    path = new_scratch_path(spark, "buckets")
    # Spark preserves partitioning through a union only if the keys are aliases, so store them under other names.
    stored_names = {key: f"_bucket_{key}" for key in keys}
    writer = rows.withColumnsRenamed(stored_names).write.bucketBy(
        num_buckets, *stored_names.values()
    )
    writer = writer.sortBy(
        *stored_names.values(), *(column for column in sort_by if column not in keys)
    )
    with default_settings(spark, WRITE_SETTINGS):
        # Parquet v2 uses delta encoding for the sorted timestamps.
        writer.option("parquet.writer.version", "v2").saveAsTable(
            name, format="parquet", path=path
        )
    try:
        table = spark.table(name).toDF(*rows.columns)
    finally:
        # The catalog entry is needed only to load the bucketing metadata. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {name}")
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            parent, _, name = path.rpartition("/")
            Folder(table.sparkSession, parent).remove(name)


@contextmanager
def releasing(table: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized table and `release` it on exit."""
    try:
        yield table
    finally:
        release(table)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Read GTFS timetables from plain text files or zip archives.

Spark cannot read zip files, so they are opened in Python on the executors. Python only decompresses each member
and splits the text into blocks at record boundaries. The blocks are then rebalanced across the cluster and parsed
into fields in the JVM, so one very large feed does not cause a straggler task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    element_at,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    replace,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stopclock.schemas import INPUT_SCHEMAS, LONG, STRING, TIMESTAMP, schema
from stopclock.sources import unzip
from stopclock.sources.dataset import Timetable
from stopclock.sources.files import Folder
from stopclock.sources.unzip import FIELD_AFTER_COMMA_PATTERN, MEMBERS, RECORD_PATTERN

# Serialize the module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

# Keep blocks small, because Spark reads stored blocks in batches of several thousand.
BLOCK_BYTES = 32 << 10

_UNPACKED_SCHEMA = schema(
    archive_id=LONG,
    feed_name=STRING,
    fetched_at=TIMESTAMP,
    member=STRING,
    status=STRING,
    header=ArrayType(STRING),
    text=STRING,
)


def table_name(member: str) -> str:
    return f"gtfs_{member.removesuffix('.txt')}"


def read_text_folder(spark: SparkSession, folder: str) -> Timetable:
    """Read one unzipped feed, with all header columns as strings. A missing file produces an empty table."""
    table_paths = {
        table_name(member): f"{folder}/{member}"
        for member in Folder(spark, folder).names("*.txt")
    }

    def read_table(name: str) -> DataFrame:
        if name not in table_paths:
            return spark.createDataFrame([], INPUT_SCHEMAS[name])
        return spark.read.csv(
            table_paths[name], header=True, escape='"', multiLine=True
        )

    return Timetable.of(read_table)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zip files at `<folder>/<feed name>/*.zip` into the `gtfs_archives` schema.

    For files with the same feed and modification time, archive IDs increase in file name order.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    feed_name = element_at(split("path", "/"), -2)
    rank = (
        row_number()
        .over(Window.partitionBy(feed_name, "modificationTime").orderBy("path"))
        .cast("long")
    )
    ids_df = files_df.select(
        "path",
        (shiftleft(rank, 48) + shiftrightunsigned(xxhash64("path"), 16)).alias("id"),
    )
    return files_df.join(ids_df, "path").select(
        col("id").alias("archive_id"),
        feed_name.alias("feed_name"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        col("content").alias("zip_bytes"),
    )


def unpack_archives(
    df: DataFrame, members: Sequence[str] = MEMBERS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract `members` from every archive. Pass the result to `list_archive_members` and `records`."""
    archives_df = df.select("archive_id", "feed_name", "fetched_at", "zip_bytes").hint(
        "rebalance", "archive_id"
    )
    options = {
        "members": tuple(members),
        "block_bytes": block_bytes,
        "schema": to_arrow_schema(_UNPACKED_SCHEMA),
    }
    return archives_df.mapInArrow(
        partial(unzip.unpack_batches, **options), _UNPACKED_SCHEMA
    ).hint("rebalance")


def list_archive_members(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per archive and member, with its `status` (unreadable, absent or loaded) and `header`."""
    return unpacked_df.where(col("text").isNull()).drop("text")


def records(unpacked_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse text blocks into one row per record, with `values` aligned to `header`. Only empty values become null.

    `surplus` counts the extra fields that have no header column. With `keep_empty`, every archive and
    member also has one row with null `values`.
    """
    explode = explode_outer if keep_empty else F.explode
    df = unpacked_df.withColumn(
        "text", explode(regexp_extract_all("text", lit(RECORD_PATTERN), 0))
    )
    fields = regexp_extract_all(
        concat(lit(","), "text"), lit(FIELD_AFTER_COMMA_PATTERN), 1
    )
    values = transform(F.slice("fields", 1, array_size("header")), _unquote)
    surplus = greatest(array_size("fields") - array_size("header"), lit(0))
    return (
        df.withColumn("fields", fields)
        .withColumns({"values": values, "surplus": surplus})
        .drop("text", "fields")
    )


def get_record_value(column: Column | str) -> Column:
    """Return a record's value for a header column, or null if its file has no such column."""
    return get("values", (array_position("header", column) - 1).cast("int"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)

"""Profile GTFS archives and diff consecutive versions of a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    col,
    count,
    lag,
    length,
    lit,
    map_from_arrays,
    some,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from stopclock.sources import gtfs
from stopclock.sources.scratch import materialize

# Archive members compared between versions, mapped to their record ID column.
ID_COLUMNS = {"stops.txt": "stop_id", "routes.txt": "route_id", "trips.txt": "trip_id"}


def list_archive_contents(archives: DataFrame) -> DataFrame:
    """Return one row per archive member with its status and, if loaded, its columns and size metrics."""
    non_null_values = array_compact("values")
    record_metrics = gtfs.records(
        gtfs.unpack_archives(archives), keep_empty=True
    ).select(
        "archive_id",
        "member",
        "status",
        array_join("header", ",").alias("column_names"),
        (array_size("header") - array_size(non_null_values)).alias("nulls"),
        length(array_join(non_null_values, "")).alias("characters"),
    )
    totals = {
        "row_count": count("nulls"),
        "null_values": F.sum("nulls"),
        "value_chars": F.sum("characters"),
    }
    return record_metrics.groupBy("archive_id", "member", "status", "column_names").agg(
        *(
            when(col("status") == "loaded", zeroifnull(total)).alias(name)
            for name, total in totals.items()
        )
    )


def diff_versions(archives: DataFrame) -> DataFrame:
    """Return the stops, routes and trips each archive added, removed or changed since the previous feed version."""
    unpacked = materialize(gtfs.unpack_archives(archives, tuple(ID_COLUMNS)))
    diff_key = ["feed_name", "archive_id", "previous_archive_id", "member"]
    version_window = Window.partitionBy("feed_name", "member").orderBy(
        "fetched_at", "archive_id"
    )
    diff_sides = (
        gtfs.list_archive_members(unpacked)
        .where(col("status") == "loaded")
        .withColumn("previous_archive_id", lag("archive_id").over(version_window))
        .dropna(subset=["previous_archive_id"])
        .selectExpr(
            *diff_key,
            "stack(2, archive_id, true, previous_archive_id, false) AS (source, is_newer)"
        )
    )
    blocks = unpacked.selectExpr(
        "archive_id AS source", "member", "header", "text"
    ).join(diff_sides, ["source", "member"])

    id_column = map_from_arrays(lit(list(ID_COLUMNS)), lit(list(ID_COLUMNS.values())))[
        col("member")
    ]
    non_null_fields = F.filter(
        arrays_zip("header", "values"), lambda field: field["values"].isNotNull()
    )
    records = gtfs.records(blocks).withColumns(
        {
            "record_id": gtfs.get_record_value(id_column),
            "content": to_json(sort_array(non_null_fields)),
        }
    )
    in_newer = col("in_newer")
    in_older = col("in_older")
    change_type = (
        when(~some(in_older), "added")
        .when(~some(in_newer), "removed")
        .when(some(in_newer != in_older), "changed")
    )
    return (
        records.groupBy(*diff_key, "record_id", "content")
        .agg(
            some("is_newer").alias("in_newer"), some(~col("is_newer")).alias("in_older")
        )
        .groupBy(*diff_key, "record_id")
        .agg(when(col("record_id").isNotNull(), change_type).alias("change_type"))
        .dropna(subset=["change_type"])
    )

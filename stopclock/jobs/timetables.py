"""Load GTFS timetable archives from multiple operators into six shared tables."""

import logging
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, explode_outer, lit

from stopclock import schemas
from stopclock.analytics.timetable import build_scheduled_arrivals
from stopclock.operators.relational import first_per_key, union_all
from stopclock.session import run_concurrently
from stopclock.sources import gtfs
from stopclock.sources.dataset import Timetable
from stopclock.sources.scratch import materialize, release
from stopclock.sources.store import Store

logger = logging.getLogger(__name__)

# Tracks the source archive for each feed and table.
ORIGINS_TABLE = "gtfs_origins"
_ORIGIN_COLUMNS = ["feed_name", "member", "archive_id", "fetched_at"]
# The hyphen prevents name collisions, since table column names never contain one.
_EXTRA_FIELDS = "surplus-fields"


def load_timetables(store: Store, archives_df: DataFrame) -> dict[str, int]:
    """Load the latest readable version of each table for every feed and return the loaded row count per table.

    A missing member, an unreadable archive or an older archive leaves the feed's table unchanged. Rows from
    other feeds are unaffected. Also registers the joined SQL view `gtfs_scheduled_arrivals`.
    """
    unpacked = materialize(gtfs.unpack_archives(archives_df))
    incoming_df = (
        gtfs.list_archive_members(unpacked)
        .where(col("status") == "loaded")
        .select(*_ORIGIN_COLUMNS, "header")
    )
    origins_table = store.timetable(ORIGINS_TABLE)
    # Prefer the stored entry if an archive was already loaded. Only incoming entries have a header.
    recency_order = [desc("fetched_at"), desc("archive_id"), col("header").isNotNull()]
    existing_dfs = [origins_table.read()] if origins_table.exists else []
    latest_df = materialize(
        first_per_key(
            union_all([incoming_df, *existing_dfs]),
            ["feed_name", "member"],
            recency_order,
        )
    )
    updates_df = latest_df.where(col("header").isNotNull())

    header_names_df = updates_df.select("member", explode_outer("header").alias("name"))
    headers = dict(header_names_df.groupBy("member").agg(collect_set("name")).collect())
    tasks = [
        partial(_load_member, store, member, unpacked, updates_df, headers.get(member))
        for member in gtfs.MEMBERS
    ]
    row_counts = dict(
        zip(
            map(gtfs.table_name, gtfs.MEMBERS),
            run_concurrently(store.spark, tasks),
            strict=True,
        )
    )
    if headers:
        origins_table.replace(latest_df.select(*_ORIGIN_COLUMNS))
    register_scheduled_arrivals_view(store)
    logger.info("Rows loaded: %s", row_counts)
    return row_counts


def read_timetable(store: Store, feed_name: str | None = None) -> Timetable:
    """Read the timetable tables, optionally filtered to one feed."""
    feed_filter = lit(True) if feed_name is None else col("feed_name") == feed_name
    return Timetable.of(lambda name: store.timetable(name).read().where(feed_filter))


def read_scheduled_arrivals(store: Store) -> DataFrame:
    """Return all loaded stop times joined to their stops and trips. IDs are scoped to their feed."""
    return build_scheduled_arrivals(read_timetable(store), within=["feed_name"])


def register_scheduled_arrivals_view(store: Store) -> None:
    read_scheduled_arrivals(store).createOrReplaceTempView("gtfs_scheduled_arrivals")


def _load_member(
    store: Store,
    member: str,
    unpacked: DataFrame,
    fresh: DataFrame,
    header: list[str] | None,
) -> int:
    """Overwrite one table's feeds with the `fresh` updates. `header` lists all their columns (None if no updates)."""
    table_name = gtfs.table_name(member)
    table = store.timetable(table_name)
    if header is None and table.exists:
        return 0
    updates_df = fresh.where(col("member") == member)
    column_mapping = _map_column_names(
        header or [], schemas.INPUT_SCHEMAS[table_name].names
    )
    blocks_df = unpacked.where(col("member") == member).join(
        updates_df, "archive_id", "left_semi"
    )
    records_df = gtfs.records(blocks_df.hint("rebalance"))
    value_columns = [
        gtfs.get_record_value(source).alias(target)
        for source, target in column_mapping.items()
    ]
    parsed_df = materialize(
        records_df.select(
            "feed_name", *value_columns, col("surplus").alias(_EXTRA_FIELDS)
        )
    )
    row_count, extra_field_count = parsed_df.agg(
        count("*"), F.sum(_EXTRA_FIELDS)
    ).first()
    table.replace_feeds(parsed_df.drop(_EXTRA_FIELDS), updates_df)
    release(parsed_df)
    if extra_field_count:
        logger.warning(
            "%d fields of %s lie beyond their header and were left out.",
            extra_field_count,
            member,
        )
    return row_count


def _map_column_names(
    header: Iterable[str], standard_names: list[str]
) -> dict[str, str]:
    """Map header names to table column names, with the standard columns first.

    Spark column names are case-insensitive and `feed_name` is reserved. To avoid collisions, characters outside
    the GTFS naming convention (lowercase letters, digits and underscores) are escaped as `%<hex code>`.
    """

    def escape_name(name: str) -> str:
        escaped = re.sub(r"[^a-z0-9_]", lambda match: f"%{ord(match[0]):04x}", name)
        return f"{escaped}%" if escaped in ("", "feed_name") else escaped

    present = set(header)
    ordered_names = [name for name in standard_names if name in present] + sorted(
        present.difference(standard_names)
    )
    return {name: escape_name(name) for name in ordered_names}

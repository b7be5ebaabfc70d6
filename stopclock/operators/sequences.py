"""Order-dependent operators that avoid sending all rows of a key to a single task.

A window partitioned only by key sorts a hot key on a single executor. These operators split each key's
rows into blocks, process the blocks in parallel, and pass only the required data across block
boundaries. The results are identical to those of a single window per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stopclock.functions import clock
from stopclock.functions.arithmetic import ColumnOrName, integer_divide
from stopclock.operators.relational import union_all
from stopclock.sources.scratch import materialize

# Time block size as a multiple of the lookback range, so about one row in four is replicated.
BLOCK_LOOKBACK_MULTIPLIER = 4


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    reach: int,
    ties: Sequence[ColumnOrName] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the timestamp and `carry` columns of the preceding row for the same key.

    The struct is null unless that row is at most `reach` microseconds earlier. `ties` breaks timestamp ties.
    """
    block_micros = reach * BLOCK_LOOKBACK_MULTIPLIER
    ts = col("_at")
    exploded_df = rows.withColumn("_at", clock.to_micros(time_col)).withColumn(
        "_block", _explode_blocks(ts, ts + reach, block_micros)
    )
    window = Window.partitionBy("_block", *keys).orderBy(ts, *ties)
    previous = when(
        ts - lag(ts).over(window) <= reach, lag(struct(time_col, *carry)).over(window)
    )
    is_original = col("_block") == integer_divide(ts, block_micros)
    return (
        exploded_df.withColumn("previous", previous)
        .where(is_original)
        .drop("_at", "_block")
    )


def as_of_join(
    rows: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time_col: ColumnOrName,
    event_time_col: str,
    *,
    back: int | None = None,
    ahead: int | None = None,
) -> DataFrame:
    """Join each row to the nearest event in time with the same key, without generating all row-event pairs.

    `back` adds an `earlier` struct with the latest event at most that many microseconds before the row.
    `ahead` adds a `later` struct with the first event at most that long after it. An exact timestamp match
    qualifies as both. Timestamp ties resolve to the event with the smallest values. Null keys never match.
    """
    block_micros = max((back or 0) + (ahead or 0), 1) * BLOCK_LOOKBACK_MULTIPLIER
    ts = col("_at")
    probe_df = rows.withColumn("_at", clock.to_micros(row_time_col)).withColumn(
        "_block", integer_divide(ts, block_micros)
    )
    event_struct = struct(*(name for name in events_df.columns if name not in keys))
    candidates_df = (
        events_df.dropna(subset=[*keys, event_time_col])
        .select(
            *keys,
            clock.to_micros(event_time_col).alias("_at"),
            event_struct.alias("_event"),
        )
        .withColumn(
            "_block", _explode_blocks(ts - (ahead or 0), ts + (back or 0), block_micros)
        )
    )

    nearest_cols, bounded_cols = {}, {}
    for name, sort_order, tolerance in (
        ("earlier", ts.asc(), back),
        ("later", ts.desc(), ahead),
    ):
        if tolerance is not None:
            window = Window.partitionBy("_block", *keys).orderBy(
                sort_order, desc_nulls_last("_event")
            )
            nearest_cols[name] = last("_event", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            bounded_cols[name] = when(
                F.abs(clock.to_micros(col(name)[event_time_col]) - ts) <= tolerance,
                col(name),
            )
    joined_df = (
        union_all([probe_df, candidates_df])
        .withColumns(nearest_cols)
        .where(col("_event").isNull())
    )
    return joined_df.withColumns(bounded_cols).drop("_at", "_block", "_event")


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running `F.sum`, `F.min` or `F.max` of `value` per key, including the current row if `inclusive`.

    `block` must be non-decreasing in `order`. Each block is pre-aggregated to one row, and these partial
    aggregates provide the initial value for each subsequent block.
    """
    blocked_df = rows.withColumns({"_block": block, "_value": value})
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values_df = (
        blocked_df.groupBy("_block", *keys)
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(prior_blocks_window),
                "_opening": lit(True),
            }
        )
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(
        desc_nulls_last("_opening"), *order
    )
    running_agg = agg_func("_value").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    aggregated_df = union_all([blocked_df, initial_values_df]).withColumn(
        name, running_agg
    )
    return aggregated_df.where(col("_opening").isNull()).drop(
        "_block", "_value", "_opening"
    )


def with_global_row_number(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add `position`, a 1-based global row number. `order` must have no ties.

    Range partitioning on the full sort key keeps blocks balanced even if the leading column is skewed.
    Spark samples the range boundaries, so the partitions are materialized to stay stable across task retries.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
    blocked_df = materialize(sorted_df.withColumns(id_cols))
    # One row per shuffle partition regardless of data size, so a global window and a broadcast are safe.
    block_stats_df = blocked_df.groupBy("_block").agg(
        count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    last_position = F.sum("_size").over(Window.orderBy("_block"))
    offsets_df = block_stats_df.select(
        "_block", (last_position - col("_last_id")).alias("_offset")
    )
    joined_df = blocked_df.join(broadcast(offsets_df), "_block")
    return joined_df.select(
        (col("_id") + col("_offset")).alias("position"), *rows.columns
    )


def _explode_blocks(start: Column, end: Column, block_micros: int) -> Column:
    """Explode into one row per block that overlaps the inclusive range from `start` to `end`."""
    return explode(
        sequence(integer_divide(start, block_micros), integer_divide(end, block_micros))
    )

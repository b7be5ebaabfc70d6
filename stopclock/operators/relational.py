"""Join, deduplication and partitioning helpers for data with nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    row_number,
    spark_partition_id,
    when,
)

# A key is hot if its row count exceeds both a typical task's capacity and this many average shuffle partitions.
HOT_KEY_ROWS, HOT_KEY_PARTITIONS = 2_000_000, 4
# Sampling fraction for estimating rows per key. The estimate affects only performance, never results.
_PROBED_SHARE = 0.001


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    non_null_keys: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as `groupBy` does.

    `non_null_keys` are compared with regular equality, which lets Spark reuse an existing partitioning on them.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        (
            col(key) == col(right_key)
            if key in non_null_keys
            else col(key).eqNullSafe(col(right_key))
        )
        for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def skew_aware_join(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a DataFrame that was just aggregated by the join keys.

    Spark splits skewed join partitions only if both sides come directly from a shuffle. `aggregated_df` is
    already partitioned by the keys and would skip its shuffle, so a rebalance hint forces one.
    """
    return rows.join(aggregated_df.hint("rebalance"), list(keys), how)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered in a `position` column.

    Spark applies this limit in each task before the shuffle, so only a few rows of a hot key are shuffled.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_n_df = rows.withColumn("position", position).where(col("position") <= n)
    return top_n_df.withColumn("position", col("position").cast("long"))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_n_per_key(rows, keys, order, 1).drop("position")


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out or expensive parsing, as Spark would size tasks by bytes alone."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_unless_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    *order: str,
    judged_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys` so that downstream aggregations and windows within those keys need no further shuffle.

    If there is a hot key, `rows` is returned unchanged and each operation handles the skew itself. The skew check
    eagerly scans the keys of `judged_by` (or `rows` by default), so that DataFrame should be cheap to read.
    """
    if _has_hot_key(rows if judged_by is None else judged_by, keys):
        return rows
    return sort_for_compression(rows, *keys, *order).repartition(*keys)


def sort_for_compression(rows: DataFrame, *order: str) -> DataFrame:
    """Sort within partitions before a shuffle, since data compresses much better when similar rows are adjacent."""
    # Exploding a single-element array is a no-op, but stops the optimizer from eliminating the sort as unused.
    return rows.sortWithinPartitions(*order).withColumn(
        order[-1], explode(array(order[-1]))
    )


def upsert(target: DataFrame, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the target rows whose key appears in `updates_df`, then append all of `updates_df`."""
    return null_safe_join(
        target, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)


def nulls_last(*columns: str) -> list[Column]:
    return [col(column).asc_nulls_last() for column in columns]


def nulls_last_fields(*columns: str) -> list[Column]:
    """Return struct fields with a null flag before each column, so that `min` follows `nulls_last` ordering."""
    return [
        field
        for column in columns
        for field in (isnull(column).alias(f"no_{column}"), col(column))
    ]


def estimate_key_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int, float]:
    """Estimate the largest key's row count, the total row count, and the ratio of largest to mean partition size."""
    sample_df = (
        rows.select(*keys)
        .sample(_PROBED_SHARE, seed=0)
        .withColumn("_task", spark_partition_id())
    )
    counts_df = sample_df.groupingSets([keys, ["_task"]], *keys, "_task").count()
    key_rows, partition_rows = (
        when(predicate("_task"), col("count")) for predicate in (isnull, isnotnull)
    )
    stats = counts_df.agg(
        F.max(key_rows), F.sum(key_rows), F.max(partition_rows), F.max("_task") + 1
    ).first()
    max_key_rows, total_rows, max_partition_rows, num_partitions = (
        value or 0 for value in stats
    )
    return (
        round(max_key_rows / _PROBED_SHARE),
        round(total_rows / _PROBED_SHARE),
        max_partition_rows * num_partitions / total_rows if total_rows else 1,
    )


def is_hot_key(key_rows: int, total_rows: int, num_partitions: int) -> bool:
    # Cap the relative threshold at 5% of all rows, which is too much for one key even with few partitions.
    return key_rows > max(
        HOT_KEY_ROWS, total_rows * min(HOT_KEY_PARTITIONS / num_partitions, 0.05)
    )


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    max_key_rows, total_rows, _ = estimate_key_skew(rows, keys)
    return is_hot_key(
        max_key_rows,
        total_rows,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

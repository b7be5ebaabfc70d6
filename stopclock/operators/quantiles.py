"""Exact medians for groups too large to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopclock.functions.arithmetic import integer_divide
from stopclock.operators.relational import null_safe_join
from stopclock.sources.scratch import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Compute the exact `median` of an integer column for each key with non-null values.

    Spark's built-in `median` holds all of a group's distinct values in memory. To avoid that, the first pass builds
    a histogram to find the one or two bins containing the middle ranks, and the second pass searches only those.
    """
    binned_df = df.dropna(subset=[value_col]).withColumn(
        "_bin", integer_divide(value_col, bin_width)
    )
    histogram_df = binned_df.groupBy(*keys, "_bin").count()
    rank_cols = {
        "_total": F.sum("count").over(Window.partitionBy(*keys)),
        "_below": lit(0),
    }
    median_bins_df = materialize(
        _find_median_entries(histogram_df.withColumns(rank_cols), keys, "_bin").drop(
            "count"
        )
    )
    candidates_df = null_safe_join(binned_df, median_bins_df, [*keys, "_bin"])
    value_counts_df = candidates_df.groupBy(
        *keys, "_bin", "_total", "_below", value_col
    ).count()
    median_values_df = _find_median_entries(value_counts_df, [*keys, "_bin"], value_col)
    return median_values_df.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def _find_median_entries(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the histogram entries containing a middle rank, adding the count of preceding values to `_below`."""
    cumulative_window = Window.partitionBy(*keys).orderBy(order_col)
    ranked_df = counts_df.withColumn(
        "_below", col("_below") + F.sum("count").over(cumulative_window) - col("count")
    )
    return ranked_df.where("2 * _below <= _total AND 2 * (_below + count) >= _total")

"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    explode,
    translate,
    xxhash64,
)
from pyspark.sql.types import DataType

from stopclock.llm.arrays import text_slices
from stopclock.session import default_settings
from stopclock.sources.scratch import materialize

# Maximum row count for broadcasting a table. Assumes narrow rows.
MAX_BROADCAST_ROWS = 100_000

_STEP_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def settle(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage, release its shuffle files, and read it back."""
    with default_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast `df` if it is within the row limit. Larger tables use a shuffle join, which splits skewed keys."""
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else df
    )


def alias_passthrough_columns(df: DataFrame, *required_columns: str) -> DataFrame:
    """Give all but the required columns positional aliases to avoid name collisions with intermediate columns."""
    return df.toDF(*_working_column_names(df, required_columns))


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, result_exprs: dict[str, Column | str]
) -> DataFrame:
    """Undo `alias_passthrough_columns`: restore the column names of `original_df`, then append the result columns."""
    result_names = {name.lower() for name in result_exprs}
    available_names = set(df.columns)
    passthrough_columns = [
        F.col(f"carried_{i}" if f"carried_{i}" in available_names else name).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_names
    ]
    result_columns = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in result_exprs.items()
    ]
    return df.select(*passthrough_columns, *result_columns)


def _working_column_names(
    df: DataFrame, required_columns: tuple[str, ...]
) -> list[str]:
    names = df.columns
    if missing := [name for name in required_columns if name not in names]:
        raise ValueError(f"The input lacks the columns {missing}.")
    required_indices = {names.index(name) for name in required_columns}
    return [
        name if i in required_indices else f"carried_{i}"
        for i, name in enumerate(names)
    ]


def text_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column and any other columns, a few megabytes at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(col[row_slice] for col in columns))
                for row_slice in text_slices(columns[0])
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again when filtering on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def evaluate_once(expr: Column, name: str) -> Column:
    """Evaluate `expr` once per row. Spark may otherwise inline it into a lambda and evaluate it per element."""
    return explode(array(expr)).alias(name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Return a compact, non-null hash key that distinguishes rows with the same `doc_id` but different text."""
    return xxhash64("doc_id", "text").alias("row_key")

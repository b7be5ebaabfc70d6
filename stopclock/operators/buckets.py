"""Bucketed scratch tables for workloads that repeatedly group, sort and join on the same key.

Bucketing avoids a shuffle for these operations, and sorted Parquet is much smaller than the equivalent shuffle data.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from math import ceil
from typing import Self
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators.relational import is_hot_key, estimate_key_skew
from stopclock.session import default_settings, scan_parallelism
from stopclock.sources.scratch import materialize, materialize_bucketed

# Buckets are sorted repeatedly but writer output only once, so writers get more rows. Below LEAST_ROWS, task overhead dominates.
LEAST_ROWS = 20_000
BUCKET_ROWS = 1_000_000
WRITER_ROWS = 3_000_000
# Each task writes one file per bucket. Above this bucket count, repartition first to avoid small files.
MAX_FILES_PER_TASK = 1_000
# The writer count scales with skew so that the largest task fits. Cap the factor to avoid writing too many files.
MAX_SKEW = 4

_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing layout for about `rows` rows, where the largest input partition may be `skew` times the average.

    If there is a hot key, `count` is 0: bucketing is disabled and each operation handles the skew itself.
    """

    keys: tuple[str, ...]
    count: int
    rows: int = field(compare=False)
    skew: float = field(default=1, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Reuse the layout of `rows` if it is compatible with `keys`, or plan a new one. Triggers a Spark job."""
        existing_layout = _layouts.get(rows)
        if (
            existing_layout
            and existing_layout.count
            and set(existing_layout.keys) <= set(keys)
        ):
            return cls(existing_layout.keys, existing_layout.count, rows.count())
        max_key_rows, total_rows, skew = estimate_key_skew(rows, keys)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            total_rows // LEAST_ROWS + 1,
            cores * (total_rows // (cores * BUCKET_ROWS) + 1),
        )
        return cls(
            tuple(keys),
            0 if is_hot_key(max_key_rows, total_rows, num_buckets) else num_buckets,
            total_rows,
            min(skew, MAX_SKEW),
        )

    def hold(self, rows: DataFrame, *order: str, multiple: int = 1) -> DataFrame:
        """Materialize `rows` in this layout unless already stored in it. `multiple` scales the expected row count."""
        if _layouts.get(rows) == self:
            return rows
        if not self.count:
            materialized_df = materialize(rows)
        else:
            spark = rows.sparkSession
            num_writers = max(
                spark.sparkContext.defaultParallelism,
                ceil(multiple * self.skew * self.rows / WRITER_ROWS),
            )
            skip_shuffle = self.count <= MAX_FILES_PER_TASK
            partitioned_df = (
                rows.coalesce(num_writers)
                if skip_shuffle
                else rows.repartition(self.count, *self.keys)
            )
            # Coalesce can only reduce the partition count, so the scans must produce enough partitions.
            with scan_parallelism(spark, num_writers):
                materialized_df = materialize_bucketed(
                    partitioned_df, self.count, self.keys, order
                )
        _layouts[materialized_df] = self
        return materialized_df


_layouts: WeakKeyDictionary[DataFrame, BucketLayout] = WeakKeyDictionary()


def enable_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables bucketed joins when the join keys are a superset of the bucket keys."""
    return default_settings(spark, _JOIN_SETTINGS)

"""Tests for shuffle-free bucketed processing. All test data is synthetic."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stopclock import MODES
from stopclock.jobs import marts
from stopclock.operators import buckets, relational
from stopclock.operators.buckets import BucketLayout, enable_bucket_joins
from stopclock.sources import tables
from tests.support import assert_same_rows, bus, append_input_file
from tests.test_footprint import ROWS, shuffles
from tests.test_physical_plans import get_physical_plan


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(relational, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(buckets, "LEAST_ROWS", 60)
    monkeypatch.setattr(tables, "FAIR_FILE_ROWS", 16)


@pytest.fixture
def folder(tmp_path):
    for mode in MODES:
        append_input_file(
            tmp_path / "input",
            mode.raw_table,
            [row for row in ROWS if mode.vehicle in row],
        )
    return str(tmp_path / "input")


@pytest.fixture
def exchanges(monkeypatch):
    """Record the write target and partitioning keys of every shuffle in the writes the test starts."""
    recorded_exchanges = []

    def with_recording(write):
        def recording_write(writer, target, **options):
            recorded_exchanges.extend(
                (target, keys)
                for keys in re.findall(
                    r"Exchange \w+partitioning(.*)", get_physical_plan(writer._df)
                )
            )
            write(writer, target, **options)

        return recording_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_recording(getattr(DataFrameWriter, method))
        )
    return recorded_exchanges


def shuffled_tables(exchanges) -> set[str]:
    return {Path(path).parent.name for path, _ in exchanges}


def count_rows_by_task(files) -> Counter:
    row_counts = Counter()
    for file in map(str, files):
        row_counts[re.search(r"/part-(\d+)", file)[1]] += pq.read_metadata(
            file
        ).num_rows
    return row_counts


@pytest.mark.parametrize("files_per_task", [1, 100])
def test_bucketing_preserves_rows_and_joins_without_shuffle(
    spark, monkeypatch, files_per_task
):
    monkeypatch.setattr(buckets, "MAX_FILES_PER_TASK", files_per_task)
    df = spark.range(200).selectExpr("nullif(id % 7, 0) AS key", "id % 3 AS value")
    bucketed_df = BucketLayout.of(df, ["key"]).hold(df, "value")
    assert_same_rows(bucketed_df, df)
    with enable_bucket_joins(spark):
        assert (
            shuffles(bucketed_df.join(bucketed_df.hint("merge"), ["key", "value"])) == 0
        )
    assert spark.sql("SHOW TABLES LIKE 'stopclock_*'").isEmpty()


@pytest.mark.parametrize("sparse_rows", [0, 1])
def test_write_tasks_respect_row_limit_regardless_of_scan_density(
    spark, tmp_path, monkeypatch, sparse_rows
):
    monkeypatch.setattr(buckets, "WRITER_ROWS", 20)
    monkeypatch.setattr(buckets, "LEAST_ROWS", 10_000)
    num_files = 4 * spark.sparkContext.defaultParallelism

    def create_parquet_df(rows_per_file):
        path = str(tmp_path / str(rows_per_file))
        spark.range(0, num_files * rows_per_file, 1, num_files).selectExpr(
            f"id % {rows_per_file} AS key"
        ).write.parquet(path)
        return spark.read.parquet(path)

    df = (
        create_parquet_df(10).union(create_parquet_df(sparse_rows))
        if sparse_rows
        else create_parquet_df(10)
    )
    bucketed_df = BucketLayout.of(df, ["key"]).hold(df)
    assert (
        max(count_rows_by_task(bucketed_df.inputFiles()).values())
        <= buckets.WRITER_ROWS
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_same_rows(bucketed_df, df)

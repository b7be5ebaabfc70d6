from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from stopclock import BUS
from stopclock.sources import scratch
from stopclock.sources.tables import ConcurrentWriteError, MissingTableError, Table
from tests.support import (
    bus,
    create_raw_logs,
    stopped_before_commit,
    to_sorted_tuples,
    values,
)

JANUARY_8 = date(2024, 1, 8)
JANUARY_9 = date(2024, 1, 9)


@pytest.fixture
def rows(spark):
    return create_raw_logs(
        spark, [bus("10:00"), bus("2024-01-09 10:00"), bus("11:00", collected_at=None)]
    ).bus


def test_reading_unwritten_table_returns_empty_or_raises(spark, store):
    assert store.raw(BUS).read().count() == 0
    with pytest.raises(MissingTableError):
        store.timetable("gtfs_stops").read()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2), {"step": 1})
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    reopened = Table(spark, str(tmp_path))
    assert (
        values(snapshot_df, "id"),
        values(reopened.read(), "id"),
        reopened.notes,
    ) == ([0, 1], [10, 11], {"step": 1})


def test_failure_before_commit_leaves_table_unchanged(store, rows):
    store.raw(BUS).append_load(rows)
    with stopped_before_commit(BUS.raw_table):
        store.raw(BUS).append_load(rows)
    assert (store.raw(BUS).read().count(), store.raw(BUS).last_load) == (3, 1)


def test_replace_dates_does_not_rewrite_other_partitions(store, rows):
    raw_table = store.raw(BUS)
    raw_table.append_load(rows)
    files = raw_table.read_dates([JANUARY_9]).inputFiles()
    raw_table.replace_dates(raw_table.read().limit(0), [JANUARY_8, None])
    assert (store.raw(BUS).dates(), store.raw(BUS).read().inputFiles()) == (
        [JANUARY_9],
        files,
    )


def test_concurrent_overwrite_of_same_version_raises(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(2))
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_raw_table_allows_append_during_purge_but_rejects_conflicting_writes(
    store, rows
):
    store.raw(BUS).append_load(rows)
    purge_writer, stale_purge_writer, append_writer, stale_append_writer = (
        store.raw(BUS) for _ in range(4)
    )
    append_writer.append_load(rows)
    purge_writer.replace_dates(purge_writer.read().limit(0), [JANUARY_8, None])
    with pytest.raises(ConcurrentWriteError):
        stale_purge_writer.replace_dates(
            stale_purge_writer.read_dates([JANUARY_8]), [JANUARY_8]
        )
    with pytest.raises(ConcurrentWriteError):
        stale_append_writer.append_load(rows)
    assert values(store.raw(BUS).read(), "load_number") == [1, 2, 2, 2]


def test_superseded_folders_are_listed_only_after_grace_period(store, rows):
    raw_table = store.raw(BUS)
    raw_table.append_load(rows)
    raw_table.replace_dates(raw_table.read_dates([JANUARY_8]), [JANUARY_8])
    assert store.superseded_folders(timedelta(hours=1)) == []
    (folder,) = store.superseded_folders(timedelta(0))
    assert folder.endswith("collected_date=2024-01-08") and Path(folder).is_dir()
    assert not any(folder in file for file in raw_table.read().inputFiles())


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = scratch.materialize(spark.range(3))
    scratch.release(external_df, materialized_df)
    assert [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (external_df, materialized_df)
    ] == [True, False]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)

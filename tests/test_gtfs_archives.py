"""Test GTFS archive loading against Python's zipfile and csv readers. The feeds built here are synthetic."""

import csv
import io
import os
import zipfile
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from stopclock import Dataset
from stopclock.analytics.timetable_versions import (
    ID_COLUMNS,
    list_archive_contents,
    diff_versions,
)
from stopclock.jobs import timetables
from stopclock.sources import gtfs
from tests.awkward_tables import ARCHIVES, TRIPS_CSV
from tests.support import create_df, to_sorted_tuples, values, create_zip


@pytest.fixture(params=["made_up", "sample"])
def archives(request, spark, medium_sample):
    if request.param == "sample":
        return Dataset(spark, medium_sample).table("gtfs_archives")
    return create_df(spark, ARCHIVES, "gtfs_archives")


def read_archives_reference(archives):
    """Yield (archive, member, status, header, records) for each GTFS member, oldest archive first."""
    for archive in archives.orderBy("fetched_at", "archive_id").collect():
        try:
            with zipfile.ZipFile(io.BytesIO(archive.zip_bytes or b"")) as zip_file:
                texts = {
                    name: zip_file.read(name).decode("utf-8-sig")
                    for name in zip_file.namelist()
                }
        except Exception:
            texts = None
        for member in gtfs.MEMBERS:
            if member not in (texts or ()):
                yield archive, member, (
                    "unreadable" if texts is None else "absent"
                ), None, None
                continue
            header, *lines = [
                line
                for line in csv.reader(io.StringIO(texts[member], newline=""))
                if line
            ] or [[]]
            records = [
                {
                    name: value
                    for name, value in zip(header, line, strict=False)
                    if value
                }
                for line in lines
            ]
            yield archive, member, "loaded", header, records


def test_list_archive_contents_matches_reference(archives):
    expected = []
    for archive, member, status, header, records in read_archives_reference(archives):
        stats = (None,) * 4
        if status == "loaded":
            non_empty = [value for record in records for value in record.values()]
            stats = (
                ",".join(header),
                len(records),
                len(header) * len(records) - len(non_empty),
                len("".join(non_empty)),
            )
        expected.append((archive.archive_id, member, status, *stats))
    assert to_sorted_tuples(list_archive_contents(archives)) == sorted(expected)


def test_diff_versions_matches_reference(archives):
    expected, latest = [], {}
    for archive, member, status, _, records in read_archives_reference(archives):
        if status == "loaded" and member in ID_COLUMNS:
            new = defaultdict(set)
            for record in records:
                new[record.get(ID_COLUMNS[member])].add(frozenset(record.items()))
            previous_id, old = latest.get((archive.feed_name, member), (None, new))
            for key in {*new, *old} - {None}:
                if new.get(key) != old.get(key):
                    change = (
                        "added"
                        if key not in old
                        else "removed" if key not in new else "changed"
                    )
                    expected.append(
                        (
                            archive.feed_name,
                            archive.archive_id,
                            previous_id,
                            member,
                            key,
                            change,
                        )
                    )
            latest[archive.feed_name, member] = archive.archive_id, new
    assert to_sorted_tuples(diff_versions(archives)) == sorted(expected) != []


def test_load_timetables_joins_latest_version_of_each_table(spark, store, archives):
    tables = defaultdict(lambda: defaultdict(list))
    for archive, member, status, _, records in read_archives_reference(archives):
        if status == "loaded":
            tables[archive.feed_name][member] = records
    expected = Counter(
        (
            feed_name,
            *map(
                stop_time.get,
                (
                    "trip_id",
                    "stop_id",
                    "arrival_time",
                    "departure_time",
                    "stop_sequence",
                ),
            ),
            *map(stop.get, ("stop_name", "stop_lat", "stop_lon")),
            *map(trip.get, ("route_id", "direction_id", "service_id")),
        )
        for feed_name, feed in tables.items()
        for stop_time in feed["stop_times.txt"]
        for stop in feed["stops.txt"]
        if stop.get("stop_id", "") == stop_time.get("stop_id")
        for trip in feed["trips.txt"]
        if trip.get("trip_id", "") == stop_time.get("trip_id")
    )
    expected_counts = {
        gtfs.table_name(member): sum(len(feed[member]) for feed in tables.values())
        for member in gtfs.MEMBERS
    }
    assert timetables.load_timetables(store, archives) == expected_counts
    assert (
        Counter(to_sorted_tuples(spark.table("gtfs_scheduled_arrivals")))
        == expected
        != Counter()
    )


def test_incremental_load_overwrites_only_its_feed_and_skips_stale_versions(
    spark, store, caplog
):
    def load_stops(*archives):
        rows = [
            (day, feed, datetime(2024, 1, day), create_zip({"stops.txt": text}))
            for day, feed, text in archives
        ]
        return timetables.load_timetables(
            store, create_df(spark, rows, "gtfs_archives")
        )["gtfs_stops"]

    initial_archives = [(2, "a", "stop_id\n1\n2\n"), (3, "b", "stop_id\n3\n")]
    assert [
        load_stops(*initial_archives),
        load_stops(*initial_archives),
        load_stops((1, "a", "stop_id\n0\n")),
    ] == [3, 0, 0]
    initial_files = set(store.timetable("gtfs_stops").read().inputFiles())
    assert load_stops((4, "a", "zone.id,stop_id,Stop_ID,feed_name\nz,4,x,y\n")) == 1
    stops_df = store.timetable("gtfs_stops").read()
    assert to_sorted_tuples(stops_df, "feed_name", "stop_id") == [
        ("a", "4"),
        ("b", "3"),
    ]
    assert values(
        spark.read.parquet(*initial_files.intersection(stops_df.inputFiles())),
        "feed_name",
    ) == ["b"]
    assert set(stops_df.where("feed_name = 'a'").first()) == {"a", "4", "x", "y", "z"}
    assert values(timetables.read_timetable(store, "b").stops, "stop_lat") == [None]
    assert (
        load_stops((5, "a", "stop_id\n"), (6, "b", "stop_id\n7,beyond,the header\n"))
        == 1
    )
    assert (
        values(store.timetable("gtfs_stops").read(), "stop_id") == ["7"]
        and "2 fields of stops.txt" in caplog.text
    )


@pytest.mark.parametrize("block_bytes", [1, 16])
def test_parsed_records_are_independent_of_block_size(spark, block_bytes):
    def parse_records(block_size):
        unpacked = gtfs.unpack_archives(
            create_df(spark, ARCHIVES, "gtfs_archives"), block_bytes=block_size
        )
        return Counter(
            (row.archive_id, row.member, *row["values"])
            for row in gtfs.records(unpacked).collect()
        )

    assert parse_records(block_bytes) == parse_records(gtfs.BLOCK_BYTES)


def test_long_quoted_field_is_not_truncated(spark):
    text = 'stop_desc\n"' + 'a,""\n' * 100_000 + '"\n'
    archives = create_df(
        spark,
        [(1, "a", datetime(2024, 1, 1), create_zip({"stops.txt": text}))],
        "gtfs_archives",
    )
    assert to_sorted_tuples(
        list_archive_contents(archives).dropna(), "row_count", "value_chars"
    ) == [(1, 400_000)]


def test_reads_archives_from_folder(spark, tmp_path):
    (tmp_path / "metro").mkdir()
    (tmp_path / "metro" / "january.zip").write_bytes(
        create_zip({"trips.txt": TRIPS_CSV})
    )
    (tmp_path / "metro" / "notes.md").write_text("not an archive")
    archives = gtfs.read_archive_folder(spark, str(tmp_path))
    assert values(archives, "feed_name") == ["metro"]
    assert to_sorted_tuples(
        list_archive_contents(archives).dropna(), "member", "row_count"
    ) == [("trips.txt", 1)]


def test_archives_with_equal_timestamps_load_in_filename_order(spark, store, tmp_path):
    (tmp_path / "zips" / "metro").mkdir(parents=True)
    for version in range(9):
        path = tmp_path / "zips" / "metro" / f"{version}.zip"
        path.write_bytes(create_zip({"stops.txt": f"stop_id\n{version}\n"}))
        os.utime(path, (1_700_000_000, 1_700_000_000))
    timetables.load_timetables(
        store, gtfs.read_archive_folder(spark, str(tmp_path / "zips"))
    )
    assert values(store.timetable("gtfs_stops").read(), "stop_id") == ["8"]


def test_reads_unzipped_feed_columns_as_strings(spark, tmp_path):
    (tmp_path / "stops.txt").write_bytes(
        '\ufeffstop_id,stop_name\r\n007,"A ""B"",\nC\\"\r\n8,\r\n'.encode()
    )
    feed = gtfs.read_text_folder(spark, str(tmp_path))
    assert to_sorted_tuples(feed.stops, "stop_id", "stop_name", "stop_lat") == [
        ("007", 'A "B",\nC\\', None),
        ("8", None, None),
    ]
    assert feed.calendar_dates.isEmpty()


def test_small_feeds_share_files_and_partial_reload_preserves_other_feeds(spark, store):
    def load_stops(day, feeds, text):
        zip_bytes = create_zip({"stops.txt": text})
        rows = [
            (100 * day + feed, str(feed), datetime(2024, 1, day), zip_bytes)
            for feed in feeds
        ]
        return timetables.load_timetables(
            store, create_df(spark, rows, "gtfs_archives")
        )["gtfs_stops"]

    assert [
        load_stops(1, range(60), "stop_id\nold\n"),
        load_stops(2, range(5), "stop_id\nnew\n"),
    ] == [60, 5]
    stops_df = store.timetable("gtfs_stops").read()
    expected = sorted((str(feed), "new" if feed < 5 else "old") for feed in range(60))
    assert to_sorted_tuples(stops_df, "feed_name", "stop_id") == expected
    assert (
        len(stops_df.inputFiles()) <= 16
        and len(store.timetable(timetables.ORIGINS_TABLE).read().inputFiles()) <= 16
    )

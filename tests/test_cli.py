"""End-to-end CLI tests against small synthetic deployments."""

import pytest
from stopclock.cli import main
from tests.support import bus, train, values, create_zip


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "|".join(cell.strip(" ") for cell in capsys.readouterr().out.split("|"))

    return run_command


def test_load_timetables_from_directory(run, store, tmp_path):
    (tmp_path / "zips" / "metro").mkdir(parents=True)
    (tmp_path / "zips" / "metro" / "feed.zip").write_bytes(
        create_zip({"stops.txt": "stop_id\n1\n2\n"})
    )
    assert "gtfs_stops: 2 rows loaded" in run(
        "load-timetables", "--store", store.root, "--zips", tmp_path / "zips"
    )
    unserved_stops_sql = "SELECT feed_name, stop_id FROM gtfs_stops ANTI JOIN gtfs_scheduled_arrivals USING (feed_name, stop_id)"
    assert "|metro|2|" in run("sql", unserved_stops_sql, "--store", store.root)


def test_named_query_writes_parquet_output(spark, run, small_sample, tmp_path):
    run(
        "query",
        "gtfs_integrity_checks",
        "--tables",
        small_sample,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10

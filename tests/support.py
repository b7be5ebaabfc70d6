"""Helpers for building small synthetic inputs and comparing results."""

import io
import json
import math
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock import RawLogs, schemas
from stopclock.plans.definitions import load_sql_definition
from stopclock.sources.files import Folder

MONDAY = "2024-01-08"


def at(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp, or a time such as '10:05' on MONDAY. Non-string values are returned unchanged."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"{MONDAY} {value}")


def _make_timestamps(
    due: str | datetime, made: str | None, seen: str | datetime | None
) -> dict:
    made_at = at(made) if made else at(due) - timedelta(minutes=5)
    return {
        "predicted_arrival": at(due),
        "prediction_made_at": made_at,
        "collected_at": at(seen) or made_at,
    }


def train(
    due: str | datetime,
    made: str | None = None,
    seen: str | datetime | None = None,
    **columns,
) -> dict:
    """Build a valid raw train row, by default predicted and collected five minutes before arrival."""
    defaults = {
        "run_number": "801",
        "route": "Red",
        "stop_id": "30",
        "station_id": "40",
        "station_name": "Mill",
    }
    flags = {
        "dest_name": "North",
        "is_delayed": False,
        "is_scheduled": False,
        "is_fault": False,
    }
    return defaults | flags | _make_timestamps(due, made, seen) | columns


def bus(
    due: str | datetime,
    made: str | None = None,
    seen: str | datetime | None = None,
    **columns,
) -> dict:
    """Build a valid raw bus row, by default predicted and collected five minutes before arrival."""
    defaults = {
        "vehicle_id": "1201",
        "route": "8",
        "route_direction": "Northbound",
        "stop_id": "5",
        "stop_name": "Main",
    }
    flags = {"destination": "Terminal", "is_delayed": False, "prediction_type": "A"}
    return defaults | flags | _make_timestamps(due, made, seen) | columns


def create_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame. `schema` is a StructType, input table name or DDL string. Omitted values are null."""
    if isinstance(schema, str):
        schema = schemas.INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_raw_logs(spark: SparkSession, rows: Iterable[dict]) -> RawLogs:
    rows = list(rows)
    return RawLogs.of(
        lambda mode: create_df(
            spark, [row for row in rows if mode.vehicle in row], mode.schema
        )
    )


def append_input_file(folder: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schemas.INPUT_SCHEMAS[table]), table_dir / "_draft"
    )
    (table_dir / "_draft").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls last."""
    table = (
        data if isinstance(data, pa.Table) else data.select(*columns or "*").toArrow()
    )
    is_float = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(is_float, row, strict=True), key=lambda pair: pair[0])
        return [(value is None, value) for _, value in floats_last]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in to_sorted_tuples(df, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows), list(
        (Counter(actual_rows) - Counter(expected_rows))
        + (Counter(expected_rows) - Counter(actual_rows))
    )[:5]
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-9) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def run_reference_query(name: str, folder: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB against the input tables in `folder`."""
    return run_sql(load_sql_definition(name), folder)


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure just before the job commits to the table whose path ends with `table`."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.uri.endswith(table):
            raise OSError("simulated stop")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield

"""Test data builders and result comparison helpers. All play events are synthetic."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.schema import LAKE_SCHEMA, MESSAGE_SCHEMA

Rows = DataFrame | Iterable[tuple]

TABLES = ("play_messages", "song_plays", "legacy_plays", "unsent_plays", "song_catalog")
BASE_TIME = datetime(2025, 3, 10, 12)


def make_timestamp(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return a UTC timestamp offset from ``BASE_TIME`` (noon on Monday 2025-03-10)."""
    return BASE_TIME + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_play(
    song: str | None = "S1", time: datetime | None = BASE_TIME, **changes
) -> dict:
    """Build a valid, completed play with all nine fields, applying ``changes`` as overrides."""
    fields = {
        "song_id": song,
        "title": f"Title {song}",
        "artist": "Artist",
        "user_id": "U1",
        "timestamp": time and time.isoformat(" ", "seconds"),
        "duration_ms": 60_000,
        "completed": True,
        "device": "mobile",
        "country": "US",
    }
    return fields | changes


def stored(
    song: str | None = "S1", time: datetime | None = BASE_TIME, **changes
) -> dict:
    """Build a play in the lake schema, including its event time, date and hour columns."""
    time_columns = {
        "event_time": time,
        "date": time and time.date(),
        "hour": time and time.hour,
    }
    return make_play(song, time) | time_columns | changes


def make_message(
    value: dict | str | bytes | None,
    offset: int = 0,
    broker_time: datetime = BASE_TIME,
    **changes,
) -> dict:
    """Build a message whose value is a JSON-encoded play, or arbitrary text or bytes."""
    key = value.get("song_id") if isinstance(value, dict) else None
    payload = json.dumps(value) if isinstance(value, dict) else value
    envelope = {
        "topic": "song-plays",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_key": key.encode() if key else None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "broker_time": broker_time,
        "timestamp_type": 0,
    }
    return envelope | changes


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def make_lake_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, LAKE_SCHEMA)


def make_message_df(
    spark: SparkSession, values: Iterable, first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame with one message per value, at consecutive offsets."""
    rows = [
        make_message(value, offset) for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def write_table(data_dir: Path, name: str, rows: Iterable[dict], schema: str) -> None:
    pq.write_table(
        make_arrow_table(rows, schema), data_dir / f"{name}.parquet", row_group_size=500
    )


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of ``directory``."""
    files = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {
        str(path)
        for path in files
        if not any(part.startswith("_") for part in path.parts)
    }


def remove_last_log_entry(directory: str, log_name: str) -> None:
    """Delete a streaming log's latest entry to simulate a crash just before it was written."""
    log_dir = Path(directory, log_name)
    last_batch_id = max(
        int(entry.name) for entry in log_dir.glob("[0-9]*") if entry.name.isdigit()
    )
    (log_dir / str(last_batch_id)).unlink()
    (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
            name
        )
    return connection.sql(statement)


def rows_of(result: Rows, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls last."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()

    def sort_key(row: tuple) -> list:
        values = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is None, value) for value in values]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows and their duplicate counts match, ignoring order.

    Floats are compared to nine significant digits.
    """
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b

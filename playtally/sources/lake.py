"""Lake I/O. Plays are stored as Snappy Parquet, partitioned as ``date=YYYY-MM-DD/hour=H``."""

from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import TimestampType

from playtally.functions.time import as_utc, parse_iso_time, utc_date, utc_hour
from playtally.schema import PARTITION_COLUMNS, LAKE_SCHEMA
from playtally.sources.storage import Storage
from playtally.sources.table import (
    BATCH_COMMIT_PREFIX,
    Table,
    create_empty_df,
    write_partitioned,
)

# The metadata log where Spark's streaming file sink records committed files.
_SINK_METADATA_DIR = "_spark_metadata"

# Marker in a migrated lake that records the last batch ID archived at its previous location.
MOVED_AT_MARKER = "_moved-at"


def with_partition_columns(plays: DataFrame) -> DataFrame:
    """Derive ``date`` and ``hour`` from ``event_time`` in UTC; both are null if it is null."""
    return plays.withColumns(
        {"date": utc_date("event_time"), "hour": utc_hour("event_time")}
    )


def retype_event_time(raw_df: DataFrame) -> DataFrame:
    """Convert a string or timezone-naive ``event_time`` to ``TimestampType``.

    The input is returned unchanged if its schema already has that type.
    """
    if isinstance(raw_df.schema["event_time"].dataType, TimestampType):
        return raw_df
    return raw_df.withColumn(
        "event_time", parse_iso_time(col("event_time").cast("string"))
    )


def read_lake(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the committed plays under ``path``.

    Returns no rows if the lake is empty, or if it is missing and ``missing_ok`` is set. Other
    errors, such as a corrupt file or denied access, are raised. For unpartitioned files,
    ``date`` and ``hour`` are derived from ``event_time``.
    """
    if missing_ok and not Storage(spark, path).exists(path):
        return create_empty_df(spark, LAKE_SCHEMA)
    return _conform_to_lake_schema(_read_stored(spark, path))


def read_lake_with_file_metadata(
    spark: SparkSession, path: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read the lake like ``read_lake``, adding a ``file`` struct of source file metadata.

    If ``first`` or ``last`` is given, only date partitions in that inclusive range are read.
    """
    date_range = (first or date.min, last or date.max) if first or last else None
    raw_df = _read_files(
        spark,
        path,
        (
            _list_date_partitions_in_range(spark, path, *date_range)
            if date_range
            else None
        ),
    )
    if raw_df is None:
        file_struct = "struct<file_path: string, file_size: bigint, row_index: bigint>"
        return create_empty_df(spark, f"{LAKE_SCHEMA}, file {file_struct}")
    file_struct = struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.row_index"
    )
    plays = _conform_to_lake_schema(raw_df.withColumn("file", file_struct))
    return (
        plays.filter(col("date").between(*map(str, date_range)))
        if date_range
        else plays
    )


def list_date_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the lake's ``date=`` directory names; empty if the lake is unpartitioned."""
    return Storage(spark, path).find(path, "date=*")


def read_hour_range(
    spark: SparkSession, path: str, first: datetime, last: datetime
) -> DataFrame:
    """Read the partitions from the hour of ``first`` through the hour of ``last``.

    Only partitions in the range are scanned, and only dates in the range are listed.
    """
    first, last = as_utc(first), as_utc(last)
    raw_df = _read_stored(
        spark,
        path,
        _list_date_partitions_in_range(spark, path, first.date(), last.date()),
    )
    date_col, hour_col = col("date"), col("hour")
    return _conform_to_lake_schema(raw_df).filter(
        date_col.between(first.date(), last.date())
        & hour_col.isNotNull()
        & ((date_col > first.date()) | (hour_col >= first.hour))
        & ((date_col < last.date()) | (hour_col <= last.hour))
    )


def get_last_archived_batch_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the latest micro-batch committed to the lake, or -1 if there is none."""
    if _is_streaming_sink(spark, path):
        entries = Storage(spark, path).find(f"{path}/{_SINK_METADATA_DIR}", "[0-9]*")
        return max((int(entry.partition(".")[0]) for entry in entries), default=-1)
    table = Table(spark, path, LAKE_SCHEMA, PARTITION_COLUMNS)
    table.recover()
    return table.last_number(BATCH_COMMIT_PREFIX)


def write_lake(plays: DataFrame, path: str) -> None:
    """Write a new lake partitioned by ``date`` and ``hour``. The path must be unused."""
    write_partitioned(plays, path, PARTITION_COLUMNS)


def open_writable_lake(spark: SparkSession, path: str) -> Table:
    """Open the lake as a ``Table`` that supports partition appends and overwrites."""
    if _is_streaming_sink(spark, path):
        raise ValueError(
            f"{path} belongs to a stream, whose readers see only the files in its own log; "
            "move it to a new path and change it there"
        )
    Table(spark, path, LAKE_SCHEMA, PARTITION_COLUMNS).recover()
    raw_df = _read_stored(spark, path)
    if not isinstance(raw_df.schema["event_time"].dataType, TimestampType):
        raise ValueError(
            f"{path} has untyped event times; compact it to a new path first"
        )
    return Table(
        spark, path, _conform_to_lake_schema(raw_df).schema.toDDL(), PARTITION_COLUMNS
    )


def _is_streaming_sink(spark: SparkSession, path: str) -> bool:
    return Storage(spark, path).exists(f"{path}/{_SINK_METADATA_DIR}")


def _list_date_partitions_in_range(
    spark: SparkSession, path: str, first: date, last: date
) -> list[str] | None:
    """Return the date partitions in the range, or None if the lake requires a full listing."""
    partitions = list_date_partitions(spark, path)
    if not partitions or _is_streaming_sink(spark, path):
        return None
    return [
        partition
        for partition in partitions
        if f"date={first}" <= partition <= f"date={last}"
    ]


def _read_stored(
    spark: SparkSession, path: str, partitions: list[str] | None = None
) -> DataFrame:
    raw_df = _read_files(spark, path, partitions)
    return create_empty_df(spark, LAKE_SCHEMA) if raw_df is None else raw_df


def _read_files(
    spark: SparkSession, path: str, partitions: list[str] | None
) -> DataFrame | None:
    try:
        if partitions is None:
            return spark.read.parquet(path)
        return spark.read.option("basePath", path).parquet(
            *[f"{path}/{name}" for name in partitions]
        )
    except AnalysisException as error:
        # Match on the message: a streaming sink with no committed files has no stable error class.
        if "Unable to infer schema" in str(error):
            return None
        raise


def _conform_to_lake_schema(raw_df: DataFrame) -> DataFrame:
    plays = retype_event_time(raw_df)
    # Cast explicitly because Spark cannot infer a type when all partition values are null.
    date_col = (
        col("date").cast("date") if "date" in plays.columns else utc_date("event_time")
    )
    hour_col = (
        col("hour").cast("int") if "hour" in plays.columns else utc_hour("event_time")
    )
    return plays.withColumns({"date": date_col, "hour": hour_col})

"""Definitions of the tables written by both streaming and batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.time import utc_date
from playtally.schema import (
    PARTITION_COLUMNS,
    LAKE_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
)
from playtally.sources.table import Table

ARRIVAL_PARTITION_COLUMNS = ("arrival_date",)


def with_arrival_date(messages: DataFrame) -> DataFrame:
    """Add the ``arrival_date`` partition column, the UTC date of ``broker_time``."""
    return messages.withColumn("arrival_date", utc_date("broker_time"))


def open_message_table(spark: SparkSession, path: str) -> Table:
    """Open the table of raw messages with their original bytes and offsets."""
    return Table(
        spark, path, f"{MESSAGE_SCHEMA}, arrival_date date", ARRIVAL_PARTITION_COLUMNS
    )


def open_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Open the table of rejected raw messages, with the reason and any parsed song ID and time."""
    validation_ddl = "outcome string, song_id string, event_time timestamp"
    return Table(
        spark,
        path,
        f"{MESSAGE_SCHEMA}, {validation_ddl}, arrival_date date",
        ARRIVAL_PARTITION_COLUMNS,
    )


def open_validated_lake(spark: SparkSession, path: str) -> Table:
    """Open the table of valid plays, each with the position of its source message."""
    return Table(spark, path, f"{POSITION_SCHEMA}, {LAKE_SCHEMA}", PARTITION_COLUMNS)

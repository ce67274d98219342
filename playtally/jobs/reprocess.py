"""Repair and reprocess quarantined messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.codec import decode_with_repairs, is_accepted
from playtally.schema import EVENT_COLUMNS, MESSAGE_COLUMNS, POSITION_COLUMNS
from playtally.sources.lake import with_partition_columns
from playtally.sources.stores import (
    ARRIVAL_PARTITION_COLUMNS,
    open_quarantine_table,
    open_validated_lake,
)
from playtally.sources.workspace import materialize


def reprocess_quarantine(
    spark: SparkSession, lake_path: str, quarantine_path: str
) -> DataFrame:
    """Move quarantined messages with only repairable format errors to the lake and return them.

    Plays are inserted into the lake before being deleted from quarantine, and broker positions
    already in the lake are skipped, so interrupted runs lose no data and reruns are idempotent.
    Stop the stream that writes to both tables before running this job.
    """
    lake_table = open_validated_lake(spark, lake_path)
    quarantine_table = open_quarantine_table(spark, quarantine_path)
    quarantine_table.recover()
    decoded_df = decode_with_repairs(
        quarantine_table.read().select(*MESSAGE_COLUMNS, *ARRIVAL_PARTITION_COLUMNS)
    )
    valid_df = decoded_df.filter(is_accepted())
    recovered_df = materialize(
        valid_df.select(*POSITION_COLUMNS, *EVENT_COLUMNS, *ARRIVAL_PARTITION_COLUMNS)
    )

    commit_id = f"reprocess-{uuid.uuid4().hex}"
    lake_table.insert_missing(
        with_partition_columns(recovered_df), commit_id, POSITION_COLUMNS
    )
    quarantine_table.withdraw(recovered_df, commit_id, POSITION_COLUMNS)
    return recovered_df.drop(*ARRIVAL_PARTITION_COLUMNS)

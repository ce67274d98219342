"""Exactly-once stream archiving with Spark's file sink.

The sink lists committed files in a metadata log, so readers never see an incomplete micro-batch.
The checkpoint is stored inside the archive, in a directory that readers ignore. A migrated lake
has no metadata log, so it is written as a ``Table`` with one idempotent append per micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.codec import decode_plays
from playtally.schema import EVENT_COLUMNS, PARTITION_COLUMNS, LAKE_SCHEMA
from playtally.session import with_isolated_session
from playtally.sources.lake import MOVED_AT_MARKER, with_partition_columns
from playtally.sources.storage import Storage
from playtally.sources.stores import ARRIVAL_PARTITION_COLUMNS, with_arrival_date
from playtally.sources.table import (
    PARTITIONED_WRITE_SETTINGS,
    Table,
    repartition_for_write,
    batch_commit_id,
)
from playtally.sources.topics import CATCH_UP_CONFIG, Intake, Source
from playtally.streaming.control import supervise_queries


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint location of the stream that writes to ``path``."""
    return f"{path.rstrip('/')}/_checkpoint"


def archive_plays(
    messages: DataFrame, lake_path: str, config: Intake = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Start appending decoded messages to the lake. Malformed messages are written as nulls."""
    plays = with_partition_columns(decode_plays(messages).select(*EVENT_COLUMNS))
    spark = messages.sparkSession
    if not Storage(spark, lake_path).exists(f"{lake_path}/{MOVED_AT_MARKER}"):
        return _start_file_sink(plays, lake_path, PARTITION_COLUMNS, config)
    if not Storage(spark, lake_path).exists(
        f"{get_checkpoint_path(lake_path)}/metadata"
    ):
        raise ValueError(f"the move to {lake_path} was cut short; run it again first")
    table = Table(spark, lake_path, LAKE_SCHEMA, PARTITION_COLUMNS)
    writer = plays.writeStream.foreachBatch(
        lambda df, batch_id: table.append(df, batch_commit_id(batch_id))
    )
    return writer.trigger(**config.trigger).start(
        checkpointLocation=get_checkpoint_path(lake_path)
    )


def archive_messages(
    messages: DataFrame, path: str, config: Intake = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Start archiving raw messages and their offsets, readable with ``open_message_table``."""
    return _start_file_sink(
        with_arrival_date(messages), path, ARRIVAL_PARTITION_COLUMNS, config
    )


def catch_up_lake(source: Source, lake_path: str) -> None:
    """Archive the messages not yet ingested into the lake, then stop."""
    supervise_queries(
        lambda: archive_plays(
            source.subscribe(CATCH_UP_CONFIG, get_checkpoint_path(lake_path)), lake_path
        )
    )


def _start_file_sink(
    df: DataFrame, path: str, partition_by: Sequence[str], config: Intake
) -> StreamingQuery:
    # Without a shuffle, every task would write a small file to each partition with late data.
    # The sink rereads the session config on each trigger, so the settings must outlive this call.
    return (
        with_isolated_session(
            repartition_for_write(df, partition_by), PARTITIONED_WRITE_SETTINGS
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*partition_by)
        .options(checkpointLocation=get_checkpoint_path(path), compression="snappy")
        .trigger(**config.trigger)
        .start(path)
    )

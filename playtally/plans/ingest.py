"""Ingestion from the topic into storage, including restart recovery and invalid input handling."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playtally.functions.measures import sums
from playtally.jobs.medallion import refresh_layers
from playtally.jobs.reprocess import reprocess_quarantine
from playtally.operators import sender_audits, topic_audits
from playtally.operators.joins import union_by_name
from playtally.operators.topic_audits import TOPIC_PARTITION_COLUMNS
from playtally.schema import PARTITION_COLUMNS
from playtally.sources import dataset
from playtally.sources.lake import read_lake
from playtally.sources.stores import open_message_table
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import make_output_path
from playtally.streaming.archive import (
    archive_messages,
    catch_up_lake,
    get_checkpoint_path,
)
from playtally.streaming.ingest import DistinctPlays, ValidatedIngest
from playtally.streaming.replay import REPLAY_CONFIG, replay, split_at_times


def lake_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a new lake and return its contents."""
    lake_path = make_output_path(spark, "lake")
    catch_up_lake(dataset.open_recorded_source(spark, data_dir), lake_path)
    return read_lake(spark, lake_path)


def lake_ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 3, 11)
) -> DataFrame:
    """Simulate ingest restarts and return row counts per lake partition after each of three runs.

    The first run stops at ``stop_at``, the second ingests the backlog, and the third has no input.
    """
    output_dir = make_output_path(spark, "lake-restart")
    topic = FileTopic(spark, f"{output_dir}/topics")
    lake_path = f"{output_dir}/lake"

    def run_ingest(run_name: str) -> DataFrame:
        catch_up_lake(topic, lake_path)
        # A DataFrame's file listing is fixed at creation, so later runs do not affect it.
        return read_lake(spark, lake_path).select(
            *PARTITION_COLUMNS, lit(1).alias(f"rows_after_{run_name}")
        )

    uptime_messages, downtime_messages = split_at_times(
        dataset.play_messages(spark, data_dir), stop_at
    )
    topic.deliver(uptime_messages)
    first_snapshot = run_ingest("first")
    topic.deliver(downtime_messages)
    snapshots = union_by_name(first_snapshot, run_ingest("second"), run_ingest("third"))
    count_columns = snapshots.drop(*PARTITION_COLUMNS).columns
    return (
        snapshots.groupBy(*PARTITION_COLUMNS)
        .agg(*sums(*count_columns))
        .fillna(0, count_columns)
    )


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = datetime(2025, 3, 10, 12),
    stop_at: datetime = datetime(2025, 3, 11, 12),
    position: str = "latest",
) -> DataFrame:
    """Count skipped and archived messages per partition when consuming from the latest offsets.

    The consumer first starts at ``start_at`` from ``position`` in the topic. It stops at
    ``stop_at`` and restarts with the same config after all remaining messages have arrived.
    """
    output_dir = make_output_path(spark, "from-latest")
    topic = FileTopic(spark, f"{output_dir}/topics")
    archive_path = f"{output_dir}/archive"
    config = replace(REPLAY_CONFIG, start=position)

    def start_query():
        return archive_messages(
            topic.subscribe(config, get_checkpoint_path(archive_path)),
            archive_path,
            config,
        )

    messages = dataset.play_messages(spark, data_dir)
    backlog, uptime_messages, downtime_messages = split_at_times(
        messages, start_at, stop_at
    )
    topic.deliver(backlog)
    replay(topic, [uptime_messages], start_query)
    topic.deliver(downtime_messages)
    replay(topic, [], start_query)

    sent = messages.select(*TOPIC_PARTITION_COLUMNS, lit(1).alias("sent"))
    archived = (
        open_message_table(spark, archive_path)
        .read()
        .select(*TOPIC_PARTITION_COLUMNS, "msg_offset")
    )
    return (
        union_by_name(sent, archived)
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            (count("sent") - count("msg_offset")).alias("skipped"),
            count("msg_offset").alias("archived"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def validated_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each streamed message to the lake or quarantine and report its outcome."""
    return _run_validated_ingest(spark, data_dir).read()


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream, then reprocess rejects with known format errors into the lake."""
    ingest = _run_validated_ingest(spark, data_dir)
    return reprocess_quarantine(spark, ingest.lake.path, ingest.quarantine.path)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream, deduplicating producer retries so that each play is stored once."""
    ingest = DistinctPlays(spark, make_output_path(spark, "distinct-plays"))
    return ingest.catch_up(dataset.open_recorded_source(spark, data_dir))


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily metrics per song from the messages via the bronze and silver layers."""
    return refresh_layers(
        dataset.play_messages(spark, data_dir), make_output_path(spark, "layers")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing offset ranges in each topic partition."""
    return topic_audits.find_offset_gaps(dataset.play_messages(spark, data_dir))


def intake_rate_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, peaks and lag per partition, for sizing the ingest rate limit."""
    return topic_audits.intake_rate_and_lag(dataset.play_messages(spark, data_dir))


def intake_backlog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the daily consumer backlog under several per-trigger rate limits."""
    return topic_audits.simulate_consumer_backlog(
        dataset.play_messages(spark, data_dir)
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types that producers send with the declared schema."""
    return sender_audits.profile_json_fields(dataset.play_messages(spark, data_dir))


def retry_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long deduplication state must be retained to detect producer retries."""
    return sender_audits.count_duplicates_by_retention(
        dataset.play_messages(spark, data_dir)
    )


def sender_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when producer clocks were skewed ahead, which closes trending windows too early."""
    return sender_audits.detect_clock_skew(dataset.play_messages(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plays dropped with watermark delays of a minute, ten minutes, an hour and a day."""
    return topic_audits.estimate_watermark_losses(
        dataset.play_messages(spark, data_dir)
    )


def _run_validated_ingest(spark: SparkSession, data_dir: str) -> ValidatedIngest:
    output_dir = make_output_path(spark, "validated")
    ingest = ValidatedIngest(spark, f"{output_dir}/lake", f"{output_dir}/quarantine")
    ingest.follow(dataset.open_recorded_source(spark, data_dir))
    return ingest

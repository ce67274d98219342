"""Lake reads, audits and maintenance. Jobs that modify a lake run on a copy here."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playtally.functions.measures import row_count, sums
from playtally.jobs import upkeep
from playtally.jobs.compaction import TARGET_FILE_BYTES, compact_lake
from playtally.jobs.daily_totals import DailyTotals
from playtally.jobs.erasure import anonymise_inactive_users
from playtally.jobs.migration import migrate_lake
from playtally.operators import lake_audits
from playtally.operators.joins import union_by_name
from playtally.schema import PARTITION_COLUMNS
from playtally.sources import dataset
from playtally.sources.lake import (
    list_date_partitions,
    read_hour_range,
    read_lake,
    write_lake,
)
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import make_output_path
from playtally.streaming.archive import (
    archive_plays,
    catch_up_lake,
    get_checkpoint_path,
)
from playtally.streaming.replay import (
    REPLAY_CONFIG,
    replay,
    split_at_times,
    split_evenly,
)


def legacy_lake_retype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy lake files in the current schema, parsing their string event times."""
    return dataset.legacy_plays(spark, data_dir)


def lake_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2025, 1, 31, 18),
    last: datetime = datetime(2025, 2, 2, 5),
) -> DataFrame:
    """Read a range of hours, scanning only the matching partitions.

    An unpartitioned lake is first copied to a partitioned layout.
    """
    lake_path = dataset.lake_path(data_dir)
    if not list_date_partitions(spark, lake_path):
        lake_path = _create_partitioned_copy(spark, data_dir)
    return read_hour_range(spark, lake_path, first, last)


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    triggers: int = 3,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Archive messages in ``triggers`` micro-batches, compact the lake and compare partitions."""
    output_dir = make_output_path(spark, "compaction")
    topic = FileTopic(spark, f"{output_dir}/topics")
    lake_path = f"{output_dir}/lake"
    batches = split_evenly(dataset.play_messages(spark, data_dir), triggers)
    messages = topic.subscribe(REPLAY_CONFIG, get_checkpoint_path(lake_path))
    replay(topic, batches, lambda: archive_plays(messages, lake_path, REPLAY_CONFIG))
    return compact_lake(spark, lake_path, f"{output_dir}/compacted", file_bytes)


def lake_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake with unsent plays and return a summary per target partition."""
    unsent_plays = dataset.unsent_plays(spark, data_dir)
    return upkeep.backfill(
        spark, _create_partitioned_copy(spark, data_dir), unsent_plays
    )


def lake_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced rows to their event-time partition and report the moves."""
    return upkeep.repair_partitions(spark, _create_partitioned_copy(spark, data_dir))


def live_lake_migration(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 3, 11)
) -> DataFrame:
    """Migrate, backfill and resume a streaming lake; count rows per partition after each step.

    The stream stops at ``stop_at`` and processes the backlog when it resumes.
    """
    output_dir = make_output_path(spark, "lake-migration")
    topic = FileTopic(spark, f"{output_dir}/topics")
    old_path = f"{output_dir}/old"
    new_path = f"{output_dir}/new"

    def take_snapshot(step: str) -> DataFrame:
        # A DataFrame's file listing is fixed at creation, so later steps do not affect it.
        return read_lake(spark, new_path).select(
            *PARTITION_COLUMNS, lit(1).alias(f"rows_after_{step}")
        )

    before_stop, backlog = split_at_times(
        dataset.play_messages(spark, data_dir), stop_at
    )
    topic.deliver(before_stop)
    catch_up_lake(topic, old_path)
    migrate_lake(spark, old_path, new_path)
    migrated = take_snapshot("move")
    upkeep.backfill(spark, new_path, dataset.unsent_plays(spark, data_dir))
    backfilled = take_snapshot("backfill")
    topic.deliver(backlog)
    catch_up_lake(topic, new_path)
    snapshots = union_by_name(migrated, backfilled, take_snapshot("resume"))
    count_columns = snapshots.drop(*PARTITION_COLUMNS).columns
    return (
        snapshots.groupBy(*PARTITION_COLUMNS)
        .agg(*sums(*count_columns))
        .fillna(0, count_columns)
    )


def listener_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 8)
) -> DataFrame:
    """Copy both lakes, anonymising listeners inactive since ``cutoff``; return a daily summary."""
    current_plays = dataset.song_plays(spark, data_dir)
    lakes = {
        "current": current_plays,
        "legacy": dataset.read_raw_legacy_plays(spark, data_dir),
    }
    return anonymise_inactive_users(
        lakes, current_plays, cutoff, make_output_path(spark, "erasure")
    )


def lake_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake without exact duplicates and report how many times each row occurred."""
    plays = dataset.song_plays(spark, data_dir)
    return upkeep.copy_deduplicated(plays, make_output_path(spark, "deduplicated"))


def lake_rezone(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Rebuild the lake treating producer timestamps as local to ``zone``; summarize partitions."""
    plays = dataset.song_plays(spark, data_dir)
    converted_plays = upkeep.copy_with_timezone(
        plays, make_output_path(spark, "rezoned"), zone
    )
    return converted_plays.groupBy(*PARTITION_COLUMNS).agg(
        row_count("row_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def daily_rollup_upsert(
    spark: SparkSession, data_dir: str, unarchived_from: date = date(2025, 3, 10)
) -> DataFrame:
    """Seed daily song totals from the lake, then upsert each later day's messages."""
    totals = DailyTotals(spark, make_output_path(spark, "daily-totals"))
    totals.seed(dataset.song_plays(spark, data_dir))
    totals.merge_arrivals(dataset.play_messages(spark, data_dir), unarchived_from)
    return totals.read()


def lake_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank rows, missing IDs, invalid values and duplicates per day."""
    return lake_audits.compute_daily_quality(dataset.song_plays(spark, data_dir))


def lake_missing_hours(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 30),
    end: datetime = datetime(2025, 3, 10),
) -> DataFrame:
    """Find ranges of hours with no data in the lake, from ``start`` up to ``end``."""
    return lake_audits.find_missing_hours(
        dataset.song_plays(spark, data_dir), start, end
    )


def lake_volume_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Detect hours with row counts far above or below the baseline for that hour of the week."""
    return lake_audits.detect_volume_anomalies(
        dataset.song_plays(spark, data_dir), factor
    )


def _create_partitioned_copy(spark: SparkSession, data_dir: str) -> str:
    lake_path = make_output_path(spark, "lake")
    write_lake(dataset.song_plays(spark, data_dir), lake_path)
    return lake_path

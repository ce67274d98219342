"""Data lake maintenance jobs: backfill, partition repair, and corrected copies."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playtally.functions.measures import row_count, sums
from playtally.functions.time import parse_event_time, utc_date, utc_hour
from playtally.operators.joins import join_null_safe, union_by_name
from playtally.operators.matching import anti_join_lake
from playtally.schema import PARTITION_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, PLAY_FIELDS
from playtally.sources.lake import (
    open_writable_lake,
    read_lake,
    with_partition_columns,
    write_lake,
)
from playtally.sources.table import Table
from playtally.sources.workspace import materialize


def backfill(spark: SparkSession, lake_path: str, source_df: DataFrame) -> DataFrame:
    """Append the distinct plays in ``source_df`` that are missing from the lake, as new files.

    Returns the offered and inserted row counts for each target partition, along with its row count
    before and after. The job is idempotent: a rerun adds no duplicates, even after an interruption.
    """
    lake = open_writable_lake(spark, lake_path)
    incoming_df = materialize(
        _with_event_time_partitions(
            source_df.groupBy(*PLAY_FIELDS).agg(row_count("offered"))
        )
    )
    partitions = lake.folders_of(incoming_df)
    missing_df = materialize(anti_join_lake(incoming_df, lake.read()))
    # A DataFrame's file listing is fixed at creation, so this is a snapshot from before the append.
    before_df = lake.read(partitions)
    lake.append(missing_df, f"backfill-{uuid.uuid4().hex}")

    metric_dfs = {
        "inserted": missing_df,
        "rows_before": before_df,
        "rows_after": lake.read(partitions),
    }
    indicator_dfs = [
        df.select(*PARTITION_COLUMNS, lit(1).alias(name))
        for name, df in metric_dfs.items()
    ]
    counts_df = union_by_name(
        incoming_df.select(*PARTITION_COLUMNS, "offered"), *indicator_dfs
    )
    return (
        counts_df.groupBy(*PARTITION_COLUMNS)
        .agg(*sums("offered", *metric_dfs))
        .fillna(0, list(metric_dfs))
    )


def repair_partitions(spark: SparkSession, lake_path: str) -> DataFrame:
    """Move each row to the partition for its ``event_time``, rewriting only affected partitions.

    Returns the number of rows moved per source and target partition, and the target's final size.
    """
    lake = open_writable_lake(spark, lake_path)
    old_cols = ["old_date", "old_hour"]
    new_cols = ["new_date", "new_hour"]
    partitions_df = lake.read().select(
        *PARTITION_COLUMNS, utc_date("event_time"), utc_hour("event_time")
    )
    mismatched_df = partitions_df.toDF(*old_cols, *new_cols).filter(
        "NOT (old_date <=> new_date AND old_hour <=> new_hour)"
    )
    moves_df = materialize(
        mismatched_df.groupBy(*old_cols, *new_cols).agg(row_count("moved_rows"))
    )
    source_partitions = lake.folders_of(
        moves_df.select(*old_cols).toDF(*PARTITION_COLUMNS)
    )
    target_partitions = lake.folders_of(
        moves_df.select(*new_cols).toDF(*PARTITION_COLUMNS)
    )
    if source_partitions:
        repaired_df = with_partition_columns(
            lake.read([*source_partitions, *target_partitions])
        )
        lake.replace(repaired_df, f"repair-{uuid.uuid4().hex}", source_partitions)
    counts_df = (
        lake.read(target_partitions)
        .groupBy(*PARTITION_COLUMNS)
        .count()
        .toDF(*new_cols, "rows_after")
    )
    return join_null_safe(moves_df, counts_df, new_cols)


def copy_deduplicated(plays: DataFrame, target_path: str) -> DataFrame:
    """Write and return a deduplicated lake, with each row's occurrence count in ``copies``."""
    write_lake(plays.groupBy(*LAKE_COLUMNS).agg(row_count("copies")), target_path)
    return Table(
        plays.sparkSession,
        target_path,
        f"{LAKE_SCHEMA}, copies bigint",
        PARTITION_COLUMNS,
    ).read()


def copy_with_timezone(
    plays: DataFrame, target_path: str, source_timezone: str
) -> DataFrame:
    """Write and return a new lake whose times and partitions treat ``timestamp`` as local time."""
    write_lake(_with_event_time_partitions(plays, source_timezone), target_path)
    return read_lake(plays.sparkSession, target_path)


def _with_event_time_partitions(plays: DataFrame, timezone: str = "UTC") -> DataFrame:
    return with_partition_columns(
        plays.withColumn("event_time", parse_event_time(col("timestamp"), timezone))
    )

"""Compact the small files produced by frequent triggers into fewer, larger files."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, pmod, xxhash64

from playtally.functions.measures import (
    completed_plays,
    row_count,
    sums,
    total_duration,
)
from playtally.operators.joins import join_null_safe
from playtally.schema import PARTITION_COLUMNS
from playtally.session import overriding
from playtally.sources.lake import read_lake_with_file_metadata
from playtally.sources.table import PARTITIONED_WRITE_SETTINGS
from playtally.sources.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_stats(df: DataFrame) -> DataFrame:
    """Count rows, files and bytes per partition from ``read_lake_with_file_metadata`` output."""
    file_stats_df = df.groupBy(
        *PARTITION_COLUMNS, "file.file_path", "file.file_size"
    ).agg(row_count("row_count"), completed_plays(), total_duration())
    return file_stats_df.groupBy(*PARTITION_COLUMNS).agg(
        *sums("row_count", "completed_plays", "total_duration_ms"),
        row_count("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact_lake(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    file_bytes: int = TARGET_FILE_BYTES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Copy committed rows from ``source_path`` to a new lake with files of about ``file_bytes``.

    If ``first_day`` or ``last_day`` is set, only that date range is read and copied.
    Returns each new partition's totals and its file counts before and after compaction. Raises
    if any partition's row count differs between source and target.
    """
    source_df = read_lake_with_file_metadata(spark, source_path, first_day, last_day)
    target_file_count = least("files", ceil(col("bytes") / file_bytes))
    source_stats_df = materialize(
        get_partition_stats(source_df).withColumn("wanted", target_file_count)
    )
    size_stats = source_stats_df.agg(
        F.sum("bytes").alias("bytes"), F.max("wanted").alias("most")
    ).first()
    estimated_file_count = math.ceil((size_stats.bytes or 0) / file_bytes)
    num_tasks = max(
        estimated_file_count,
        size_stats.most or 0,
        spark.sparkContext.defaultParallelism,
    )

    # Assign a partition's output files to consecutive tasks. Hashing the source path and row index
    # spreads even exact duplicates across files and is deterministic on task retries.
    file_index = pmod(xxhash64("file.file_path", "file.row_index"), col("wanted"))
    task_id = pmod(F.hash(*PARTITION_COLUMNS) + file_index, lit(num_tasks)).cast("int")
    repartitioned_df = (
        join_null_safe(
            source_df,
            source_stats_df.select(*PARTITION_COLUMNS, "wanted"),
            PARTITION_COLUMNS,
        )
        .withColumn("task", task_id)
        .drop("file", "wanted")
        .repartitionById(num_tasks, "task")
        .drop("task")
    )
    with overriding(spark, PARTITIONED_WRITE_SETTINGS):
        repartitioned_df.write.partitionBy(*PARTITION_COLUMNS).parquet(
            target_path, compression="snappy"
        )

    target_stats_df = materialize(
        get_partition_stats(read_lake_with_file_metadata(spark, target_path))
    )
    _validate_row_counts(source_stats_df, target_stats_df)
    source_file_counts_df = source_stats_df.select(
        *PARTITION_COLUMNS, col("files").alias("files_before")
    )
    return join_null_safe(
        target_stats_df, source_file_counts_df, PARTITION_COLUMNS
    ).select(
        *target_stats_df.drop("files", "bytes").columns,
        "files_before",
        col("files").alias("files_after"),
    )


def _validate_row_counts(
    source_stats_df: DataFrame, target_stats_df: DataFrame
) -> None:
    source_counts_df = source_stats_df.select(
        *PARTITION_COLUMNS, col("row_count").alias("missing")
    )
    negated_target_counts_df = target_stats_df.select(
        *PARTITION_COLUMNS, (-col("row_count")).alias("missing")
    )
    diff_df = (
        source_counts_df.unionByName(negated_target_counts_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*sums("missing"))
    )
    if mismatches := diff_df.filter("missing != 0").take(5):
        raise RuntimeError(
            f"the compacted lake differs from its source, for example: {mismatches}"
        )

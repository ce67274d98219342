"""Medallion pipeline that processes messages through raw, clean and report layers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from playtally.functions.measures import (
    completed_plays,
    listeners,
    row_count,
    sums,
    total_duration,
)
from playtally.functions.time import utc_date
from playtally.operators.codec import decode_plays, is_accepted, drop_accepted_payloads
from playtally.operators.joins import union_by_name
from playtally.schema import (
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    PLAY_SCHEMA,
    POSITION_COLUMNS,
)
from playtally.session import overriding
from playtally.sources.stores import (
    ARRIVAL_PARTITION_COLUMNS,
    open_quarantine_table,
    with_arrival_date,
)
from playtally.sources.table import Table
from playtally.sources.workspace import cached

log = logging.getLogger(__name__)

_RAW_SCHEMA = f"{MESSAGE_SCHEMA}, refresh int, arrival_date date"
_CLEAN_SCHEMA = f"{PLAY_SCHEMA}, event_time timestamp, copies bigint, date date"
_REPORT_SCHEMA = (
    "date date, song_id string, plays bigint, completed_plays bigint, "
    "listeners bigint, total_duration_ms bigint"
)

# Read row counts from Parquet footers. Aggregate pushdown requires the DataSource V2 reader.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def refresh_layers(messages_df: DataFrame, root: str) -> DataFrame:
    """Incrementally refresh ``raw``, ``quarantine``, ``clean`` and ``report`` under ``root``.

    Returns the report. Messages whose broker position is already in the raw layer are skipped,
    and only date partitions with new plays are rewritten. Each layer is built from the stored
    upstream layer, and the report is written only after row counts reconcile with the raw layer.
    An interrupted refresh is completed first.
    """
    spark = messages_df.sparkSession
    raw_table = Table(spark, f"{root}/raw", _RAW_SCHEMA, ARRIVAL_PARTITION_COLUMNS)
    quarantine_table = open_quarantine_table(spark, f"{root}/quarantine")
    clean_table = Table(spark, f"{root}/clean", _CLEAN_SCHEMA, ["date"])
    report_table = Table(spark, f"{root}/report", _REPORT_SCHEMA, ["date"])
    report_table.recover()
    refresh_id = report_table.last_number("refresh") + 1
    commit_id = f"refresh-{refresh_id}"
    was_interrupted = raw_table.has(commit_id)

    incoming_df = with_arrival_date(messages_df).withColumn("refresh", lit(refresh_id))
    raw_table.insert_missing(incoming_df, commit_id, POSITION_COLUMNS)
    new_messages_df = raw_table.read().filter(col("refresh") == refresh_id)
    with cached(drop_accepted_payloads(decode_plays(new_messages_df))) as decoded_df:
        quarantine_table.append(decoded_df.filter(~is_accepted()), commit_id)
        derived_columns = {"copies": lit(1), "date": utc_date("event_time")}
        valid_df = decoded_df.filter(is_accepted()).withColumns(derived_columns)
        clean_table.merge(valid_df, commit_id, _sum_duplicate_counts)
        affected_partitions = clean_table.stored_folders_of(valid_df)

    is_affected = (
        col("date").cast("string").isin([day for (day,) in affected_partitions])
    )
    unaffected_df = clean_table.read().filter(~is_affected | isnull("date"))
    duplicate_count = F.sum(col("copies") - 1).alias("repeats")
    metrics = [
        row_count(),
        completed_plays(),
        listeners(),
        total_duration(),
        duplicate_count,
    ]
    with cached(
        clean_table.read(affected_partitions).groupBy("date", "song_id").agg(*metrics)
    ) as daily_totals_df:
        with overriding(spark, _AGGREGATE_PUSHDOWN_CONF):
            reconcile_row_counts(
                raw_table.read(),
                unaffected_df,
                quarantine_table.read(),
                daily_totals_df,
            )
        report_table.replace(daily_totals_df, commit_id)
    return refresh_layers(messages_df, root) if was_interrupted else report_table.read()


def reconcile_row_counts(
    raw_df: DataFrame,
    clean_df: DataFrame,
    rejected_df: DataFrame,
    aggregated_df: DataFrame | None = None,
) -> None:
    """Raise unless the raw row count equals the sum of clean, duplicate and rejected rows.

    ``aggregated_df`` covers additional clean rows, pre-aggregated into ``plays`` and ``repeats``.
    """
    counts_df = union_by_name(
        raw_df.agg(row_count("raw")),
        clean_df.select(lit(1).alias("clean"), (col("copies") - 1).alias("repeats")),
        rejected_df.agg(row_count("rejects")),
    )
    if aggregated_df is not None:
        counts_df = union_by_name(
            counts_df, aggregated_df.select(col("plays").alias("clean"), "repeats")
        )
    totals = counts_df.agg(*sums(*counts_df.columns)).fillna(0).first()
    if totals.raw != totals.clean + totals.repeats + totals.rejects:
        raise RuntimeError(f"the layers do not balance: {totals.asDict()}")
    log.info("the layers balance: %s", totals.asDict())


def _sum_duplicate_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*EVENT_COLUMNS, "date").agg(*sums("copies"))

"""Erase inactive users' IDs while retaining their plays for the charts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from playtally.functions.measures import listeners, row_count, sums
from playtally.functions.time import timestamp_literal, to_micros, since_epoch
from playtally.operators.joins import union_by_name
from playtally.operators.lookup import join_lookup, store
from playtally.schema import PARTITION_COLUMNS
from playtally.sources.storage import Storage
from playtally.sources.table import Table

_METRIC_COLUMNS = [
    "erased_rows",
    "erased_listeners",
    "row_count",
    "anonymous_rows",
    "listeners",
]


def anonymise_inactive_users(
    lakes: Mapping[str, DataFrame], activity_df: DataFrame, cutoff: datetime, root: str
) -> DataFrame:
    """Write each of ``lakes`` to ``root/<name>`` with ``user_id`` set to null for inactive users.

    A user is inactive if ``activity_df`` has no play for them at or after ``cutoff``. All other
    data is unchanged. Their IDs are erased before writing, so they never reach any file under
    ``root``, including staging files. The caller is responsible for deleting the source lakes.
    Rerunning with the same ``root`` writes any lakes that an interrupted run left unwritten.

    Returns erasure counts and output counts per lake and partition date.
    """
    spark = activity_df.sparkSession
    cutoff_micros = str(to_micros(since_epoch(cutoff)))
    if Storage(spark, root).settle(f"{root}/_cutoff", cutoff_micros) != cutoff_micros:
        raise ValueError(
            f"{root} belongs to an erasure with another cut-off; use a new path"
        )
    recent_plays_df = activity_df.filter(col("event_time") >= timestamp_literal(cutoff))
    active_users = store(
        recent_plays_df.select("user_id").distinct().withColumn("active", lit(True))
    )

    reports = []
    for name, plays_df in lakes.items():
        identified_df = plays_df.filter("user_id IS NOT NULL")
        anonymous_df = plays_df.filter("user_id IS NULL")
        flagged_df = join_lookup(
            identified_df,
            active_users,
            ["user_id"],
            "left",
            spread=["song_id", "timestamp"],
        )
        anonymised_df = flagged_df.withColumn(
            "user_id", when(col("active"), col("user_id"))
        )
        target_table = Table(
            spark, f"{root}/{name}", plays_df.schema.toDDL(), PARTITION_COLUMNS
        )
        target_table.append(union_by_name(anonymous_df, anonymised_df), "erasure")

        daily_user_counts_df = identified_df.groupBy("date", "user_id").agg(
            row_count("erased_rows")
        )
        inactive_counts_df = join_lookup(
            daily_user_counts_df, active_users, ["user_id"], "left_anti"
        )
        erasure_stats_df = inactive_counts_df.withColumn("erased_listeners", lit(1))
        anonymous_count = count_if(col("user_id").isNull()).alias("anonymous_rows")
        target_stats_df = (
            target_table.read()
            .groupBy("date")
            .agg(row_count("row_count"), anonymous_count, listeners())
        )
        reports.append(
            union_by_name(erasure_stats_df, target_stats_df).withColumn(
                "lake", lit(name)
            )
        )
    return (
        union_by_name(*reports)
        .groupBy("lake", "date")
        .agg(*sums(*_METRIC_COLUMNS))
        .fillna(0, _METRIC_COLUMNS)
    )

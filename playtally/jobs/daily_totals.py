"""Incrementally maintain daily totals per song without rescanning the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from playtally.functions.measures import (
    completed_plays,
    row_count,
    sums,
    total_duration,
)
from playtally.functions.time import DAY, utc_midnight, utc_date
from playtally.operators.codec import decode_plays
from playtally.operators.joins import union_by_name
from playtally.sources.stores import with_arrival_date
from playtally.sources.table import Table
from playtally.sources.workspace import materialize

_SCHEMA = "date date, song_id string, plays bigint, completed_plays bigint, total_duration_ms bigint"
_MEASURES = ("plays", "completed_plays", "total_duration_ms")

_OFFSET_KEYS = ["arrival_date", "topic", "msg_partition"]
# Write-ahead log: a run's increments and offsets are saved in one commit before being applied.
_JOURNAL_SCHEMA = (
    f"{_SCHEMA}, arrival_date date, topic string, msg_partition int, last_offset bigint, "
    "messages bigint, run int, part string"
)


class DailyTotals:
    """Plays, completed plays and listening time per UTC date and song, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ["date"])
        self.journal = Table(
            spark, f"{self.table.path}/_journal", _JOURNAL_SCHEMA, ["run", "part"]
        )

    def seed(self, lake_df: DataFrame) -> None:
        """Load the initial totals from the lake's history. No-op if already seeded."""
        self.table.merge(_aggregate_daily_totals(lake_df), "seed", _merge_totals)

    def merge_arrivals(
        self, messages_df: DataFrame, first_day: date, last_day: date | None = None
    ) -> None:
        """Merge messages that arrived on or after ``first_day``, one day at a time, oldest first.

        The highest offset is tracked per arrival date and broker partition, so later runs add only
        newer messages, even for a partial day. Messages that appear below a committed offset are
        indistinguishable from those already counted and raise an error. Late-arriving plays count
        towards their event date, and only the affected date partitions are rewritten.
        """
        self.journal.recover()
        last_run_id = self.journal.last_number("run")
        self._apply(last_run_id)
        in_range_df = messages_df.filter(col("broker_time") >= utc_midnight(first_day))
        if last_day is not None:
            in_range_df = in_range_df.filter(
                col("broker_time") < utc_midnight(last_day + DAY)
            )
        committed_offsets_df = self.journal.read([(last_run_id, "marks")]).select(
            *_OFFSET_KEYS, "last_offset", "messages"
        )
        # With one row per day and broker partition, the offsets are small enough to auto-broadcast.
        with_offsets_df = with_arrival_date(in_range_df).join(
            committed_offsets_df.drop("messages"), _OFFSET_KEYS, "left"
        )
        is_new = coalesce(col("msg_offset") > col("last_offset"), lit(True))
        observed_offsets_df = with_offsets_df.groupBy(*_OFFSET_KEYS).agg(
            F.max("msg_offset").alias("last_offset"),
            count_if(is_new).alias("fresh"),
            count_if(~is_new).alias("known"),
        )
        offset_stats_df = materialize(
            union_by_name(committed_offsets_df, observed_offsets_df)
            .groupBy(*_OFFSET_KEYS)
            .agg(
                F.max("last_offset").alias("last_offset"),
                *sums("messages", "fresh", "known"),
            )
            .fillna(0, ["messages", "fresh", "known"])
        )
        if offset_violations := offset_stats_df.filter("known > messages").take(1):
            raise RuntimeError(
                f"messages have turned up below an applied offset: {offset_violations[0]}"
            )
        if offset_stats_df.filter("fresh > 0").isEmpty():
            return

        # A live topic may have grown since the offsets were read; defer the rest to the next run.
        end_offsets_df = offset_stats_df.select(
            *_OFFSET_KEYS, col("last_offset").alias("new_offset")
        )
        batch_df = (
            with_offsets_df.filter(is_new)
            .join(end_offsets_df, _OFFSET_KEYS)
            .filter("msg_offset <= new_offset")
        )
        increments_df = _aggregate_daily_totals(decode_plays(batch_df), "arrival_date")
        new_offsets_df = offset_stats_df.withColumn(
            "messages", col("messages") + col("fresh")
        )
        journal_parts = {"increments": increments_df, "marks": new_offsets_df}
        journal_entry_df = union_by_name(
            *[df.withColumn("part", lit(part)) for part, df in journal_parts.items()]
        )
        self.journal.append(
            journal_entry_df.withColumn("run", lit(last_run_id + 1)),
            f"run-{last_run_id + 1}",
        )
        self._apply(last_run_id + 1)

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply(self, run_id: int) -> None:
        """Merge a run's increments from the journal, skipping any already applied."""
        increments_df = self.journal.read([(run_id, "increments")])
        for (arrival_date,) in sorted(
            increments_df.select("arrival_date").distinct().collect()
        ):
            daily_increment_df = increments_df.filter(
                col("arrival_date") == arrival_date
            )
            # The run ID followed by the date ordinal gives monotonically increasing commit IDs.
            self.table.merge(
                daily_increment_df,
                f"arrivals-{run_id}{arrival_date.toordinal():07}",
                _merge_totals,
            )


def _aggregate_daily_totals(plays_df: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        plays_df.filter("song_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(utc_date("event_time").alias("date"), "song_id", *extra_keys)
        .agg(row_count(), completed_plays(), total_duration())
        .fillna(0, ["total_duration_ms"])
    )


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "song_id").agg(*sums(*_MEASURES))

"""Live trending counts computed with stateful streaming aggregations."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.sketches import distinct_sketch
from playtally.functions.time import utc_date, utc_hour
from playtally.operators import trending
from playtally.operators.trending import (
    LEADERBOARD_SIZE,
    ALLOWED_LATENESS,
    WINDOW_DURATION,
    compute_window_counts,
)
from playtally.schema import PARTITION_COLUMNS
from playtally.sources.live_table import VersionedTable
from playtally.sources.table import SnapshotStore, batch_commit_id
from playtally.sources.topics import CATCH_UP_CONFIG, Intake
from playtally.streaming.ledger import MergeOnReadTable, make_max_combiner
from playtally.streaming.view import LiveView

log = logging.getLogger(__name__)

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_SONG_COUNT_SCHEMA = "song_id string, title string, artist string, play_count bigint"
_LEADERBOARD_SCHEMA = f"rank int, {WINDOW_SCHEMA}, {_SONG_COUNT_SCHEMA}"


def open_daily_window_table(
    spark: SparkSession, path: str, data_schema: str
) -> VersionedTable:
    """Open a window table partitioned by date, for mostly append-only results."""
    return VersionedTable(
        spark, path, f"{WINDOW_SCHEMA}, {data_schema}, date date", ["date"]
    )


def with_date_partition(windows: DataFrame) -> DataFrame:
    """Add the partition column used by ``open_daily_window_table``."""
    return windows.withColumn("date", utc_date("window_start"))


def open_hourly_window_table(
    spark: SparkSession, path: str, data_schema: str
) -> VersionedTable:
    """Open a window table partitioned by hour, for results that every batch reads or rewrites."""
    schema = f"{WINDOW_SCHEMA}, {data_schema}, date date, hour int"
    return VersionedTable(spark, path, schema, PARTITION_COLUMNS)


def with_hour_partition(windows: DataFrame) -> DataFrame:
    """Add the partition columns used by ``open_hourly_window_table``."""
    return with_date_partition(windows).withColumn("hour", utc_hour("window_start"))


class RunningCounts(LiveView):
    """Publishes all counts per window and song after each micro-batch, highest first.

    Late plays are always counted, so window state is never evicted. If full snapshots are too
    expensive, ``Leaderboard`` writes only the changes and ``ClosedWindows`` bounds the state.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = WINDOW_DURATION
    ):
        super().__init__(spark, path)
        self.window = window
        self.counts = SnapshotStore(
            spark, path, f"{WINDOW_SCHEMA}, {_SONG_COUNT_SCHEMA}"
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return compute_window_counts(plays, self.window)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.publish(batch_df.orderBy(*trending.leaderboard_order()), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


class IncrementalCounts(LiveView):
    """Keeps windowed counts in the state store and writes those that change in each micro-batch."""

    output_mode = "update"
    columns = _SONG_COUNT_SCHEMA
    measures: tuple[str, ...] = ("play_count",)

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = WINDOW_DURATION
    ):
        super().__init__(spark, path)
        self.window = window
        table = open_daily_window_table(spark, f"{self.path}/counts", self.columns)
        self.counts = MergeOnReadTable(table, make_max_combiner(*self.measures))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(with_date_partition(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop("date")


class Leaderboard(IncrementalCounts):
    """Maintains counts per window and song, and prints the top N after each micro-batch.

    Counts only increase, so the new leaderboard needs only the previous one and the updated counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = WINDOW_DURATION,
        size: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, path, window)
        self.size = size
        self.board = SnapshotStore(spark, f"{self.path}/board", _LEADERBOARD_SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return compute_window_counts(plays, self.window)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        batch_top_n = trending.build_leaderboard(batch_df, self.size)
        self.board.publish(
            trending.build_leaderboard(
                _merge_leaderboards(batch_top_n, self.board), self.size
            ),
            batch_id,
        )

    def after_trigger(self) -> None:
        self.board.read().orderBy("rank").show(self.size, truncate=False)


class OnTimeCounts(IncrementalCounts):
    """Counts the plays that reached the broker within their window's allowed lateness."""

    def prepare(self, plays: DataFrame) -> DataFrame:
        return compute_window_counts(
            plays.filter(trending.is_on_time(self.window)), self.window
        )


class WindowListeners(IncrementalCounts):
    """Counts plays per window and song, estimating distinct listeners with a bounded HLL sketch."""

    columns = "song_id string, play_count bigint, approx_listeners bigint"
    measures = ("play_count", "approx_listeners")

    def prepare(self, plays: DataFrame) -> DataFrame:
        approx_listeners = hll_sketch_estimate(distinct_sketch("user_id")).alias(
            "approx_listeners"
        )
        return _count_by_song_id(plays, self.window, approx_listeners)


class SongWindows(LiveView):
    """Maintains each song's count and last play per window in a table that is always readable.

    Updated counts are upserted after each micro-batch. The table is partitioned by hour, and only
    partitions containing updated windows are rewritten.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = WINDOW_DURATION
    ):
        super().__init__(spark, path)
        self.window = window
        data_schema = "song_id string, play_count bigint, last_play timestamp"
        self.counts = open_hourly_window_table(spark, path, data_schema)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return _count_by_song_id(
            plays, self.window, F.max("event_time").alias("last_play")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(
            with_hour_partition(batch_df),
            batch_commit_id(batch_id),
            ["window_start", "song_id"],
        )

    def read(self) -> DataFrame:
        return self.counts.read().drop(*PARTITION_COLUMNS)


class TrendingNow(LiveView):
    """Publishes the latest window's leaderboard after each micro-batch.

    Once a play arrives for a later window, earlier windows can never be the latest again. A
    zero-delay watermark therefore drops nothing relevant and limits state to about one window.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = WINDOW_DURATION,
        size: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, path)
        self.window = window
        self.size = size
        self.board = SnapshotStore(spark, path, _LEADERBOARD_SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return compute_window_counts(plays, self.window, lateness=timedelta(0))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = _merge_leaderboards(
            trending.build_latest_leaderboard(batch_df, self.size), self.board
        )
        self.board.publish(
            trending.build_latest_leaderboard(candidates, self.size), batch_id
        )

    def read(self) -> DataFrame:
        return self.board.read()


class ClosedWindows(LiveView):
    """Appends each window's final counts when the watermark closes it and its state is evicted.

    Late data for a closed window is dropped. Spark aggregates a micro-batch before dropping it, so
    the loss is reported in aggregated rows (one per batch, window and song), not individual plays.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = WINDOW_DURATION,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, path)
        self.window = window
        self.lateness = lateness
        self.counts = open_daily_window_table(spark, path, _SONG_COUNT_SCHEMA)
        self._query: StreamingQuery | None = None
        self._dropped: dict[int, int] = {}

    def prepare(self, plays: DataFrame) -> DataFrame:
        return compute_window_counts(plays, self.window, lateness=self.lateness)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(with_date_partition(batch_df), batch_commit_id(batch_id))

    def read(self) -> DataFrame:
        return self.counts.read().drop("date")

    def start(
        self, messages: DataFrame, consumer_config: Intake = CATCH_UP_CONFIG
    ) -> StreamingQuery:
        self._query = super().start(messages, consumer_config)
        return self._query

    def after_trigger(self) -> None:
        self.dropped_as_late()

    def dropped_as_late(self) -> int:
        """Return how many late aggregated rows this run's completed batches dropped.

        Newly observed drops are logged.
        """
        for progress in self._query.recentProgress if self._query else []:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if num_dropped and progress.batchId not in self._dropped:
                self._dropped[progress.batchId] = num_dropped
                log.warning(
                    "trigger %d dropped %d late counts", progress.batchId, num_dropped
                )
        return sum(self._dropped.values())


def _count_by_song_id(
    plays: DataFrame, window: timedelta, measure: Column
) -> DataFrame:
    """Compute counts and ``measure`` per window and ``song_id``, ignoring title variations."""
    return compute_window_counts(
        plays.filter("song_id IS NOT NULL"), window, ["song_id"], [measure]
    )


def _merge_leaderboards(
    batch_top_n: DataFrame, leaderboard: SnapshotStore
) -> DataFrame:
    """Merge two leaderboards, keeping each entry's highest (and therefore latest) count."""
    return make_max_combiner("play_count")(
        batch_top_n.unionByName(leaderboard.read()).drop("rank")
    )

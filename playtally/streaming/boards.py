"""Live alerts and leaderboards derived from adjacent windows or catalog lookups.

Late plays are always counted, so no watermark can bound the streaming state. Persisted counts
serve as the state instead: hours with no new plays stay in storage and are not reprocessed.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from playtally.functions.measures import total_duration
from playtally.functions.time import HOUR, add_duration, time_bucket_start
from playtally.operators import trending
from playtally.operators.ranking import desc_with_tie_breaks, top_n_per_group
from playtally.operators.trending import WINDOW_DURATION, compute_window_counts
from playtally.schema import PARTITION_COLUMNS
from playtally.sources.table import batch_commit_id
from playtally.streaming.ledger import MergeOnReadTable, make_sum_combiner
from playtally.streaming.trending import (
    with_hour_partition,
    with_date_partition,
    open_hourly_window_table,
    open_daily_window_table,
)
from playtally.streaming.view import LiveView

_WINDOWS_PER_HOUR = HOUR // WINDOW_DURATION
_SONG_COUNT = "song_id string, play_count bigint"


class ViralAlerts(LiveView):
    """Alerts for windows in which a song's play count surges relative to the previous hour.

    An updated count affects its own window and those in the following hour. Only these are
    re-evaluated, so a late play can raise or retract an alert.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        counts_table = open_hourly_window_table(
            spark, f"{self.path}/counts", _SONG_COUNT
        )
        self.counts = MergeOnReadTable(counts_table, make_sum_combiner("play_count"))
        self.alerts = open_hourly_window_table(
            spark,
            f"{self.path}/alerts",
            f"{_SONG_COUNT}, previous_hour_plays bigint, surge double",
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.filter("song_id IS NOT NULL").select(
            "song_id", "completed", "event_time"
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return with_hour_partition(compute_window_counts(df, keys=["song_id"]))

    def absorb(self, summary: DataFrame, batch_id: int) -> None:
        keys = ["window_start", "song_id"]
        self.counts.add(summary, batch_id)
        affected_windows = _shift_windows(
            summary.select(*keys), WINDOW_DURATION, range(_WINDOWS_PER_HOUR + 1)
        )
        adjacent_counts = _get_adjacent_counts(self.counts, summary, "song_id")
        alerts = trending.detect_surges(adjacent_counts).join(
            affected_windows, keys, "left_semi"
        )
        self.alerts.upsert(
            with_hour_partition(alerts),
            batch_commit_id(batch_id),
            keys,
            scope=affected_windows,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop(*PARTITION_COLUMNS)


class CountryBoards(LiveView):
    """Top songs per country over a one-hour window that slides every ten minutes.

    Each play is counted once, in its ten-minute pane. Only leaderboards whose window contains an
    updated count are re-ranked.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 3):
        super().__init__(spark, path)
        self.size = size
        counts_table = open_hourly_window_table(
            spark, f"{self.path}/counts", f"country string, {_SONG_COUNT}"
        )
        self.counts = MergeOnReadTable(counts_table, make_sum_combiner("play_count"))
        self.boards = open_hourly_window_table(
            spark, f"{self.path}/boards", f"country string, rank int, {_SONG_COUNT}"
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        valid_plays = plays.filter("country IS NOT NULL AND song_id IS NOT NULL")
        return valid_plays.select("country", "song_id", "completed", "event_time")

    def summarise(self, df: DataFrame) -> DataFrame:
        return with_hour_partition(
            compute_window_counts(df, keys=["country", "song_id"])
        )

    def absorb(self, summary: DataFrame, batch_id: int) -> None:
        keys = ["window_start", "country"]
        self.counts.add(summary, batch_id)
        affected_windows = _shift_windows(
            summary.select(*keys).distinct(), -WINDOW_DURATION, range(_WINDOWS_PER_HOUR)
        )
        panes = _get_adjacent_counts(self.counts, summary, "country")
        sliding_counts = trending.merge_panes(
            panes, HOUR, WINDOW_DURATION, ["country", "song_id"]
        )
        sort_order = desc_with_tie_breaks("play_count", "song_id")
        top_songs = top_n_per_group(
            sliding_counts.join(affected_windows, keys, "left_semi"),
            keys,
            sort_order,
            self.size,
        )
        self.boards.upsert(
            with_hour_partition(top_songs),
            batch_commit_id(batch_id),
            keys,
            scope=affected_windows,
        )

    def read(self) -> DataFrame:
        return self.boards.read().drop(*PARTITION_COLUMNS)


class ArtistCounts(LiveView):
    """Play counts and listening time per window and artist.

    Songs missing from the catalog are grouped under a null artist. Each micro-batch is aggregated
    by song before the catalog join, so a popular song is looked up only once per window.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        super().__init__(spark, path)
        self.artists = catalog.select("song_id", "artist")
        columns_ddl = "artist string, play_count bigint, total_duration_ms bigint"
        self.counts = MergeOnReadTable(
            open_daily_window_table(spark, path, columns_ddl),
            make_sum_combiner("play_count", "total_duration_ms"),
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.select("song_id", "completed", "duration_ms", "event_time")

    def summarise(self, df: DataFrame) -> DataFrame:
        song_counts = compute_window_counts(
            df, keys=["song_id"], measures=[total_duration()]
        )
        return with_date_partition(
            song_counts.join(self.artists, "song_id", "left").drop("song_id")
        )

    def absorb(self, summary: DataFrame, batch_id: int) -> None:
        self.counts.add(summary, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop("date")


def _shift_windows(
    windows: DataFrame, step: timedelta, steps: Iterable[int]
) -> DataFrame:
    """Explode each window into one row per ``n`` in ``steps``, shifted by ``n * step``."""
    shifted_starts = array(*[add_duration("window_start", n * step) for n in steps])
    return with_hour_partition(
        windows.withColumn("window_start", explode(shifted_starts))
    )


def _get_adjacent_counts(
    counts: MergeOnReadTable, updates: DataFrame, key: str
) -> DataFrame:
    """Read each ``key``'s counts for its hours in ``updates`` and the hour on either side."""
    hour_start = time_bucket_start("window_start", HOUR)
    updated_hours = updates.select(hour_start.alias("window_start"), key).distinct()
    required_hours = _shift_windows(updated_hours, HOUR, (-1, 0, 1))
    stored_counts = counts.table.read(counts.table.stored_folders_of(required_hours))
    return counts.combine(
        stored_counts.join(required_hours, [*PARTITION_COLUMNS, key], "left_semi")
    )

"""Live tables with one row per song."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    unix_seconds,
    when,
    xxhash64,
)

from playtally.functions.measures import row_count, sums
from playtally.functions.time import (
    parse_event_time,
    to_seconds,
    time_bucket_start,
    utc_date,
)
from playtally.operators.matching import anti_join_lake
from playtally.operators.trending import filter_countable_plays
from playtally.schema import (
    CATALOG_SCHEMA,
    EVENT_COLUMNS,
    PLAY_FIELDS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from playtally.sources.live_table import SEED_COMMIT_ID, VersionedTable
from playtally.sources.table import Table
from playtally.streaming.ledger import MergeOnReadTable
from playtally.streaming.view import LiveView

# Part of the storage layout. It does not limit parallelism: multiple tasks write a large bucket.
SONG_BUCKETS = 8


class DecayedPopularity(LiveView):
    """Maintains an exponentially decayed song score: a play's weight halves every ``half_life``.

    Weights are stored relative to an ``anchor`` time near the song's last play to avoid overflow
    and underflow. On read, they are decayed to the time of the latest play across all songs.
    """

    NEGLIGIBLE = 1e-300

    def __init__(
        self, spark: SparkSession, path: str, half_life: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, path)
        self.half_life = half_life
        schema = (
            "anchor timestamp, weight double, play_count bigint, last_play timestamp"
        )
        self.songs = MergeOnReadTable(
            _open_song_table(spark, path, f"song_id string, {schema}"), self._combine
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return (
            filter_countable_plays(plays)
            .filter("song_id IS NOT NULL")
            .select("song_id", "event_time")
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        anchored = df.withColumn(
            "anchor", time_bucket_start("event_time", 16 * self.half_life)
        )
        return anchored.groupBy("song_id", "anchor").agg(
            F.sum(self._fading("event_time", "anchor")).alias("weight"),
            row_count("play_count"),
            F.max("event_time").alias("last_play"),
            _song_bucket(),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.songs.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        stored = self.songs.table.read()
        songs = self._combine(stored).withColumn(
            "as_of", stored.agg(F.max("last_play")).scalar()
        )
        decayed_weight = col("weight") * self._fading("anchor", "as_of")
        score = (
            when(decayed_weight >= self.NEGLIGIBLE, decayed_weight)
            .otherwise(0.0)
            .alias("score")
        )
        return songs.select("song_id", score, "play_count", "last_play", "as_of")

    def _combine(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "newest", F.max("anchor").over(Window.partitionBy("song_id"))
        )
        return df.groupBy("song_id").agg(
            F.max("anchor").alias("anchor"),
            F.sum(col("weight") * self._fading("anchor", "newest")).alias("weight"),
            *sums("play_count"),
            F.max("last_play").alias("last_play"),
            _song_bucket(),
        )

    def _fading(self, start_col: str, end_col: str) -> Column:
        age_seconds = unix_seconds(end_col) - unix_seconds(start_col)
        return F.pow(lit(0.5), age_seconds / to_seconds(self.half_life))


class SongDirectory(LiveView):
    """Maintains the catalog with each song's last play, plus played songs missing from it.

    An unlisted song takes its title and artist from its latest play. That play's message position
    is stored as a tie-breaker, so the result does not depend on late data or batch order. Each
    micro-batch writes only its own songs, which are periodically compacted into the catalog.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        super().__init__(spark, path)
        self.catalog = catalog
        schema = (
            f"{CATALOG_SCHEMA}, listed boolean, last_play timestamp, {POSITION_SCHEMA}"
        )
        self.songs = MergeOnReadTable(
            _open_song_table(spark, path, schema), self.summarise
        )

    def seed(self) -> None:
        catalog_songs = self.catalog.select(
            "*", lit(True).alias("listed"), _song_bucket()
        )
        self.songs.table.replace(catalog_songs, SEED_COMMIT_ID)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.filter("song_id != '' AND event_time IS NOT NULL").select(
            "song_id",
            "title",
            "artist",
            lit(None).cast("int").alias("weight"),
            lit(False).alias("listed"),
            col("event_time").alias("last_play"),
            *POSITION_COLUMNS,
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        # Structs compare field by field: the catalog row takes precedence, then the latest play.
        entry = struct(
            "listed", "last_play", *POSITION_COLUMNS, "title", "artist", "weight"
        )
        latest = F.max(entry).withField("last_play", F.max("last_play")).alias("entry")
        return (
            df.groupBy("song_id")
            .agg(latest)
            .select("song_id", "entry.*", _song_bucket())
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.songs.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        columns = ["song_id", "title", "artist", "weight", "listed", "last_play"]
        return self.songs.read().select(*columns)


class ServingTotals(LiveView):
    """Maintains per-song totals of plays in the lake plus streamed plays not in the lake.

    The table is tied to one lake snapshot; create a new table when the lake changes. The snapshot
    is indexed once, with a digest per play, partitioned by the date of the play's own timestamp
    and sorted by that timestamp. A micro-batch probes only the index partitions and row groups
    for its plays and never scans the lake.
    """

    def __init__(self, spark: SparkSession, path: str, lake: DataFrame):
        super().__init__(spark, path)
        self.lake = lake.filter("song_id IS NOT NULL")
        schema = (
            "song_id string, cold_plays bigint, hot_plays bigint, last_play timestamp"
        )
        self.songs = MergeOnReadTable(
            _open_song_table(spark, path, schema), self._combine
        )
        index_schema = "timestamp string, digest binary, date date"
        self.index = Table(
            spark, f"{self.path}/_index", index_schema, ["date"], sort_by=["timestamp"]
        )

    def seed(self) -> None:
        self.songs.table.replace(
            self._per_song(self.lake, row_count("cold_plays")), SEED_COMMIT_ID
        )
        self.index.append(self._with_index_entry(self.lake), SEED_COMMIT_ID)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.filter("song_id IS NOT NULL").select(*EVENT_COLUMNS)

    def summarise(self, df: DataFrame) -> DataFrame:
        # The digest covers the remaining fields, and event_time already holds the parsed timestamp.
        grouped_plays = self._with_index_entry(df).groupBy(
            "song_id", "timestamp", "event_time", "digest"
        )
        return grouped_plays.agg(
            row_count("hot_plays"), utc_date("event_time").alias("date")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        archived = self.index.read(self.index.stored_folders_of(batch_df))
        new_plays = anti_join_lake(batch_df, archived, ["digest"])
        self.songs.add(self._per_song(new_plays, *sums("hot_plays")), batch_id)

    def read(self) -> DataFrame:
        total = (col("cold_plays") + col("hot_plays")).alias("total_plays")
        return self.songs.read().select(
            "song_id", "cold_plays", "hot_plays", total, "last_play"
        )

    @staticmethod
    def _with_index_entry(plays: DataFrame) -> DataFrame:
        digest = unhex(substring(sha2(to_json(struct(*PLAY_FIELDS)), 256), 1, 32))
        event_date = utc_date(parse_event_time(col("timestamp")))
        return plays.withColumns({"digest": digest, "date": event_date})

    @staticmethod
    def _per_song(plays: DataFrame, count_expr: Column) -> DataFrame:
        last_play = F.max("event_time").alias("last_play")
        return plays.groupBy("song_id").agg(count_expr, last_play, _song_bucket())

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        count_cols = ["cold_plays", "hot_plays"]
        last_play = F.max("last_play").alias("last_play")
        return (
            df.groupBy("song_id")
            .agg(*sums(*count_cols), last_play, _song_bucket())
            .fillna(0, count_cols)
        )


def _open_song_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    return VersionedTable(spark, path, f"{schema}, bucket int", ["bucket"])


def _song_bucket() -> Column:
    return pmod(xxhash64("song_id"), lit(SONG_BUCKETS)).cast("int").alias("bucket")

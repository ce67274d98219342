"""End-to-end hot and cold layer jobs: publishing, streaming and batch reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.functions.measures import row_count
from playtally.jobs.cold_layer import run_cold_layer
from playtally.operators import codec, trending
from playtally.operators.charts import SONG_NAME_COLUMNS
from playtally.operators.joins import join_null_safe
from playtally.schema import EVENT_COLUMNS, PLAY_FIELDS, POSITION_COLUMNS
from playtally.sources import dataset
from playtally.sources.lake import read_lake
from playtally.sources.topics import CATCH_UP_CONFIG, FileTopic
from playtally.sources.workspace import make_output_path
from playtally.streaming.archive import archive_plays, get_checkpoint_path
from playtally.streaming.control import supervise_queries
from playtally.streaming.hot_layer import run_hot_layer
from playtally.streaming.songs import ServingTotals
from playtally.streaming.trending import OnTimeCounts


def decode_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into typed plays with their topic positions; unparseable values are null."""
    plays = codec.decode_plays(dataset.play_messages(spark, data_dir))
    return plays.select(*POSITION_COLUMNS, *EVENT_COLUMNS)


def publish_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unsent plays to a file-based topic and return each message with its decoded play."""
    topic = _publish_unsent(spark, data_dir, make_output_path(spark, "published"))
    string_columns = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return codec.decode_plays(topic.read()).select(
        "topic", *string_columns, *PLAY_FIELDS
    )


def hot_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot layer over all messages; return the final leaderboard and archived row count."""
    output_dir = make_output_path(spark, "hot-layer")
    lake_path = f"{output_dir}/lake"
    live_view = run_hot_layer(
        dataset.open_recorded_source(spark, data_dir),
        lake_path,
        f"{output_dir}/trending",
        CATCH_UP_CONFIG,
    )
    archived_count = read_lake(spark, lake_path).agg(row_count()).scalar()
    return live_view.board.read().withColumn("archived_rows", archived_count)


def cold_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cold layer batch report: total plays, unique songs and the all-time top five."""
    return run_cold_layer(spark, dataset.lake_path(data_dir))


def publish_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsent plays through both layers; join the lake's top five to their streaming counts."""
    output_dir = make_output_path(spark, "both-layers")
    lake_path = f"{output_dir}/lake"
    topic = _publish_unsent(spark, data_dir, f"{output_dir}/topics")
    live_view = run_hot_layer(
        topic, lake_path, f"{output_dir}/trending", CATCH_UP_CONFIG
    )
    hot_counts = (
        live_view.read()
        .groupBy(*SONG_NAME_COLUMNS)
        .agg(F.sum("play_count").alias("hot_plays"))
    )
    return (
        join_null_safe(
            run_cold_layer(spark, lake_path), hot_counts, SONG_NAME_COLUMNS, "left"
        )
        .fillna(0, ["hot_plays"])
        .select(
            "rank",
            *SONG_NAME_COLUMNS,
            "play_count",
            "hot_plays",
            "total_plays",
            "unique_songs",
        )
    )


def hot_cold_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where streaming counts with a lateness limit differ from batch lake counts."""
    output_dir = make_output_path(spark, "reconciliation")
    lake_path = f"{output_dir}/lake"
    hot_counts = OnTimeCounts(spark, f"{output_dir}/trending")
    messages = dataset.open_recorded_source(spark, data_dir).subscribe(
        CATCH_UP_CONFIG, get_checkpoint_path(lake_path)
    )
    supervise_queries(
        lambda: archive_plays(messages, lake_path), lambda: hot_counts.start(messages)
    )
    return trending.reconcile_window_counts(
        hot_counts.read(), trending.compute_window_counts(read_lake(spark, lake_path))
    )


def serving_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current play totals per song from the lake plus messages not yet archived."""
    archived_plays = dataset.song_plays(spark, data_dir)
    totals = ServingTotals(
        spark, make_output_path(spark, "song-totals"), archived_plays
    )
    return totals.catch_up(dataset.open_recorded_source(spark, data_dir))


def _publish_unsent(spark: SparkSession, data_dir: str, root: str) -> FileTopic:
    topic = FileTopic(spark, root)
    topic.publish(codec.encode_plays(dataset.unsent_plays(spark, data_dir)))
    return topic

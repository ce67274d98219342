"""Readers for the five tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from playtally.schema import CATALOG_SCHEMA, PLAY_SCHEMA
from playtally.sources.lake import read_lake
from playtally.sources.topics import RecordedSource


def lake_path(data_dir: str) -> str:
    return f"{data_dir}/song_plays.parquet"


def song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived plays from the lake."""
    return read_lake(spark, lake_path(data_dir))


def legacy_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy lake files, parsing their string event times into timestamps."""
    return read_lake(spark, f"{data_dir}/legacy_plays.parquet")


def read_raw_legacy_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy lake files as stored, leaving event times as strings."""
    return spark.read.parquet(f"{data_dir}/legacy_plays.parquet")


def unsent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read producer-side plays whose delivery was never acknowledged."""
    return spark.read.schema(PLAY_SCHEMA).parquet(f"{data_dir}/unsent_plays.parquet")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song catalogue, which has one row per ``song_id``."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{data_dir}/song_catalog.parquet")


def open_recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Open the topic's retained messages as a streaming source."""
    return RecordedSource(spark, f"{data_dir}/play_messages.parquet")


def play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages as a batch DataFrame."""
    return open_recorded_source(spark, data_dir).read()

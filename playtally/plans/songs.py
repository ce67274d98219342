"""Song engagement, song relationships and catalogue reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import flow, identity, lake_audits, similarity, summary
from playtally.sources.dataset import open_recorded_source, song_catalog, song_plays
from playtally.sources.workspace import make_output_path
from playtally.streaming.songs import SongDirectory


def song_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion, listening time and repeat listener metrics per song."""
    return summary.song_engagement(song_plays(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played immediately after each song."""
    return flow.get_top_next_songs(song_plays(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the song transition graph."""
    return flow.compute_song_pagerank(song_plays(spark, data_dir))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song pairs with at least three shared listeners and 20% audience overlap."""
    return similarity.find_similar_songs(song_plays(spark, data_dir))


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group song IDs that refer to the same recording."""
    return identity.resolve_song_identities(song_plays(spark, data_dir))


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncatalogued songs, unplayed songs and spelling variants that split chart counts."""
    catalog = song_catalog(spark, data_dir)
    return lake_audits.find_catalog_mismatches(song_plays(spark, data_dir), catalog)


def catalog_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new songs and each song's latest play from the stream into the catalogue."""
    songs = SongDirectory(
        spark, make_output_path(spark, "songs"), song_catalog(spark, data_dir)
    )
    return songs.catch_up(open_recorded_source(spark, data_dir))

"""Entity resolution for song ids that refer to the same recording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, struct, trim

from playtally.functions.measures import row_count, sums
from playtally.operators.graphs import connected_components
from playtally.operators.skew import with_group_aggregate
from playtally.sources.workspace import materialize


def resolve_song_identities(plays: DataFrame) -> DataFrame:
    """Group song ids that are linked, directly or transitively, by a shared name.

    A name is the trimmed, lowercased title and artist. Each id is linked only to the minimum id
    for each of its names, which yields the same connected components as linking all pairs.
    """
    normalized_name = struct(
        *[lower(trim(col)).alias(col) for col in ("title", "artist")]
    )
    variants = (
        plays.filter("song_id != ''")
        .groupBy("song_id", "title", "artist")
        .agg(row_count())
    )
    song_names = materialize(
        variants.select("song_id", normalized_name.alias("name"), "plays")
    )

    valid_names = song_names.filter("name.title != '' AND name.artist != ''").drop(
        "plays"
    )
    edges = with_group_aggregate(
        valid_names, "name", F.min, "song_id", "least_id"
    ).drop("name")
    components = connected_components(edges).withColumnRenamed("node", "song_id")
    members = materialize(
        song_names.groupBy("song_id")
        .agg(*sums("plays"))
        .join(components, "song_id", "left")
        .select("song_id", coalesce("root", "song_id").alias("group_id"), "plays")
    )
    group_totals = members.groupBy("group_id").agg(
        row_count("group_size"), F.sum("plays").alias("group_plays")
    )
    return members.join(materialize(group_totals), "group_id").select(
        "song_id", "group_id", "group_size", "group_plays"
    )

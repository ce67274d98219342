"""Monthly artist reports, using the catalog's artist name where available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc

from playtally.functions.measures import listeners, row_count, sums
from playtally.functions.time import utc_month
from playtally.operators.charts import CHART_SIZE
from playtally.operators.ranking import desc_with_tie_breaks, top_n_per_group
from playtally.schema import MIN_PLAY_DURATION_MS
from playtally.sources.workspace import materialize


def attribute_plays_to_artists(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count monthly plays per listener and song, and attribute them to an artist.

    Plays are aggregated before the catalog join. The join has no hint: Spark broadcasts the
    catalog if it is under the threshold, and otherwise splits partitions skewed by hit songs.
    """
    return (
        plays.filter("event_time IS NOT NULL")
        .groupBy(
            utc_month("event_time").alias("month_start"), "song_id", "artist", "user_id"
        )
        .agg(row_count())
        .join(
            catalog.select("song_id", col("artist").alias("official")),
            "song_id",
            "left",
        )
        .withColumn("artist", coalesce("official", "artist"))
        .filter("artist IS NOT NULL")
        .drop("official")
    )


def monthly_artist_chart(
    plays: DataFrame, catalog: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return each month's top artists by listener count."""
    artists = (
        attribute_plays_to_artists(plays, catalog)
        .groupBy("month_start", "artist")
        .agg(listeners(), count_distinct("song_id").alias("songs"), *sums("plays"))
    )
    order = [desc("listeners"), *desc_with_tie_breaks("plays", "artist")]
    return top_n_per_group(artists, ["month_start"], order, size).select(
        "month_start", "rank", "artist", "listeners", "songs", "plays"
    )


def payout_shares(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each artist's monthly royalty share under the pro-rata and user-centric models.

    ``play_share`` weights all plays equally. ``listener_share`` weights all listeners equally and
    splits each one's share across their plays, so nonstop streaming adds no weight. A play is
    eligible if it has a listener and lasted at least 30 seconds.
    """
    eligible_plays = plays.filter(
        col("user_id").isNotNull() & (col("duration_ms") >= MIN_PLAY_DURATION_MS)
    )
    account_keys = ["month_start", "user_id"]
    attributed_plays = materialize(
        attribute_plays_to_artists(eligible_plays, catalog).drop("song_id")
    )
    account_totals = materialize(
        attributed_plays.groupBy(*account_keys).agg(
            F.sum("plays").alias("account_plays")
        )
    )
    monthly_totals = account_totals.groupBy("month_start").agg(
        row_count("month_listeners"), F.sum("account_plays").alias("month_plays")
    )
    return (
        attributed_plays.join(account_totals, account_keys)
        .groupBy("month_start", "artist")
        .agg(*sums("plays"), F.sum(col("plays") / col("account_plays")).alias("parts"))
        .join(monthly_totals, "month_start")
        .select(
            "month_start",
            "artist",
            "plays",
            (col("plays") / col("month_plays")).alias("play_share"),
            (col("parts") / col("month_listeners")).alias("listener_share"),
        )
    )

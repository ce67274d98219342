"""Incremental sessionization of plays that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.time import utc_date
from playtally.operators.audience import filter_identified_plays
from playtally.operators.sessions import SESSION_GAP, merge_spans, aggregate_slot_spans
from playtally.sources.live_table import VersionedTable
from playtally.streaming.ledger import MergeOnReadTable
from playtally.streaming.view import LiveView

_SESSION_FRAGMENT_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, "
    "plays bigint, completed_plays bigint, date date"
)


class LiveSessions(LiveView):
    """Maintains listening sessions that arbitrarily late plays can extend or merge.

    Sessions are stored as fragments split at midnight, so a play updates only its own date
    partition, even if its session spans weeks. Fragments are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, path)
        self.gap = gap
        table = VersionedTable(spark, path, _SESSION_FRAGMENT_SCHEMA, ["date"])
        self.pieces = MergeOnReadTable(
            table, lambda df: merge_spans(df, ["user_id", "date"], gap)
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        event_date = utc_date("event_time").alias("date")
        return filter_identified_plays(plays).select(
            "user_id", "event_time", "completed", "duration_ms", event_date
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return aggregate_slot_spans(df, ["user_id", "date"], self.gap).drop(
            "slot", "total_duration_ms"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pieces.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return merge_spans(self.pieces.table.read(), ["user_id"], self.gap)

"""Streaming ingestion of plays with validation or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.operators.codec import ACCEPTED, is_accepted, drop_accepted_payloads
from playtally.operators.matching import anti_join_lake
from playtally.schema import (
    EVENT_COLUMNS,
    PARTITION_COLUMNS,
    LAKE_SCHEMA,
    POSITION_COLUMNS,
)
from playtally.sources.lake import with_partition_columns
from playtally.sources.stores import (
    open_quarantine_table,
    open_validated_lake,
    with_arrival_date,
)
from playtally.sources.table import Table, batch_commit_id
from playtally.streaming.view import LiveView


class ValidatedIngest(LiveView):
    """Writes valid plays to the lake and quarantines other messages with their rejection reason.

    One query feeds both tables, so each message is decoded once and lands in exactly one of them.
    """

    def __init__(self, spark: SparkSession, lake: str, quarantine: str):
        super().__init__(spark, lake)
        self.lake = open_validated_lake(spark, lake)
        self.quarantine = open_quarantine_table(spark, quarantine)
        self.outputs.append(self.quarantine.path)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return drop_accepted_payloads(plays)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.append(
            with_partition_columns(batch_df.filter(is_accepted())),
            batch_commit_id(batch_id),
        )
        self.quarantine.append(
            with_arrival_date(batch_df.filter(~is_accepted())),
            batch_commit_id(batch_id),
        )

    def read(self) -> DataFrame:
        """Return each message's validation outcome from the lake and quarantine tables."""
        columns = [*POSITION_COLUMNS, "outcome", "song_id", "event_time"]
        accepted = self.lake.read().withColumn("outcome", lit(ACCEPTED))
        return accepted.select(*columns).unionByName(
            self.quarantine.read().select(*columns)
        )


class DistinctPlays(LiveView):
    """Writes each play to the lake once, no matter how late a duplicate arrives.

    A retry has the same event time as the original and so maps to the same partition. Each
    micro-batch is therefore deduplicated against only the partitions it touches, with no executor
    state. It reads only the row groups near its timestamps and shuffles only candidate matches.
    """

    def __init__(self, spark: SparkSession, lake: str):
        super().__init__(spark, lake)
        self.lake = Table(
            spark, lake, LAKE_SCHEMA, PARTITION_COLUMNS, sort_by=["timestamp"]
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.filter("song_id IS NOT NULL AND event_time IS NOT NULL").select(
            *EVENT_COLUMNS
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return with_partition_columns(df.distinct())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lake.has(batch_commit_id(batch_id)):
            partitions = self.lake.stored_folders_of(batch_df)
            new_plays = (
                anti_join_lake(batch_df, self.lake.read(partitions))
                if partitions
                else batch_df
            )
            self.lake.append(new_plays, batch_commit_id(batch_id))

    def read(self) -> DataFrame:
        return self.lake.read().select(*EVENT_COLUMNS)

"""Base class for materialized views maintained from the message stream."""

import logging
import threading
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.codec import decode_plays
from playtally.session import (
    SKEW_SETTINGS,
    STATE_SETTINGS,
    get_unset_settings,
    overriding,
)
from playtally.sources.storage import Storage
from playtally.sources.topics import CATCH_UP_CONFIG, Intake, Source
from playtally.sources.workspace import cached
from playtally.streaming.archive import get_checkpoint_path
from playtally.streaming.control import supervise_queries

log = logging.getLogger(__name__)


class LiveView(ABC):
    """A materialized view stored under ``path`` and updated after each micro-batch.

    The checkpoint is also stored under ``path``. Each change is committed under its batch ID, so
    writes are idempotent when Spark replays a batch after a restart.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.checkpoint = get_checkpoint_path(path)
        self.outputs = [self.path]

    def seed(self) -> None:
        """Write the view's initial contents before the first batch, unless already written."""

    @abstractmethod
    def prepare(self, plays: DataFrame) -> DataFrame:
        """Transform the stream of decoded messages into the rows passed to ``foreachBatch``."""

    def summarise(self, df: DataFrame) -> DataFrame:
        """Reduce one micro-batch, as a static DataFrame, to the rows needed to update the view."""
        return df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, as returned by ``summarise``, to the stored view."""

    def after_trigger(self) -> None:
        """Hook called after every micro-batch, whether or not it changed the view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's contents as of the latest micro-batch."""

    def start(
        self, messages: DataFrame, consumer_config: Intake = CATCH_UP_CONFIG
    ) -> StreamingQuery:
        """Start the streaming query on ``messages``, resuming from the checkpoint if one exists."""
        self._own_outputs()
        self.seed()
        writer = (
            self.prepare(decode_plays(messages))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_trigger)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**consumer_config.trigger)
        )
        with overriding(self.spark, get_unset_settings(self.spark, STATE_SETTINGS)):
            return writer.start()

    def follow(
        self,
        source: Source,
        consumer_config: Intake = CATCH_UP_CONFIG,
        stop: threading.Event | None = None,
    ) -> None:
        """Consume messages from ``source`` until the query finishes or ``stop`` is set."""
        supervise_queries(
            lambda: self.start(
                source.subscribe(consumer_config, self.checkpoint), consumer_config
            ),
            stop=stop,
        )

    def catch_up(self, source: Source) -> DataFrame:
        """Process all available messages in ``source``, stop, and return the view's contents."""
        self.follow(source)
        return self.read()

    def _own_outputs(self) -> None:
        """Refuse the outputs of another checkpoint: new triggers would pass for repeats there."""
        storage = Storage(self.spark, self.checkpoint)
        owner_id = storage.settle(f"{self.checkpoint}/owner", uuid.uuid4().hex)
        for path in self.outputs:
            if Storage(self.spark, path).settle(f"{path}/_owner", owner_id) != owner_id:
                raise ValueError(
                    f"{path} was written from another checkpoint; use a new path"
                )

    def _on_trigger(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables AQE, but the batch operations here need it to handle skew.
        with overriding(batch_df.sparkSession, SKEW_SETTINGS), cached(
            self.summarise(batch_df)
        ) as summary:
            # count() evaluates every partition, which makes Spark commit its state, even for a
            # replayed batch whose output has already been written.
            if num_rows := summary.count():
                self.absorb(summary, batch_id)
            log.info("trigger %d brought %d rows to %s", batch_id, num_rows, self.path)
            self.after_trigger()

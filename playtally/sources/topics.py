"""Message sources and sinks: Kafka topics, file-backed topics and Parquet recordings.

All three share the same message schema, so every job can run on any of them.
"""

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playtally.schema import DEFAULT_TOPIC, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from playtally.sources.storage import Storage
from playtally.sources.table import create_empty_df

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_FILE = 1_000_000

# Bounds the micro-batch size for a file backlog when no message limit is set.
_MAX_BYTES_PER_TRIGGER = 256 * 2**30


@dataclass(frozen=True)
class Intake:
    """Settings that control how a job consumes messages.

    ``start`` applies only to the first run; later runs resume from the checkpoint. A job with an
    ``interval`` runs until stopped; without one it processes the available messages and exits.
    Only Kafka reliably detects data loss. A file stream skips files deleted before their trigger
    starts, regardless of ``tolerate_loss``. A source that cannot honor ``start`` or
    ``max_messages`` raises ``UnkeptIntake`` rather than falling back.
    """

    start: str = "latest"
    interval: str | None = None
    max_messages: int | None = None
    tolerate_loss: bool = False

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', got {self.start!r}"
            )
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError(f"max_messages must be positive, got {self.max_messages}")

    @property
    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


class UnkeptIntake(ValueError):
    """Raised when a consumer setting, such as the start or message limit, cannot be honored."""


# Presets for the live service and for processing a backlog.
LIVE_CONFIG = Intake(interval="30 seconds", max_messages=1000, tolerate_loss=True)
CATCH_UP_CONFIG = Intake(start="earliest")


class Source(Protocol):
    """Interface for reading messages as a batch or a stream."""

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch."""

    def subscribe(self, config: Intake, checkpoint: str) -> DataFrame:
        """Return the message stream for the consumer that tracks its progress in ``checkpoint``."""


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are additional ``kafka.*`` client settings, such as those for TLS, SASL or batching.
    """

    # Messages are keyed by song, so a popular song skews its partition. Partitions are split into
    # offset ranges of at most this many messages, with enough ranges to use all cores.
    MESSAGES_PER_TASK = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.servers = servers
        self.name = name
        self.options = dict(options or {})
        if invalid_keys := [
            key for key in self.options if not key.startswith("kafka.")
        ]:
            raise ValueError(
                f"client settings start with 'kafka.', unlike {invalid_keys}"
            )

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.consumer_options(CATCH_UP_CONFIG)
        )
        return self.from_records(reader.load())

    def subscribe(self, config: Intake, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(config)
        )
        return self.from_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value`` from the executors with at-least-once delivery."""
        self.to_records(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def consumer_options(self, config: Intake) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": config.start,
            "failOnDataLoss": str(not config.tolerate_loss).lower(),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(self.MESSAGES_PER_TASK),
        }
        if config.max_messages:
            options["maxOffsetsPerTrigger"] = str(config.max_messages)
        return options | self.options

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Rename the connector's columns so its ``timestamp`` does not collide with a play's."""
        column_mapping = {
            "partition": "msg_partition",
            "offset": "msg_offset",
            "key": "msg_key",
            "value": "msg_value",
            "timestamp": "broker_time",
            "timestampType": "timestamp_type",
        }
        return records.withColumnsRenamed(column_mapping).select(*MESSAGE_COLUMNS)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )


class FileTopic:
    """A topic stored as numbered Parquet directories (deliveries) under ``root/name``.

    Each delivery is committed by a single rename, so consumers never see a partial one. Only one
    publisher may write at a time. Consumers read whole files, so the topic persists a per-file
    message limit: the first publisher's ``messages_per_file``, or the ``max_messages`` of a
    consumer that subscribed earlier.
    """

    _DIGITS = 9

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = DEFAULT_TOPIC,
        messages_per_file: int = MESSAGES_PER_FILE,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.messages_per_file = messages_per_file
        self._storage = Storage(spark, self.path)

    def publish(self, messages: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value``, assigning a partition, offset and broker time."""
        # The low 33 bits of the ID are the row index within a task; the delivery ID goes above them.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        metadata_cols = {
            "topic": lit(self.name),
            "msg_partition": spark_partition_id(),
            "msg_offset": row_index + self._next_delivery() * 2**33,
            "broker_time": current_timestamp(),
            "timestamp_type": lit(1),
        }
        self.deliver(messages.withColumns(metadata_cols))

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and broker times."""
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        writer = messages.select(*MESSAGE_COLUMNS).write
        max_file_messages = min(
            self.messages_per_file, self._largest_file(self.messages_per_file)
        )
        writer.option("maxRecordsPerFile", max_file_messages).parquet(staging_dir)
        self._storage.move(
            staging_dir, f"{self.path}/{self._next_delivery():0{self._DIGITS}}"
        )

    def read(self) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in self._deliveries()]
        if not paths:
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def subscribe(self, config: Intake, checkpoint: str) -> DataFrame:
        start_id = f"{self._first_delivery(config, checkpoint):0{self._DIGITS}}"
        # Any later ID shares a prefix with the starting ID, followed by a greater digit.
        later_globs = [
            f"{start_id[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(start_id)
            if digit < "9"
        ]
        delivery_glob = "{" + ",".join([start_id, *later_globs]) + "}"
        max_messages = config.max_messages
        max_file_messages = max_messages and self._largest_file(
            min(max_messages, self.messages_per_file)
        )
        return _read_file_stream(
            self.spark, f"{self.path}/{delivery_glob}", config, max_file_messages
        )

    def _largest_file(self, default: int) -> int:
        """Get or initialize the per-file message limit. Only an empty topic uses ``default``."""
        default = MESSAGES_PER_FILE if self._deliveries() else default
        return int(self._storage.settle(f"{self.path}/_largest-file", str(default)))

    def _first_delivery(self, config: Intake, checkpoint: str) -> int:
        """Return the starting delivery ID, which is saved in the checkpoint on the first run."""
        start_id = self._next_delivery() if config.start == "latest" else 0
        storage = Storage(self.spark, checkpoint)
        return int(storage.settle(f"{checkpoint}/first-delivery", str(start_id)))

    def _deliveries(self) -> list[str]:
        return self._storage.find(self.path, "[0-9]*")

    def _next_delivery(self) -> int:
        return max(map(int, self._deliveries()), default=-1) + 1


class RecordedSource:
    """Messages recorded in a Parquet file or table, always replayed from the beginning.

    If ``name`` is given, messages are filtered to that topic. Micro-batches read whole files, so
    ``max_messages`` must be at least the message count of the largest file.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path
        self.name = name

    def read(self) -> DataFrame:
        return self._of_topic(self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def subscribe(self, config: Intake, checkpoint: str) -> DataFrame:
        if config.start != "earliest":
            raise UnkeptIntake(
                f"nothing follows the end of {self.path}; start at the earliest"
            )
        path = self.path
        max_file_messages = config.max_messages and self._largest_file()
        if Storage(self.spark, path).is_file(path):
            # A file stream accepts a directory or a glob, but not the path of a single file.
            directory, filename = posixpath.split(path)
            path = posixpath.join(directory, f"{{{filename}}}")
        return self._of_topic(
            _read_file_stream(self.spark, path, config, max_file_messages)
        )

    def _largest_file(self) -> int:
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        return (
            messages.groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 1
        )

    def _of_topic(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(col("topic") == self.name)
        )


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = DEFAULT_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    messages_per_file: int = MESSAGES_PER_FILE,
) -> KafkaTopic | FileTopic:
    """Open topic ``name`` at ``address``: ``kafka://host:port[,host:port]`` or a directory."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(KAFKA_SCHEME), name, kafka_options
        )
    return FileTopic(spark, address, name, messages_per_file)


def open_source(
    spark: SparkSession,
    address: str,
    name: str = DEFAULT_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
) -> Source:
    """Like ``open_topic``, but open an address ending in ``.parquet`` as a ``RecordedSource``."""
    if address.rstrip("/").endswith(".parquet"):
        return RecordedSource(spark, address, name)
    return open_topic(spark, address, name, kafka_options)


def _read_file_stream(
    spark: SparkSession, path: str, config: Intake, max_file_messages: int | None
) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if config.max_messages:
        if max_file_messages > config.max_messages:
            raise UnkeptIntake(
                f"a trigger takes whole files of up to {max_file_messages} messages, so it cannot keep "
                f"a cap of {config.max_messages}; raise the cap, or publish smaller files"
            )
        reader = reader.option(
            "maxFilesPerTrigger", config.max_messages // max_file_messages
        )
    else:
        reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)
    return reader.option("ignoreMissingFiles", config.tolerate_loss).parquet(path)

"""Replay recorded messages to a streaming query in arrival order."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.time import timestamp_literal
from playtally.schema import POSITION_COLUMNS
from playtally.sources.topics import FileTopic, Intake
from playtally.streaming.view import LiveView

# Poll for new messages almost continuously during a replay.
REPLAY_CONFIG = Intake(start="earliest", interval="10 milliseconds")

# Number of messages sampled to choose batch boundaries.
_PROBES = 1000


def split_at_times(messages: DataFrame, *split_times: datetime) -> list[DataFrame]:
    """Split messages into batches by broker time, starting one at each ascending split time."""
    return _split(
        messages, col("broker_time"), [timestamp_literal(ts) for ts in split_times]
    )


def split_evenly(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into batches of roughly equal size, in arrival order.

    Returns fewer than ``num_batches`` only if there are too few messages.
    """
    arrival_key = struct(unix_micros("broker_time").alias("arrival"), *POSITION_COLUMNS)
    keys = messages.select(arrival_key.alias("key"))
    sampled_keys = sorted(
        row.key for row in keys.orderBy(xxhash64("key")).limit(_PROBES).collect()
    )
    split_indices = sorted(
        {len(sampled_keys) * i // num_batches for i in range(num_batches)} - {0}
    )
    key_type = keys.schema["key"].dataType
    boundaries = [
        struct(*map(lit, sampled_keys[i])).cast(key_type) for i in split_indices
    ]
    return _split(messages, arrival_key, boundaries)


def replay(
    topic: FileTopic,
    batches: Iterable[DataFrame],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Start a query on ``topic``, deliver and process each batch in turn, then stop the query."""
    query = start_query()
    try:
        query.processAllAvailable()
        for batch in batches:
            topic.deliver(batch)
            query.processAllAvailable()
    finally:
        query.stop()


def replay_to_view(view: LiveView, batches: Iterable[DataFrame]) -> None:
    """Replay ``batches`` to a new view through a dedicated topic."""
    topic = FileTopic(view.spark, f"{view.path}/_replayed")
    replay(
        topic,
        batches,
        lambda: view.start(
            topic.subscribe(REPLAY_CONFIG, view.checkpoint), REPLAY_CONFIG
        ),
    )


def _split(
    messages: DataFrame, key: Column, boundaries: list[Column]
) -> list[DataFrame]:
    lower_filters = [lit(True), *[key >= boundary for boundary in boundaries]]
    upper_filters = [*[key < boundary for boundary in boundaries], lit(True)]
    return [
        messages.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]

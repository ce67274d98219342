"""End-to-end check that messages published to a topic reach a consumer's archive."""

from pyspark.sql import DataFrame

from playtally.operators.topic_audits import reconcile_deliveries
from playtally.sources.stores import open_message_table
from playtally.sources.topics import (
    LIVE_CONFIG,
    FileTopic,
    Intake,
    KafkaTopic,
    UnkeptIntake,
)
from playtally.streaming.archive import archive_messages, get_checkpoint_path


def run_delivery_drill(
    messages: DataFrame,
    topic: KafkaTopic | FileTopic,
    archive_path: str,
    config: Intake = LIVE_CONFIG,
) -> DataFrame:
    """Publish ``messages`` to a running consumer and return the ``reconcile_deliveries`` result.

    The consumer honors every setting in ``config``, so ``LIVE_CONFIG`` limits it to 1,000 messages
    every 30 seconds. No other producer should write to the topic during the check.
    """
    if config.interval is None:
        raise UnkeptIntake(
            "a drill needs a consumer that keeps running; give it an interval"
        )
    consumer = archive_messages(
        topic.subscribe(config, get_checkpoint_path(archive_path)), archive_path, config
    )
    try:
        # The consumer must reach the latest offsets before anything is published.
        consumer.processAllAvailable()
        topic.publish(messages)
        consumer.processAllAvailable()
    finally:
        consumer.stop()
    return reconcile_deliveries(
        messages, open_message_table(messages.sparkSession, archive_path).read()
    )

"""Topic tests. PySpark does not bundle the Kafka connector, so only its inputs are tested."""

import pytest

from playtally.operators.topic_audits import (
    reconcile_deliveries,
    simulate_consumer_backlog,
    find_offset_gaps,
)
from playtally.schema import MESSAGE_SCHEMA
from playtally.sources.stores import open_message_table
from playtally.sources.topics import (
    CATCH_UP_CONFIG,
    LIVE_CONFIG,
    FileTopic,
    Intake,
    KafkaTopic,
    RecordedSource,
    UnkeptIntake,
    open_source,
)
from playtally.streaming.archive import archive_messages, get_checkpoint_path
from playtally.streaming.control import supervise_queries
from tests.support import (
    BASE_TIME,
    make_timestamp,
    remove_last_log_entry,
    make_df,
    make_message,
    make_message_df,
    make_play,
    rows_of,
)


def run_archive(topic, path, consumer_config):
    """Archive all available messages and return the terminated query."""
    messages = topic.subscribe(consumer_config, get_checkpoint_path(path))
    return supervise_queries(lambda: archive_messages(messages, path, consumer_config))[
        0
    ]


def read_archived_offsets(spark, path):
    return [
        offset
        for (offset,) in rows_of(open_message_table(spark, path).read(), "msg_offset")
    ]


def test_open_source_infers_source_type_from_uri(spark, tmp_path):
    kafka = open_source(spark, "kafka://one:9092,two:9092", "plays")
    assert (type(kafka), kafka.servers, kafka.name) == (
        KafkaTopic,
        "one:9092,two:9092",
        "plays",
    )
    assert isinstance(open_source(spark, str(tmp_path)), FileTopic)
    assert isinstance(open_source(spark, f"{tmp_path}/saved.parquet"), RecordedSource)


def test_live_config_maps_to_kafka_options(spark):
    topic = KafkaTopic(spark, "broker:9092")
    expected = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "song-plays",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert expected.items() <= topic.consumer_options(LIVE_CONFIG).items()
    assert LIVE_CONFIG.trigger == {"processingTime": "30 seconds"}
    assert topic.consumer_options(CATCH_UP_CONFIG)["failOnDataLoss"] == "true"
    assert topic.producer_options()["kafka.acks"] == "all"


def test_extra_kafka_options_apply_to_consumer_and_producer(spark):
    settings = {"kafka.security.protocol": "SSL", "kafka.acks": "1"}
    topic = open_source(spark, "kafka://broker:9092", kafka_options=settings)
    assert settings.items() <= topic.consumer_options(LIVE_CONFIG).items()
    assert settings.items() <= topic.producer_options().items()
    with pytest.raises(ValueError, match="startingOffsets"):
        KafkaTopic(spark, "broker:9092", options={"startingOffsets": "earliest"})


def test_converts_between_kafka_records_and_messages(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    record = {
        "key": b"S1",
        "value": b"{}",
        "topic": "t",
        "partition": 2,
        "offset": 2**40,
    }
    records = make_df(
        spark, [record | {"timestamp": BASE_TIME, "timestampType": 1}], schema
    )
    messages = KafkaTopic.from_records(records)
    assert rows_of(messages) == [("t", 2, 2**40, b"S1", b"{}", BASE_TIME, 1)]
    assert KafkaTopic.to_records(messages).first().asDict() == {
        "key": b"S1",
        "value": b"{}",
    }


@pytest.mark.parametrize("settings", [{"start": "middle"}, {"max_messages": 0}])
def test_rejects_invalid_consumer_config(settings):
    with pytest.raises(ValueError):
        Intake(**settings)


def test_published_messages_get_unique_partition_offsets(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(make_message_df(spark, [make_play()] * 10).repartition(3))
    assert len(set(rows_of(topic.read(), "msg_partition", "msg_offset"))) == 20


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    path = f"{tmp_path}/archive"
    for offset in range(12):
        if offset in (9, 10):
            run_archive(topic, path, Intake())
        topic.deliver(make_message_df(spark, [make_play()], offset))
    run_archive(topic, path, Intake(start="earliest"))
    assert read_archived_offsets(spark, path) == [9, 10, 11]


def test_max_messages_limits_micro_batch_size(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path), messages_per_file=2)
    topic.deliver(make_message_df(spark, [make_play()] * 10).coalesce(1))
    query = run_archive(
        topic, f"{tmp_path}/archive", Intake("earliest", max_messages=4)
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4, 2]


def test_consumer_reads_messages_per_file_from_topic(spark, tmp_path):
    publisher = FileTopic(spark, str(tmp_path), messages_per_file=500)
    publisher.deliver(make_message_df(spark, [None] * 12_500).coalesce(1))
    capped_config = Intake("earliest", max_messages=LIVE_CONFIG.max_messages)
    query = run_archive(
        FileTopic(spark, str(tmp_path)), f"{tmp_path}/archive", capped_config
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [
        1000
    ] * 12 + [500]


def test_publisher_respects_rate_limit_of_existing_consumer(spark, tmp_path):
    path = f"{tmp_path}/archive"
    capped_config = Intake(max_messages=2)
    run_archive(FileTopic(spark, str(tmp_path)), path, capped_config)
    FileTopic(spark, str(tmp_path)).deliver(
        make_message_df(spark, [make_play()] * 4).coalesce(1)
    )
    query = run_archive(FileTopic(spark, str(tmp_path)), path, capped_config)
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2]


def test_source_rejects_unsupported_consumer_config(spark, tmp_path):
    messages = make_message_df(spark, [make_play()] * 5).coalesce(1)
    checkpoint = f"{tmp_path}/checkpoint"
    messages.write.parquet(f"{tmp_path}/saved.parquet")
    recorded_source = RecordedSource(spark, f"{tmp_path}/saved.parquet")
    topic = FileTopic(spark, str(tmp_path))
    topic.deliver(messages)
    for source in (topic, recorded_source):
        with pytest.raises(UnkeptIntake, match="cap of 4"):
            source.subscribe(Intake("earliest", max_messages=4), checkpoint)
    with pytest.raises(UnkeptIntake, match="earliest"):
        recorded_source.subscribe(Intake("latest"), checkpoint)
    assert recorded_source.subscribe(
        Intake("earliest", max_messages=5), checkpoint
    ).isStreaming


def test_consumer_resumes_after_data_loss_and_audit_reports_offset_gap(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    path = f"{tmp_path}/archive"
    for offset in range(2):
        topic.deliver(make_message_df(spark, [make_play()], offset))
        run_archive(topic, path, CATCH_UP_CONFIG)
    # Simulate a crash in the second micro-batch, with its message expiring before the restart.
    remove_last_log_entry(path, "_checkpoint/commits")
    remove_last_log_entry(path, "_spark_metadata")
    for file in tmp_path.glob("song-plays/*1/*.parquet"):
        file.unlink()
    topic.deliver(make_message_df(spark, [make_play()], 2))

    run_archive(topic, path, Intake(tolerate_loss=True))
    assert read_archived_offsets(spark, path) == [0, 2]
    gaps = find_offset_gaps(open_message_table(spark, path).read())
    assert rows_of(gaps, "first_missing", "last_missing") == [(1, 1)]


def test_reconciliation_counts_lost_and_duplicate_messages_separately(spark):
    first = make_play(time=make_timestamp(0))
    second = make_play(time=make_timestamp(1))
    sent = make_message_df(spark, [first, second, None])
    received = make_message_df(spark, [first, first, None])
    assert rows_of(reconcile_deliveries(sent, received)) == [
        ("S1", 2, 2, 1, 1),
        (None, 1, 1, 0, 0),
    ]


def test_backlog_matches_sequential_queue_simulation(spark):
    arrival_counts = [3, 9, 0, 0, 7, 1, 0, 0, 0, 0, 0, 0, 0, 4, 12, 2]
    times = [
        make_timestamp(seconds=30 * slot)
        for slot, count in enumerate(arrival_counts)
        for _ in range(count)
    ]
    messages = make_df(
        spark,
        [make_message(None, *offset_and_time) for offset_and_time in enumerate(times)],
        MESSAGE_SCHEMA,
    )
    expected = []
    for cap in (1, 3, 20):
        backlog = peak = 0
        for count in arrival_counts:
            peak = max(peak, backlog + count)
            backlog = max(0, backlog + count - cap)
        expected.append((cap, peak))
    assert (
        rows_of(simulate_consumer_backlog(messages, (1, 3, 20)), "cap", "peak_backlog")
        == expected
    )

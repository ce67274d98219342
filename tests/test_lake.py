"""Tests for the data lake's partition layout, reads and maintenance jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playtally.jobs import upkeep
from playtally.jobs.cold_layer import run_cold_layer
from playtally.jobs.compaction import compact_lake
from playtally.jobs.daily_totals import DailyTotals
from playtally.jobs.erasure import anonymise_inactive_users
from playtally.jobs.medallion import reconcile_row_counts, refresh_layers
from playtally.jobs.migration import migrate_lake
from playtally.jobs.reprocess import reprocess_quarantine
from playtally.operators.charts import monthly_chart
from playtally.operators.lake_audits import detect_volume_anomalies
from playtally.plans.lake import lake_range_scan
from playtally.schema import MESSAGE_SCHEMA, PLAY_SCHEMA
from playtally.sources.dataset import lake_path
from playtally.sources.lake import (
    read_hour_range,
    read_lake,
    retype_event_time,
    write_lake,
)
from playtally.sources.storage import Storage
from playtally.sources.topics import FileTopic
from playtally.streaming.archive import catch_up_lake
from playtally.streaming.ingest import ValidatedIngest
from tests.support import (
    assert_same_rows,
    make_timestamp,
    list_data_files,
    remove_last_log_entry,
    make_df,
    make_lake_df,
    make_message,
    make_message_df,
    make_play,
    rows_of,
    stored,
)

NULL_PARTITION = "date=__HIVE_DEFAULT_PARTITION__/hour=__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def lake(tmp_path):
    return f"{tmp_path}/lake"


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/topics")


def list_partitions(path):
    return {file.rpartition("/")[0] for file in list_data_files(path)}


def corrupt_partition(tmp_path, partition):
    """Overwrite a partition's Parquet files with invalid bytes so that reading them fails."""
    for file in (tmp_path / "lake" / partition).glob("*.parquet"):
        file.write_bytes(b"damaged on purpose")


def test_stream_partitions_plays_by_event_time(spark, tmp_path, topic, lake):
    topic.deliver(
        make_message_df(
            spark,
            [make_play(), make_play(time=make_timestamp(-180, days=-2)), "no play"],
        )
    )
    catch_up_lake(topic, lake)
    assert list_partitions(lake) == {
        "date=2025-03-10/hour=12",
        "date=2025-03-08/hour=9",
        NULL_PARTITION,
    }
    assert all(file.endswith(".snappy.parquet") for file in list_data_files(lake))
    assert (tmp_path / "lake" / "_checkpoint" / "commits" / "0").exists()


def test_reads_ignore_files_from_uncommitted_batch(spark, topic, lake):
    for song_id in ("S1", "S2"):
        topic.publish(make_message_df(spark, [make_play(song_id)]))
        catch_up_lake(topic, lake)
    remove_last_log_entry(lake, "_checkpoint/commits")
    remove_last_log_entry(lake, "_spark_metadata")
    assert rows_of(read_lake(spark, lake), "song_id") == [("S1",)]

    catch_up_lake(topic, lake)
    assert len(list_data_files(lake)) == 3
    assert rows_of(read_lake(spark, lake), "song_id") == [("S1",), ("S2",)]
    assert read_hour_range(spark, lake, make_timestamp(), make_timestamp()).count() == 2


@pytest.mark.parametrize("state", ["missing", "empty", "started"])
def test_cold_layer_reports_no_data_when_lake_has_no_plays(
    spark, tmp_path, topic, lake, capsys, state
):
    if state == "empty":
        (tmp_path / "lake").mkdir()
    if state == "started":
        catch_up_lake(topic, lake)
    assert run_cold_layer(spark, lake).collect() == []
    assert "No data" in capsys.readouterr().out


def test_write_jobs_raise_on_missing_lake_path(spark, tmp_path, lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        compact_lake(spark, lake, f"{tmp_path}/compacted")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upkeep.backfill(spark, lake, make_df(spark, [make_play()], PLAY_SCHEMA))


def test_cold_layer_raises_on_corrupt_lake(spark, tmp_path, lake):
    write_lake(make_lake_df(spark, [stored()]), lake)
    corrupt_partition(tmp_path, "date=2025-03-10/hour=12")
    with pytest.raises(Exception, match="(?i)footer|checksum"):
        run_cold_layer(spark, lake)


def test_report_does_not_truncate_long_titles(spark, lake, capsys):
    title = "A very long title " * 20
    write_lake(make_lake_df(spark, [stored(title=title), stored("S2"), {}]), lake)
    run_cold_layer(spark, lake)
    output = capsys.readouterr().out
    assert "3 plays of 2 different songs" in output and title in output


def test_retype_event_time_is_noop_when_already_typed(spark):
    plays = make_lake_df(spark, [stored()])
    assert retype_event_time(plays) is plays


def test_range_and_monthly_reads_prune_partitions(spark, tmp_path, lake):
    event_times = [
        make_timestamp(-180),
        make_timestamp(-120),
        make_timestamp(days=1),
        make_timestamp(days=30),
        make_timestamp(60, days=30),
    ]
    write_lake(
        make_lake_df(spark, [stored(time=event_time) for event_time in event_times]),
        lake,
    )
    corrupt_partition(tmp_path, "date=2025-04-09/hour=13")
    plays_in_range = read_hour_range(spark, lake, event_times[1], event_times[3])
    assert rows_of(plays_in_range, "event_time") == [
        (event_time,) for event_time in event_times[1:4]
    ]
    assert (
        read_hour_range(
            spark, lake, make_timestamp(days=5), make_timestamp(days=6)
        ).collect()
        == []
    )
    march_chart = monthly_chart(read_lake(spark, lake), date(2025, 3, 15))
    assert rows_of(march_chart, "month_start", "play_count") == [(date(2025, 3, 1), 3)]


def test_range_scan_reads_partitioned_lake_in_place(spark, tmp_path):
    write_lake(make_lake_df(spark, [stored()]), lake_path(str(tmp_path)))
    (file,) = lake_range_scan(
        spark, str(tmp_path), make_timestamp(), make_timestamp()
    ).inputFiles()
    assert lake_path(str(tmp_path)) in file


def test_volume_audit_flags_partial_outage_and_duplicate_load_but_not_noise(spark):
    weekly_row_counts = {0: [100, 104, 30, 96, 200], 60: [2, 2, 5, 1, 2]}
    rows = [
        stored(time=make_timestamp(minutes, days=7 * week))
        for minutes, counts in weekly_row_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies = rows_of(
        detect_volume_anomalies(make_lake_df(spark, rows)),
        "row_count",
        "usual_rows",
        "finding",
    )
    assert anomalies == [(30, 100, "thin"), (200, 100, "swollen")]


def test_compaction_preserves_rows_and_source_files(spark, tmp_path, topic, lake):
    for _ in range(4):
        topic.publish(make_message_df(spark, [make_play()] * 50 + [None]))
        catch_up_lake(topic, lake)
    source_files = list_data_files(lake)
    report = compact_lake(spark, lake, f"{tmp_path}/large")
    assert rows_of(report, "row_count", "files_before", "files_after") == [
        (4, 4, 1),
        (200, 4, 1),
    ]
    assert_same_rows(read_lake(spark, f"{tmp_path}/large"), read_lake(spark, lake))
    assert list_data_files(lake) == source_files

    partition_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("lake/*/hour=12/*.parquet")
    )
    report = compact_lake(
        spark, lake, f"{tmp_path}/small", file_bytes=partition_bytes // 2 + 1
    )
    assert rows_of(report.filter("hour = 12"), "files_after") == [(2,)]


def test_partition_repair_rejects_lake_owned_by_stream(spark, topic, lake):
    topic.publish(make_message_df(spark, [make_play()]))
    catch_up_lake(topic, lake)
    with pytest.raises(ValueError, match="belongs to a stream"):
        upkeep.repair_partitions(spark, lake)


def test_backfill_inserts_only_missing_rows_and_is_idempotent(spark, lake):
    mispartitioned_row = stored("S2", make_timestamp(60), hour=3)
    write_lake(make_lake_df(spark, [stored(), stored(), mispartitioned_row]), lake)
    files_before = list_data_files(lake)
    unsent_plays = make_df(
        spark,
        [
            make_play(),
            make_play("S2", make_timestamp(60)),
            make_play("S3"),
            make_play("S3"),
            {},
        ],
        PLAY_SCHEMA,
    )

    report_columns = ["hour", "offered", "inserted", "rows_before", "rows_after"]
    first_report = rows_of(upkeep.backfill(spark, lake, unsent_plays), *report_columns)
    assert first_report == [(12, 3, 1, 2, 3), (13, 1, 0, 0, 0), (None, 1, 1, 0, 1)]
    assert files_before < (files_after := list_data_files(lake))
    assert rows_of(upkeep.backfill(spark, lake, unsent_plays), "inserted") == [(0,)] * 3
    assert list_data_files(lake) == files_after


def test_partition_repair_rewrites_only_affected_partitions(spark, lake):
    rows = [
        stored(),
        stored(hour=3),
        stored(hour=3),
        stored(time=make_timestamp(days=1)),
    ]
    write_lake(make_lake_df(spark, rows), lake)
    unaffected_files = list_data_files(f"{lake}/date=2025-03-11")

    report = upkeep.repair_partitions(spark, lake)
    assert rows_of(report, "old_hour", "new_hour", "moved_rows", "rows_after") == [
        (3, 12, 2, 3)
    ]
    assert list_partitions(lake) == {
        "date=2025-03-10/hour=12",
        "date=2025-03-11/hour=12",
    }
    assert list_data_files(f"{lake}/date=2025-03-11") == unaffected_files
    assert upkeep.repair_partitions(spark, lake).collect() == []


def test_quarantine_reprocessing_moves_each_recoverable_record_once(
    spark, tmp_path, topic, lake
):
    topic.deliver(
        make_message_df(
            spark, [make_play(), make_play("S2", completed="true"), b"\xff made up"]
        )
    )
    ingest = ValidatedIngest(spark, lake, f"{tmp_path}/quarantine")
    ingest.follow(topic)
    results = [
        reprocess_quarantine(spark, lake, ingest.quarantine.path) for _ in range(2)
    ]
    assert [rows_of(result, "song_id") for result in results] == [[("S2",)], []]
    assert rows_of(read_lake(spark, lake), "song_id", "completed") == [
        ("S1", True),
        ("S2", True),
    ]
    quarantined_rows = rows_of(ingest.quarantine.read(), "msg_value", "outcome")
    assert quarantined_rows == [(b"\xff made up", "malformed")]


def test_daily_totals_merge_each_complete_day_once(spark, tmp_path):
    message_rows = [
        make_message(make_play(time=make_timestamp(days=-1)), 0, make_timestamp()),
        make_message(make_play(), 1, make_timestamp()),
        make_message(make_play(), 2, make_timestamp(days=1)),
    ]
    messages = make_df(spark, message_rows, MESSAGE_SCHEMA)
    first_day = make_timestamp().date()
    history = make_lake_df(
        spark,
        [stored(time=make_timestamp(days=-2)), stored(time=make_timestamp(days=-1))],
    )

    def run_merge(last_day):
        totals = DailyTotals(spark, str(tmp_path))
        totals.seed(history)
        totals.merge_arrivals(messages, first_day, last_day)
        return [play_count for _, play_count in rows_of(totals.read(), "date", "plays")]

    assert run_merge(first_day) == [1, 2, 1]
    unaffected_files = list_data_files(tmp_path / "date=2025-03-09")
    assert run_merge(None) == run_merge(None) == [1, 2, 2]
    assert list_data_files(tmp_path / "date=2025-03-09") == unaffected_files


def test_medallion_layers_preserve_raw_bytes_and_reconcile_row_counts(spark, tmp_path):
    messages = make_message_df(
        spark, [make_play(), make_play(), make_play(time=None), b"\xff made up"]
    )
    for _ in range(2):
        assert rows_of(refresh_layers(messages, str(tmp_path)), "song_id", "plays") == [
            ("S1", 1)
        ]
    layers = ("raw", "clean", "quarantine")
    raw, clean, quarantine = [
        spark.read.parquet(f"{tmp_path}/{layer}") for layer in layers
    ]
    assert_same_rows(raw.select(*messages.columns), messages)
    assert rows_of(quarantine, "outcome") == [("bad_time",), ("malformed",)]
    with pytest.raises(RuntimeError, match="do not balance"):
        reconcile_row_counts(raw, clean, quarantine.limit(1))


def test_medallion_refresh_ingests_new_messages_incrementally(spark, tmp_path):
    payloads = [
        make_play(),
        make_play("S2", make_timestamp(days=-1)),
        make_play(),
        make_play(user_id="U2"),
        None,
    ]
    refresh_layers(make_message_df(spark, payloads[:2]), str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "report" / "date=2025-03-09")
    report = refresh_layers(
        make_message_df(spark, payloads[1:], first_offset=1), str(tmp_path)
    )
    assert rows_of(report, "song_id", "plays", "listeners") == [
        ("S1", 2, 2),
        ("S2", 1, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 5
    assert list_data_files(tmp_path / "report" / "date=2025-03-09") == unaffected_files


def test_daily_totals_merge_new_offsets_into_partial_day(spark, tmp_path):
    def run_merge(*offsets):
        totals = DailyTotals(spark, str(tmp_path))
        messages = make_df(
            spark,
            [make_message(make_play(), offset) for offset in offsets],
            MESSAGE_SCHEMA,
        )
        totals.merge_arrivals(messages, make_timestamp().date())
        return rows_of(totals.read(), "plays")

    assert run_merge(1, 3) == [(2,)]
    assert run_merge(3, 4, 5) == run_merge(5) == [(4,)]
    with pytest.raises(RuntimeError, match="below an applied offset"):
        run_merge(1, 2, 3, 4, 5)


def test_streamed_and_compacted_files_have_event_time_statistics(
    spark, tmp_path, topic, lake
):
    topic.publish(
        make_message_df(
            spark,
            [
                make_play(),
                make_play(time=make_timestamp(days=1)),
                make_play(time=make_timestamp(days=2)),
            ],
        )
    )
    catch_up_lake(topic, lake)
    corrupt_partition(tmp_path, "date=2025-03-11/hour=12")
    report = compact_lake(
        spark, lake, f"{tmp_path}/monday", last_day=make_timestamp().date()
    )
    assert rows_of(report, "date", "row_count") == [(make_timestamp().date(), 1)]
    streamed_file, compacted_file = tmp_path.glob("*/date=2025-03-10/*/*.parquet")
    for file in (streamed_file, compacted_file):
        footer = pq.read_metadata(file)
        event_time_column = footer.row_group(0).column(
            footer.schema.names.index("event_time")
        )
        assert (
            event_time_column.physical_type == "INT64"
            and event_time_column.statistics.has_min_max
        )


def test_stream_resumes_after_lake_migration(spark, tmp_path, topic, lake, monkeypatch):
    for song_id in ("S1", "S2"):
        topic.publish(make_message_df(spark, [make_play(song_id)]))
        catch_up_lake(topic, lake)
    # Simulate a crash between the sink and checkpoint commits, then an interrupted migration.
    remove_last_log_entry(lake, "_checkpoint/commits")
    target_path = f"{tmp_path}/moved"
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Storage, "move_data")
        migrate_lake(spark, lake, target_path)
    with pytest.raises(ValueError, match="cut short"):
        catch_up_lake(topic, target_path)
    migrate_lake(spark, lake, target_path)
    corrupt_partition(tmp_path, "date=2025-03-10/hour=12")

    upkeep.backfill(
        spark,
        target_path,
        make_df(spark, [make_play("S2"), make_play("S3")], PLAY_SCHEMA),
    )
    topic.publish(make_message_df(spark, [make_play("S4")]))
    catch_up_lake(topic, target_path)
    migrate_lake(spark, lake, target_path)
    assert rows_of(spark.read.parquet(target_path), "song_id") == [
        ("S1",),
        ("S2",),
        ("S3",),
        ("S4",),
    ]


def test_anonymised_lake_files_contain_no_inactive_user_ids(spark, tmp_path):
    inactive_rows = [
        stored(time=make_timestamp(seconds=-1), user_id="gone"),
        stored(time=None, user_id="timeless"),
    ]
    plays = make_lake_df(
        spark, [*inactive_rows, *inactive_rows, stored(), stored(user_id=None)]
    )
    for _ in range(2):
        report = anonymise_inactive_users(
            {"current": plays}, plays, make_timestamp(), f"{tmp_path}/erased"
        )
        assert rows_of(report.drop("lake")) == [
            (make_timestamp().date(), 2, 1, 4, 3, 1),
            (None, 2, 1, 2, 2, 0),
        ]
    tables = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    assert {
        user_id for table in tables for user_id in table["user_id"].to_pylist()
    } == {"U1", None}

    anonymised_plays = read_lake(spark, f"{tmp_path}/erased/current")
    rerun_report = anonymise_inactive_users(
        {"current": anonymised_plays},
        anonymised_plays,
        make_timestamp(),
        f"{tmp_path}/again",
    )
    assert rows_of(rerun_report, "erased_rows") == [(0,), (0,)]
    with pytest.raises(ValueError, match="another cut-off"):
        anonymise_inactive_users(
            {"current": plays}, plays, make_timestamp(1), f"{tmp_path}/erased"
        )

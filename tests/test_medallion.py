"""Tests that a medallion refresh scans each layer once and still reconciles all row counts."""

import pytest

from playtally.jobs.medallion import refresh_layers
from playtally.sources.table import Table
from tests.costs import recording_results, recording_writes, total
from tests.support import (
    make_timestamp,
    list_data_files,
    make_message_df,
    make_play,
    rows_of,
)


def test_refresh_scans_source_raw_and_clean_rows_once(spark, tmp_path):
    payloads = [make_play(user_id=f"U{i % 200}") for i in range(300)] + [None] * 100
    make_message_df(spark, payloads).write.parquet(f"{tmp_path}/messages")
    messages = spark.read.parquet(f"{tmp_path}/messages")
    with recording_writes() as recorded_writes, recording_results(
        messages
    ) as recorded_results:
        report = refresh_layers(messages, f"{tmp_path}/layers")
    assert rows_of(report, "plays") == [(200,)]
    footer_count = len(list_data_files(tmp_path / "layers"))
    assert (
        0
        <= total(recorded_writes + recorded_results, "FileScan|BatchScan")
        - (400 + 400 + 200)
        <= footer_count
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_edge_case_messages_reconcile_across_refreshes(spark, tmp_path):
    play_with_nulls = make_play(
        user_id=None, duration_ms=None, completed=None, title=None
    )
    payloads = [
        None,
        make_play(None),
        make_play(""),
        play_with_nulls,
        play_with_nulls,
        make_play(user_id=""),
        play_with_nulls,
    ]
    metric_columns = "plays", "completed_plays", "listeners", "total_duration_ms"
    refreshes = [(0, []), (3, []), (5, [(1, 0, 0, None)]), (7, [(2, 1, 1, 60_000)])]
    for message_count, expected in refreshes:
        report = refresh_layers(
            make_message_df(spark, payloads[:message_count]), str(tmp_path)
        )
        assert rows_of(report, *metric_columns) == expected


@pytest.mark.parametrize(
    "folder", ["raw", "quarantine", "clean/date=2025-03-09", "clean/date=2025-03-10"]
)
def test_missing_file_in_any_layer_blocks_report_update(spark, tmp_path, folder):
    refresh_layers(
        make_message_df(
            spark, [make_play(), make_play(time=make_timestamp(days=-1)), None]
        ),
        str(tmp_path),
    )
    report_files = list_data_files(tmp_path / "report")
    (tmp_path / folder / min(list_data_files(tmp_path / folder))).unlink()
    with pytest.raises(RuntimeError, match="do not balance"):
        refresh_layers(
            make_message_df(spark, [make_play("S2")], first_offset=3), str(tmp_path)
        )
    assert list_data_files(tmp_path / "report") == report_files


def test_refresh_recovers_from_failure_before_report_write(
    spark, tmp_path, monkeypatch
):
    payloads = [make_play(), make_play(), None, make_play("S2", make_timestamp(days=1))]
    original_replace = Table.replace

    def fail_on_report_replace(table, *args):
        if table.path.endswith("/report"):
            raise InterruptedError
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_report_replace)
        refresh_layers(make_message_df(spark, payloads[:3]), str(tmp_path))
    report = refresh_layers(make_message_df(spark, payloads), str(tmp_path))
    assert rows_of(report, "song_id", "plays") == [("S1", 1), ("S2", 1)]

"""End-to-end CLI tests, from publishing to reporting."""

from datetime import date

import pytest

from playtally import cli
from playtally.schema import CATALOG_SCHEMA, PLAY_SCHEMA
from playtally.sources.lake import read_lake
from playtally.sources.topics import LIVE_CONFIG, Intake
from tests.support import make_timestamp, make_play, rows_of, write_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    monkeypatch.setattr(cli, "open_session", lambda name: spark)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    write_table(
        tmp_path,
        "plays",
        [make_play(), make_play(), make_play("S2", make_timestamp(60))],
        PLAY_SCHEMA,
    )
    return run_command


def test_publish_ingest_and_lake_maintenance_end_to_end(spark, tmp_path, run):
    run("publish @plays.parquet @topics --topic plays")
    assert "Title S2" in run("stream @topics @lake --topic plays --catch-up")
    assert "3 plays of 2 different songs" in run("report @lake")

    write_table(tmp_path, "unsent", [make_play(), make_play("S3")], PLAY_SCHEMA)
    run("move @lake @moved")
    run("compact @moved @compacted --first-day 2025-03-10")
    run("backfill @unsent.parquet @compacted")
    run("repair @compacted")
    run("dedup @compacted @distinct")
    run("rezone @distinct @rezoned Asia/Tokyo")
    rezoned_df = read_lake(spark, f"{tmp_path}/rezoned")
    assert rows_of(rezoned_df, "song_id", "hour") == [("S1", 3), ("S2", 4), ("S3", 3)]
    run("erase @rezoned @erased 2026-01-01")
    assert (
        rows_of(read_lake(spark, f"{tmp_path}/erased/current"), "user_id")
        == [(None,)] * 3
    )


def test_drill_skips_backlog_and_respects_max_messages(spark, tmp_path, run):
    run("publish @plays.parquet @topics --topic spare --file-messages 1")
    paths = [f"{tmp_path}/{name}" for name in ("plays.parquet", "topics", "taken")]
    cli.main(
        [
            "drill",
            *paths,
            "--topic=spare",
            "--max-messages=2",
            "--interval=50 milliseconds",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/taken").count() == 3
    assert len(list(tmp_path.glob("taken/_checkpoint/commits/[0-9]"))) == 2


def test_derived_tables_are_updated_from_topic(spark, tmp_path, run):
    catalog_row = {"song_id": "S1", "title": "One", "artist": "Official", "weight": 5}
    write_table(tmp_path, "catalog", [catalog_row], CATALOG_SCHEMA)
    run("publish @plays.parquet @topics")
    run("follow song-directory @topics @songs --catalog @catalog.parquet --catch-up")
    run("export song-directory @songs @plain --catalog @catalog.parquet")
    songs_df = spark.read.parquet(f"{tmp_path}/plain")
    assert rows_of(songs_df, "song_id", "artist") == [
        ("S1", "Official"),
        ("S2", "Artist"),
    ]

    run("follow validated-plays @topics @valid --quarantine @rejects --catch-up")
    assert "S1" not in run("reprocess @rejects @valid")
    assert "S2" in run("refine @topics @layers")
    run("rollup @topics @valid @totals --first-day 2025-03-10 --last-day 2999-12-31")
    totals_df = spark.read.parquet(f"{tmp_path}/totals")
    assert rows_of(totals_df, "song_id", "plays") == [("S1", 4), ("S2", 2)]


def test_stream_defaults_to_live_config(run, monkeypatch):
    configs = []
    monkeypatch.setattr(cli, "run_hot_layer", lambda *args: configs.append(args[3]))
    run("stream kafka://broker:9092 @lake")
    run("stream kafka://broker:9092 @lake --max-messages 0 --no-tolerate-loss")
    run("stream kafka://broker:9092 @lake --catch-up --max-messages 5")
    assert configs == [
        LIVE_CONFIG,
        Intake("latest", "30 seconds"),
        Intake("earliest", max_messages=5),
    ]


def test_query_accepts_cli_parameters(spark, tmp_path, awkward_dir, run):
    run(f"query monthly_chart {awkward_dir} --set month=2025-02-10 --output @chart")
    chart_df = spark.read.parquet(f"{tmp_path}/chart")
    assert set(rows_of(chart_df, "month_start")) == {(date(2025, 2, 1),)}


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("query monthly_chart @ --set year=2025", "takes month"),
        ("query monthly_chart @ --set month=soon", "month: Invalid"),
        ("query hit_parade @", "invalid choice"),
        ("stream @topics @lake --max-messages -3", "must not be negative"),
        ("stream @plays.parquet @lake", "start at the earliest"),
        ("follow artist-counts @topics @counts", "needs --catalog"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err

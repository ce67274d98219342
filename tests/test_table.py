"""Test that table writes are applied exactly once, even after a crash at any point."""

import itertools
from datetime import date

import pytest

from playtally.sources.storage import Storage
from playtally.sources.table import SnapshotStore, Table
from playtally.sources.workspace import materialize, get_shared_root
from playtally.streaming.ledger import MergeOnReadTable, make_sum_combiner
from tests.support import list_data_files, rows_of, make_df_from_tuples

SCHEMA = "song_id string, plays bigint, date date"
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
FRIDAY = date(2025, 3, 14)
INITIAL_ROWS = [("S1", 1, MONDAY), ("S1", 2, TUESDAY), (None, 3, None)]


class SimulatedCrash(Exception):
    pass


def counts(spark, rows):
    return make_df_from_tuples(spark, rows, SCHEMA)


def open_table(spark, path):
    return Table(spark, str(path), SCHEMA, ["date"])


def create_populated_table(spark, path):
    open_table(spark, path).append(counts(spark, INITIAL_ROWS), "first")
    return open_table(spark, path)


def test_append_with_same_change_id_is_idempotent(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    table.append(counts(spark, INITIAL_ROWS), "first")
    assert rows_of(table.read()) == INITIAL_ROWS
    assert rows_of(spark.read.parquet(str(tmp_path))) == INITIAL_ROWS


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    tuesday_files = list_data_files(tmp_path / f"date={TUESDAY}")
    table.upsert(
        counts(spark, [("S2", 5, MONDAY), (None, 6, None)]), "next", ["song_id", "date"]
    )
    assert rows_of(table.read()) == [
        *INITIAL_ROWS[:2],
        ("S2", 5, MONDAY),
        (None, 6, None),
    ]
    assert list_data_files(tmp_path / f"date={TUESDAY}") == tuesday_files


def test_replace_archives_files_from_previous_run(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    original_files = list_data_files(tmp_path)
    table.replace(counts(spark, []), "clear", [(MONDAY,), (TUESDAY,), (None,)])
    assert rows_of(table.read()) == []
    assert (
        list_data_files(tmp_path / "_applied" / "clear" / "replaced") == original_files
    )


@pytest.mark.parametrize("kind", ["append", "merge"])
def test_retry_completes_write_after_crash_at_any_point(
    spark, tmp_path, monkeypatch, kind
):
    updates = counts(spark, [("S1", 10, MONDAY), ("S1", 20, FRIDAY)])
    combine = make_sum_combiner("plays")
    args = (updates, "next", combine) if kind == "merge" else (updates, "next")
    original_move = Storage.move

    for allowed_moves in itertools.count():
        table, move_counter = (
            create_populated_table(spark, tmp_path / str(allowed_moves)),
            itertools.count(),
        )

        def failing_move(storage, source, target):
            if next(move_counter) == allowed_moves:
                raise SimulatedCrash
            original_move(storage, source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Storage, "move", failing_move)
            try:
                getattr(table, kind)(*args)
                break
            except SimulatedCrash:
                table = open_table(spark, table.path)
        getattr(table, kind)(*args)
        assert rows_of(combine(table.read()), "plays") == [(2,), (3,), (11,), (20,)]
    assert allowed_moves >= 4


def test_merge_on_read_table_appends_until_compaction(spark, tmp_path):
    merge_on_read = MergeOnReadTable(
        open_table(spark, tmp_path), make_sum_combiner("plays"), fold_every=3
    )
    stored_row_counts = []
    for batch_id in (0, 1, 1, 2, 2, 3):
        merge_on_read.add(counts(spark, [("S1", 1, MONDAY)]), batch_id)
        stored_row_counts.append(merge_on_read.table.read().count())
        assert rows_of(merge_on_read.read(), "plays") == [(batch_id + 1,)]
    assert stored_row_counts == [1, 2, 2, 1, 1, 2]


def test_snapshot_store_reads_latest_and_expires_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SnapshotStore, "KEPT_VERSIONS", 1)
    SnapshotStore(spark, str(tmp_path), SCHEMA).publish(counts(spark, INITIAL_ROWS), 0)
    snapshots = SnapshotStore(spark, str(tmp_path), SCHEMA)
    for version, plays in ((1, 1), (2, 2), (10, 3), (10, 4)):
        snapshots.publish(counts(spark, [("S1", plays, MONDAY)]), version)
    assert rows_of(snapshots.read()) == [("S1", 3, MONDAY)]
    assert snapshots.versions() == [0, 2, 10]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    df = materialize(counts(spark, INITIAL_ROWS))
    assert df.inputFiles() and all(
        get_shared_root(spark) in file for file in df.inputFiles()
    )

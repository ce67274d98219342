"""Tests comparing each exact query with its reference SQL on edge-case, empty and sample data."""

import json

import pytest

from playtally.plans import all_queries
from playtally.plans.sql import has_sql_file, load_sql
from playtally.schema import PLAY_FIELDS
from tests.support import assert_same_rows, rows_of, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_file(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql_file(name)]

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


@pytest.mark.parametrize(
    "folder",
    [
        "awkward_dir",
        "empty_dir",
        pytest.param("sample_dir", marks=pytest.mark.thorough),
    ],
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, load_sql(name))

    sql_types = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, [SPARK_TYPE_NAMES.get(t, t) for t in sql_types])
    )
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_published_messages_contain_unsent_plays(spark, awkward_dir):
    published = QUERIES["publish_plays"](spark, awkward_dir)
    unsent_plays = run_sql(awkward_dir, "FROM unsent_plays").fetchall()
    assert_same_rows(published.select(*PLAY_FIELDS), unsent_plays)
    for row in published.collect():
        assert (row.topic, row.msg_key) == ("song-plays", row.song_id or None)
        assert json.loads(row.msg_value) == {field: row[field] for field in PLAY_FIELDS}


def test_compaction_writes_one_file_per_partition_and_preserves_rows(
    spark, awkward_dir
):
    partition_stats = QUERIES["lake_compaction"](spark, awkward_dir)
    expected_sql = f"""
        SELECT date, hour, count(*), count(*) FILTER (completed), sum(duration_ms), 1
        FROM ({load_sql("lake_ingest_stream")}) GROUP BY date, hour"""
    assert_same_rows(
        partition_stats.drop("files_before"),
        run_sql(awkward_dir, expected_sql).fetchall(),
    )
    assert max(rows_of(partition_stats, "files_before")) == (3,)


def test_closed_windows_drop_only_plays_behind_watermark(spark, sample_dir):
    bounds_sql = f"""
        WITH plays AS (
            SELECT *, window_end + INTERVAL 10 MINUTE AS deadline,
                   max(event_time) OVER (ORDER BY broker_time) AS front,
                   max(event_time) OVER () AS newest
            FROM ({load_sql("counted_messages")})
        )
        SELECT window_start, window_end, song_id, title, artist,
               count(*) FILTER (front < deadline), count(*)
        FROM plays WHERE deadline <= newest GROUP BY ALL"""
    bounds = {row[:5]: row[5:] for row in run_sql(sample_dir, bounds_sql).fetchall()}
    rows = rows_of(QUERIES["trending_closed_windows"](spark, sample_dir))
    counts = {row[:5]: row[5] for row in rows}
    assert len(counts) == len(rows) and counts.keys() <= bounds.keys()
    for group_key, (on_time_count, total_count) in bounds.items():
        assert on_time_count <= counts.get(group_key, 0) <= total_count

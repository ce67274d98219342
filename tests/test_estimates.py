"""Check that approximate aggregations match exact results within their error bounds."""

import bisect

import pytest

from playtally.operators import estimates
from playtally.plans import reports, trends
from playtally.plans.sql import load_sql
from tests.support import rows_of, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(result, expected, num_exact_columns, abs_tolerance):
    actual, expected = rows_of(result), rows_of(expected.fetchall())
    assert [row[:num_exact_columns] for row in actual] == [
        row[:num_exact_columns] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        for estimate, exact_count in zip(
            row[num_exact_columns:], expected_row[num_exact_columns:]
        ):
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=abs_tolerance)
            assert (estimate == 0) == (exact_count == 0)


def test_approx_unique_counts(spark, data_dir):
    exact_sql = """
        SELECT date, country, count(*), count(DISTINCT song_id), count(DISTINCT user_id)
        FROM song_plays GROUP BY ALL"""
    assert_estimates(
        reports.approx_unique_counts(spark, data_dir),
        run_sql(data_dir, exact_sql),
        3,
        2,
    )


def test_approx_weekly_and_monthly_listeners(spark, data_dir):
    exact_sql = f"""
        SELECT artist, period, date_trunc(period, event_time)::DATE,
               count(*), count(DISTINCT user_id)
        FROM ({load_sql("lake_plays")}), unnest(['week', 'month']) AS periods(period)
        WHERE artist IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL"""
    result = reports.approx_listeners_rollup(spark, data_dir)
    assert_estimates(result, run_sql(data_dir, exact_sql), 4, 2)


def test_approx_streaming_listeners_per_window(spark, data_dir):
    exact_sql = f"""
        SELECT window_start, window_end, song_id, count(*), count(DISTINCT user_id)
        FROM ({load_sql("counted_messages")}) WHERE song_id IS NOT NULL GROUP BY ALL"""
    result = trends.approx_window_listeners_stream(spark, data_dir)
    assert_estimates(result, run_sql(data_dir, exact_sql), 4, 1)


def test_approx_duration_quantiles(spark, data_dir):
    exact_sql = """
        SELECT device, completed, list(duration_ms ORDER BY duration_ms)
        FROM song_plays WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_sql(data_dir, exact_sql).fetchall()}
    rows = reports.approx_duration_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.plays for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        durations = groups[row[:2]]
        rank_tolerance = 0.001 * row.plays + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = durations.index(row[name]) + 1
            max_rank = bisect.bisect(durations, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * row.plays
                <= max_rank + rank_tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 600 IN (1, 2, 4) THEN ''
             WHEN id % 768 IN (5, 7, 8) THEN 'near miss' ELSE concat('S', id) END AS song_id"""
    plays_df = spark.range(300_000, numPartitions=7).selectExpr(song_id_expr)
    with_nulls_df = plays_df.unionByName(
        spark.range(9000).selectExpr("string(NULL) AS song_id")
    )
    assert rows_of(estimates.find_frequent_songs(with_nulls_df)) == [
        ("", pytest.approx(1500, abs=300), 300_000),
        ("hit", pytest.approx(100_000, abs=300), 300_000),
    ]

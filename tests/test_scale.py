"""Scalability tests: correct results under key skew, and expected physical plans."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, least, lit

from playtally.models.scenes import scene_charts
from playtally.operators import flow, sessions
from playtally.operators.lookup import SMALL_TABLE_BYTES_KEY, store
from playtally.operators.ranking import with_row_number
from playtally.operators.sequences import compute_exact_medians
from playtally.plans import all_queries
from playtally.plans.sql import load_sql
from playtally.schema import MESSAGE_SCHEMA
from playtally.session import overriding
from playtally.sources.dataset import song_plays
from playtally.sources.lake import write_lake
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import materialize
from playtally.streaming.archive import catch_up_lake
from tests.support import (
    assert_same_rows,
    make_timestamp,
    list_data_files,
    make_df,
    make_lake_df,
    make_message,
    make_play,
    rows_of,
    run_sql,
    stored,
    make_df_from_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator, statement",
    [
        (sessions.listening_sessions, "listening_sessions"),
        (flow.transition_counts, "transition_counts"),
    ],
)
def test_hot_key_handling_matches_reference_sql(
    spark, awkward_dir, operator, statement
):
    with overriding(spark, SMALL_PARTITION_CONF):
        result = operator(song_plays(spark, awkward_dir), hot_rows=40)
    assert_same_rows(result, run_sql(awkward_dir, load_sql(statement)).fetchall())


def test_row_numbers_are_contiguous_across_partitions_of_large_group(spark):
    df = spark.range(3000).select("id", least(lit(2), col("id") % 100).alias("group"))
    with overriding(spark, SMALL_PARTITION_CONF):
        numbered_rows = rows_of(with_row_number(df, ["group"], [desc("id")], "place"))
    for group in range(3):
        row_numbers = [
            row_number for _, group_id, row_number in numbered_rows if group_id == group
        ]
        assert row_numbers == list(range(len(row_numbers), 0, -1))


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(2)
    values = [-(2**31), -65537, -1, 0, 65535, 65536, 200_000, 2**31 - 1]
    groups = {key: rng.choices(values, k=rng.randint(1, 9)) for key in range(200)}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians = compute_exact_medians(
        make_df_from_tuples(spark, rows, "key int, value int"), "key", "value", "median"
    )
    assert rows_of(medians) == [
        (key, statistics.median(group)) for key, group in groups.items()
    ]


@pytest.mark.parametrize("writer", ["batch", "stream"])
def test_write_splits_only_skewed_partitions_into_multiple_files(
    spark, tmp_path, writer
):
    rng = random.Random(4)
    lake_path = f"{tmp_path}/lake"
    plays = [
        (f"S{rng.random()}", make_timestamp(0 if i % 500 else 60)) for i in range(4000)
    ]
    with overriding(spark, SMALL_PARTITION_CONF):
        if writer == "batch":
            write_lake(
                make_lake_df(spark, [stored(*row) for row in plays]).repartition(8),
                lake_path,
            )
        else:
            topic = FileTopic(spark, f"{tmp_path}/topics", messages_per_file=500)
            topic.publish(
                make_df(
                    spark,
                    [make_message(make_play(*row)) for row in plays],
                    MESSAGE_SCHEMA,
                )
            )
            catch_up_lake(topic, lake_path)
    assert len(list_data_files(f"{lake_path}/date=2025-03-10/hour=12")) > 1
    assert len(list_data_files(f"{lake_path}/date=2025-03-10/hour=13")) == 1


def test_large_write_produces_one_file_per_small_partition(spark, tmp_path):
    rng = random.Random(4)
    lake_path = f"{tmp_path}/lake"
    plays = [
        stored(f"S{rng.random()}", make_timestamp(60 * (i % 60))) for i in range(1500)
    ]
    with overriding(spark, SMALL_PARTITION_CONF):
        write_lake(make_lake_df(spark, plays).repartition(4), lake_path)
    assert len(list_data_files(lake_path)) == 60


@pytest.mark.parametrize(
    "name",
    [
        "trending_window_leaders",
        "summary_statistics",
        "monthly_artist_chart",
        "country_summary",
        "country_favourites",
        "listening_heatmap",
        "active_listeners",
        "song_engagement",
        "catalog_mismatch_audit",
    ],
)
def test_plans_have_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, awkward_dir, capsys, name
):
    with overriding(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(all_queries()[name](spark, awkward_dir), capsys)
    assert not any(node in plan for node in ("Broadcast", "CartesianProduct", "Python"))


def test_high_row_count_prevents_broadcast_despite_compression(spark):
    def store_identical_rows(num_rows):
        return store(
            spark.range(num_rows, numPartitions=1).select(lit("S1").alias("song_id"))
        )

    with overriding(spark, {SMALL_TABLE_BYTES_KEY: "100000"}):
        assert (
            store_identical_rows(25_000).small
            and not store_identical_rows(25_001).small
        )


def test_chart_plan_prunes_columns_and_limits_rows_before_shuffle(
    spark, awkward_dir, capsys
):
    plan = get_physical_plan(all_queries()["chart_runs"](spark, awkward_dir), capsys)
    assert "ReadSchema: struct<title:string,artist:string,event_time:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(title)]" in plan
    assert "row_number(), 10, Partial" in plan


def test_filters_do_not_duplicate_message_parsing(spark, awkward_dir, capsys):
    plays = all_queries()["decode_plays"](spark, awkward_dir)
    plan = get_physical_plan(
        plays.filter("completed AND event_time IS NOT NULL"), capsys
    )
    assert plan.count("cast(msg_value") == 1


def test_scene_charts_broadcast_neither_songs_nor_scenes(spark, broadcasting_steps):
    plays = make_lake_df(spark, map(stored, "AAABC"))
    scenes = make_df_from_tuples(
        spark, zip("ABC", "AAC"), "song_id string, scene_id string"
    )
    charts = materialize(scene_charts(plays, scenes, size=1))
    assert rows_of(charts) == [("A", 1, "A", 3, 0.75), ("C", 1, "C", 1, 1.0)]
    assert not broadcasting_steps

"""Batch job that builds the all-time report from the full lake."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.charts import ALL_TIME_CHART_SIZE
from playtally.operators.summary import build_all_time_report
from playtally.sources.lake import read_lake
from playtally.sources.workspace import materialize


def run_cold_layer(
    spark: SparkSession, lake_path: str, top_n: int = ALL_TIME_CHART_SIZE
) -> DataFrame:
    """Show and return total plays, unique songs and the all-time top songs.

    If the lake is missing or empty, print a "No data" message and return an empty DataFrame.
    """
    report_df = materialize(
        build_all_time_report(read_lake(spark, lake_path, missing_ok=True), top_n)
    )
    first_row = report_df.first()
    if first_row is None:
        print(f"No data: {lake_path} holds no plays yet.")
    else:
        print(
            f"{first_row.total_plays:,} plays of {first_row.unique_songs:,} different songs"
        )
        report_df.drop("total_plays", "unique_songs").show(top_n, truncate=False)
    return report_df

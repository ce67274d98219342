"""Ranking operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from playtally.operators.joins import join_without_broadcast
from playtally.operators.skew import range_partition_and_sort


def desc_with_tie_breaks(measure: str, *tie_breaks: str) -> list[Column]:
    """Return a total ordering: ``measure`` descending, then tie-breaks ascending, nulls last."""
    return [desc(measure), *[asc_nulls_last(name) for name in tie_breaks]]


def top(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank`` as the first column. Each task emits at most ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_cols)).alias("rank")
    return df.orderBy(*order_cols).limit(n).select(rank, "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_n_with_group_total(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tie_breaks: Sequence[str],
    n: int,
) -> DataFrame:
    """Apply ``top_n_per_group`` by ``measure``, adding the whole group's sum as ``group_total``."""
    totals = df.groupBy(*group_cols).agg(F.sum(measure).alias("group_total"))
    top_rows = top_n_per_group(
        df, group_cols, desc_with_tie_breaks(measure, *tie_breaks), n
    )
    return join_without_broadcast(top_rows, totals, group_cols)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group; ``order_cols`` must define a total ordering.

    Range partitioning splits large groups across tasks. Rows are numbered per partition, then
    offset using a running total of the partition sizes. The group columns must not be null.
    """
    sorted_df = range_partition_and_sort(df, *group_cols, *order_cols)
    partition_stats = sorted_df.groupBy(*group_cols, "_slice").agg(
        count("_row").alias("_size"), F.max("_row").alias("_last_row")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (running_count - col("_last_row")).alias("_shift")
    )
    row_number = (col("_row") + col("_shift")).alias(output_col)
    return join_without_broadcast(sorted_df, offsets, [*group_cols, "_slice"]).select(
        *df.columns, row_number
    )

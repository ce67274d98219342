"""Data skew handling: a popular song or shared account can make up a large share of all rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from playtally.sources.workspace import materialize

# A key with more rows than this is a hot key, too large for a single task.
HOT_ROWS = 100_000

# The number of buckets that a salted key is split into.
SALT_BUCKETS = 256


def split_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if it has more than ``hot_rows`` rows. Detection reads only the key column, which
    must not be null.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > hot_rows).select(key)
    )
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def range_partition_and_sort(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Sort ``df`` into range partitions of similar size, regardless of the value distribution.

    ``_slice`` is non-decreasing in sort order, and ``_row`` increments by one within a partition.
    The result is materialized so that executor loss cannot trigger a re-sort with different
    partition boundaries.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*sort_columns).withColumns(position_columns))


def with_group_aggregate(
    df: DataFrame, key: str, agg_func: Callable[[str], Column], column: str, alias: str
) -> DataFrame:
    """Add the minimum, maximum or sum of ``column`` per ``key`` to each row as ``alias``.

    A plain window would shuffle all rows of a key to one task. Instead, rows are salted by a hash
    of their content, and only the partial aggregates are combined. The key must not be null.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(SALT_BUCKETS)))
    partial_aggs = salted.groupBy(key, "_salt").agg(agg_func(column).alias(alias))
    final_aggs = partial_aggs.withColumn(
        alias, agg_func(alias).over(Window.partitionBy(key))
    )
    return salted.join(final_aggs, [key, "_salt"]).drop("_salt")

"""Operations on ordered data, bucketed so that long sequences are spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, shiftright, struct, when


def neighbours(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each pair of consecutive rows within ``keys`` as ``before`` and ``after`` structs.

    The structs contain ``order_cols``, and ``bucket`` must be non-decreasing in that order. Rows
    are paired within each bucket first. A second pass uses only the first and last row of each
    bucket to pair rows across bucket boundaries.
    """
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    sort_key = struct(*order_cols)
    pairs = df.withColumn("_block", bucket).select(
        *keys,
        lag(sort_key).over(bucket_window).alias("before"),
        sort_key.alias("after"),
        lead("_block").over(bucket_window).isNull().alias("_closes"),
    )
    is_bucket_start = col("before").isNull()
    previous = lag("after").over(Window.partitionBy(*keys).orderBy("after"))
    boundary_pairs = pairs.filter(is_bucket_start | col("_closes")).select(
        *keys, when(is_bucket_start, previous).alias("before"), "after"
    )
    return (
        pairs.drop("_closes")
        .unionByName(boundary_pairs)
        .filter(col("before").isNotNull())
    )


def compute_exact_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of 32-bit ``value_col`` per ``key``, ignoring null keys and values.

    Values are pre-aggregated into counts. The upper 16 bits locate the median's bucket and the
    lower 16 the value within it, so no task sorts more than 65,536 rows per key.
    """
    bucketed = df.dropna(subset=[key, value_col]).withColumn(
        "_band", shiftright(value_col, 16)
    )
    value_counts = bucketed.groupBy(key, "_band", value_col).count()
    bucket_counts = bucketed.groupBy(key, "_band").agg(count(value_col).alias("_size"))

    key_window = Window.partitionBy(key)
    bucket_counts = bucket_counts.withColumns(
        {
            "_total": F.sum("_size").over(key_window),
            "_below": F.sum("_size").over(key_window.orderBy("_band")) - col("_size"),
        }
    )

    def contains_median(count_col: str) -> Column:
        rows_below = col("_below")
        total = col("_total")
        return (2 * rows_below <= total) & (2 * (rows_below + col(count_col)) >= total)

    running_count = F.sum("count").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(
            bucket_counts.filter(contains_median("_size")), [key, "_band"]
        )
        .withColumn("_below", col("_below") + running_count - col("count"))
        .filter(contains_median("count"))
        .groupBy(key)
        .agg(avg(value_col).alias(output_col))
    )

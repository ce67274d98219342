"""Shared aggregate expressions that keep metric names and definitions consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)


def row_count(alias: str = "plays") -> Column:
    """Count rows, including duplicates."""
    return count(lit(1)).alias(alias)


def completed_plays() -> Column:
    """Count plays flagged as completed."""
    return count_if("completed").alias("completed_plays")


def completion_rate() -> Column:
    """Compute the completion rate over plays with a non-null flag; null if there are none."""
    return try_divide(count_if("completed"), count("completed")).alias(
        "completion_rate"
    )


def listeners() -> Column:
    """Compute the exact count of distinct listeners."""
    return count_distinct("user_id").alias("listeners")


def total_duration() -> Column:
    """Sum listening durations as stored; null if there are no non-null values."""
    return F.sum("duration_ms").alias("total_duration_ms")


def mean_duration() -> Column:
    """Compute the mean listening duration. The integer sum makes it independent of row order."""
    return try_divide(F.sum("duration_ms"), count("duration_ms")).alias(
        "mean_duration_ms"
    )


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``; 0 if there are none."""
    amount_col = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount_col)), lit(0))

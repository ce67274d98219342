"""Helpers for null-safe joins, joins that must not broadcast, and unions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join on ``keys``, for tables that both grow with the input.

    Spark estimates table size from compressed files and ignores growth from an explode. Without
    the hint, it may broadcast millions of rows that it estimates at a few megabytes.
    """
    return left.join(right.hint("merge"), list(keys), how)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation can replace a null-safe outer join, using one shuffle.
    """
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df

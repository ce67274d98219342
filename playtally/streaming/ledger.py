"""Merge-on-read aggregates whose update cost scales with micro-batch size, not table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from playtally.functions.measures import sums
from playtally.sources.table import Table, batch_commit_id

Combiner = Callable[[DataFrame], DataFrame]


class MergeOnReadTable:
    """A table that micro-batches append to and that ``combine`` reduces to one row per key.

    Rewriting a daily partition every few seconds would cause heavy write amplification, so most
    batches only append. Every ``fold_every``-th batch compacts the partitions it touches, which
    leaves each partition with about that many small deltas on average.
    """

    def __init__(self, table: Table, combine: Combiner, fold_every: int = 20):
        self.table = table
        self.combine = combine
        self.fold_every = fold_every

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless ``batch_id`` has already been committed."""
        if (batch_id + 1) % self.fold_every:
            self.table.append(batch_df, batch_commit_id(batch_id))
        else:
            self.table.merge(batch_df, batch_commit_id(batch_id), self.combine)

    def read(self) -> DataFrame:
        """Return one row per key. Filters on key columns are still pushed down to the scan."""
        return self.combine(self.table.read())


def make_sum_combiner(*measures: str) -> Combiner:
    """Return a combiner that sums ``measures``, grouping by all other columns."""
    return lambda df: df.groupBy(*df.drop(*measures).columns).agg(*sums(*measures))


def make_max_combiner(count_col: str, *value_cols: str) -> Combiner:
    """Return a combiner that keeps each key's highest ``count_col`` and that row's ``value_cols``.

    The count only increases, so the highest value is also the latest.
    """

    def combine(df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, count_col).alias(name) for name in (count_col, *value_cols)
        ]
        return df.groupBy(*df.drop(count_col, *value_cols).columns).agg(*latest_values)

    return combine

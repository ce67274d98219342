"""Lookup joins that choose a broadcast or a salted shuffle based on the table's measured size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from playtally.operators.skew import SALT_BUCKETS
from playtally.sources.workspace import materialize

# Session config key for the maximum size of a materialized table that a single task may hold.
SMALL_TABLE_BYTES_KEY = "spark.playtally.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 8 << 20
# Repetitive rows compress to almost nothing on disk but not in memory, so assume a minimum size.
_MIN_ROW_BYTES = 4


@dataclass(frozen=True)
class Stored:
    """A DataFrame in the shared workspace, and whether it is small enough to broadcast."""

    rows: DataFrame
    small: bool

    def within(self, rows: DataFrame) -> "Stored":
        """Wrap ``rows`` known to be no larger than this table, skipping ``store`` if it is small."""
        return Stored(rows, small=True) if self.small else store(rows)


def store(rows: DataFrame) -> Stored:
    """Materialize ``rows`` and check whether their size and count allow a broadcast."""
    materialized = materialize(rows)
    size_bytes = int(
        str(materialized._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    limit = int(
        rows.sparkSession.conf.get(
            SMALL_TABLE_BYTES_KEY, str(_DEFAULT_SMALL_TABLE_BYTES)
        )
    )
    return Stored(
        materialized,
        size_bytes <= limit and materialized.count() * _MIN_ROW_BYTES <= limit,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup table is materialized and measured. A small one is broadcast to avoid shuffling
    ``rows``. A large one uses a shuffle join, salted by a hash of the ``spread`` columns if any
    are given. Pass ``spread`` whenever the join keys of ``rows`` may be skewed.
    """
    lookup = lookup if isinstance(lookup, Stored) else store(lookup)
    keys = list(keys)
    if lookup.small:
        return rows.join(broadcast(lookup.rows), keys, how)
    if not spread:
        return rows.join(lookup.rows, keys, how)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(*spread), lit(SALT_BUCKETS)))
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup.rows, keys)
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")

"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%. Low-cardinality sets are
# stored as short lists of hashes, so their counts are nearly exact.
HLL_LG_CONFIG_K = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's distinct non-null values into an HLL sketch."""
    # Hash values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def merged_estimate(sketch_col: str) -> Column:
    """Merge stored HLL sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))

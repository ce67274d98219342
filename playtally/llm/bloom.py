"""A blocked Bloom filter that is built and probed using only DataFrame operations."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from playtally.sources.workspace import materialize

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of one block.
_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)

MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, stored as one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true if ``key_col`` might be in the filter."""
        hashed_df = df.withColumns(_hash_columns(key_col, self.n_blocks))
        bit_checks = [col(word).bitwiseAND(bit) != 0 for word, bit in _bits().items()]
        return (
            hashed_df.join(broadcast(self.blocks), "_block", "left")
            .withColumn(output_col, coalesce(reduce(and_, bit_checks), lit(False)))
            .drop("_block", "_pattern", *_WORD_COLUMNS)
        )


def build_bloom_filter(
    df: DataFrame, key_col: str, bits_per_key: int = 16, max_blocks: int = MAX_BLOCKS
) -> BlockedBloomFilter:
    """Build a Bloom filter on ``key_col``. At 16 bits per key, the false positive rate is 0.1%.

    The filter is capped at ``max_blocks`` blocks of 64 bytes, which bounds the broadcast size.
    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    n_blocks = min(df.count() * bits_per_key // _BLOCK_BITS + 1, max_blocks)
    word_aggs = [bit_or(bit).alias(word) for word, bit in _bits().items()]
    blocks_df = (
        df.withColumns(_hash_columns(key_col, n_blocks))
        .groupBy("_block")
        .agg(*word_aggs)
    )
    return BlockedBloomFilter(materialize(blocks_df), n_blocks)


def _hash_columns(key_col: str, n_blocks: int) -> dict[str, Column]:
    key_hash = xxhash64(key_col)
    return {"_block": pmod(key_hash, lit(n_blocks)), "_pattern": xxhash64(key_hash)}


def _bits() -> dict[str, Column]:
    """Return a single-bit mask for each word column, selected by six bits of ``_pattern``."""
    one = lit(1).cast("long")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright("_pattern", 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }

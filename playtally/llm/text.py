"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_count,
    split,
    zeroifnull,
)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return array_remove(split(lowered, r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null yields 0."""
    return zeroifnull(regexp_count(text, lit(r"\S+")))

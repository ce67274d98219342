"""Row key, struct packing and sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

ROW_KEYS = ["id_hash", "text_hash"]

MAX_CLASSES = 1000


def row_keys() -> list[Column]:
    """Return the ``ROW_KEYS`` columns, which identify documents even with null or duplicate ids."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def pack_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_rows(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``pack_rows`` struct and add ``new_columns``, replacing any of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def sample_per_class(examples: DataFrame, texts_per_class: int) -> DataFrame:
    """Return a stratified sample of the distinct, non-null ``examples`` (``label``, ``text``).

    A class with more than ``texts_per_class`` distinct texts is downsampled to about that many by
    text hash, so the sample is independent of row order, partitioning and duplicates.
    """
    examples = examples.select("label", "text").dropna()
    n_texts = count_distinct(xxhash64("text"))
    class_sizes = (
        examples.groupBy("label").agg(n_texts).orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"a classifier can learn at most {MAX_CLASSES} classes")
    label_rates = [
        lit(value)
        for label, size in class_sizes
        for value in (label, texts_per_class / size)
    ]
    sample_rate = create_map(*label_rates)[col("label")] if class_sizes else lit(0)
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    return examples.filter(hash_fraction < sample_rate).distinct()

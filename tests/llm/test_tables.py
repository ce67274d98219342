"""Tests for size-bounded, per-class sampling of training data."""

from collections import Counter

from playtally.llm.tables import sample_per_class
from tests.support import rows_of, make_df_from_tuples

EXAMPLE_SCHEMA = "label string, text string"


def test_duplicates_and_null_texts_do_not_reduce_sample_size(spark):
    rows = [("rare", f"rare {n}") for n in range(50)] + [
        ("big", f"big {n}") for n in range(1000)
    ]
    padding = [rows[0], rows[-1], ("rare", None), ("big", None), ("void", None)] * 5000
    sample = rows_of(
        sample_per_class(
            make_df_from_tuples(spark, rows + padding, EXAMPLE_SCHEMA), 100
        )
    )
    class_counts = Counter(label for label, _ in sample)
    assert class_counts["rare"] == 50 and 70 <= class_counts["big"] <= 130
    assert sample == rows_of(
        sample_per_class(make_df_from_tuples(spark, rows, EXAMPLE_SCHEMA), 100)
    )

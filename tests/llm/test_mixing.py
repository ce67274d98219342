"""Test data mixing: allocation against hand-computed token budgets, and prefix sampling."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playtally.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from playtally.llm.tokens import token_count
from tests.llm.support import preserves_extra_columns, with_extra_columns
from tests.support import rows_of, make_df_from_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
LEAVES = {
    "web en a": 1000,
    "web en b": 10,
    "web de a": 1000,
    "books en c": 100,
    "books en d": 300,
    "spam en e": 1000,
}


@pytest.mark.parametrize(
    "budget, expected",
    [
        (40, [5, 5, 10, 10, 10]),
        (41, [5, 5, 10, 11, 10]),
        # A source's unused budget goes to its sibling; language and domain totals are unchanged.
        (600, [140, 10, 150, 100, 200]),
        # The web domain exceeds its 50% share only once the books domain is exhausted.
        (1000, [290, 10, 300, 100, 300]),
        (10**15, [1000, 10, 1000, 100, 300]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, budget, expected
):
    rows = [(path.split(), tokens) for path, tokens in LEAVES.items()]
    leaves_df = make_df_from_tuples(spark, rows, "path array<string>, tokens bigint")
    levels = [
        MixtureLevel(col("domain"), {"spam": 0}),
        MixtureLevel(col("lang")),
        MixtureLevel(col("source")),
    ]
    budgets = allocate_leaf_budgets(leaves_df, levels, budget, max_epochs=1).collect()
    assert {" ".join(row.path): row.budget for row in budgets} == dict(
        zip(LEAVES, expected)
    )


def test_each_leaf_samples_exact_prefix_of_its_epochs(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 30), "small" if n < 20 else "large")
        for n in range(600)
    ]
    docs_df = make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA)
    levels = [MixtureLevel(col("source"), {"large": 3})]
    columns = ["source", "epoch", "epoch_order", "doc_id", "tokens_taken"]
    all_rows = rows_of(
        sample_mixture(docs_df, levels, 10**9, max_epochs=4, seed=7), *columns
    )
    assert len(all_rows) == 4 * 600
    assert [row[3] for row in all_rows[:600]] != [row[3] for row in all_rows[600:1200]]

    remaining_budget = {"large": 2400, "small": 800}
    expected = []
    for *row, tokens in all_rows:
        if tokens_taken := min(tokens, remaining_budget[row[0]]):
            expected.append((*row, tokens_taken))
            remaining_budget[row[0]] -= tokens_taken
    mixture_df = sample_mixture(
        docs_df.repartition(5), levels, 3200, max_epochs=4, seed=7
    )
    assert rows_of(mixture_df, *columns) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        *[(3, "w " * 50, "c")] * 4,
        (None, "w " * 200_000, None),
    ]
    docs_df = with_extra_columns(
        make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA), "path leaf tokens epoch"
    )
    mixture_rows = sample_mixture(
        docs_df, [MixtureLevel(col("source"))], budget=500
    ).collect()
    sample_counts = Counter(
        (row.doc_id, row.epoch, row.tokens_taken) for row in mixture_rows
    )
    assert sample_counts == {(3, 0, 50): 4, (3, 1, 12): 4, (None, 0, 250): 1}
    assert preserves_extra_columns(mixture_rows, "path leaf tokens")


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary"
)
def test_budget_supports_tokenizer_token_counts(spark):
    token_count_col = token_count(
        col("text"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    docs_df = make_df_from_tuples(
        spark, [(1, "Hello, world!", "a"), (2, None, "a")], DOCUMENT_SCHEMA
    )
    mixture_df = sample_mixture(
        docs_df, [MixtureLevel(col("source"))], budget=7, tokens=token_count_col
    )
    assert rows_of(mixture_df, "doc_id", "epoch", "tokens_taken") == [
        (1, 0, 4),
        (1, 1, 3),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        sample_mixture(
            make_df_from_tuples(spark, [], DOCUMENT_SCHEMA),
            [MixtureLevel(col("source"))],
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel(col("source"), {"a": -1})

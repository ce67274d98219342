"""Test decontamination against brute-force alignment, using a synthetic benchmark."""

import random

import numpy as np
import pytest

from playtally.llm import decontamination
from playtally.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    mark_contaminated,
    without_contaminated,
)
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    prose,
    uses_python_udf,
    with_extra_columns,
    random_words,
)
from tests.support import rows_of, make_df_from_tuples


def make_benchmark(spark, texts):
    return make_df_from_tuples(spark, enumerate(texts), "item_id bigint, text string")


def max_window_matches(document, item, window=13):
    match_matrix = np.array(document)[:, None] == np.array(item)[None, :]
    diagonals = (
        match_matrix.diagonal(offset) for offset in range(1 - len(document), len(item))
    )
    return max(
        int(np.convolve(diagonal, np.ones(window)).max()) for diagonal in diagonals
    )


def test_overlaps_match_brute_force_alignment(spark, either_plan):
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (7, 8, 10, 11, 12, 13, 14, 20, 40)]
    docs = []
    for item in items * 25:
        passage = [word if rng.random() > 0.17 else "changed" for word in item]
        prefix_length = rng.choice([0, 3, 245, 250, 256])
        suffix_length = rng.choice([0, 20])
        docs.append(
            random_words(rng, prefix_length)
            + passage
            + random_words(rng, suffix_length)
        )
    expected = [
        (doc_id, item_id, match_count)
        for doc_id, document in enumerate(docs)
        for item_id, item in enumerate(items)
        if document == item
        or (len(item) >= 8 and sum(word in document for word in item) >= 8)
        if (match_count := max_window_matches(document, item)) >= min(11, len(item))
    ]
    assert 40 < len(expected) < 180
    overlaps_df = benchmark_overlaps(
        make_documents(spark, map(" ".join, docs)),
        make_benchmark(spark, map(" ".join, items)),
    )
    assert not uses_python_udf(overlaps_df)
    assert rows_of(overlaps_df, "doc_id", "item_id", "agreeing") == expected


def test_locates_passage_in_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(2)
    item = random_words(rng, 30)
    text = f"{prose(rng, 100_000)} «{', '.join(item).upper()}»\n{prose(rng, 5)}"
    overlaps_df = benchmark_overlaps(
        make_documents(spark, [text]), make_benchmark(spark, [" ".join(item)])
    )
    assert rows_of(overlaps_df, "first_word", "last_word") == [(100_000, 100_029)]


def test_short_items_match_whole_lines_or_documents(spark, either_plan):
    rng = random.Random(6)
    item, long_item = prose(rng, 7), prose(rng, 20)
    benchmark_df = make_benchmark(spark, [item, "yes", long_item, "?", None])
    texts = [
        item,
        item.replace(" ", "\n"),
        f"{prose(rng, 5)}\n\n {item.upper()}?\r\n{prose(rng, 5)}",
        f"{long_item}\nYes.",
        "yes and no\n?",
        None,
    ]
    docs_df = make_documents(spark, texts)
    overlaps_df = benchmark_overlaps(docs_df.union(docs_df), benchmark_df)
    assert not uses_python_udf(overlaps_df)
    expected = [
        (0, 0, 0, 6),
        (1, 0, 0, 6),
        (2, 0, 5, 11),
        (3, 1, 20, 20),
        (3, 2, 0, 19),
    ]
    assert (
        rows_of(overlaps_df, "doc_id", "item_id", "first_word", "last_word") == expected
    )
    assert rows_of(without_contaminated(docs_df, benchmark_df), "doc_id") == [
        (4,),
        (5,),
    ]


def test_rows_with_nulls_or_duplicate_ids_are_flagged_by_their_own_text(spark):
    item = prose(random.Random(3), 20)
    benchmark_df = with_extra_columns(
        make_benchmark(spark, [None, "", item, item]), "seed doc_id"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (None, "clean"),
    ]
    docs_df = with_extra_columns(
        make_df_from_tuples(spark, rows, "doc_id bigint, text string"),
        "text_hash seed n_items",
    )
    marked_rows = mark_contaminated(docs_df, benchmark_df.union(benchmark_df)).collect()
    assert len(marked_rows) == len(rows) and preserves_extra_columns(
        marked_rows, "text_hash seed"
    )
    for row in marked_rows:
        expected = (True, 2, 2) if row.text == item else (False, 0, None)
        assert (row.contaminated, row.n_items, row.first_item) == expected
    clean_rows = rows_of(without_contaminated(docs_df, benchmark_df), "doc_id", "text")
    assert clean_rows == [row for row in rows if row[1] != item]


def test_passage_shared_by_all_items_yields_one_overlap_per_dropped_document(
    spark, monkeypatch
):
    rng, overlap_counts = random.Random(5), []
    instruction = prose(rng, 20)

    def spy_benchmark_overlaps(*args):
        overlaps_df = benchmark_overlaps(*args)
        overlap_counts.append(overlaps_df.count())
        return overlaps_df

    monkeypatch.setattr(decontamination, "benchmark_overlaps", spy_benchmark_overlaps)
    benchmark_df = make_benchmark(
        spark, [f"{instruction} {prose(rng, 15)}" for _ in range(200)]
    )
    docs_df = make_documents(
        spark, ["clean", *[f"{prose(rng, 9)} {instruction}" for _ in range(50)]]
    )
    assert rows_of(without_contaminated(docs_df, benchmark_df)) == [(0, "clean")]
    assert overlap_counts == [50]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    item = prose(random.Random(4), 20)
    assert (
        without_contaminated(
            make_documents(spark, [item]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        mark_contaminated(
            make_documents(spark, []), make_benchmark(spark, [item])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"masks": ("111111",)},
        {"masks": ("0111",)},
        {"substitutions": 3},
        {"window": 40},
    ],
)
def test_rejects_rule_that_could_miss_an_overlap(settings):
    with pytest.raises(ValueError):
        OverlapRule(**settings)

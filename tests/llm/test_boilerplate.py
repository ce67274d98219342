"""Test boilerplate removal against exact distinct-site counts."""

import random
from collections import defaultdict

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from playtally.llm.boilerplate import (
    strip_boilerplate,
    find_cross_site_lines,
    without_boilerplate,
)
from playtally.llm.near_duplicates import without_near_duplicates
from playtally.session import overriding
from tests.llm.support import preserves_extra_columns, prose, with_extra_columns
from tests.support import rows_of, make_df_from_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_removal_matches_exact_site_counts(spark, either_plan):
    rng = random.Random(1)
    lines = [prose(rng, 3) for _ in range(150)]
    docs = [
        (rng.choices(lines, k=6), rng.choice(["big"] * 6 + lines[:12]))
        for _ in range(200)
    ]
    sites_by_line = defaultdict(set)
    for doc_lines, site in docs:
        for line in doc_lines:
            sites_by_line[line].add(site)
    retained_lines = [
        [line for line in doc_lines if len(sites_by_line[line]) < 6]
        for doc_lines, _ in docs
    ]
    assert 200 < sum(map(len, retained_lines)) < 1000
    rows = [(n, "\n".join(doc_lines), site) for n, (doc_lines, site) in enumerate(docs)]
    stripped_df = strip_boilerplate(
        make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA), min_sites=6
    ).drop("source")
    expected = [
        (n, "\n".join(doc_lines), 6, 6 - len(doc_lines))
        for n, doc_lines in enumerate(retained_lines)
    ]
    assert rows_of(stripped_df) == expected


def test_lines_near_a_high_threshold_are_counted_exactly(spark):
    lines_df = make_df_from_tuples(
        spark, [(n,) for n in (100, *range(2990, 3010), 9000)], "line bigint"
    )
    occurrences_df = lines_df.withColumn("n", explode(sequence(lit(1), "line"))).select(
        "line", xxhash64("line", "n").alias("site")
    )
    actual = rows_of(find_cross_site_lines(occurrences_df.union(occurrences_df), 3000))
    assert actual == [(n,) for n in (*range(3000, 3010), 9000)]


def make_docs_with_distinct_sources(spark, texts):
    return make_df_from_tuples(
        spark, [(n, text, f"site{n}") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def test_cross_site_duplicates_deduplicate_to_one_intact_document(spark, either_plan):
    rng = random.Random(2)
    article = "\n".join(prose(rng, 30) for _ in range(6))
    note = prose(rng, 40)
    edited_copies = [
        article.replace(word, "edited", 1) for word in article.split()[::12]
    ]
    unique_texts = [prose(rng, 40) for _ in range(8)]
    texts = [
        f"{text}\nsign up today"
        for text in [article] * 12 + edited_copies + unique_texts
    ] + [note] * 12
    deduplicated_df = without_near_duplicates(
        without_boilerplate(make_docs_with_distinct_sources(spark, texts))
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [article, note, *unique_texts]
    )


def test_heavily_edited_copies_keep_shared_lines(spark):
    rng = random.Random(3)
    shared_prefix = f"{prose(rng, 5)}\n{prose(rng, 80)}"
    texts = [f"{shared_prefix} {prose(rng, 20)}" for _ in range(12)]
    stripped_df = strip_boilerplate(make_docs_with_distinct_sources(spark, texts))
    assert rows_of(stripped_df, "doc_id", "text") == list(enumerate(texts))


def test_default_boilerplate_threshold_is_three_sites(spark):
    rng = random.Random(4)
    bodies = [prose(rng, 30) + "\na shared quote" * (n < 2) for n in range(3)]
    docs_df = make_docs_with_distinct_sources(
        spark, [f"{body}\nAll rights reserved." for body in bodies]
    )
    assert rows_of(strip_boilerplate(docs_df), "doc_id", "text") == list(
        enumerate(bodies)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "menu\n\nown\n", "a", "\nown\n", 1),
        (1, "menu\n\nown\n", "a", "\nown\n", 1),
        (1, "own\n menu\r", "a", "own", 1),
        (2, "\nmenu", "b", "", 1),
        (3, None, "b", None, 0),
        (4, "", "b", "", 0),
        (5, "menu\nlong\n" * 50_000, "b", "long\n" * 50_000, 50_000),
        (None, "own\nMenu\nmenu", None, "own\nMenu", 1),
    ]
    docs_df = with_extra_columns(
        make_df_from_tuples(spark, [row[:3] for row in rows], DOCUMENT_SCHEMA),
        "lines removed site n_lines",
    )
    stripped_rows = strip_boilerplate(docs_df, min_sites=2).collect()
    expected = [(row[0], *row[3:]) for row in rows]
    assert (
        rows_of((row.doc_id, row.text, row.n_removed) for row in stripped_rows)
        == expected
    )
    assert preserves_extra_columns(stripped_rows, "lines removed site")
    cleaned_df = without_boilerplate(docs_df, min_sites=2)
    assert cleaned_df.columns == docs_df.columns
    assert rows_of(cleaned_df, "doc_id", "text") == [
        row[:2] for row in expected if row[0] != 2
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        strip_boilerplate(make_df_from_tuples(spark, [], DOCUMENT_SCHEMA)).collect()
        == []
    )


def test_line_in_every_document_needs_at_most_one_lookup_per_distinct_shingle(
    spark, shingle_postings
):
    rng = random.Random(7)
    footer = prose(rng, 40)
    bodies = [prose(rng, 45) for _ in range(1000)]
    rows = [
        (doc_id, f"{body}\n{footer}", f"site {doc_id}")
        for doc_id, body in enumerate(bodies)
    ]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stripped_df = strip_boilerplate(
            make_df_from_tuples(spark, rows, DOCUMENT_SCHEMA)
        )
    assert rows_of(stripped_df, "doc_id", "text") == list(enumerate(bodies))
    assert 0 < sum(shingle_postings) <= 37 + 1000 * 45

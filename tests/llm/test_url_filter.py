"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from playtally.llm.bloom import build_bloom_filter
from playtally.llm.recipe import URL_RULES
from playtally.llm.url_filter import classify_urls
from playtally.llm.urls import canonical_url
from tests.llm.support import (
    preserves_extra_columns,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import rows_of, make_df_from_tuples


def pages(spark, urls):
    return make_df_from_tuples(spark, enumerate(urls), "page_id bigint, url string")


def test_equivalent_urls_have_same_canonical_form(spark):
    cases = {
        "http://a.example/x/y?a=1&b=2": "a.example/x/y?a=1&b=2",
        "HTTPS://me@WWW.A.Example.:443//x/./%79/?b=2&utm_source=z&a=1#top": "a.example/x/y?a=1&b=2",
        "http://a.example:8080/X+%zz?gclid=1": "a.example:8080/X+%zz",
        "http://a.example/": "a.example",
        "a.example/x": None,
        None: None,
    }
    canonical_df = pages(spark, cases).select("page_id", canonical_url(col("url")))
    assert rows_of(canonical_df) == list(enumerate(cases.values()))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Example.ORG/es/1?x=/": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://m.example.org/en/12#x": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "http://listed.example.com/fr/": (
            "listed.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://listed.example.com/en/": ("listed.example.com", "/en/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "https://listed.example.com/fr",
        "https://listed.example.com/en",
        "no host",
        None,
    ]
    classified_df = classify_urls(
        pages(spark, cases), pages(spark, blocklist), URL_RULES
    )
    assert not uses_python_udf(classified_df)
    rows = rows_of(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in rows] == list(cases.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = build_bloom_filter(spark.range(20_000), "id").probe(
        spark.range(220_000), "id", "possible"
    )
    hits_by_membership = dict(
        probed_df.filter("possible").groupBy(col("id") < 20_000).count().collect()
    )
    assert hits_by_membership[True] == 20_000 and 0 < hits_by_membership[False] < 400


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, either_plan):
    urls = [f"http://site.example/{n}" for n in range(3000)] + [
        "http://x.example/" + "a" * 50_000
    ]
    hot_key_df = pages(spark, urls[:1]).withColumn(
        "copy", explode(array_repeat(lit(0), 1500))
    )
    pages_df = with_extra_columns(
        pages(spark, urls).union(hot_key_df.drop("copy")), "canonical found verdict"
    )
    rows = classify_urls(pages_df, pages(spark, urls[::3] * 2), max_blocks=1).collect()
    assert len(rows) == 4501 and preserves_extra_columns(rows, "canonical found")
    assert all(
        (row.verdict == "block") == row.listed == (row.page_id % 3 == 0) for row in rows
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    single_page_df = pages(spark, ["http://a.example/"])
    empty_df = pages(spark, [])
    assert classify_urls(empty_df, single_page_df).collect() == []
    assert rows_of(classify_urls(single_page_df, empty_df), "verdict") == [("allow",)]
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(single_page_df, single_page_df, {"example.org": "block"})

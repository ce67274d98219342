"""Extract the main text of web pages using per-host wrapper induction."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.llm.batches import chunk_by_size, map_partition_rows
from playtally.llm.urls import extract_host
from playtally.llm.wrappers import extract_articles

# A host is split only if it has more than 1/N of the pages, so at most N hosts are split.
_MAX_SPLIT_HOSTS = 100_000
_MAX_BATCH_BYTES = 16 << 20


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    The main text is the article and its title, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts and reader comments. Character references are decoded, and
    each block becomes one line with whitespace collapsed; ``<br>`` also ends a block.

    Each host's pages are hash-partitioned into batches of about ``cohort_pages``. A batch's DOM
    trees are aligned into a template, which is then applied to the same pages. Every page is thus
    shuffled once, parsed once and used for induction, and large hosts are spread over many tasks.
    For a host with a single page, extraction relies on markup and prose length.

    Null, empty and article-less pages produce empty text. Pages without a host are treated as one
    host. Duplicate rows are preserved but count once for induction, and other columns are ignored.
    """
    if cohort_pages < 1:
        raise ValueError(f"cohort_pages must be at least 1, got {cohort_pages}")
    host_pages_df = pages.select(
        xxhash64(extract_host(col("url"))).alias("host"),
        "page_id",
        col("url").cast("binary"),
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    pages_per_bucket = max(cohort_pages, pages.count() // _MAX_SPLIT_HOSTS)
    large_hosts_df = (
        host_pages_df.groupBy("host")
        .agg(ceil(count("*") / pages_per_bucket).alias("lanes"))
        .filter("lanes > 1")
    )
    page_hash = xxhash64("page_id", "url", "html")
    salted_key = xxhash64("host", pmod(page_hash, coalesce("lanes", lit(1))))
    partitioned_df = (
        host_pages_df.join(broadcast(large_hosts_df), "host", "left")
        .select(salted_key.alias("lane"), "page_id", "url", "html")
        .repartition("lane")
        .sortWithinPartitions("lane", page_hash)
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            for batch in _batch_pages(bucket_rows, cohort_pages):
                _, page_ids, urls, html_docs = zip(*batch)
                texts = extract_articles(
                    [html.decode(errors="replace") for html in html_docs]
                )
                yield from zip(page_ids, urls, texts)

    schema = StructType(
        [partitioned_df.schema["page_id"], partitioned_df.schema["url"]]
    ).add("text", "string")
    return map_partition_rows(partitioned_df, extract_partition, schema).withColumn(
        "url", col("url").cast("string")
    )


def _batch_pages(rows: Iterator[tuple], cohort_pages: int) -> Iterator[list[tuple]]:
    """Yield batches of ``cohort_pages`` rows (fewer for large pages), merging the last two."""
    min_row_bytes = _MAX_BATCH_BYTES // cohort_pages
    buffer = []
    for chunk in chunk_by_size(
        rows, lambda row: max(len(row[-1]), min_row_bytes), min_row_bytes * cohort_pages
    ):
        buffer.append(chunk)
        if len(buffer) > 2:
            yield buffer.pop(0)
    yield [row for chunk in buffer for row in chunk]

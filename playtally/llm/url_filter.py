"""Classify URLs against a small rule set and a blocklist of any size, entirely in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)

from playtally.llm.bloom import MAX_BLOCKS, build_bloom_filter
from playtally.llm.tables import pack_rows, unpack_rows
from playtally.llm.urls import canonical_url, extract_host, extract_path
from playtally.operators.lookup import join_lookup
from playtally.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns to ``pages``.

    A page is listed if its ``url`` matches a ``url`` in ``blocklist`` after canonicalisation. A
    blocked Bloom filter of at most ``max_blocks`` blocks rules out most pages without a shuffle.
    Only the remaining candidates are hash joined with the blocklist to remove false positives.

    ``rules`` maps a host and path prefix such as ``example.org/news/`` to ``allow`` or ``block``. A
    rule matches that prefix on its host and all subdomains. The longest matching rule sets the
    verdict, with ties broken by the longer host. If no rule matches, a page is blocked when it is
    listed.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such blocklist
    entries are ignored. Duplicate pages are preserved, and duplicate blocklist entries have no
    effect. Input columns pass through unless they share a name with one of the five added columns.
    """
    rules = dict(rules or {})
    for rule, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK) or rule.find("/") < 1:
            raise ValueError(
                f"expected 'host/path': 'allow' or 'block', got {rule!r}: {verdict!r}"
            )
    annotated = (
        _flag_blocklisted(pages, blocklist, max_blocks)
        .withColumns(
            {"host": extract_host(col("row.url")), "path": extract_path(col("row.url"))}
        )
        .withColumn("rule", _longest_matching_rule(rules))
    )
    blocked_by_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(col("rule").isNull(), col("listed")).otherwise(blocked_by_rule)
    return unpack_rows(
        annotated,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=when(is_blocked, BLOCK).otherwise(ALLOW),
        listed=col("listed"),
    )


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_blocks: int
) -> DataFrame:
    canonical = canonical_url(col("url")).alias("canonical")
    blocked_urls = materialize(blocklist.select(canonical).distinct())
    bloom = build_bloom_filter(blocked_urls, "canonical", max_blocks=max_blocks)
    probed = bloom.probe(pack_rows(pages, canonical), "canonical", "possible")

    # Once materialized, the row id is a stable salt, even for exact duplicate rows.
    row_id = monotonically_increasing_id()
    candidates = materialize(probed.filter("possible").withColumn("serial", row_id))
    candidate_urls = candidates.select("canonical").distinct().hint("shuffle_hash")
    confirmed = blocked_urls.join(candidate_urls, "canonical", "left_semi").withColumn(
        "found", lit(True)
    )
    joined = join_lookup(
        candidates, confirmed, ["canonical"], "left", spread=["serial"]
    )
    bloom_negatives = probed.filter("NOT possible").select(
        "row", lit(False).alias("listed")
    )
    return bloom_negatives.unionByName(
        joined.select("row", col("found").isNotNull().alias("listed"))
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{host.lower()}")
        match_exprs.append(when(in_domain & col("path").startswith(f"/{path}"), rule))
    return coalesce(*match_exprs, lit(None).cast("string"))

"""Remove boilerplate lines that appear across many different sites."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from playtally.llm.tables import ROW_KEYS, pack_rows, row_keys, unpack_rows
from playtally.operators.lookup import join_lookup
from playtally.sources.workspace import materialize, scratch

MIN_SITES = 3

_WHITE_SPACE = " \t\r\x0b\x0c"
_SKETCH_BITS = 10
# Estimates within six standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / sqrt(1 << _SKETCH_BITS)
# Looser than for deduplication: a heavily edited copy still shares lines with its original.
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    shingle_words=4, min_percent=50, bands=64, band_size=3
)


def strip_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: Column | str = "source"
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    Lines are split on line feeds, trimmed, and compared by a 64-bit hash. Blank lines are always
    kept, as are lines found on too few sites, however often they repeat. A null site is not
    counted, but its documents are still cleaned.

    To avoid treating duplicated content as boilerplate, a line must also appear in ``min_sites``
    distinct near-duplicate groups. Texts with candidate lines are grouped if they share half of
    their four-word shingles, directly or transitively; see ``near_duplicate_groups``.

    Adds the line counts ``n_lines`` and ``n_removed``, replacing any columns with those names. A
    null text stays null and has no lines; a text with every line removed becomes empty. Duplicate
    rows are preserved, and ``doc_id`` may be null or non-unique. Detection shuffles only hashes
    and candidate near-duplicate texts.
    """
    annotated_df = _with_removed_lines(docs, min_sites, site_col)
    return unpack_rows(
        annotated_df,
        text=col("remaining"),
        n_lines=zeroifnull(array_size(split("row.text", "\n"))),
        n_removed=zeroifnull(array_size("removed")),
    )


def without_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: Column | str = "source"
) -> DataFrame:
    """Like ``strip_boilerplate``, but omit the counts and drop boilerplate-only documents."""
    annotated_df = _with_removed_lines(docs, min_sites, site_col)
    filtered_df = annotated_df.filter(
        col("removed").isNull() | col("remaining").rlike(r"\S")
    )
    return unpack_rows(filtered_df, text=col("remaining"))


def find_cross_site_lines(occurrences_df: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each task emits one HyperLogLog sketch per line, so frequent lines do not cause skew. The merged
    sketches decide lines that are far from the threshold, and the rest are counted exactly.
    """
    if min_sites < 1:
        raise ValueError(f"min_sites must be at least 1, got {min_sites}")
    occurrences_df = occurrences_df.select("line", "site").dropna()
    margin = max(1, min_sites * _SKETCH_ERROR_MARGIN)
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS)).alias(
        "sites"
    )
    candidates_df = materialize(
        occurrences_df.groupBy("line")
        .agg(approx_sites)
        .filter(col("sites") >= min_sites - margin)
    )
    above_margin = col("sites") > min_sites + margin
    borderline_df = candidates_df.filter(~above_margin).select("line")
    exact_counts_df = (
        join_lookup(
            occurrences_df, borderline_df, ["line"], "left_semi", spread=["site"]
        )
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("sites"))
    )
    return (
        candidates_df.filter(above_margin)
        .union(exact_counts_df.filter(col("sites") >= min_sites))
        .select("line")
    )


def _find_boilerplate_lines(
    docs: DataFrame, occurrences_df: DataFrame, min_sites: int
) -> DataFrame:
    """Return lines found on at least ``min_sites`` sites and in as many near-duplicate groups."""
    cross_site_df = find_cross_site_lines(occurrences_df, min_sites)
    candidates_df = join_lookup(
        occurrences_df.dropna(), cross_site_df, ["line"], "left_semi", spread=ROW_KEYS
    )
    doc_keys_df = candidates_df.groupBy("text_hash").agg(
        F.min("id_hash").alias("id_hash")
    )
    line_texts_df = candidates_df.select("line", "text_hash").distinct()
    grouped_df = join_lookup(
        line_texts_df, _group_similar_texts(docs, doc_keys_df), ["text_hash"], "left"
    )
    line_groups_df = grouped_df.select(
        "line", coalesce("group", "text_hash").alias("site")
    )
    return find_cross_site_lines(materialize(line_groups_df), min_sites)


def _group_similar_texts(docs: DataFrame, doc_keys_df: DataFrame) -> DataFrame:
    """Map each ``text_hash`` in ``doc_keys_df`` to its ``group``, omitting each group's minimum."""
    with scratch() as scope:
        texts_df = join_lookup(
            docs.select(*row_keys(), "text"), doc_keys_df, ROW_KEYS, "left_semi"
        )
        texts_df = materialize(
            texts_df.select(col("text_hash").alias("doc_id"), "text")
        )
        duplicates_df = near_duplicate_groups(
            texts_df, _NEAR_DUPLICATE_SIMILARITY
        ).filter(~col("kept"))
        groups_df = duplicates_df.select("doc_id", "component_id").toDF(
            "text_hash", "group"
        )
        return scope.keep_only(materialize(groups_df.distinct()))


def _with_removed_lines(
    docs: DataFrame, min_sites: int, site_col: Column | str
) -> DataFrame:
    """Return packed rows with their ``removed`` line numbers and ``remaining`` text."""
    site_hash = when(isnotnull(site_col), xxhash64(site_col)).alias("site")
    trimmed_line = btrim("content", lit(_WHITE_SPACE))
    occurrences_df = materialize(
        docs.select(*row_keys(), site_hash, "text")
        .select("*", posexplode(split("text", "\n")).alias("number", "content"))
        .filter(trimmed_line != "")
        .select(*ROW_KEYS, "site", "number", xxhash64(trimmed_line).alias("line"))
    )
    boilerplate_df = _find_boilerplate_lines(docs, occurrences_df, min_sites)
    removals_df = (
        join_lookup(
            occurrences_df, boilerplate_df, ["line"], "left_semi", spread=ROW_KEYS
        )
        .groupBy(*ROW_KEYS)
        .agg(collect_set("number").alias("removed"))
    )
    text = col("row.text")
    removed = col("removed")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda variable: a column could be inlined and re-split for every line.
    cleaned_text = transform(array(split(text, "\n")), rebuild_text)[0]
    annotated_df = join_lookup(
        pack_rows(docs, *row_keys()), removals_df, ROW_KEYS, "left"
    )
    return annotated_df.withColumn(
        "remaining", when(removed.isNull(), text).otherwise(cleaned_text)
    )

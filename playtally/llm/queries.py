"""Predefined queries for the corpus operators. Each takes a SparkSession and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    length,
    size,
    sort_array,
)

from playtally.llm.boilerplate import strip_boilerplate
from playtally.llm.decontamination import mark_contaminated
from playtally.llm.extraction import extract_main_text
from playtally.llm.language import fit_language_model, identify_language
from playtally.llm.mixing import sample_mixture
from playtally.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from playtally.llm.neighbours import build_index, find_nearest_neighbours
from playtally.llm.pseudonyms import pseudonymise
from playtally.llm.recipe import (
    URL_RULES,
    held_out,
    mixture_levels,
    read_table,
    train_toxicity_model,
)
from playtally.llm.toxicity import TOXICITY_THRESHOLD
from playtally.llm.url_filter import classify_urls

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.playtally.pseudonymSecret"
DEMO_SECRET = "for trials only"


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal identifiers in each document with pseudonyms."""
    secret = spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    if secret == DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONF_KEY
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, secret.encode()).select(
        "doc_id",
        "text",
        size("spans").alias("n_replaced"),
        array_join(sort_array(array_distinct("spans.kind")), ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding the site template."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES`` and the ``url`` column of the ``blocklist`` table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, read_table(spark, data_dir, "blocklist"), URL_RULES
    ).drop("url")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % every == 0)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return strip_boilerplate(docs).drop("source")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to target domain, language and source weights at the same word count."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return sample_mixture(docs, mixture_levels()).drop("text")

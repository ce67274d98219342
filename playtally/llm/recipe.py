"""Corpus table access and configuration for the predefined queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from playtally.llm.mixing import MixtureLevel
from playtally.llm.toxicity import ToxicityModel, fit_toxicity
from playtally.llm.url_filter import ALLOW, BLOCK
from playtally.operators.lookup import join_lookup

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Sources in each curated domain. All other sources default to the "web" domain.
DOMAIN_SOURCES = {
    "reference": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7", "src8"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.3, "reference": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet.

    Tables: ``documents``, ``labels``, ``benchmark``, ``pages``, ``blocklist`` and ``embeddings``.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split held out from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents in the training split. Conflicting labels resolve to toxic."""
    train_labels = (
        labels.filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return fit_toxicity(
        join_lookup(docs.select("doc_id", "text"), train_labels, ["doc_id"])
    )


def mixture_levels() -> list[MixtureLevel]:
    """Return the nested sampling levels: weighted domains, weighted languages, uniform sources."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return [
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(col("source")),
    ]

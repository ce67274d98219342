"""Build a training mixture from raw documents in five stages.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input columns.
See the operator docstrings for how nulls, duplicate rows and empty tables are handled.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playtally.llm.boilerplate import without_boilerplate
from playtally.llm.decontamination import without_contaminated
from playtally.llm.mixing import sample_mixture
from playtally.llm.near_duplicates import without_near_duplicates
from playtally.llm.recipe import mixture_levels, read_table, train_toxicity_model
from playtally.llm.toxicity import without_toxic
from playtally.session import open_session
from playtally.sources.workspace import materialize, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the compression-based toxicity model. No-op without labels."""
    training_data = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return without_toxic(docs, train_toxicity_model(*training_data))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines."""
    cleaned_df = without_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to the target weights, with one row per document and epoch."""
    return sample_mixture(docs, mixture_levels())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    A stage's intermediate tables and input are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch() as temp_tables:
        for _, stage in STAGES:
            docs = temp_tables.keep_only(materialize(stage(spark, docs, sf_dir)))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="an unused path for the mixture")
    args = parser.parse_args()
    run(open_session("corpus pipeline"), args.data).write.parquet(args.output)

"""Builders for small test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df_from_tuples

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
EDGE_CASE_COLUMN_NAMES = ["row", "dotted.name"]


def random_words(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(random_words(rng, num_words, syllables))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return make_df_from_tuples(spark, enumerate(texts), "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns for ``names`` and ``EDGE_CASE_COLUMN_NAMES``, each holding its own name."""
    extra_cols = [
        lit(name).alias(name) for name in [*names.split(), *EDGE_CASE_COLUMN_NAMES]
    ]
    return df.select("*", *extra_cols)


def preserves_extra_columns(rows: list, names: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in [*names.split(), *EDGE_CASE_COLUMN_NAMES]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))

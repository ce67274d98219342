"""Predict the probability that a play is completed, using features known when it starts.

The model is a logistic regression with one regularised effect per device, country, listener and
song. There can be billions of effects, so they are stored as tables rather than a vector: each
factor is fitted by aggregating the residuals of the previous factors, and applied with a join.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, zeroifnull

from playtally.functions.measures import completed_plays, row_count
from playtally.functions.time import timestamp_literal
from playtally.models.quality import logistic, evaluate_predictions, binned_probability
from playtally.operators.joins import join_null_safe
from playtally.sources.workspace import materialize

CONTEXT_COLUMNS = ("user_id", "song_id", "device", "country")

# In fitting order, from low to high cardinality.
FACTOR_COLUMNS = ("device", "country", "song_id", "user_id")


def aggregate_outcomes(plays: DataFrame) -> DataFrame:
    """Count labelled and completed plays per listener, song, device and country."""
    labelled = plays.filter("completed IS NOT NULL")
    return labelled.groupBy(*CONTEXT_COLUMNS).agg(row_count(), completed_plays())


def split_outcomes(plays: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split outcomes into a training set (before ``cutoff``) and a test set (at or after it)."""
    before_cutoff = col("event_time") < timestamp_literal(cutoff)
    return aggregate_outcomes(plays.filter(before_cutoff)), aggregate_outcomes(
        plays.filter(~before_cutoff)
    )


class CompletionModel:
    """A model stored under ``path`` as a base rate and one table of effects per factor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.base_rate = (
            spark.read.schema("rate double").parquet(f"{path}/base").first().rate
        )

    @classmethod
    def fit(
        cls, training: DataFrame, path: str, l2_penalty: float = 3.0
    ) -> "CompletionModel":
        """Fit the model on the output of ``aggregate_outcomes`` and save it to ``path``.

        ``l2_penalty`` shrinks the effects of rare values towards 0.
        """
        training = materialize(training)
        rate = (zeroifnull(F.sum("completed_plays")) + 0.5) / (
            zeroifnull(F.sum("plays")) + 1
        )
        training.agg(rate.alias("rate")).write.parquet(f"{path}/base")
        model = cls(training.sparkSession, path)

        probability = logistic(col("logit"))
        gradient = F.sum(col("completed_plays") - col("plays") * probability)
        hessian = F.sum(col("plays") * probability * (1 - probability))
        newton_step = (gradient / (hessian + l2_penalty)).alias("effect")
        for index, factor in enumerate(FACTOR_COLUMNS):
            with_logit = model._with_logit(training, FACTOR_COLUMNS[:index])
            with_logit.groupBy(factor).agg(newton_step).write.parquet(
                f"{path}/{factor}"
            )
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Null is its own category, and unseen values have no effect."""
        with_logit = self._with_logit(df, FACTOR_COLUMNS)
        return with_logit.select(*df.columns, binned_probability(col("logit")))

    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row with ROC AUC, log loss and the log loss of predicting the base rate."""
        return evaluate_predictions(
            predictions, col("completed_plays"), col("plays"), self.base_rate
        )

    def _with_logit(self, df: DataFrame, factors: tuple[str, ...]) -> DataFrame:
        df = df.withColumn("logit", log(lit(self.base_rate / (1 - self.base_rate))))
        for factor in factors:
            reader = self.spark.read.schema(f"{factor} string, effect double")
            df = join_null_safe(
                df, reader.parquet(f"{self.path}/{factor}"), [factor], "left"
            )
            df = df.withColumn("logit", col("logit") + zeroifnull("effect")).drop(
                "effect"
            )
        return df

"""Predict the probability that a recent listener has no plays in the next two weeks.

The model is a logistic regression on listening frequency, recency and tenure. Training features
are computed as of two weeks before the cutoff, so their churn labels are fully observed.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count_if,
    datediff,
    every,
    explode,
    lit,
    log,
    log1p,
    map_from_arrays,
    unix_micros,
    when,
)

from playtally.functions.measures import row_count
from playtally.functions.time import DAY, timestamp_literal, to_micros, utc_date
from playtally.models.quality import evaluate_predictions, binned_probability
from playtally.operators.audience import filter_identified_plays

LOOKBACK_WINDOW = 28 * DAY
CHURN_HORIZON = 14 * DAY

_NEWTON_STEPS = 25


def build_churn_dataset(plays: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and a ``churned`` label for users active in the four weeks before ``cutoff``.

    Only the label depends on plays at or after ``cutoff``.
    """
    event_time = col("event_time")
    before_cutoff = event_time < timestamp_literal(cutoff)
    age_micros = unix_micros(timestamp_literal(cutoff)) - unix_micros(event_time)
    age_days = when(before_cutoff, ceil(age_micros / to_micros(DAY)))
    # A bitmask of UTC days counts distinct days in a single aggregation, without a set per listener.
    day_offset = datediff(utc_date(timestamp_literal(cutoff)), utc_date(event_time))
    active_day_mask = bit_or(
        when(before_cutoff, call_function("shiftleft", lit(1), day_offset))
    )
    return (
        filter_identified_plays(plays)
        .filter(
            (event_time >= timestamp_literal(cutoff - LOOKBACK_WINDOW))
            & (event_time < timestamp_literal(cutoff + CHURN_HORIZON))
        )
        .groupBy("user_id")
        .agg(
            bit_count(active_day_mask).cast("bigint").alias("active_days"),
            F.min(age_days).alias("last_age"),
            F.max(age_days).alias("first_age"),
            every(before_cutoff).alias("churned"),
        )
        .filter("active_days > 0")
    )


class ChurnModel:
    """A model stored under ``path`` as one weight per feature."""

    def __init__(self, spark: SparkSession, path: str):
        weights_df = spark.read.schema("feature string, weight double").parquet(path)
        self.weights = dict(weights_df.collect())

    @classmethod
    def fit(
        cls, plays: DataFrame, cutoff: datetime, path: str, l2_penalty: float = 1
    ) -> "ChurnModel":
        """Fit the model on plays before ``cutoff`` and save it to ``path``.

        The features derive from three integers up to 29, so listeners aggregate to a few thousand
        groups. The group counts are integers, which makes the weights independent of row order.
        """
        features = _feature_columns()
        grouped_counts = (
            build_churn_dataset(plays, cutoff - CHURN_HORIZON)
            .groupBy("active_days", "last_age", "first_age")
            .agg(row_count("listeners"), count_if("churned").alias("lost"))
            .select("listeners", "lost", *features.values())
        )
        matrix = np.array(sorted(grouped_counts.collect()), float).reshape(
            -1, len(features) + 2
        )
        weights = _fit_logistic_regression(
            matrix[:, 2:], matrix[:, 0], matrix[:, 1], l2_penalty
        )
        weight_map = map_from_arrays(lit(list(features)), lit(weights.tolist()))
        spark = plays.sparkSession
        spark.range(1).select(
            explode(weight_map).alias("feature", "weight")
        ).write.parquet(path)
        return cls(spark, path)

    def score(self, listeners: DataFrame) -> DataFrame:
        """Predict the churn ``probability`` for each row returned by ``build_churn_dataset``."""
        logit = sum(
            self.weights[name] * value for name, value in _feature_columns().items()
        )
        return listeners.select(
            "user_id", "active_days", "churned", binned_probability(logit)
        )

    @staticmethod
    def quality(predictions: DataFrame) -> DataFrame:
        """Return one row with ROC AUC, log loss and the log loss of predicting the churn rate."""
        return evaluate_predictions(predictions, col("churned").cast("int"), lit(1))


def _feature_columns() -> dict[str, Column]:
    active_days = col("active_days")
    recency = col("last_age")
    tenure = col("first_age")
    return {
        "constant": lit(1.0),
        "activity": log(active_days),
        "silence": log(recency),
        "weeks of silence": recency / 7,
        "tenure": log(tenure),
        # Inactivity is a stronger churn signal for users who used to listen daily.
        "missed days": log1p(
            (recency - 1) * (active_days - 1) / (tenure - recency + 1)
        ),
    }


def _fit_logistic_regression(
    features: np.ndarray, counts: np.ndarray, positives: np.ndarray, l2_penalty: float
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    ridge = l2_penalty * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (counts * probs * (1 - probs)) @ features + ridge
        gradient = features.T @ (positives - counts * probs) - ridge @ weights
        weights += np.linalg.solve(hessian, gradient)
    return weights

"""Probability binning and evaluation metrics for binary classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, rint, try_divide

# Probabilities are rounded to multiples of 1 / _PROBABILITY_BINS and clipped to exclude 0 and 1.
_PROBABILITY_BINS = 10_000


def logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def binned_probability(logit: Column) -> Column:
    """Convert ``logit`` to a binned ``probability`` strictly between 0 and 1."""
    bin_index = rint(logistic(logit) * _PROBABILITY_BINS)
    return (
        greatest(lit(1), least(bin_index, lit(_PROBABILITY_BINS - 1)))
        / _PROBABILITY_BINS
    ).alias("probability")


def evaluate_predictions(
    predictions: DataFrame,
    positive_count: Column,
    sample_count: Column,
    base_rate: float | None = None,
) -> DataFrame:
    """Return one row with ROC AUC, log loss and the log loss of a constant baseline.

    Each input row represents ``sample_count`` samples with the same binned ``probability``, of which
    ``positive_count`` are positive. The baseline is ``base_rate``, or by default the positive rate.
    """
    positives, negatives = col("yes"), col("no")
    bins = predictions.groupBy("probability").agg(
        F.sum(positive_count).cast("double").alias("yes"),
        F.sum(sample_count - positive_count).cast("double").alias("no"),
    )
    # There is at most one row per probability bin, so an unpartitioned window is safe.
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("probability")) - negatives / 2
    )

    def log_loss(positives: Column, negatives: Column, probability: Column) -> Column:
        return -positives * log(probability) - negatives * log(1 - probability)

    total = F.sum(positives + negatives)
    pair_count = F.sum(positives) * F.sum(negatives)
    baseline = F.sum(positives) / total if base_rate is None else lit(base_rate)
    return bins.withColumn("outranked", negatives_below).agg(
        try_divide(F.sum(positives * col("outranked")), pair_count).alias("roc_area"),
        (F.sum(log_loss(positives, negatives, col("probability"))) / total).alias(
            "log_loss"
        ),
        (log_loss(F.sum(positives), F.sum(negatives), baseline) / total).alias(
            "baseline_log_loss"
        ),
    )

"""Score toxicity by compression distance.

Each window of a text is compressed twice: with a non-toxic dictionary, and with a toxic dictionary
added. The bytes saved are the window's gain. The evidence is the maximum subarray sum of the gains
minus a per-window threshold, so a long clean text does not dilute a single toxic passage. Longer
texts are more likely to contain spurious gains, so a length penalty is subtracted for each
doubling in length. The window threshold, the length penalty and the logistic curve that maps
adjusted evidence to a score are calibrated on labelled data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    exp,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    xxhash64,
)

from playtally.llm.batches import map_partition_rows, map_texts
from playtally.llm.compression import WINDOW_BYTES, Dictionaries, train_dictionaries
from playtally.llm.tables import sample_per_class
from playtally.llm.text import tokenize_words

TOXICITY_THRESHOLD = 0.3

_NUM_FOLDS = 4
_WINDOW_THRESHOLDS = (0.25, 0.5, 1.0, 2.0)
_LENGTH_PENALTIES = (0.0, 0.1, 0.2, 0.3)
_LENGTH_PENALTY_COST = 20
_MAX_EVIDENCE = 1000.0


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries with a window threshold, length penalty and Platt coefficients."""

    dictionaries: Dictionaries
    window_threshold: float
    length_allowance: float
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. Null and empty texts score the minimum."""
        dictionaries = self.dictionaries
        thresholds = [self.window_threshold]
        length_penalty = self.length_allowance

        def make_scorer() -> Callable:
            gain_meter = dictionaries.gain_meter()
            return lambda texts: [
                _length_adjusted_evidence(
                    _compute_evidence(gains, thresholds)[0],
                    _log2_window_count(gains),
                    length_penalty,
                )
                for gains in map(gain_meter, texts)
            ]

        adjusted_evidence = map_texts(_normalise_text(text), make_scorer, "double")
        return 1 / (1 + exp(-self.intercept - self.slope * adjusted_evidence))


def fit_toxicity(
    labelled: DataFrame, samples_per_class: int = 5_000, vocab_size: int = 300_000
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (boolean or 0/1), ignoring rows where either is null.

    Dictionaries are trained on the top ``vocab_size`` words of about ``samples_per_class`` texts
    per class. Calibration uses out-of-fold scores for every labelled text. Duplicate texts count
    once. Unless both classes are present, the model predicts a constant score, which is low
    except when all examples were toxic.
    """
    examples = labelled.select(col("toxic").cast("boolean").alias("label"), "text")
    words, counts = _count_word_contexts(
        sample_per_class(examples, samples_per_class), vocab_size
    )
    totals = counts.sum(axis=0)
    out_of_fold_dicts = [
        train_dictionaries(words, *(totals - held_out)) for held_out in counts
    ]
    histogram = _evidence_histogram(examples.dropna(), out_of_fold_dicts)
    fits = {
        (threshold, length_penalty): _fit_platt_scaling(
            histogram[histogram[:, 0] == index, 1:], length_penalty
        )
        for index, threshold in enumerate(_WINDOW_THRESHOLDS)
        for length_penalty in _LENGTH_PENALTIES
    }
    # A length penalty can mask a short toxic passage in a long text, so require a lower loss for it.
    best_params = min(
        fits, key=lambda params: fits[params][0] + _LENGTH_PENALTY_COST * params[1]
    )
    return ToxicityModel(
        train_dictionaries(words, *totals), *best_params, *fits[best_params][1:]
    )


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving columns and duplicates."""
    return docs.filter(model.score(col("text")) < threshold)


def _normalise_text(text: Column) -> Column:
    return array_join(tokenize_words(text), " ")


def _assign_fold() -> Column:
    return pmod(F.hash("text"), lit(_NUM_FOLDS)).alias("fold")


def _compute_evidence(gains: np.ndarray, thresholds: Sequence[float]) -> list[float]:
    """Return the capped maximum subarray sum of ``gains - threshold`` for each threshold."""
    if gains.max() <= 0:
        return [0.0] * len(thresholds)
    prefix_sums = np.cumsum(np.subtract.outer(gains, thresholds), axis=0)
    running_min = np.minimum(np.minimum.accumulate(prefix_sums), 0)
    return np.minimum((prefix_sums - running_min).max(axis=0), _MAX_EVIDENCE).tolist()


def _log2_window_count(gains: np.ndarray) -> int:
    return len(gains).bit_length() - 1


def _length_adjusted_evidence(
    evidence: np.ndarray, log2_windows: np.ndarray, length_penalty: float
) -> np.ndarray:
    return np.maximum(np.sqrt(evidence) - length_penalty * log2_windows, 0)


def _count_word_contexts(
    sample: DataFrame, vocab_size: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the top words and their context counts, indexed by fold, class (toxic first) and word.

    A context is a distinct pair of neighbouring words, so duplicated passages do not inflate counts.
    """
    words, position = col("words"), col("at")
    context_hash = xxhash64(get(words, position - 1), get(words, position + 1))
    count_exprs = [
        count_if((col("fold") == fold) & (col("label") == label)).alias(
            f"{label}_{fold}"
        )
        for fold in range(_NUM_FOLDS)
        for label in (True, False)
    ]
    table = (
        sample.select(
            "label", _assign_fold(), tokenize_words(col("text")).alias("words")
        )
        .select("*", posexplode_outer(words).alias("at", "word"))
        .filter(octet_length("word") < WINDOW_BYTES)
        .groupBy("label", "word", context_hash)
        .agg(F.min("fold").alias("fold"))
        .groupBy("word")
        .agg(count("*").alias("uses"), *count_exprs)
        .orderBy(desc("uses"), "word")
        .limit(vocab_size)
        .toArrow()
    )
    counts = np.array([column.to_numpy() for column in table.columns[2:]])
    return table["word"].cast("binary").to_pylist(), counts.reshape(
        _NUM_FOLDS, 2, table.num_rows
    )


def _evidence_histogram(
    examples: DataFrame, out_of_fold_dicts: list[Dictionaries]
) -> np.ndarray:
    """Return sorted rows of (threshold index, evidence, log2 window count, label, text count).

    Evidence is capped and quantised to quarter bytes, so the collected result is bounded in size.
    """

    def score_partition(rows):
        gain_meters = [dictionaries.gain_meter() for dictionaries in out_of_fold_dicts]
        for text_hash, label, fold, words in rows:
            gains = gain_meters[fold](words)
            yield text_hash, label, _log2_window_count(gains), _compute_evidence(
                gains, _WINDOW_THRESHOLDS
            )

    words = _normalise_text(col("text")).cast("binary").alias("words")
    normalised = examples.select(
        xxhash64("text").alias("text_hash"), "label", _assign_fold(), words
    )
    counts = (
        map_partition_rows(
            normalised,
            score_partition,
            "text_hash long, label boolean, doublings int, each array<double>",
        )
        .distinct()
        .select("*", posexplode("each").alias("choice", "evidence"))
        .groupBy("choice", "evidence", "doublings", "label")
        .count()
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, len(counts.columns))


def _fit_platt_scaling(
    histogram: np.ndarray, length_penalty: float
) -> tuple[float, float, float]:
    """Fit Platt scaling on length-adjusted evidence and return (log loss, intercept, slope)."""
    # Pseudo-counts keep the curve well defined and increasing when there are very few examples.
    pseudo_counts = [(0, 0, False, 3), (_MAX_EVIDENCE, 0, True, 1)]
    evidence, log2_windows, labels, counts = np.vstack([histogram, pseudo_counts]).T
    features = np.column_stack(
        [
            np.ones_like(evidence),
            _length_adjusted_evidence(evidence, log2_windows, length_penalty),
        ]
    )
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    target = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (np.logaddexp(0, logits) - target * logits)

    weights = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (target - probs)))
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return float(loss(weights)), float(weights[0]), max(float(weights[1]), 0.0)

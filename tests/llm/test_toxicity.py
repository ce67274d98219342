"""Tests for toxicity scoring and filtering. The insults and surrounding text are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.llm.compression import train_dictionaries
from playtally.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, without_toxic
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    prose,
    with_extra_columns,
    random_words,
)
from tests.support import rows_of, make_df_from_tuples

INSULTS = "grolbnik snarfwit drekspawn vlotzer skrumbag".split()
LABELLED_SCHEMA = "text string, toxic int"


def make_toxic_text(rng, word_count):
    words = random_words(rng, word_count)
    for index in rng.sample(range(word_count), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def make_examples(rng, count):
    lengths = [rng.randint(20, 300) for _ in range(count)]
    return [
        (prose(rng, n), 0) if i % 5 else (make_toxic_text(rng, n), 1)
        for i, n in enumerate(lengths)
    ]


def collect_scores(spark, model, texts):
    scored_df = make_documents(spark, texts).select("doc_id", model.score(col("text")))
    return [score for _, score in rows_of(scored_df)]


@pytest.fixture(scope="module")
def training():
    return make_examples(random.Random(1), 500) + [
        (None, 1),
        ("", 0),
        ("unjudged", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_toxicity(make_df_from_tuples(spark, training, LABELLED_SCHEMA))


def test_model_is_accurate_and_calibrated_on_held_out_texts(spark, model):
    texts, labels = zip(*make_examples(random.Random(2), 300))
    scores = collect_scores(spark, model, texts)
    assert (
        sum(
            (score >= TOXICITY_THRESHOLD) == label
            for score, label in zip(scores, labels)
        )
        >= 294
    )
    assert sum(scores) == pytest.approx(sum(labels), rel=0.1)


def test_learns_rare_insult_also_seen_in_clean_text_but_ignores_noise():
    vocabulary = [b"grolbnik", b"quimulota", b"bacedi"]
    toxic_counts = np.array([9, 3, 1000])
    clean_counts = np.array([3, 0, 9000])
    compute_gains = train_dictionaries(
        vocabulary, toxic_counts, clean_counts
    ).gain_meter()
    assert [compute_gains(word).sum() > 0 for word in vocabulary] == [
        True,
        False,
        False,
    ]


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng, 100_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [clean_text, f"{clean_text} {make_toxic_text(rng, 30).upper()}!"]
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


def test_model_is_invariant_to_duplicates_and_partitioning(spark, training, model):
    duplicated_df = make_df_from_tuples(
        spark, training[::-1] + training[:1] * 300, LABELLED_SCHEMA
    ).repartition(5)
    assert fit_toxicity(with_extra_columns(duplicated_df, "label fold words")) == model


def test_filter_preserves_clean_and_edge_case_rows(spark, model):
    rng = random.Random(4)
    docs_df = make_documents(
        spark, [None, "", "?!", prose(rng, 50), make_toxic_text(rng, 50)]
    )
    clean_rows = without_toxic(
        with_extra_columns(docs_df.union(docs_df), "score toxic"), model
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert preserves_extra_columns(clean_rows, "score toxic")
    assert without_toxic(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("only ordinary text", 0)]])
def test_scores_stay_below_threshold_without_toxic_training_examples(spark, rows):
    scores = collect_scores(
        spark,
        fit_toxicity(make_df_from_tuples(spark, rows, LABELLED_SCHEMA)),
        [None, " ".join(INSULTS)],
    )
    assert 0 < scores[0] == scores[1] < TOXICITY_THRESHOLD

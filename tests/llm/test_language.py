"""Test language identification on synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from playtally.llm.language import fit_language_model, identify_language
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    get_physical_plan,
    prose,
    with_extra_columns,
)
from tests.support import rows_of, make_df_from_tuples

LANGUAGES = {
    "aa": "ta ne ri so ka lu".split(),
    "bb": "at en ir os ak ul".split(),
    "cc": "té ñe ří 語 ka lu".split(),
}
LABELLED_SCHEMA = "text string, lang string"


def make_examples(seed, count, length):
    rng = random.Random(seed)
    return [
        (prose(rng, length, syllables), lang)
        for lang, syllables in list(LANGUAGES.items()) * count
    ]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length in bits under textbook PPM (escape method C, full exclusion)."""
    context_counts = defaultdict(Counter)
    for data in (b"\n" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\n" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None, (context_counts[data[pos - n : pos]] for n in range(order, -1, -1))
        ):
            total_weight = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits += math.log2(total_weight / counts.get(data[pos], len(counts)))
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def code_lengths(spark, model, texts):
    code_lengths_df = make_documents(spark, texts).select(
        "doc_id", model.code_lengths(col("text"))
    )
    return [bits for _, bits in rows_of(code_lengths_df)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zz"), ("", "yy"), ("unlabelled", None)]
    return fit_language_model(
        make_df_from_tuples(
            spark, make_examples(1, 60, 40) + invalid_rows, LABELLED_SCHEMA
        ),
        max_grams=900,
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    training = make_examples(2, 3, 30)
    texts = [
        "",
        "t",
        "tane akul",
        "never seen: \x00 😀",
        training[0][0],
        make_examples(3, 1, 50)[2][0],
    ]
    unpruned_model = fit_language_model(
        make_df_from_tuples(spark, training * 2, LABELLED_SCHEMA), order
    )
    for text, bits in zip(texts, code_lengths(spark, unpruned_model, texts)):
        samples_by_lang = [
            [sample for sample, label in training if label == lang]
            for lang in LANGUAGES
        ]
        assert bits == pytest.approx(
            [reference_ppm_bits(samples, text, order) for samples in samples_by_lang]
        )


def test_pruned_model_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == list(LANGUAGES)
    assert sum(len(tree.grams) for tree in model.forest.trees) <= 900
    predictions_df = identify_language(
        make_df_from_tuples(spark, make_examples(4, 50, 6), LABELLED_SCHEMA), model
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert (
        sum(
            row.lang == row.lang_pred and 0.5 < row.score <= 1
            for row in predictions_df.collect()
        )
        >= 148
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(5)
    text = (
        prose(rng, 80_000, LANGUAGES["aa"]) + " " + prose(rng, 200_000, LANGUAGES["bb"])
    )
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents(spark, [None, "", " 12 ?! ", " 12 ?! "])
    rows = identify_language(
        with_extra_columns(docs_df, "bits least score"), model
    ).collect()
    assert [(row.lang_pred, row.score, row.bits_per_byte) for row in rows] == [
        ("und", 0, None)
    ] * 4
    assert preserves_extra_columns(rows, "bits least")
    assert identify_language(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "training, expected",
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, training, expected):
    model = fit_language_model(make_df_from_tuples(spark, training, LABELLED_SCHEMA))
    predictions_df = identify_language(make_documents(spark, ["some text"]), model)
    assert rows_of(predictions_df, "lang_pred", "score") == [expected]

"""Test pseudonymisation. All numbers, addresses and secrets in this file are synthetic."""

import re
from datetime import date, timedelta
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.feistel import Feistel
from playtally.llm.identifiers import FORMATS, find_identifiers
from playtally.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import rows_of

SECRET = b"made up"
SAMPLE_IDENTIFIERS = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0147"),
    ("phone", "202-555-0147"),
    ("phone", "+44 20 7946 0018"),
    ("ipv4", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "02/29/1984"),
    ("date", "29.02.1984"),
    ("email", "Zoé.Doe42@mail.example.com"),
]


def extract_identifiers(text):
    return [(kind, text[start:end]) for kind, start, end in find_identifiers(text)]


def collect_texts(df):
    return [text for _, text in rows_of(df, "doc_id", "text")]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_shift_is_a_permutation_without_fixed_points(size):
    shifted = [Feistel(SECRET).shift(value, size, "", 1) for value in range(size)]
    assert sorted(shifted) == list(range(size))
    assert all(value != shifted_value for value, shifted_value in enumerate(shifted))


@settings(deadline=None, database=None)
@given(st.integers(0, 10**60), st.integers(1, 10**60), st.text())
def test_shift_is_invertible(value, headroom, tweak):
    cipher, size = Feistel(SECRET), value + headroom
    assert cipher.shift(cipher.shift(value, size, tweak, 1), size, tweak, -1) == value


@pytest.mark.parametrize("kind, value", SAMPLE_IDENTIFIERS)
@pytest.mark.parametrize(
    "frame", ["{}", "see {}.", "({}), then", "word " * 40 + "{}\n"]
)
def test_detects_identifiers_at_any_position(kind, value, frame):
    assert extract_identifiers(frame.format(value)) == [(kind, value)]


def test_ignores_candidates_that_fail_validation():
    text = (
        "4111111111111112, DE88 3704 0044 0532 0130 00, 666-45-6789, 1.2.3.256, 1.2.3.4.5, "
        "2023-02-29, 0.4111111111111111, version 2.0, 12345, @handle"
    )
    assert extract_identifiers(text) == []


def test_detects_identifiers_adjacent_to_other_numbers():
    text = "2020 4111 1111 1111 1111, BE68 5390 0754 7034 EUR, +1 202 555 0147 4111111111111111"
    assert [kind for kind, _ in extract_identifiers(text)] == [
        "card",
        "iban",
        "phone",
        "card",
    ]


def test_pseudonyms_are_valid_and_format_preserving(spark):
    pseudonyms = collect_texts(
        pseudonymise(
            make_documents(spark, [value for _, value in SAMPLE_IDENTIFIERS]), SECRET
        )
    )

    def get_format_mask(text):
        return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text)), [
            c.isupper() for c in text
        ]

    for (kind, value), pseudonym in zip(SAMPLE_IDENTIFIERS, pseudonyms):
        assert pseudonym != value and get_format_mask(pseudonym) == get_format_mask(
            value
        )
        assert FORMATS[kind].is_valid(pseudonym) and extract_identifiers(pseudonym) == [
            (kind, pseudonym)
        ]
    assert pseudonyms[0] == pseudonyms[1].replace(" ", "")
    assert re.sub(r"\D", "", pseudonyms[6]) == "1" + pseudonyms[7].replace("-", "")
    assert pseudonyms[10].split("-") == pseudonyms[12].split(".")[::-1]


@pytest.mark.parametrize(
    "spelling",
    [
        "{0:%d/%m/%Y}",
        "{0:%Y/%m/%d}",
        "{0:%m-%d-%Y}",
        "{0.month}/{0.day}/{0.year}",
        "{0.day}.{0.month}.{0.year}",
        "{0:%d %b %Y}",
        "{0.day} {0:%B %Y}",
        "{0:%B} {0.day}, {0.year}",
    ],
)
def test_every_date_in_a_year_has_a_reversible_pseudonym_in_each_format(spelling):
    encrypt, decrypt = (
        partial(Feistel(SECRET).shift_fields, steps=steps) for steps in (1, -1)
    )
    for day_offset in range(366):
        value = spelling.format(date(1984, 1, 1) + timedelta(day_offset))
        pseudonym = FORMATS["date"].other(value, encrypt)
        assert extract_identifiers(f"born {value}, or {pseudonym}.") == [
            ("date", value),
            ("date", pseudonym),
        ]
        assert pseudonym != value and len(pseudonym) == len(value)
        assert re.sub(r"\w", "", pseudonym) == re.sub(r"\w", "", value)
        assert FORMATS["date"].other(pseudonym, decrypt) == value


def test_ignores_invalid_dates_and_non_month_words():
    assert (
        extract_identifiers(
            "13/13/2020, 31 June 2020, 4 Marches 2020, Mayor 4, 2020, 1/2/0000, 1.2.3"
        )
        == []
    )


def test_pseudonyms_are_deterministic_and_depend_on_the_secret(spark):
    docs_df = make_documents(
        spark, ["a 123-45-6789", "b 123-45-6789", "c 123-45-6780"]
    ).repartition(3)
    pseudonym, repeated_pseudonym, other_pseudonym = [
        text[2:] for text in collect_texts(pseudonymise(docs_df, SECRET))
    ]
    assert pseudonym == repeated_pseudonym != other_pseudonym
    assert collect_texts(pseudonymise(docs_df, b"another"))[0][2:] != pseudonym


def test_round_trip_restores_edge_case_and_long_texts(spark):
    all_identifiers = " ü ".join(value for _, value in SAMPLE_IDENTIFIERS)
    texts = [
        None,
        "",
        "no identifier",
        all_identifiers,
        all_identifiers,
        "x1 " * 100_000 + all_identifiers,
    ]
    pseudonymised_df = pseudonymise(
        with_extra_columns(make_documents(spark, texts), "result spans"), SECRET
    )
    assert "Exchange" not in get_physical_plan(pseudonymised_df)
    rows = pseudonymised_df.orderBy("doc_id").collect()
    assert [len(row.spans) for row in rows] == [0, 0, 0, *[len(SAMPLE_IDENTIFIERS)] * 3]
    assert preserves_extra_columns(rows, "result")
    assert collect_texts(depseudonymise(pseudonymised_df, SECRET)) == texts


def test_handles_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymise(make_documents(spark, []), SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(make_documents(spark, []), b"")

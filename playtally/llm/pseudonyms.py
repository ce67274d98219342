"""Replace personal identifiers (PII) with keyed, format-preserving pseudonyms.

A pseudonym depends only on the secret and the value. Equal values therefore map consistently
across documents, runs and machines, without a lookup table or a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from playtally.llm.batches import map_texts
from playtally.llm.feistel import Feistel
from playtally.llm.identifiers import (
    FORMATS,
    PREFILTER_PATTERN,
    Permute,
    find_identifiers,
)
from playtally.llm.tables import pack_rows, unpack_rows

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def pseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace the identifiers in each document's ``text`` and record their ``spans``.

    Covers card numbers that pass the Luhn check, IBANs with valid check digits, plausible US social
    security numbers, IPv4 addresses, phone numbers, dates from 1900 to 2099 (numeric or with an
    English month name) and the local part of e-mail addresses. A pseudonym passes the same
    validation, never equals the original, and preserves length, separators and case, as well as the
    card network, country, dialling zone or e-mail domain. A value written in two formats gets the
    same pseudonym in those formats, unless a date format can represent only some dates:
    ``3/4/2020``, ``31/12/2020`` and ``4 March 2020`` each map to a date written the same way.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` as 0-based code point offsets. Null
    text stays null and has no spans. Rows are processed independently, so duplicates are preserved.
    Other columns pass through, except that an existing ``spans`` column is overwritten.
    """
    permute = partial(Feistel(secret).shift_fields, steps=1)

    def pseudonymise_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text_bytes in texts:
            text = text_bytes.decode(errors="replace")
            spans = list(find_identifiers(text))
            yield (_replace_spans(text, spans, permute) if spans else None), spans

    # Only texts that may contain an identifier are sent to Python, and only changed ones returned.
    candidate_text = when(col("text").rlike(PREFILTER_PATTERN.pattern), col("text"))
    result = map_texts(
        candidate_text,
        lambda: pseudonymise_batch,
        f"struct<text: string, spans: {_SPANS_SCHEMA}>",
    )
    return unpack_rows(
        pack_rows(docs, result.alias("result")),
        text=coalesce("result.text", "row.text"),
        spans=col("result.spans"),
    )


def depseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """Undo ``pseudonymise``, given its result and the same secret."""
    permute = partial(Feistel(secret).shift_fields, steps=-1)

    @arrow_udf("string")
    def restore_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        restored = [
            (
                _replace_spans(text, map(dict.values, text_spans), permute)
                if text_spans
                else text
            )
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(restored, pa.string())

    return docs.withColumn("text", restore_texts("text", "spans")).drop("spans")


def _replace_spans(text: str, spans: Iterable, permute: Permute) -> str:
    parts, prev_end = [], 0
    for kind, start, end in spans:
        parts += [text[prev_end:start], FORMATS[kind].other(text[start:end], permute)]
        prev_end = end
    return "".join(parts) + text[prev_end:]

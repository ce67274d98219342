"""Language identification: pick the language whose context tree encodes a text in fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    create_map,
    explode,
    get,
    lit,
    octet_length,
    try_divide,
    when,
)

from playtally.llm.batches import chunk_by_size, map_texts
from playtally.llm.ppm import MAX_ORDER, ContextTree, ContextForest, iter_ngrams
from playtally.llm.tables import pack_rows, sample_per_class, unpack_rows
from playtally.sources.workspace import materialize

UNDETERMINED = "und"

_NGRAM_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted language labels and their context trees (None if it is empty)."""

    languages: list[str]
    forest: ContextForest | None

    def code_lengths(self, text: Column) -> Column:
        """Return the total code length of ``text`` in bits, per language. Null counts as empty."""
        if self.forest is None:
            return array().cast("array<double>")
        return map_texts(text, self.forest.coder, "array<double>")


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = 4,
    sample_size: int = 10_000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Fit a context tree per ``lang`` by counting contexts of up to ``order`` bytes in ``text``.

    About ``sample_size`` distinct texts are sampled per language, without truncation. The budget
    of ``max_grams`` nodes is split equally across languages, and each keeps its most frequent
    n-grams. Rows with no language, or with a null or empty text, are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, got {order}")
    examples = labelled_docs.select(col("lang").cast("string").alias("label"), "text")
    counts = materialize(_count_ngrams(sample_per_class(examples, sample_size), order))
    min_counts = _min_count_thresholds(counts, max_grams)
    if not min_counts:
        return LanguageModel([], None)
    min_count_map = create_map(
        *[lit(part) for entry in min_counts.items() for part in entry]
    )
    is_unigram = col("gram") < 1 << 9
    ngrams = counts.filter(
        is_unigram | (col("uses") >= min_count_map[col("label")])
    ).toArrow()
    ngrams = ngrams.sort_by([("uses", "descending"), ("gram", "ascending")])
    languages = sorted(min_counts)
    tables = [
        ngrams.filter(pc.equal(ngrams["label"], language)) for language in languages
    ]
    trees = [
        ContextTree(table["gram"].to_numpy(), table["uses"].to_numpy(), order)
        for table in tables
    ]
    return LanguageModel(languages, ContextForest(trees, ngrams["gram"].to_numpy()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text`` for every row of ``docs``, without a shuffle.

    ``lang_pred`` is the language with the shortest code length, with ties broken by name.
    ``score`` is its posterior probability under a uniform prior, and ``bits_per_byte`` is high
    for gibberish and unknown languages. A text that is null or has no letters, and any text under
    an empty model, gets ``und``, 0 and null. Existing columns with these names are overwritten.
    """
    text, bits = col("text"), col("bits")
    scored = pack_rows(
        docs,
        when(text.rlike(r"\p{L}"), model.code_lengths(text)).alias("bits"),
        octet_length(text).alias("bytes"),
    ).withColumn("least", array_min(bits))
    min_bits = col("least")
    languages = lit(model.languages).cast("array<string>")
    prediction = get(languages, array_position(bits, min_bits).cast("int") - 1)
    normaliser = aggregate(
        bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    return unpack_rows(
        scored,
        lang_pred=coalesce(prediction, lit(UNDETERMINED)),
        score=coalesce(try_divide(lit(1.0), normaliser), lit(0.0)),
        bits_per_byte=try_divide(min_bits, col("bytes")),
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count occurrences (``uses``) of each ``gram`` of 1 to ``order + 1`` bytes, per ``label``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                parts = (
                    part
                    for text in texts
                    for part in iter_ngrams(text.as_py(), order, _NGRAM_BATCH_SIZE)
                )
                for chunk in chunk_by_size(parts, len, _NGRAM_BATCH_SIZE):
                    ngrams, counts = np.unique(
                        np.concatenate(chunk), return_counts=True
                    )
                    labels = pa.repeat(label, len(ngrams))
                    yield pa.record_batch(
                        {"label": labels, "gram": ngrams, "uses": counts}
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("label", "gram").agg(F.sum("uses").alias("uses"))

    texts = sample.withColumn("text", col("text").cast("binary"))
    longest_ngrams = sum_counts(
        texts.mapInArrow(count_partition, "label string, gram long, uses long")
    )
    length_markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = array(*[col("gram") % marker + marker for marker in length_markers])
    return sum_counts(longest_ngrams.withColumn("gram", explode(suffixes)))


def _min_count_thresholds(counts: DataFrame, max_grams: int) -> dict[str, int]:
    """Return each language's lowest power-of-two count threshold that fits its n-gram budget.

    No n-gram is more frequent than its suffixes, so pruning by count keeps the tree connected.
    """
    log2_count = (F.length(F.bin("uses")) - 1).alias("magnitude")
    histogram = counts.groupBy("label", log2_count).count().collect()
    min_counts = {row.label: 1 for row in histogram}
    remaining_budget = {
        language: max_grams // len(min_counts) for language in min_counts
    }
    for language, log2_count, num_ngrams in sorted(histogram, reverse=True):
        remaining_budget[language] -= num_ngrams
        if remaining_budget[language] < 0:
            min_counts[language] = max(min_counts[language], 2 << log2_count)
    return min_counts

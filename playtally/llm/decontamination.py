"""Detect benchmark passages in training text using spaced seeds, allowing a few substitutions.

A seed is a hash of the words at the 1 positions of a fixed mask, so words at 0 positions can change
without affecting it. Documents and benchmark items are joined on their seeds, and the context of
each hit is then verified word by word. Everything runs in the JVM.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    split,
    stack,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.bloom import build_bloom_filter
from playtally.llm.tables import ROW_KEYS, pack_rows, row_keys, unpack_rows
from playtally.llm.text import tokenize_words
from playtally.operators.lookup import Stored, join_lookup, store

# Texts are split into overlapping chunks so that seed rows do not each carry a long text.
_WORDS_PER_CHUNK = 256


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: at most ``substitutions`` mismatches in ``window`` aligned positions.

    Positions beyond the end of either text count as mismatches. An item too short to meet this
    rule must match exactly and in full. Items with fewer than ``min_words`` words can occur in
    prose by chance, so they must match an entire line or an entire text.
    The ``masks`` are validated to detect every overlap, wherever the substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 8

    def __post_init__(self):
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and has a one at each end"
            )
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must exceed the substitutions, and be at most 32 words"
            )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError(
                "min_words must be at least the length of the shortest mask"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"the masks would miss substitutions at the places {substituted}"
                )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return overlapping pairs of document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    Words are case-insensitive runs of letters and digits. ``first_word`` and ``last_word`` are the
    zero-based bounds of the verified seeds in the document; ``agreeing`` is the maximum number of
    matching words in any window. ``ROW_KEYS`` distinguish documents that share an id. Null and
    empty texts never match, duplicate rows count once, and other columns are ignored.

    A small benchmark is broadcast, so no text is shuffled. For a large one, a Bloom filter of its
    seeds selects the candidate positions whose context goes into a salted join. If any item has
    fewer than ``rule.min_words`` words, a hash of each line is also shuffled.
    """
    context = F.slice("piece", col("at") + 1, rule.reach + rule.window)
    n_words = col("n_words")
    position = col("place")
    span = col("span")
    seed_index = store(
        _generate_spaced_seeds(benchmark.select("item_id", "text"), rule, filler=1)
        .filter((n_words >= rule.min_words) & (position + span <= n_words))
        .select(
            "seed",
            "item_id",
            context.alias("expected"),
            least(n_words, lit(rule.window - rule.substitutions)).alias("required"),
        )
        .distinct()
    )
    doc_seeds_df = _generate_spaced_seeds(
        docs.select(*row_keys(), "doc_id", "text"), rule, filler=0
    )
    if seed_index.small:
        hits_df = join_lookup(doc_seeds_df, seed_index, ["seed"]).withColumn(
            "found", context
        )
    else:
        candidates_df = build_bloom_filter(seed_index.rows, "seed").probe(
            doc_seeds_df, "seed", "possible"
        )
        candidates_df = (
            candidates_df.filter("possible").withColumn("found", context).drop("piece")
        )
        hits_df = join_lookup(
            store(candidates_df).rows, seed_index, ["seed"], spread=[*ROW_KEYS, "place"]
        )

    hits_df = hits_df.withColumn("same", _match_bitmask(rule)).withColumn(
        "agreeing", _max_window_matches(rule)
    )
    phrases_df = _hash_phrases(benchmark.select("item_id", "text"))
    short_items = store(phrases_df.filter(n_words < rule.min_words).distinct())
    if not short_items.rows.isEmpty():
        exact_hits_df = _find_exact_matches(docs, short_items)
        hits_df = hits_df.select(*exact_hits_df.columns).union(exact_hits_df)

    is_verified = col("agreeing") >= col("required")
    return (
        hits_df.groupBy(*ROW_KEYS, "doc_id", "item_id")
        .agg(
            F.min(when(is_verified, position)).alias("first_word"),
            F.max(when(is_verified, position + span - 1)).alias("last_word"),
            F.max("agreeing").alias("agreeing"),
        )
        .filter(col("first_word").isNotNull())
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count ``n_items`` and the minimum id ``first_item``.

    Each row is evaluated on its own text, even if its id is null or non-unique. Duplicate rows are
    preserved, and existing columns with those three names are replaced.
    """
    totals_df = (
        benchmark_overlaps(docs, benchmark, rule)
        .groupBy(*ROW_KEYS)
        .agg(count("*").alias("n_items"), F.min("item_id").alias("first_item"))
    )
    return unpack_rows(
        join_lookup(pack_rows(docs, *row_keys()), totals_df, ROW_KEYS, "left"),
        contaminated=col("n_items").isNotNull(),
        n_items=zeroifnull("n_items"),
        first_item=col("first_item"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, unchanged and with duplicates.

    All items are assigned the same id. A passage shared by thousands of items, such as an
    instruction, then produces one row per matching document instead of one per item.
    """
    items_df = benchmark.select(lit(0).alias("item_id"), "text")
    contaminated_df = benchmark_overlaps(docs, items_df, rule).select(*ROW_KEYS)
    return unpack_rows(
        join_lookup(
            pack_rows(docs, *row_keys()), contaminated_df, ROW_KEYS, "left_anti"
        )
    )


def _hash_phrases(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_words`` and a ``phrase`` hash, dropping rows with no words."""
    return (
        df.withColumn("words", tokenize_words(col("text")))
        .withColumns({"n_words": size("words"), "phrase": xxhash64("words")})
        .filter("n_words > 0")
        .drop("text", "words")
    )


def _find_exact_matches(docs: DataFrame, items: Stored) -> DataFrame:
    """Return a hit for each line and each full text whose words exactly match one of ``items``."""
    keys = [*ROW_KEYS, "doc_id"]
    n_words = col("n_words")
    texts_df = docs.select(*row_keys(), "doc_id", "text")
    lines_df = texts_df.select(
        *keys, posexplode(split("text", "\n")).alias("number", "text")
    )
    position = (
        F.sum(n_words).over(Window.partitionBy(*keys).orderBy("number")) - n_words
    )
    line_hashes_df = (
        _hash_phrases(lines_df)
        .distinct()
        .withColumn("place", position.cast("int"))
        .drop("number")
    )
    passages_df = line_hashes_df.unionByName(
        _hash_phrases(texts_df).withColumn("place", lit(0))
    )
    length_cols = [n_words.alias(name) for name in ("span", "agreeing", "required")]
    hits_df = join_lookup(passages_df, items, ["phrase", "n_words"], spread=ROW_KEYS)
    return hits_df.select(*keys, "item_id", "place", *length_cols)


def _generate_spaced_seeds(df: DataFrame, rule: OverlapRule, filler: int) -> DataFrame:
    """Generate a ``seed`` and ``span`` for each mask at each word position (``place``) of a text.

    ``piece`` holds the chunk's word hashes, and ``at`` is the index where the seed's context starts.
    Out-of-range positions are padded with ``filler``, which must differ between the join sides.
    """
    keys = [name for name in df.columns if name != "text"]
    words = col("words")
    start = col("start")
    offset = col("at")
    n_words = col("n_words")
    padding = lit(filler).cast("long")
    left_pad = array_repeat(padding, rule.reach)
    right_pad = array_repeat(padding, rule.window)
    word_hashes = transform(tokenize_words(col("text")), lambda word: xxhash64(word))
    pad_length = rule.reach + rule.window
    chunk_starts = when(
        n_words > 0, sequence(lit(0), n_words - 1, lit(_WORDS_PER_CHUNK))
    )
    chunk = F.slice(words, start + 1, _WORDS_PER_CHUNK + pad_length)
    seed_exprs = [
        expr
        for mask_id, mask in enumerate(rule.masks)
        for expr in (
            xxhash64(
                lit(mask_id),
                *[get("piece", offset + rule.reach + n) for n in _mask_offsets(mask)],
            ),
            lit(len(mask)),
        )
    ]
    return (
        df.select(*keys, concat(left_pad, word_hashes, right_pad).alias("words"))
        .withColumn("n_words", size(words) - pad_length)
        .withColumn("start", explode(chunk_starts))
        .select(*keys, n_words, start, chunk.alias("piece"))
        .withColumn("at", explode(sequence(lit(0), size("piece") - pad_length - 1)))
        .withColumn("place", start + offset)
        .select("*", stack(lit(len(rule.masks)), *seed_exprs).alias("seed", "span"))
    )


def _match_bitmask(rule: OverlapRule) -> Column:
    """Return a bitmask of the positions around a hit where the document and item words match."""
    bits = [
        shiftleft(
            (get("found", position) == get("expected", position)).cast("long"), position
        )
        for position in range(rule.reach + rule.window)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _max_window_matches(rule: OverlapRule) -> Column:
    window_mask = (1 << rule.window) - 1
    counts = [
        bit_count(col("same").bitwiseAND(window_mask << n))
        for n in range(rule.reach + 1)
    ]
    return greatest(lit(0), *counts)

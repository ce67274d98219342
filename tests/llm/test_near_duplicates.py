"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from playtally.llm import near_duplicates
from playtally.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicate_groups,
    without_near_duplicates,
)
from playtally.llm.superminhash import random_bits, compute_signatures
from playtally.session import overriding
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    prose,
    with_extra_columns,
    random_words,
)
from tests.support import rows_of, make_df_from_tuples


def brute_force_groups(texts, shingle_size):
    shingle_sets = []
    for words in (text.lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size, 0) + 1)
            }
        )
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if group_ids[i] != group_ids[j] and 100 * len(left & right) >= 80 * len(
            left | right
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return words


def test_early_stopping_signatures_match_full_permutations():
    size, rng = 24, np.random.default_rng(1)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (300, 1, 0, 7, 40)]
    for elements, signature in zip(sets, compute_signatures(sets, size)):
        expected = [size << 32] * size
        for stream in zip(
            *[random_bits(elements, step).tolist() for step in range(size)]
        ):
            permutation = list(range(size))
            for step, draw in enumerate(stream):
                swap_index = step + ((draw >> 32) * (size - step) >> 32)
                permutation[step], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[step],
                )
                expected[permutation[step]] = min(
                    expected[permutation[step]], step << 32 | draw % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (1500, 40), np.uint64)
    matches = compute_signatures(list(unions[:, :30]), 128) == compute_signatures(
        list(unions[:, 10:]), 128
    )
    assert matches.mean() == pytest.approx(0.5, abs=0.005)
    assert matches.mean(axis=1).var() < 0.6 * 0.25 / 128


def test_groups_match_brute_force_comparison(spark, either_plan):
    rng = random.Random(3)
    base = random_words(rng, 120)
    second_base = random_words(rng, 100)
    passage = random_words(rng, 60)
    edit_chain = itertools.accumulate(
        [second_base[::-1]] * 13, lambda words, _: apply_random_edits(rng, words, 2)
    )
    texts = [
        *[base] * 10,
        *[
            apply_random_edits(rng, base, rng.choice([1, 1, 1, 3, 4]))
            for _ in range(60)
        ],
        *[
            apply_random_edits(rng, second_base, rng.choice([1, 2, 2, 2]))
            for _ in range(30)
        ],
        *[passage + random_words(rng, rng.randint(2, 30)) for _ in range(40)],
        *edit_chain,
        *[random_words(rng, rng.randint(1, 50)) for _ in range(20)],
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    small_block_config = SimilarityConfig(shingle_words=4, crowd=6, block_shingles=3000)
    groups_df = near_duplicate_groups(make_documents(spark, texts), small_block_config)
    assert rows_of(groups_df) == brute_force_groups(texts, 4)


def test_verification_cost_is_linear_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(4)
    base = random_words(rng, 200)
    passage = random_words(rng, 70)
    texts = [apply_random_edits(rng, base, 1) for _ in range(1000)] + [
        apply_random_edits(rng, base, 6)
    ]
    texts += [passage + random_words(rng, 12) for _ in range(1000)]
    original_verify = near_duplicates._verify
    candidate_counts = []

    def spy_verify(candidates, *args):
        candidate_counts.append(candidates.rows.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    docs_df = make_documents(spark, map(" ".join, texts))
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(block_shingles=10_000))
    assert [row[2] for row in rows_of(groups_df)] == [0] * 1000 + list(
        range(1000, 2001)
    )
    assert sum(candidate_counts) < 3 * len(texts)


def test_handles_similarity_threshold_boundary_and_edge_case_rows(spark):
    long_text = prose(random.Random(5), 60_000)
    ten_shingle_text = "a b c d e f g h i j k l m n"
    rows = [
        (-7, ten_shingle_text, 10, -7),
        (1, ten_shingle_text[:-4].upper().replace(" ", "\t\n"), 8, -7),
        (2, ten_shingle_text[6:], 7, 2),
        (3, None, 0, 3),
        (4, " ", 0, 4),
        (5, " ", 0, 5),
        *[(6, "É x", 1, 6)] * 2,
        (7, "É  X", 1, 6),
        (8, "é x", 1, 8),
        (9, long_text, 59_996, 9),
        (10, long_text + " more", 59_997, 9),
        (None, ten_shingle_text, 10, None),
    ]
    docs_df = make_df_from_tuples(
        spark, [row[:2] for row in rows], "doc_id int, text string"
    )
    docs_df = with_extra_columns(docs_df, "root text_hash bucket")
    expected = [
        (doc_id, n_shingles, group_id, doc_id == group_id)
        for doc_id, _, n_shingles, group_id in rows
    ]
    assert rows_of(near_duplicate_groups(docs_df)) == expected
    deduplicated_df = without_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and preserves_extra_columns(
        deduplicated_df.collect(), "root text_hash bucket"
    )
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == [
        -7,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        None,
    ]


def test_handles_empty_input_and_rejects_low_recall_lsh_config(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="would miss"):
        SimilarityConfig(min_percent=50)


def test_shared_passage_postings_are_not_duplicated_per_partition(
    spark, shingle_postings
):
    rng = random.Random(6)
    passage = random_words(rng, 70)
    docs_df = make_documents(
        spark, [" ".join(passage + random_words(rng, 12)) for _ in range(300)]
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows_of(near_duplicate_groups(docs_df), "kept") == [(True,)] * 300
    assert 0 < sum(shingle_postings) <= 66 + 300 * 12


def test_false_positive_candidates_do_not_reprocess_large_group_per_band(
    spark, monkeypatch
):
    rng = random.Random(8)
    base = random_words(rng, 200)
    texts = [apply_random_edits(rng, base, 1) for _ in range(300)] + [
        base[:150],
        base[50:],
    ]
    texts = list(map(" ".join, texts))
    original_last_seats = near_duplicates._LshBuckets.last_seats
    member_counts = []

    def spy_last_seats(buckets, unresolved_df):
        member_counts.append(unresolved_df.count())
        return original_last_seats(buckets, unresolved_df)

    monkeypatch.setattr(near_duplicates._LshBuckets, "last_seats", spy_last_seats)
    assert rows_of(
        near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force_groups(texts, 5)
    assert 0 < sum(member_counts) < 2 * len(texts)


def test_postings_include_only_shingles_shared_across_groups(
    spark, monkeypatch, shingle_postings
):
    rng = random.Random(9)
    passage = random_words(rng, 70)
    cross_group_words = random_words(rng, 10)
    same_group_words = random_words(rng, 5)
    texts = [passage + [f"own{n}.{pos}" for pos in range(12)] for n in range(40)]
    texts = [
        words + cross_group_words * (n in (0, 39)) + same_group_words * (n < 2)
        for n, words in enumerate(texts)
    ]
    shingle_sets = [set(zip(words, words[1:])) for words in texts]
    shared_counts = [
        len(
            shingles
            & set().union(
                *[other for m, other in enumerate(shingle_sets) if m // 2 != n // 2]
            )
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    # Use one batch per text so that cross-group shingles can only be detected after the shuffle.
    monkeypatch.setattr(near_duplicates, "_BATCH_BYTES", 1)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_TASK", 300)
    rows = [(n, n // 2, " ".join(words)) for n, words in enumerate(texts)]
    docs_df = make_df_from_tuples(spark, rows, "doc_id long, group long, text string")
    filtered_df = near_duplicates._filter_by_shingle_overlap(
        docs_df, sum(map(len, shingle_sets)), SimilarityConfig(shingle_words=2)
    )
    exact_counts = [
        (n, len(shingles), shared_counts[n]) for n, shingles in enumerate(shingle_sets)
    ]
    assert rows_of(filtered_df) == [
        row for row in exact_counts if 100 * row[2] >= 80 * row[1]
    ]
    assert sum(shingle_postings) == sum(shared_counts)

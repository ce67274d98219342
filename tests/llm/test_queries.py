"""Validate the built-in corpus queries against reference SQL, held-out labels and brute force."""

import random
from pathlib import Path

import duckdb
import pytest

from playtally.llm import queries, statements
from playtally.llm.__main__ import main
from playtally.llm.recipe import read_table
from tests.llm.support import prose, random_words
from tests.llm.test_pipeline import write_corpus
from tests.support import assert_same_rows, rows_of, write_table

EXACT_QUERY_SQL = {
    queries.duplicate_groups: statements.DUPLICATE_GROUPS_SQL,
    queries.stripped_documents: statements.STRIPPED_DOCUMENTS_SQL,
    queries.contaminated_documents: statements.CONTAMINATED_DOCUMENTS_SQL,
}


def run_corpus_sql(data_dir, statement):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(statement)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write a synthetic edge-case corpus.

    Covers duplicate texts, boilerplate lines, edited benchmark items, nulls and duplicate IDs.
    """
    rng = random.Random(1)
    item = random_words(rng, 13)
    article = prose(rng, 60)
    edits = [(), (3, 8), (0, 12), (2, 6, 10)]
    variants = [
        " ".join("x" if n in edit else word for n, word in enumerate(item))
        for edit in edits
    ]
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        article,
        article.upper(),
        f"{article} more",
        *variants,
    ]
    texts += [
        f"{prose(rng, 9)}\n\n{' ' * n}sign up\r" + "\nseen less" * (n < 7)
        for n in range(8)
    ]
    texts += ["sign up", "\n".join(item[:7]), f"{prose(rng, 9)}\n{' '.join(item[:7])}"]
    rows = [
        {"doc_id": n, "text": text, "source": f"src{n}"} for n, text in enumerate(texts)
    ]
    rows += [rows[5], rows[8], {}, {"text": article}, {"doc_id": 3, "text": article}]
    items = [(1, item), (1, item), (2, item[:9]), (3, item[:7]), (None, item[1:])]
    benchmark = [
        {"item_id": item_id, "text": " ".join(words)} for item_id, words in items
    ] + [{}]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=rows, benchmark=benchmark
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "sample_dir"])
@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    expected = run_corpus_sql(data_dir, EXACT_QUERY_SQL[query])
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_toxicity_scores_meet_held_out_auc_threshold(spark, sample_dir, sample):
    data_dir = str(Path(sample_dir).with_name(sample))
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = rows_of(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "score",
    )
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert concordant_pairs / (len(positives) * len(negatives)) >= 0.9


def test_language_detection_meets_held_out_accuracy_threshold(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    docs_df = read_table(spark, sample_dir, "documents").filter("lang IS NOT NULL")
    rows = rows_of(predictions_df.join(docs_df, "doc_id"), "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in rows) / len(rows) >= 0.98


def test_embedding_neighbours_meet_recall_threshold(spark, sample_dir):
    statement = """
        SELECT asked.vec_id, other.vec_id,
               list_cosine_similarity(asked.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
        FROM embeddings asked JOIN embeddings other ON asked.vec_id <> other.vec_id
        WHERE asked.vec_id % 50 = 0
        QUALIFY row_number() OVER (PARTITION BY asked.vec_id ORDER BY -score, other.vec_id) <= 5"""
    expected = {
        row[:2]: row[2] for row in run_corpus_sql(sample_dir, statement).fetchall()
    }
    actual = rows_of(
        queries.embedding_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    hits = [row for row in actual if row[:2] in expected]
    assert len(actual) == len(expected) and len(hits) / len(expected) >= 0.9
    assert all(row[2] == pytest.approx(expected[row[:2]], abs=1e-12) for row in hits)


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    pages = [
        {"page_id": n, "url": f"https://www.made-up.example/{n}"} for n in range(2)
    ]
    write_table(tmp_path, "pages", pages, "page_id bigint, url string")
    write_table(
        tmp_path, "blocklist", [{"url": "http://made-up.example/1#top"}], "url string"
    )
    args = ["url-filter", str(tmp_path), str(tmp_path / "out")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("playtally.llm.__main__.open_session", lambda _: spark)
        main(args)
        with pytest.raises(Exception, match="already exists"):
            main(args)
    verdicts = rows_of(spark.read.parquet(args[-1]), "page_id", "verdict")
    assert verdicts == [(0, "allow"), (1, "block")]

"""Test the pipeline end to end on a synthetic corpus with one defect type injected per stage."""

import random
from pathlib import Path

import corpus_pipeline
from playtally.sources.workspace import materialize, get_shared_root
from tests.llm.support import prose
from tests.llm.test_toxicity import make_toxic_text
from tests.support import rows_of, write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, row int",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_table(corpus_dir, name, tables.get(name, []), schema)
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = prose(rng, 25)
    texts = [prose(rng, 100) for _ in range(200)] + [
        make_toxic_text(rng, 60) for _ in range(60)
    ]
    texts[1:5] = [texts[0], f"{texts[0]} more", f"{texts[3]} {benchmark_item}", None]
    texts[10:30] = [f"{text}\nsign up today" for text in texts[10:29]] + [
        "sign up today"
    ]
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": ["en", "de", None][n % 3],
            "source": f"src{n % 10}",
        }
        for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[5], {}],
        labels=[{"doc_id": n, "toxic": int(n >= 200)} for n in range(30, 250)] + [{}],
        benchmark=[{"item_id": 1, "text": benchmark_item}],
    )

    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = rows_of(docs_df, "doc_id")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(200, 260), [29], [1, 2, 5], [3]]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids:
            expected.remove((doc_id,))
        assert (
            rows_of(docs_df, "doc_id") == expected
            and docs_df.dtypes == original_df.dtypes
        )
    article = texts[10].splitlines()[0]
    assert rows_of(docs_df.filter("doc_id = 10"), "text", "n_chars") == [
        (article, len(article))
    ]

    mixture_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert sum(row.tokens_taken for row in mixture_rows) == 100 * (len(expected) - 2)
    assert {(row.doc_id,) for row in mixture_rows} < set(expected)


def test_empty_corpus_returns_empty_mixture_and_cleans_up_intermediate_outputs(
    spark, tmp_path
):
    def list_step_dirs():
        return set(Path(get_shared_root(spark)).glob("playtally/step-*"))

    existing_dirs = list_step_dirs()
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
    assert len(list_step_dirs() - existing_dirs) == 1

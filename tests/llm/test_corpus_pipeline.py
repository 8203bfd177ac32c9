"""Pipeline integration tests: each stage drops the expected rows and clean documents are retained."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bugmart.storage import materialize
from tests.llm import plain

FOOTER = "the end of the page and of the text"


@pytest.fixture
def write_folder(sample_dir, tmp_path):
    def write_input_tables(texts, benchmark_texts):
        tables = {
            "documents": [
                {"doc_id": n, "text": text, "lang": "en", "n_chars": len(text or "")}
                for n, text in enumerate(texts)
            ],
            "benchmark": [
                {"item_id": n, "text": text} for n, text in enumerate(benchmark_texts)
            ],
        }
        for name, rows in tables.items():
            schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_input_tables


def body(name):
    """Return a synthetic line of 60 words unique to ``name``."""
    return " ".join(f"{name}{a}{b}" for a in "abcdef" for b in "ghijklmnop")


def test_each_stage_drops_expected_documents(spark, write_folder):
    clean_texts = [f"{body(name)}\n{FOOTER}" for name in "abcde"]
    texts = [
        *clean_texts,
        None,
        "1234 5678",
        FOOTER,
        f"{body('b')} more",
        f"{body('f')} {body('q')}",
    ]
    input_dir = write_folder(texts, [body("q")])
    docs = original_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == original_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id for row in previous_df.join(docs, "doc_id", "anti").collect()
            )
        )
    assert dropped_ids == [[5, 6], [7], [8], [9]]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    token_rows = sorted(corpus_pipeline.tokenize(spark, docs, input_dir).collect())
    expected = [clean_texts[0], *map(body, "bcde")]
    assert [row.decoded_sha256 for row in token_rows] == [
        plain.sha256(text) for text in expected
    ]
    assert all(row.n_tokens == len(row.ids) > 60 for row in token_rows)


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("language_id", [0, 1, 2, 4]),
        ("line_dedup", []),
        ("jaccard_join", [99, None]),
        ("decontamination", [99, None]),
        ("bpe", []),
    ],
)
def test_stage_handles_edge_cases_and_column_conflicts(
    spark, documents, write_folder, name, lost
):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    docs = documents(rows, lang=[None, "en"] * (len(rows) // 2))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_folder([], [None, "unquoted"])
    )
    assert Counter([row.doc_id for row in result_df.collect()] + lost) == Counter(
        n for n, _ in rows
    )


def test_language_filter_keeps_texts_with_letters_when_unlabeled(spark, documents):
    docs = documents(["some words", "123", None], lang=[None] * 3)
    assert corpus_pipeline.keep_known_languages(
        spark, docs, "unused"
    ).collect() == docs.take(1)


def test_completed_stages_rerun_only_when_input_changes(spark, write_folder, tmp_path):
    input_dir = write_folder([], [])
    output_dir = tmp_path / "stages"
    for _ in range(2):
        assert corpus_pipeline.run(spark, input_dir, str(output_dir)).collect() == []
        assert len(list(output_dir.rglob("_SUCCESS"))) == len(corpus_pipeline.STAGES)
    assert (
        corpus_pipeline.run(
            spark, write_folder([body("a")], []), str(output_dir)
        ).count()
        == 1
    )

"""Tests for phrase and proximity search and benchmark contamination detection."""

from __future__ import annotations

import random

import pytest

from bugmart.llm import jobs
from bugmart.llm.decontamination import detect_contamination, remove_contaminated
from bugmart.llm.positional_index import PositionalIndex, make_phrase_join
from bugmart.storage import materialize
from tests.llm import plain
from tests.plans import count_scanned_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{n}" for n in range(20))


def filler(num_words):
    return " ".join(["filler"] * num_words)


@pytest.mark.parametrize(("slop", "broadcast"), [(0, 0), (2, 10**6)])
def test_search_matches_full_scan(spark, documents, monkeypatch, slop, broadcast):
    monkeypatch.setattr("bugmart.llm.positional_index.BROADCAST_VALUES", broadcast)
    rng = random.Random(slop)
    texts = [rng.choices("abcdefg", [20, 9, 5, 3, 2, 1, 1], k=n) for n in range(60)]
    phrases = [rng.choices("abcdefgh", k=1 + n % 6) for n in range(90)] + [["a"] * 5]
    expected = [
        (
            doc_id,
            phrase_id,
            start,
            len(phrase),
            words[start : start + len(phrase)] == phrase,
        )
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start, first_word in enumerate(words)
        if first_word == phrase[0]
        and all(
            t in words[max(i - slop, 0) : i + slop + 1]
            for i, t in enumerate(phrase, start)
        )
    ]
    index = PositionalIndex.build(documents([" ".join(words) for words in texts]))
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    assert sorted(map(tuple, index.search(phrases_df, slop).collect())) == expected


@pytest.mark.parametrize(
    ("arrays", "is_broadcast"), [("terms", True), ("items", False)]
)
def test_phrase_join_broadcasts_only_small_arrays(
    spark, monkeypatch, settings, capsys, arrays, is_broadcast
):
    monkeypatch.setattr("bugmart.llm.positional_index.BROADCAST_VALUES", 100)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matches = spark.range(1).toDF("phrase_id")
    phrases = matches.selectExpr(
        "*", "array('word') AS terms", "sequence(0, 100) AS items"
    )
    join_phrases = make_phrase_join(phrases, arrays, materialize)
    join_phrases(matches, phrases.select("phrase_id", arrays), "phrase_id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_handles_edge_case_documents_and_items(spark, documents):
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (None, "nameless item"),
        (1, None),
    ]
    items += [
        (2, "?!"),
        (3, "école"),
        (4, "École"),
        (5, "again " * 20),
        (6, "k"),
        (7, "w7000 w0"),
    ]
    window = " ".join(QUESTION.split()[:13])
    texts = [
        *plain.EDGE_CASE_TEXTS,
        QUESTION.upper().replace(" ", ",_\n"),
        f"{window} {filler(247)}",
        f"{window} {filler(248)}",
        window.removesuffix("q12"),
        window.replace("q6", "q6 inserted"),
        "a nameless item",
    ]
    rows = [*enumerate(texts), (None, QUESTION), (len(texts) - 1, texts[-1])]
    actual = detect_contamination(
        documents(rows), spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    expected = plain.compute_contamination(dict(enumerate(texts)), items)
    assert sorted(row[:5] for row in actual) == [
        (n, *metrics) for n, metrics in expected.items()
    ]
    assert [row.contaminated for row in sorted(actual)[-6:]] == [1, 1, 0, 0, 0, 1]
    assert [row.n_near for row in sorted(actual)[-6:]] == [0, 0, 0, 0, 1, 0]


@pytest.mark.parametrize(
    "texts, items, staying",
    [
        ([], [QUESTION], []),
        ([QUESTION], [], [0]),
        ([None, QUESTION, "clean"], [QUESTION], [0, 2]),
    ],
)
def test_remove_contaminated_keeps_clean_rows_and_all_columns(
    spark, documents, texts, items, staying
):
    docs = documents(texts)
    clean_df = remove_contaminated(
        docs, spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == staying


def test_index_is_reusable_and_returns_lengths_without_full_scan(spark, documents):
    index = PositionalIndex.build(
        documents([f"{filler(200_000)} {QUESTION}", None]).coalesce(1)
    )
    assert count_scanned_rows(index.lengths()) < 50_000
    for item, num_matched in ((QUESTION, 20), ("q3 q4", 2)):
        result_df = detect_contamination(
            index, spark.createDataFrame([(1, item)], ITEM_SCHEMA)
        )
        assert sorted(row[:3] for row in result_df.collect()) == [
            (0, 200_020, num_matched),
            (1, 0, 0),
        ]


def test_job_matches_brute_force_window_scan(spark, sample_dir, sample):
    expected = plain.compute_contamination(
        {doc["doc_id"]: doc["text"] for doc in sample("documents")},
        [(item["item_id"], item["text"]) for item in sample("benchmark")],
    )
    assert any(contaminated for *_, contaminated in expected.values())
    assert sorted(
        row[:6] for row in jobs.decontamination(spark, sample_dir).collect()
    ) == [
        (
            doc_id,
            num_words,
            num_matched,
            len(items),
            plain.sha256(",".join(items)),
            contaminated,
        )
        for doc_id, (num_words, num_matched, items, contaminated) in expected.items()
    ]

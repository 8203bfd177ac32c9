"""Tests for pairwise quality ranking and quantile-based classification."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from bugmart.llm import jobs, quality_ranker
from tests.llm import plain


def shouting(loud_words):
    """Build a synthetic 20-word text whose first ``loud_words`` words are uppercase."""
    return " ".join(f"WORD{n}!" if n < loud_words else f"word{n}" for n in range(20))


@pytest.fixture
def strengths(spark):
    values = [-4.0, -3.0, -3.0, 0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 900.0]
    return spark.createDataFrame(enumerate(values), "doc_id long, strength double")


def collect_rejected_ids(scored_df):
    return sorted(row.doc_id for row in scored_df.collect() if not row.predicted)


def test_ranker_generalizes_to_unseen_documents(spark, documents):
    docs_df = documents([shouting(n) for n in range(21)])
    pairs = [(n, n + 4) for n in range(0, 17, 2)] + [(0, 4), (None, 1), (1, 777)]
    ranker = quality_ranker.fit(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    unseen = (
        ranker.strengths(docs_df.where("doc_id % 2 = 1")).orderBy("strength").collect()
    )
    assert [row.doc_id for row in unseen] == list(range(19, 0, -2))

    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "twice"),
    ]
    scored = quality_ranker.classify(ranker.strengths(documents(rows)), 0.5).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == scored[1].score
    assert scored[-1].score == scored[-2].score == scored[-3].score


def compute_reference_features(text):
    raw = (text or "").encode()
    words = plain.words(text)
    lowercase = string.ascii_lowercase + bytes(range(128, 256)).decode("latin-1")
    char_classes = [
        lowercase,
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\n",
        *string.punctuation,
    ]
    class_counts = [
        sum(raw.count(ord(char)) for char in chars) for chars in char_classes
    ]
    bin_edges = [1, 2, 4, 7, 12, 25, math.inf]
    length_counts = [
        sum(low <= len(word) < high for word in words)
        for low, high in plain.runs(bin_edges, 2)
    ]
    repeat_counts = [
        len(ngrams) - len(set(ngrams))
        for ngrams in (plain.runs(words, n) for n in (1, 2, 4))
    ]
    ratios = [n / max(len(raw), 1) for n in class_counts]
    ratios += [n / max(len(words), 1) for n in (*length_counts, *repeat_counts, 1)]
    return np.sqrt(ratios)


def test_strengths_match_reference_and_weights_minimize_loss(spark, documents):
    texts = [*plain.EDGE_CASE_TEXTS, *map(shouting, range(9))]
    pairs = [(n, (7 * n + 3) % len(texts)) for n in range(15)]
    ranker = quality_ranker.fit(
        documents(texts), spark.createDataFrame(pairs, ["winner", "loser"])
    )
    features = np.array([compute_reference_features(text) for text in texts])
    actual = [
        strength for _, strength in sorted(ranker.strengths(documents(texts)).collect())
    ]
    assert actual == pytest.approx(features @ ranker.weights)

    def loss(weights):
        margins = (
            (features[winner] - features[loser]) @ weights for winner, loser in pairs
        )
        l2_penalty = quality_ranker._L2_PENALTY * len(pairs) * (weights @ weights) / 2
        return sum(math.log1p(math.exp(-margin)) for margin in margins) + l2_penalty

    steps = 0.01 * np.eye(len(ranker.weights))
    assert all(
        loss(ranker.weights + step) > loss(ranker.weights) for step in (*steps, *-steps)
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_give_equal_strengths_and_predict_that_class(
    spark, documents, label
):
    docs_df = documents(["one", "TWO!"])
    labels_df = spark.createDataFrame([(0, label)], "doc_id long, label int")
    strengths_df = quality_ranker.fit(
        docs_df, quality_ranker.preferences_from_labels(labels_df)
    ).strengths(docs_df)
    scored_df = quality_ranker.classify(
        strengths_df, quality_ranker.find_best_reject_fraction(strengths_df, labels_df)
    )
    assert [(row.strength, row.predicted) for row in scored_df.collect()] == [
        (0, label)
    ] * 2


def test_preferences_from_labels_limits_pairs_per_document(spark):
    rows = [(n, int(n >= 50)) for n in range(300)] + [(None, 1), (400, None), (7, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    pairs = quality_ranker.preferences_from_labels(labels_df).collect()
    assert all(50 <= winner < 300 and loser < 50 for winner, loser in pairs)
    assert set(Counter(winner for winner, _ in set(pairs)).values()) == {8}
    assert quality_ranker.preferences_from_labels(labels_df, max_pairs=30).count() == 30


def test_classify_accepts_ties_at_quantile_threshold(strengths):
    rejected_ids = [
        collect_rejected_ids(quality_ranker.classify(strengths, fraction))
        for fraction in (0, 0.2, 0.3, 1)
    ]
    assert rejected_ids == [[], [0], [0, 1, 2], list(range(10))]


def test_threshold_stays_at_widest_margin_despite_noisy_label(spark, strengths):
    rows = [(0, 0), (4, 1), (5, 1), (6, 0), (7, 1), (8, None), (None, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    assert quality_ranker.find_best_reject_fraction(strengths, labels_df) == 0.3


@pytest.mark.parametrize("texts", [[], ["one", "two"]])
def test_rejects_nothing_without_labels(spark, documents, texts):
    docs_df = documents(texts)
    labels_df = spark.createDataFrame([], "doc_id long, label int")
    strengths_df = quality_ranker.fit(
        docs_df, quality_ranker.preferences_from_labels(labels_df)
    ).strengths(docs_df)
    scored_df = quality_ranker.classify(
        strengths_df, quality_ranker.find_best_reject_fraction(strengths_df, labels_df)
    )
    assert [(row.strength, row.predicted) for row in scored_df.collect()] == [
        (0, 1)
    ] * len(texts)


def test_job_predicts_held_out_labels(spark, sample_dir, sample):
    rows = {
        row.doc_id: row for row in jobs.quality_ranking(spark, sample_dir).collect()
    }
    assert len(rows) == len(sample("documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [label for label in sample("labels") if rows[label["doc_id"]].held_out]
    correct = [
        rows[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert sum(correct) >= 0.96 * len(correct)

"""Tests for hierarchical language identification: first the family, then the language."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest

from bugmart.llm import jobs, language_id
from tests.llm import plain

# Synthetic languages: the first three differ by one syllable, and the last uses its own script.
SYLLABLES = {
    "da": "en er de og til af",
    "nb": "en er de og til av",
    "sv": "en er de och til av",
    "it": "la zio ne che gli per",
    "el": "κα το να με πο λη",
}


def generate_labelled_texts(seed, texts_per_language):
    rng = random.Random(seed)
    labels = list(SYLLABLES) * texts_per_language
    texts = [
        " ".join("".join(rng.choices(SYLLABLES[label].split(), k=2)) for _ in range(40))
        for label in labels
    ]
    return texts, labels


@pytest.fixture(scope="module")
def training(documents):
    texts, labels = generate_labelled_texts(0, 40)
    texts += [None, "123", "no label", *[texts[0]] * 300]
    labels += ["xx", "yy", None, *[labels[0]] * 300]
    return documents(texts, lang=labels)


@pytest.fixture(scope="module")
def model(training):
    return language_id.train(training, texts_per_class=30)


def test_distinguishes_related_languages_within_family(documents, model):
    assert model.families == [("da", "nb", "sv"), ("el",), ("it",)]
    assert len(model.machines) == 3 + 3
    texts, labels = generate_labelled_texts(1, 20)
    predictions = language_id.predict_language(documents(texts), model).collect()
    assert [row.lang_pred for row in predictions] == labels


def test_learns_rare_language_despite_class_imbalance(documents):
    rng = random.Random(4)
    # Synthetic data in which the rare language resembles the other family more than its own.
    syllables = {
        "en": "th wh ou ing ly ed",
        "de": "le re en sch ei",
        "fr": "le re en que eau",
    }

    def generate_texts(labels):
        return [
            " ".join(rng.choices(syllables[label].split(), k=60)) for label in labels
        ]

    labels = ["en"] * 20_000 + ["de"] * 20 + ["fr"] * 200
    model = language_id.train(
        documents(generate_texts(labels), lang=labels), texts_per_class=40
    )
    predictions_df = language_id.predict_language(
        documents(generate_texts(["de"] * 200)), model
    )
    assert predictions_df.where("lang_pred = 'de'").count() >= 196


def test_predictions_match_reference_one_vs_one_voting(documents, model):
    def extract_features(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()} ".encode())
        counts = np.zeros(4096)
        for prev_byte, byte, next_byte in plain.runs(normalized, 3):
            for length in (1, 2, 3) * (byte != ord(" ")):
                ngram = int.from_bytes([byte, prev_byte, next_byte][:length], "big")
                counts[ngram * 2654435761 % 2**32 >> 20] += 1
        return np.sqrt(counts / counts.sum())

    def predict_class(classes, features):
        margins = {c: [math.inf] for c in classes}
        for left, right in itertools.combinations(classes, 2):
            margins[left].append(features @ model.machines[left, right])
            margins[right].append(-margins[left][-1])
        best = max(
            classes, key=lambda c: (sum(m > 0 for m in margins[c]), min(margins[c]))
        )
        return best, 1 / (1 + math.exp(-4 * min(margins[best])))

    texts = [*generate_labelled_texts(5, 2)[0], "Och AV, gli 12 και af", "x"]
    for text, row in zip(
        texts, language_id.predict_language(documents(texts), model).collect()
    ):
        family, family_score = predict_class(model.families, extract_features(text))
        (language,), language_score = predict_class(
            [(lang,) for lang in family], extract_features(text)
        )
        assert row[1:] == (
            language,
            pytest.approx(family_score * language_score, abs=1e-6),
        )


def test_model_is_independent_of_row_order(training, model):
    retrained = language_id.train(training.repartition(3), texts_per_class=30)
    for class_pair, weights in model.machines.items():
        assert np.allclose(retrained.machines[class_pair], weights)


def test_edge_case_rows_are_undetermined_only_without_letters(documents, model):
    rows = [*enumerate(plain.EDGE_CASE_TEXTS), (99, "gli"), (99, "gli"), (None, "gli")]
    predictions = language_id.predict_language(documents(rows), model).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id and (row.lang_pred in SYLLABLES) == has_letter
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_prediction_uses_full_text(documents, model):
    texts, _ = generate_labelled_texts(2, 1)
    mixed_df = documents([f"{texts[0] * 20} {texts[3] * 2000}"])
    assert language_id.predict_language(mixed_df, model).first().lang_pred == "it"


def test_filter_by_language_returns_matching_rows_unchanged(documents, model):
    docs = documents([*generate_labelled_texts(3, 1)[0], None, "日本語"])
    assert (
        language_id.filter_by_language(docs, model, min_score=0.6).collect()
        == docs.collect()[:5]
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language(docs, model, ["sv"]).collect()
    ] == [2]


def test_handles_single_language_and_empty_training_sets(documents):
    docs = documents(["some words"], lang=["en"])
    assert language_id.predict_language(docs, language_id.train(docs)).first()[1:] == (
        "en",
        1,
    )
    empty_model = language_id.train(docs.limit(0))
    assert language_id.predict_language(docs, empty_model).first()[1:] == ("und", 0)
    assert language_id.predict_language(docs.limit(0), empty_model).collect() == []
    assert language_id.filter_by_language(docs, empty_model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    rows = {
        row.doc_id: row
        for row in jobs.language_identification(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in rows.items()
    )
    held_out = [doc for doc in sample("documents") if rows[doc["doc_id"]].held_out]
    is_correct = [rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)

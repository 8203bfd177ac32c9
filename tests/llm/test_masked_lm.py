"""Tests for WindowNetwork and masked language model scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from bugmart.llm import jobs, masked_lm
from bugmart.llm.corpus import read_documents
from bugmart.llm.window_network import (
    NUM_CLASSES,
    GROUPS,
    NUM_INPUTS,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from tests.llm import plain


def make_sequential_text(start, length=60):
    """Return a synthetic word sequence in which either neighbour determines each word."""
    return [f"n{(start + step) % 40}" for step in range(length)]


def scores(docs, model):
    return {row.doc_id: row for row in masked_lm.score(docs, model).collect()}


@pytest.fixture(scope="module")
def corpus(documents):
    texts = [" ".join(make_sequential_text(start)) for start in range(400)]
    return documents([*texts, "seldom seldom seldom seldom once"]).coalesce(2)


@pytest.fixture(scope="module")
def model(corpus):
    return masked_lm.train(corpus, epochs=4)


@pytest.fixture
def network():
    num_parameters = len(
        WindowNetwork.untrained(np.full(NUM_CLASSES, 1 / NUM_CLASSES)).parameters
    )
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, num_parameters))


def test_class_probabilities_sum_to_one(network):
    contexts = np.tile(np.arange(2 * CONTEXT_RADIUS), (NUM_CLASSES, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(NUM_CLASSES))
    ).sum() == pytest.approx(1)


def test_log_probabilities_match_hierarchical_softmax(network):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    layers = network._layers
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, NUM_INPUTS, (4097, 2 * CONTEXT_RADIUS))
    classes = rng.integers(0, NUM_CLASSES, len(contexts))
    expected = []
    for context, member, group in zip(contexts, *np.divmod(classes, GROUPS)):
        preactivation = (
            layers.hidden_weights @ layers.embeddings[context].ravel()
            + layers.hidden_bias[:, 0]
        )
        hidden = np.append(preactivation.clip(min=0), 1)
        group_prob = softmax(layers.group_weights @ hidden)[group]
        expected.append(
            math.log(
                group_prob * softmax(layers.member_weights[group] @ hidden)[member]
            )
        )
    assert network.log_probabilities(contexts, classes) == pytest.approx(
        expected, abs=1e-4
    )


def test_context_predicts_capitalization_of_unseen_words(documents):
    # Synthetic sentences in which every word is too rare to get its own class.
    texts = [
        " ".join(f"A{n}{k}-00 b{n}{k}-00 c{n}{k}." for k in range(50))
        for n in range(100)
    ]
    model = masked_lm.train(documents(texts), common_words=100)
    results = scores(documents(["c. Q-00 r-00 c.", "c. q-00 R-00 c."]), model)
    assert results[0].pseudo_log_likelihood > results[1].pseudo_log_likelihood + 2


def test_gradient_matches_finite_differences(network):
    contexts = np.array([[1, 2, 2, 3], [3, 9, 1, 1]])
    classes = np.array([5, 77])
    gradient = network.gradient(contexts, classes)
    for index in np.flatnonzero(abs(gradient) > 0.05)[::25]:
        step = 0.002 * (np.arange(len(gradient)) == index)
        log_prob_minus, log_prob_plus = (
            WindowNetwork(network.parameters + shift)
            .log_probabilities(contexts, classes)
            .sum()
            for shift in (-step, step)
        )
        assert (log_prob_minus - log_prob_plus) / 0.004 == pytest.approx(
            gradient[index], rel=0.05
        )


@pytest.mark.parametrize("side", [0, -1])
def test_network_learns_from_left_and_right_context(side):
    contexts = np.random.default_rng(1).integers(0, 20, (20_000, 2 * CONTEXT_RADIUS))
    network = WindowNetwork.untrained(np.full(NUM_CLASSES, 1 / NUM_CLASSES))
    network.learn(contexts, contexts[:, side], rate=0.1)
    assert network.log_probabilities(contexts, contexts[:, side]).mean() > math.log(0.9)


def test_shuffling_held_out_text_increases_perplexity(documents, model):
    words = make_sequential_text(13, 500)
    shuffled = random.Random(0).sample(words, len(words))
    results = scores(documents([" ".join(words), " ".join(shuffled)]), model)
    assert results[0].pseudo_perplexity < 3 and results[1].pseudo_perplexity > 40


def test_joined_rare_word_counts_score_like_lexicon_counts(documents, corpus):
    # With fewer common words than dedicated classes, the two scored words differ only in count.
    small_model = masked_lm.train(corpus, epochs=0, common_words=100)
    assert len(small_model.lexicon.words) == 40 and small_model.rare_counts.count() == 1
    seen, unseen = sorted(scores(documents(["seldom", "random"]), small_model).values())
    log_ratio = seen.pseudo_log_likelihood - unseen.pseudo_log_likelihood
    assert log_ratio == pytest.approx(math.log(4), abs=0.002)
    total = 400 * 60 + 5 + NUM_CLASSES
    assert seen.pseudo_log_likelihood == pytest.approx(math.log(4 / total), abs=0.002)


def test_skewed_rare_word_join_is_salted(documents, corpus, settings, capsys):
    small_model = masked_lm.train(corpus, epochs=0, common_words=100)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scored_df = masked_lm.score(
        documents(["seldom", *["seldom " * 50] * 20]), small_model
    )
    scored_df.explain()
    assert "_salt" in capsys.readouterr().out
    perplexities = [row.pseudo_perplexity for row in scored_df.collect()]
    assert perplexities == pytest.approx(
        [(400 * 60 + 5 + NUM_CLASSES) / 4] * 21, rel=1e-4
    )


def test_edge_case_and_duplicate_rows_are_scored_independently(documents, model):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (99, "n1 n2"),
        (99, "n1 n2"),
        (None, "n1 n2"),
    ]
    results = masked_lm.score(documents(rows).coalesce(1), model).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.n_words == len(plain.words(dict(rows)[row.doc_id]))
        assert row.pseudo_log_likelihood < 0 if row.n_words else row[2:] == (0, None)
    assert len({row[1:] for row in results if row.doc_id in (99, None)}) == 1


def test_empty_corpus_yields_uniform_model(documents):
    model = masked_lm.train(documents([]))
    assert scores(documents([]), model) == {}
    assert scores(documents(["any words"]), model)[
        0
    ].pseudo_perplexity == pytest.approx(NUM_CLASSES)


def test_tree_averaging_of_replicas_matches_flat_averaging(corpus, monkeypatch):
    flat_model = masked_lm.train(corpus, shard_words=1000)
    monkeypatch.setattr(masked_lm, "_FAN_IN", 2)
    tree_model = masked_lm.train(corpus, shard_words=1000)
    assert np.allclose(tree_model.parameters, flat_model.parameters, atol=1e-5)


def test_model_is_independent_of_partitioning(corpus):
    baseline, *others = (
        masked_lm.train(corpus.repartition(n), shard_words=1000) for n in (1, 8, 64)
    )
    assert all(
        np.allclose(other.parameters, baseline.parameters, atol=1e-6)
        for other in others
    )


def test_score_is_sum_of_masked_word_log_probabilities(documents, model):
    words = [*make_sequential_text(5, 9), "seldom", "n3", "once"]
    lexicon = model.lexicon
    hashes = lexicon.words.view(np.uint64).tolist()
    word_ids = [hashes.index(xxhash.xxh3_64_intdigest(word.encode())) for word in words]
    padded = [
        *[NUM_INPUTS - 1] * CONTEXT_RADIUS,
        *lexicon.ranks[word_ids],
        *[NUM_INPUTS - 1] * CONTEXT_RADIUS,
    ]
    network = WindowNetwork(model.parameters)
    expected = 0
    for position, word_id in enumerate(word_ids):
        window = padded[position : position + 2 * CONTEXT_RADIUS + 1]
        masked_class = window.pop(CONTEXT_RADIUS)
        expected += network.log_probabilities(
            np.array([window]), np.array([masked_class])
        )[0]
        expected += math.log(
            lexicon.counts[word_id] / lexicon.class_sizes[masked_class]
        )
    results = scores(documents(["n1 n2", " ".join(words), "n7"]).coalesce(1), model)
    assert results[1].pseudo_log_likelihood == pytest.approx(expected, abs=0.002)


def test_epoch_trains_on_every_word(corpus, monkeypatch):
    original_average = masked_lm._average
    example_counts = []

    def average_spy(replicas_df, *args):
        example_counts.extend(
            row.examples for row in replicas_df.select("examples").collect()
        )
        return original_average(replicas_df, *args)

    monkeypatch.setattr(masked_lm, "_average", average_spy)
    masked_lm.train(corpus, shard_words=1000)
    assert sum(example_counts) == 400 * 60 + 5


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    train_df = docs.where("doc_id % 5 > 0")
    held_out_df = docs.where("doc_id % 5 = 0")
    baseline, trained = (
        scores(held_out_df, masked_lm.train(train_df, n)) for n in (0, 1)
    )
    is_improved = [
        trained[n].pseudo_perplexity < baseline[n].pseudo_perplexity for n in trained
    ]
    assert sum(is_improved) > 0.9 * len(is_improved)


def test_job_scores_every_word_of_every_document(spark, sample_dir, sample):
    results = (
        jobs.pseudo_likelihood(spark, sample_dir)
        .where("pseudo_perplexity > 1")
        .collect()
    )
    assert {row.doc_id: row.n_words for row in results} == {
        doc["doc_id"]: len(plain.words(doc["text"])) for doc in sample("documents")
    }

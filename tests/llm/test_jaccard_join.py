"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from bugmart.llm import jaccard_join, jobs
from bugmart.llm.prefix_signatures import rank_tokens, generate_signatures
from tests.llm import plain


def collect_components(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def make_numbered_text(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def build_signature_index(token_sets, threshold):
    """Return the overlap upper bound of each signature, for each set of ranked tokens."""
    set_ids = np.repeat(
        np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
    )
    index = defaultdict(dict)
    tokens = np.array([token for s in token_sets for token in s])
    for batch in generate_signatures(set_ids, tokens, np.bincount(set_ids), threshold):
        for set_id, signature, max_overlap in zip(*batch):
            index[set_id][signature] = max_overlap
    return index


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.95", "1"])
@pytest.mark.parametrize("frequencies", [(2,), (100,), (5000,), (2, 20, 100, 5000)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    threshold, frequencies
):
    rng = np.random.default_rng(0)
    for size in (1, 3, 7, 8, 9, 15, 17, 31, 64, 130):
        hashes = rng.integers(0, 2**56, size + size // 4)
        universe = rank_tokens(hashes, rng.choice(frequencies, len(hashes)))
        sizes = rng.integers(max(size // 3, 1), len(universe) + 1, 40)
        sets = [set(rng.choice(universe, n, replace=False).tolist()) for n in sizes]
        index = build_signature_index(sets, Fraction(threshold))
        for a, b in itertools.combinations(range(len(sets)), 2):
            if plain.is_similar(sets[a], sets[b], float(threshold)):
                common = index[a].keys() & index[b].keys()
                assert max(min(index[a][s], index[b][s]) for s in common) >= len(
                    sets[a] & sets[b]
                )


def test_single_frequent_token_yields_no_candidate_and_signature_count_is_bounded():
    hashes = np.random.default_rng(0).integers(0, 2**56, 40_000)
    for frequency, is_candidate in ((2, True), (100, False), (5000, False)):
        first, *rest = np.sort(
            rank_tokens(hashes, np.full(len(hashes), frequency))
        ).tolist()
        index = build_signature_index(
            [{first, *rest[0::2]}, {first, *rest[1::2]}], Fraction(4, 5)
        )
        assert bool(index[0].keys() & index[1].keys()) == is_candidate
        assert len(index[0]) < 2 * 20_000


def test_clustering_handles_edge_cases_ties_and_transitive_matches(documents):
    texts = [
        *plain.EDGE_CASE_TEXTS * 2,
        *[
            "Four WORDS\tonly  here",
            "four words only here",
            "four words only",
            "É é",
            "é é",
        ],
        *[
            make_numbered_text(0, 14),
            make_numbered_text(0, 12),
            make_numbered_text(3, 14),
        ],
        *(make_numbered_text(100 + 5 * step, 160 + 5 * step) for step in range(12)),
    ]
    texts_by_id = dict(zip(range(2**40, -(2**40), -(2**35)), texts))
    rows = [
        *texts_by_id.items(),
        (None, texts[-1]),
        (5, "same id"),
        (5, "same id"),
        (5, "less"),
    ]
    actual = collect_components(jaccard_join.cluster_near_duplicates(documents(rows)))
    assert actual == plain.jaccard_groups(texts_by_id | {5: "same id"})


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    documents, monkeypatch
):
    rng = random.Random(0)

    def make_edited_text(num_edits):
        words = make_numbered_text(0, 120).split()
        for position in rng.sample(range(120), num_edits):
            words[position] += str(rng.random())
        return " ".join(words)

    texts = [make_edited_text(rng.choice([0, 1, 1, 2, 2, 3, 4])) for _ in range(1500)]
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    actual = collect_components(jaccard_join.cluster_near_duplicates(documents(texts)))
    assert actual == plain.jaccard_groups(dict(enumerate(texts)))
    assert sum(pair_counts) < 3 * len(texts)


def test_clusters_dense_overlaps_with_custom_parameters_and_broadcast_disabled(
    documents, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(30))) for _ in range(300)]
    actual = collect_components(
        jaccard_join.cluster_near_duplicates(documents(texts), threshold=0.55, width=2)
    )
    assert actual == plain.jaccard_groups(
        dict(enumerate(texts)), threshold=0.55, width=2
    )


def test_similar_pairs_are_unique_and_link_counts_include_duplicates(
    documents, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_ENTRIES", 3)
    shifted = [make_numbered_text(start, start + 58) for start in range(25)]
    texts = [*shifted, *shifted[:4] * 2, *plain.EDGE_CASE_TEXTS * 2]
    sets = [
        set(plain.ngrams_or_whole(plain.words(plain.ascii_lower(text)), 5))
        for text in texts
    ]
    set_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    links = jaccard_join.find_similar_pairs(documents(texts))

    expected_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(set(set_ids)), 2)
        if plain.is_similar(sets[a], sets[b], 0.8)
    ]
    assert (0, 6, 0.8) in expected_pairs
    assert sorted(map(tuple, links.pairs.collect())) == expected_pairs

    def count_links(n):
        return sum(
            plain.is_similar(sets[n], other, 0.8) for other in sets[:n] + sets[n + 1 :]
        )

    expected_counts = [
        (n, len(shingles), set_ids[n], count_links(n))
        for n, shingles in enumerate(sets)
    ]
    assert sorted(map(tuple, links.per_document().collect())) == expected_counts


def test_remove_near_duplicates_keeps_one_row_per_cluster_and_all_columns(documents):
    docs = documents(
        [
            (3, make_numbered_text(0, 50)),
            (2, make_numbered_text(0, 49)),
            (7, ""),
            (8, ""),
            (8, ""),
        ]
    )
    deduplicated_df = jaccard_join.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7, 8]


def test_handles_empty_input_and_rejects_invalid_threshold(documents):
    assert jaccard_join.cluster_near_duplicates(documents([])).collect() == []
    assert [df.collect() for df in jaccard_join.find_similar_pairs(documents([]))] == [
        [],
        [],
    ]
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.cluster_near_duplicates(documents([]), threshold=0)


def test_job_matches_all_pairs_comparison(spark, sample_dir, sample):
    expected = plain.jaccard_groups(
        {doc["doc_id"]: doc["text"] for doc in sample("documents")}
    )
    assert collect_components(jobs.jaccard_components(spark, sample_dir)) == expected


def test_merges_do_not_relabel_isolated_sets(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_ENTRY", 0)
    chain = [make_numbered_text(start, start + 58) for start in range(0, 80, 2)]
    texts = [
        *chain,
        *(make_numbered_text(1000 * n, 1000 * n + 20) for n in range(1, 30)),
    ]
    relabelled_ids = []
    original_relabel = jaccard_join._relabelled

    def relabel_spy(df, merged):
        ids_df = df.withColumnRenamed("node", "doc_id").select("doc_id")
        relabelled_ids.extend(doc_id for (doc_id,) in ids_df.collect())
        return original_relabel(df, merged)

    monkeypatch.setattr(jaccard_join, "_relabelled", relabel_spy)
    actual = collect_components(jaccard_join.cluster_near_duplicates(documents(texts)))
    assert actual == plain.jaccard_groups(dict(enumerate(texts)))
    assert max(relabelled_ids) < len(chain)

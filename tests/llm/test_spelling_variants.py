"""Tests for trie node IDs and spelling variant groups, using a brute-force reference."""

from __future__ import annotations

import random

import pytest

from bugmart.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_words,
    find_single_edit_pairs,
)
from bugmart.llm.trie_nodes import with_trie_nodes
from bugmart.storage import materialize
from tests.comparing import collect_sorted
from tests.llm import plain


@pytest.fixture(scope="module")
def counts():
    """Generate word counts over a small alphabet, so edit neighbours, doubled letters and ties are common."""
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("ab\n😀", k=rng.randrange(7))) for _ in range(500)}
    )
    return {word: rng.choice([1, 1, 1, 1, 4, 5, 5, 25, 125]) for word in words}


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(list(rows), "word string, n long")


@pytest.mark.parametrize("block_words", [5, 1000])
def test_each_prefix_has_unique_node_id_across_blocks(table, counts, block_words):
    rows = with_trie_nodes(table(counts.items()), materialize, block_words).collect()
    assert [row.word for row in sorted(rows, key=lambda row: row.rank)] == sorted(
        counts
    )
    prefix_nodes = {
        (row.word[:k], row.nodes[k]) for row in rows for k in range(len(row.word) + 1)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    for row in rows:
        if row.n_shared <= len(row.word):
            assert (
                sum(word.startswith(row.word[: row.n_shared]) for word in counts) == 1
            )


@pytest.mark.parametrize(("block_words", "broadcast"), [(7, "-1"), (1000, "10m")])
def test_groups_match_brute_force(table, counts, settings, block_words, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    grouped_df = group_variants(table(counts.items()), block_words=block_words)
    assert collect_sorted(grouped_df) == plain.spelling_groups(counts)


def test_each_single_edit_pair_appears_once(table, counts):
    pairs = collect_sorted(
        find_single_edit_pairs(table(counts.items()), block_words=50)
    )
    expected = [
        (word, other)
        for word, neighbours in plain.find_edit_neighbours(counts).items()
        for other in neighbours
    ]
    assert sorted([*pairs, *(pair[::-1] for pair in pairs)]) == sorted(expected)


def test_variants_resolve_transitively_to_root_and_ties_break_alphabetically(table):
    # The misspellings are intentional test data.
    rows = [
        ("colour", 100),
        ("colour", 25),
        ("colors", 125),
        ("color", 25),
        ("colr", 5),
    ]
    rows += [
        ("clr", 1),
        ("cloour", 1),
        ("dolor", 6),
        (None, 9),
        ("col", None),
        ("colo", 0),
    ]
    assert collect_sorted(
        group_variants(table(rows).selectExpr("*", "1 AS rank", "2 AS nodes"))
    ) == [
        ("cloour", None, "cloour", 1, 0, None),
        ("clr", "colr", "colors", 1, 1, 5),
        ("color", "colors", "colors", 25, 4, 125),
        ("colors", None, "colors", 125, 1, None),
        ("colour", None, "colour", 125, 1, None),
        ("colr", "color", "colors", 5, 2, 25),
        ("dolor", None, "dolor", 6, 1, None),
    ]


def test_extracts_whole_words_and_lowercases_only_ascii(documents):
    docs_df = documents(
        [None, "", "ÉCOLES Straße,STRASSE short a1bcdefg", *[(9, "Twelve")] * 2]
    )
    assert collect_sorted(count_words(extract_words(docs_df), min_count=1)) == [
        ("bcdefg", 1),
        ("strasse", 1),
        ("straße", 1),
        ("twelve", 2),
        ("Écoles", 1),
    ]


def test_handles_edge_case_texts_long_words_and_empty_input(documents):
    long_word = "z" * 50_000
    docs_df = documents([*plain.EDGE_CASE_TEXTS, *[f"{long_word}z"] * 5])
    grouped = collect_sorted(
        group_variants(count_words(extract_words(docs_df), min_count=1))
    )
    assert (long_word, f"{long_word}z", f"{long_word}z", 1, 1, 5) in grouped
    assert group_variants(count_words(extract_words(documents([])))).collect() == []

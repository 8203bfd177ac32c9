"""Tests for OS spelling normalization, using hand-written cases and an all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bugmart.operators.os_spellings import (
    apply_spelling_mapping,
    build_spelling_mapping,
)
from bugmart.operators.pointers import find_roots
from bugmart.plans.loads.dimensions import normalize_os_spellings
from bugmart.plans.reports.exploration import usual_os_rollup
from bugmart.storage import materialize
from tests.builders import make_fact, raw_row, write_tables
from tests.comparing import collect_sorted


def form(text):
    return text.lower().replace(" ", "")


def most_common(counts):
    return min(counts, key=lambda value: (-counts[value], value))


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def is_spelling_variant(left, right):
    pair = (left, right)
    same_blocking_key = (
        len({(text[:1], re.sub("[^0-9]", "", text)) for text in pair}) == 1
    )
    return (
        same_blocking_key
        and "unknown" not in pair
        and min(map(len, pair)) >= 5
        and edit_distance(*pair) == 1
    )


def compute_reference_mapping(rows):
    key_counts = Counter(form(name) for name, _ in rows)

    def get_canonical_name(key):
        best_key = most_common(
            {
                other: n
                for other, n in key_counts.items()
                if other == key or is_spelling_variant(key, other)
            }
        )
        spellings = Counter(name for name, _ in rows if form(name) == key)
        return (
            most_common(spellings) if best_key == key else get_canonical_name(best_key)
        )

    canonical_names = {name: get_canonical_name(form(name)) for name in dict(rows)}

    def get_canonical_version(name, version):
        variants = (
            v
            for n, v in rows
            if (canonical_names[n], form(v)) == (canonical_names[name], form(version))
        )
        return most_common(Counter(variants))

    pair_counts = sorted(Counter(rows).items())
    return [
        (*pair, n, canonical_names[pair[0]], get_canonical_version(*pair))
        for pair, n in pair_counts
    ]


@pytest.fixture
def staged(spark):
    return lambda rows: spark.createDataFrame(rows, "os_name string, os_version string")


def test_corrects_typos_without_merging_different_numbers_or_short_names(staged):
    # The misspellings are synthetic.
    rows = [("Ubuntu", "20.10")] * 4 + [("ubunto", "20.1 0")] * 2 + [("Ubonto", "20.1")]
    rows += [
        ("Kubuntu", "20.1"),
        ("Win 10", "x"),
        ("Win 10", "x"),
        ("Win 11", "X"),
        ("WIN10", "X"),
    ]
    rows += [
        ("iOS", ""),
        ("iOS", ""),
        ("iOs ", " "),
        ("iOX", ""),
        ("Unknown", ""),
        ("Unknow", ""),
    ]
    mapping = collect_sorted(build_spelling_mapping(staged(rows)))
    assert {row[:2]: row[3:] for row in mapping if row[:2] != row[3:]} == {
        ("ubunto", "20.1 0"): ("Ubuntu", "20.10"),
        ("Ubonto", "20.1"): ("Ubuntu", "20.1"),
        ("WIN10", "X"): ("Win 10", "x"),
        ("iOs ", " "): ("iOS", ""),
    }


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_spelling_mapping_matches_reference_and_is_idempotent(
    staged, settings, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rng = random.Random(broadcast)

    def random_text(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rows = [
        (random_text("aaaaaAééÉ😀1 ", 4, 7), random_text("1aA ", 0, 2))
        for _ in range(400)
    ] + [(" ", "")]
    mapping_df = materialize(build_spelling_mapping(staged(rows)))
    assert collect_sorted(mapping_df) == compute_reference_mapping(rows)
    second_pass = collect_sorted(
        build_spelling_mapping(apply_spelling_mapping(staged(rows), mapping_df))
    )
    assert all(row[:2] == row[3:] for row in second_pass) and sum(
        row[2] for row in second_pass
    ) == len(rows)


def test_os_rollup_merges_spellings_using_facts_or_saved_mapping(spark, tmp_path):
    # The misspelling is synthetic.
    data_dir = write_tables(
        tmp_path / "data",
        dim_os=[(1, "PC", "Ubuntu", "22 LTS"), (2, "PC", "Ubunto", "22lts")],
        fact_bug=[
            make_fact(n, n // 2, 20250303, os_id=os_id)
            for n, os_id in enumerate([1, 2, 1])
        ],
        dump_rows=[raw_row(1, os="Ubunto", os_version="22lts")]
        + [raw_row(bug_id, os="UBUNTU", os_version="22 lts") for bug_id in (2, 3)],
    )
    normalize_os_spellings(spark, data_dir, str(tmp_path))
    for mapping_dir in (None, str(tmp_path)):
        leaf_level_df = usual_os_rollup(spark, data_dir, mapping_dir).where("depth = 3")
        assert collect_sorted(leaf_level_df) == [
            (3, "Linux", "ubuntu", "22 lts", 2, 2, 2)
        ]


def test_find_roots_resolves_long_chain(spark):
    pointers_df = spark.range(1, 100).selectExpr("id", "id - 1")
    assert collect_sorted(find_roots(pointers_df)) == [
        (node, 0) for node in range(1, 100)
    ]

"""Tests for stored ID sets and the per-slice distinct counts computed from them."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from bugmart.model import measures as m
from bugmart.model.measure import other_than
from bugmart.model.slices import count_slices, build_slice_summaries
from bugmart.model.summarize import TOTAL, summarize
from bugmart.operators.id_sets import build_id_sets, count_distinct_ids
from bugmart.plans.reports.exploration import exact_slice_counts
from bugmart.sources.tables import read_star
from bugmart.storage import materialize
from tests.builders import make_fact, write_tables
from tests.comparing import collect_sorted


def test_distinct_count_is_exact_for_unions_of_dense_sparse_and_boundary_ids(spark):
    rng = random.Random(1)
    boundary_ids = [0, 1, -1, 32767, 32768, -32768, -32769, 2**63 - 1, -(2**63)]
    groups = {
        "dense": [*range(-400, 700), *range(2**63 - 300, 2**63), 5, 5],
        "sparse": [*range(-1000, 1000, 37), *boundary_ids],
        "scattered": [
            *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
            *boundary_ids,
            None,
        ],
    }
    rows = [(name, value) for name, ids in groups.items() for value in ids]
    id_sets = materialize(
        build_id_sets(spark.createDataFrame(rows, "name string, id bigint"), ["name"])
    )
    assert (
        collect_sorted(id_sets.where("bitmap IS NOT NULL"), "name") == [("dense",)] * 3
    )
    for size in (1, 2, 3):
        for names in itertools.combinations(groups, size):
            expected = {value for name in names for value in groups[name]} - {None}
            selected_sets = id_sets.where(id_sets.name.isin(*names))
            assert collect_sorted(count_distinct_ids(selected_sets, [])) == [
                (len(expected),)
            ]


def test_slices_deduplicate_bugs_across_members_without_rereading_facts(
    spark, tmp_path
):
    facts = [
        make_fact(1, 1, 20250106, 20250112, severity_id=1, reporter_id=4, project_id=1),
        make_fact(2, 1, 20250113, severity_id=2, reporter_id=4),
        make_fact(3, 2, 20250113, severity_id=3, date_submitted_id=20240230),
    ]
    ratings = [
        ("severity", n, name) for n, name in enumerate(["Major", "crash ", "minor"], 1)
    ]
    tables = {"fact_bug": facts, "dim_rating": ratings, "dim_project": [(1, "App")]}
    exact_slice_counts(spark, write_tables(tmp_path / "data", **tables), str(tmp_path))

    slices = {
        "bad": {"severity_name": ["MAJOR", "crash"]},
        "old": {"submit_year": 1900},
    }
    slices["none"] = {"severity_name": "crash", "project_name": "app"}
    assert collect_sorted(
        exact_slice_counts(spark, "nowhere", str(tmp_path), slices, refresh=False)
    ) == [
        ("bad", None, 2, 1, 1, 1),
        ("bad", "app", 1, 1, None, 1),
        ("bad", "unknown", 1, 1, 1, 1),
        ("none", None, None, None, None, None),
        ("old", None, 3, 2, 2, 1),
        ("old", "app", 1, 1, None, 1),
        ("old", "unknown", 2, 2, 2, 1),
    ]


def test_custom_grain_and_counts_match_direct_aggregation(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    group_cols = ["os_family"]
    counts = {"open_bugs": m.OPEN_BUGS}
    where = {"priority_name": other_than("low")}
    summaries = build_slice_summaries(star, ["os_family", "priority_name"], counts)
    actual = count_slices(summaries, {"some": where}, group_cols, TOTAL, list(counts))
    expected = summarize(
        star, {"rows": m.HISTORY_ROWS} | counts, group_cols, where, subtotals=TOTAL
    )
    assert collect_sorted(actual.drop("slice_name")) == collect_sorted(expected)
    with pytest.raises(ValueError, match="not kept by status_name"):
        count_slices(summaries, {"new": {"status_name": "new"}})
    with pytest.raises(ValueError, match="not a distinct count"):
        build_slice_summaries(star, counts={"rate": m.CORRECTION_RATE})


def test_union_scales_partitions_with_id_count_and_shuffles_no_partial_bitmaps(
    spark, monkeypatch, capsys
):
    def get_partition_count(num_chunks):
        ids_df = spark.range(0, num_chunks * 32768, 64).selectExpr(
            "id % 5 AS name", "id"
        )
        count_df = count_distinct_ids(materialize(build_id_sets(ids_df, ["name"])), [])
        count_df.explain()
        plan_text = capsys.readouterr().out
        assert not re.search(r"Exchange.*\n.*partial_bitmap", plan_text)
        assert collect_sorted(count_df) == [(num_chunks * 512,)]
        return int(re.search(r"hashpartitioning\(chunk#\w+, (\d+)\)", plan_text)[1])

    monkeypatch.setattr("bugmart.operators.id_sets.TASK_BYTES", 75_000)
    assert get_partition_count(12) >= 3 * get_partition_count(3)

"""Tests for sketch error bounds and model performance on held-out bugs."""

from __future__ import annotations

import bisect
import itertools
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, nullifzero, trunc

from bugmart.functions.text import MISSING_MARKERS
from bugmart.operators.learning import predict_probability, predict_text_class
from bugmart.plans.insights import predictions, sketches
from bugmart.sources.tables import read_star
from tests.builders import make_fact, read_table_rows, write_tables
from tests.comparing import assert_same_rows, collect_sorted

MODELS = [
    predictions.predict_fix,
    predictions.predict_resolution_days,
    predictions.suggest_category,
]


@pytest.fixture(params=["sf0.1", "awkward_dir"])
def data_dir(request, data_root):
    is_fixture = request.param.endswith("_dir")
    return (
        request.getfixturevalue(request.param)
        if is_fixture
        else str(data_root / request.param)
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = collect_sorted(
        read_star(spark, data_dir)
        .select("started_on", "project_id", "bug_id", "reporter_id")
        .dropna()
        .cube(trunc("started_on", "month"), "project_id")
        .agg(
            F.count("*"),
            count_distinct("bug_id"),
            count_distinct(nullifzero("reporter_id")),
        )
    )
    estimates = collect_sorted(sketches.approx_distinct_rollup(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for estimate, exact in zip(estimates, exact_counts):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_sketches_handle_empty_input(spark, empty_dir):
    assert collect_sorted(sketches.approx_distinct_rollup(spark, empty_dir)) == [
        (None, None, 0, 0, 0)
    ]
    assert sketches.approx_backlog_age_quantiles(spark, empty_dir).isEmpty()
    assert sketches.approx_frequent_users(spark, empty_dir).isEmpty()


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    ages_by_day = {}
    facts_df = read_star(spark, data_dir).select(
        "started_on", "submitted_on", "is_resolved"
    )
    for started_on, submitted_on, _ in (
        facts_df.where("NOT is_resolved").dropna().collect()
    ):
        ages_by_day.setdefault(started_on, []).append((started_on - submitted_on).days)

    estimates = collect_sorted(sketches.approx_backlog_age_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(ages_by_day[day])) for day in ages_by_day
    )
    for day, count, *quantiles in estimates:
        sorted_ages = sorted(ages_by_day[day])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_ages
            assert (
                bisect.bisect_left(sorted_ages, value)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(sorted_ages, value)
                >= (probability - 0.005) * count - 1
            )


def test_frequent_users_are_reported_and_rare_users_are_excluded(spark, data_dir):
    rows = read_table_rows(data_dir, "dump_rows")
    frequent_users_df = sketches.approx_frequent_users(spark, data_dir)
    for role in ("reporter", "assigned_to"):
        names = (
            row[role] for row in rows if row[role] and row[role] not in MISSING_MARKERS
        )
        counts = Counter(name.lower().rstrip(" ") for name in names)
        del counts["unknown"]
        total = counts.total()
        estimates = {
            row.user_name: row
            for row in frequent_users_df.collect()
            if row.user_role == role
        }
        assert {
            name for name, count in counts.items() if count >= 0.005 * total
        } <= set(estimates)
        for name, row in estimates.items():
            assert counts[name] >= 0.004 * total and row.role_rows == total
            assert abs(row.approx_rows - counts[name]) <= max(0.001 * total, 1)


def test_frequent_users_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    name_expr = "CASE WHEN id < 1500 THEN 'often' WHEN id < 2699 THEN 'seldom' ELSE string(id) END"
    df = spark.range(300_000, numPartitions=4).selectExpr(f"{name_expr} AS reporter")
    df.write.parquet(str(tmp_path / "dump_rows.parquet"))
    (actual,) = sketches.approx_frequent_users(spark, str(tmp_path)).collect()
    assert tuple(actual) == ("reporter", "often", pytest.approx(1500, abs=300), 300_000)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fix_model_meets_auc_threshold_on_held_out_bugs(spark, data_root, scale):
    bugs = predictions.predict_fix(spark, str(data_root / scale)).toArrow().to_pandas()
    assert bugs.fix_probability.between(0, 1).all() and bugs.bug_id.is_unique
    held_out = bugs[bugs.is_test].dropna()
    positive_ranks = held_out.fix_probability.rank()[held_out.was_fixed.astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(held_out) - len(positive_ranks)
    )
    assert auc >= 0.65


@pytest.mark.parametrize(("scale", "relative_error"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_resolution_days_model_beats_median_baseline(
    spark, data_root, scale, relative_error
):
    bugs = predictions.predict_resolution_days(spark, str(data_root / scale)).collect()
    assert all(1 <= bug.predicted_days < math.inf for bug in bugs)
    labeled_bugs = [bug for bug in bugs if bug.actual_days]
    median = statistics.median(
        bug.actual_days for bug in labeled_bugs if not bug.is_test
    )
    held_out = [bug for bug in labeled_bugs if bug.is_test]
    error = sum(abs(math.log(bug.predicted_days / bug.actual_days)) for bug in held_out)
    assert error < relative_error * sum(
        abs(math.log(median / bug.actual_days)) for bug in held_out
    )


def test_category_model_meets_accuracy_threshold_on_held_out_bugs(spark, sample_dir):
    bugs = predictions.suggest_category(spark, sample_dir).collect()
    training_categories = {bug.category_id for bug in bugs if not bug.is_test} - {0}
    assert {bug.suggested_category_id for bug in bugs} <= training_categories
    held_out = [bug for bug in bugs if bug.is_test and bug.category_id]
    assert (
        statistics.mean(
            bug.suggested_category_id == bug.category_id for bug in held_out
        )
        > 0.5
    )


def test_text_classifier_uses_rare_words_in_large_vocabulary(spark):
    words = " ".join(map("".join, itertools.product("abcdefghijklmnopq", repeat=4)))
    rows = [
        (words, 1),
        (words, 1),
        (words, 1),
        (words, 2),
        (f"{words} zebra", 2),
        (words, 2),
    ]
    rows += [("", 1), ("Zebra", None), ("unseen", None)]
    df = spark.createDataFrame(rows, "summary string, known long")
    predicted_df = predict_text_class(df, df.known, "summary", "class").where(
        "known IS NULL"
    )
    assert collect_sorted(predicted_df, "summary", "class") == [
        ("Zebra", 2),
        ("unseen", 1),
    ]


@pytest.mark.parametrize("model", MODELS)
def test_predictions_ignore_held_out_labels_and_letter_case(
    spark, awkward_dir, tmp_path, model
):
    label = (
        {"category_id": 2}
        if model is predictions.suggest_category
        else {"resolution_id": 4}
    )
    facts = [
        (
            row | label | {"summary": row["summary"].swapcase()}
            if row["bug_id"] % 5 == 0
            else row
        )
        for row in read_table_rows(awkward_dir, "fact_bug")
    ]
    statuses = read_table_rows(awkward_dir, "dim_status")
    relabeled_dir = write_tables(tmp_path, fact_bug=facts, dim_status=statuses)
    before_df, after_df = (
        model(spark, folder) for folder in (awkward_dir, relabeled_dir)
    )
    assert_same_rows(
        *(collect_sorted(df, "bug_id", df.columns[-1]) for df in (before_df, after_df))
    )


@pytest.mark.parametrize(
    ("bug_ids", "expected"),
    [([5, 10], [0.5, 1.0, None]), ([1, 2, 5], [1.0, 3.0, 7])],
    ids=["nothing_to_learn_from", "a_single_outcome"],
)
def test_models_handle_degenerate_training_sets(spark, tmp_path, bug_ids, expected):
    values = {
        "date_submitted_id": 20250101,
        "date_updated_id": 20250104,
        "summary": "404",
    }
    facts = [
        make_fact(n, n, 20250106, resolution_id=1, category_id=7, **values)
        for n in bug_ids
    ]
    data_dir = write_tables(tmp_path, fact_bug=facts, dim_status=[(1, "fixed")])
    for model, value in zip(MODELS, expected):
        predicted = [row[-1] for row in model(spark, data_dir).collect()]
        assert predicted == pytest.approx([value] * len(bug_ids))


def test_predict_probability_works_after_observation_in_same_session(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = spark.range(200).selectExpr("id % 2 AS kind")
    scored_df = predict_probability(df, col("kind") == 1, ["kind"], "chance")
    (_, low), (_, high) = collect_sorted(scored_df.distinct())
    assert 0 < low < 0.5 < high < 1

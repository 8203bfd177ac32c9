"""Small test cases with expected results computed by hand, independently of the jobs' SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from bugmart.plans.history.backlog import weekly_backlog
from bugmart.plans.history.lifecycle import reopen_episodes, time_in_status
from bugmart.plans.ingest.profiles import snapshot_drift
from bugmart.plans.ingest.snapshots import load_metrics, preview_amendments
from bugmart.plans.insights.forecasts import backlog_projection, forecast_weekly_reports
from bugmart.plans.insights.predictions import predict_fix, predict_resolution_days
from bugmart.plans.reports.exploration import slice_and_dice_cube
from bugmart.plans.reports.resolution_times import (
    cohort_fix_rates,
    resolution_survival_curve,
)
from tests.builders import make_fact, raw_row, write_tables
from tests.comparing import assert_same_rows, collect_sorted

STATES = [
    "Unknown",
    "New",
    "closed",
    "open",
    "Fixed ",
    "won't fix",
    "duplicate",
    "reopened",
]
NEW, CLOSED, OPEN, FIXED, WONT_FIX, DUPLICATE, REOPENED = range(1, len(STATES))


def march(day):
    """Return a date in March 2025. Mondays fall on the 3rd, 10th, 17th, 24th and 31st."""
    return dt.date(2025, 3, day)


@pytest.fixture
def folder(tmp_path):
    def write_with_dimensions(**tables):
        dimensions = {
            "dim_status": list(enumerate(STATES)),
            "dim_project": [(1, "App"), (2, "Lib")],
        }
        return write_tables(tmp_path, **dimensions, **tables)

    return write_with_dimensions


@pytest.fixture
def history(folder):
    """Write a bug history with no load on the 17th and bug 2 loaded twice on the 10th."""
    versions = [
        (1, 3, 1, NEW, OPEN, 0),
        (1, 10, 1, CLOSED, FIXED, 7),
        (1, 24, 1, CLOSED, WONT_FIX, 8),
        (1, 31, 1, NEW, REOPENED, 8),
        (2, 3, 1, NEW, OPEN, 0),
        (2, 10, 1, CLOSED, FIXED, 0),
        (2, 10, 1, NEW, OPEN, 0),
        (3, 10, 1, CLOSED, FIXED, 7),
        (3, 24, 2, NEW, DUPLICATE, 0),
        (3, 31, 2, CLOSED, FIXED, 0),
    ]
    columns = ("project_id", "status_id", "resolution_id", "assignee_id")
    return folder(
        fact_bug=[
            make_fact(
                fact_key, bug_id, 20250300 + day, **dict(zip(columns, dimension_keys))
            )
            for fact_key, (bug_id, day, *dimension_keys) in enumerate(versions)
        ]
    )


def test_weekly_backlog_forward_fills_weeks_without_a_load(spark, history):
    assert collect_sorted(weekly_backlog(spark, history)) == [
        (march(3), "app", 2, 2, 2),
        (march(10), "app", 3, 1, 1),
        (march(17), "app", 3, 1, 1),
        (march(24), "app", 2, 1, 1),
        (march(24), "lib", 1, 1, 1),
        (march(31), "app", 2, 2, 1),
        (march(31), "lib", 1, 0, 0),
    ]


def test_reopen_episodes_cover_entire_preceding_resolved_period(spark, history):
    assert collect_sorted(reopen_episodes(spark, history)) == [
        (1, march(31), "won't fix", 8, march(10), None),
        (3, march(24), "fixed", 7, march(10), march(31)),
    ]


def test_status_intervals_span_missing_weeks_and_last_extends_to_latest_load(
    spark, history
):
    assert collect_sorted(time_in_status(spark, history)) == [
        (1, 1, "new", march(3), march(10), 7),
        (1, 2, "closed", march(10), march(31), 21),
        (1, 3, "new", march(31), None, 0),
        (2, 1, "new", march(3), None, 28),
        (3, 1, "closed", march(10), march(24), 14),
        (3, 2, "new", march(24), march(31), 7),
        (3, 3, "closed", march(31), None, 0),
    ]


def test_backlog_projection_uses_weekly_transition_rates_per_project(spark, history):
    # Project 1 closes half of its new bugs and reopens all closed ones; project 2 only closes bugs.
    expected = [
        row
        for week in range(1, 13)
        for row in [
            (1, week, "new", 4 / 3 + 2 / 3 * (-0.5) ** week),
            (1, week, "closed", 2 / 3 - 2 / 3 * (-0.5) ** week),
            (2, week, "new", 0.0),
            (2, week, "closed", 1.0),
        ]
    ]
    assert_same_rows(backlog_projection(spark, history).collect(), expected)


@pytest.fixture
def outcomes(folder):
    """Write bugs loaded on the 31st, each given as (resolution, day submitted, day updated)."""
    bugs = [
        (FIXED, 1, 1),
        (FIXED, 1, 5),
        (WONT_FIX, 2, 6),
        (FIXED, 1, 21),
        (OPEN, 29, 30),
        (DUPLICATE, 1, 2),
        (FIXED, 9, 8),
    ]
    return folder(
        fact_bug=[
            make_fact(n, n, 20250331, resolution_id=resolution)
            | {
                "date_submitted_id": 20250300 + submitted,
                "date_updated_id": 20250300 + updated,
            }
            for n, (resolution, submitted, updated) in enumerate(bugs)
        ]
    )


def test_survival_curve_right_censors_open_bugs(spark, outcomes):
    expected = [
        ("unknown", 0, 6, 1, 5 / 6),
        ("unknown", 4, 4, 2, 5 / 12),
        ("unknown", 20, 2, 1, 5 / 24),
    ]
    assert_same_rows(resolution_survival_curve(spark, outcomes).collect(), expected)


def test_training_labels_match_bug_outcomes(spark, outcomes):
    was_fixed = dict(
        collect_sorted(predict_fix(spark, outcomes), "bug_id", "was_fixed")
    )
    assert list(was_fixed.values()) == [True, True, False, True, None, False, True]
    actual_days = dict(
        collect_sorted(
            predict_resolution_days(spark, outcomes), "bug_id", "actual_days"
        )
    )
    assert list(actual_days.values()) == [1, 4, None, 20, None, None, None]


def test_load_metrics_account_for_every_raw_row(spark, folder):
    first_snapshot = [raw_row(bug_id, "2025-03-10") for bug_id in (1, 1, 2, 3, 4, None)]
    rows = [
        *first_snapshot,
        raw_row(4, "2025-03-10", os="BeOS"),
        raw_row(9, "2025-02-30"),
    ]
    rows += [raw_row(3, "2025-03-17"), raw_row(4, "2025-03-17")]
    data_dir = folder(
        dump_rows=rows, fact_bug=[make_fact(1, 1, 20250303), make_fact(2, 2, 20250310)]
    )
    assert collect_sorted(load_metrics(spark, data_dir)) == [
        (None, 1, 1, 0, 0, 0, 0, 0),
        (march(10), 7, 3, 1, 3, 1, 1, 1),
        (march(17), 2, 0, 0, 2, 1, 0, 1),
    ]


def test_cohort_fix_rates_include_last_day_of_window(spark, folder):
    bugs = [
        (20250308, FIXED),
        (20250309, FIXED),
        (20250530, FIXED),
        (20250302, WONT_FIX),
    ]
    facts = [
        make_fact(
            n,
            n,
            20250602,
            date_submitted_id=20250301,
            date_updated_id=date_id,
            resolution_id=resolution,
        )
        for n, (date_id, resolution) in enumerate(bugs)
    ]
    rates_df = cohort_fix_rates(
        spark, folder(fact_bug=[*facts, make_fact(9, 9, 20250602)])
    )
    assert collect_sorted(rates_df) == [(march(1), 4, 0.25, 0.5, 0.75)]


def test_declining_forecast_excludes_incomplete_week_and_clamps_at_zero(spark, folder):
    days = [3] * 5 + [16] * 3 + [17] * 9
    facts = [
        make_fact(n, n, 20250317, project_id=1, date_submitted_id=20250300 + day)
        for n, day in enumerate(days)
    ]
    forecast_df = forecast_weekly_reports(
        spark, folder(fact_bug=facts), past_weeks=2, coming_weeks=2
    )
    assert collect_sorted(forecast_df) == [
        ("app", march(17), 1, -2),
        ("app", march(24), 0, -2),
    ]


def test_snapshot_drift_is_total_variation_distance(spark, folder):
    priorities = {"2025-03-03": "AAAB", "2025-03-17": "ABBC"}
    rows = [
        raw_row(n, day, priority=priority)
        for day in priorities
        for n, priority in enumerate(priorities[day])
    ]
    drift_df = snapshot_drift(spark, folder(dump_rows=rows)).where("drift > 0")
    assert collect_sorted(drift_df, "previous_date", "drift", "new_values") == [
        (march(3), 0.5, 1)
    ]


def test_amendment_preview_ignores_formatting_changes_and_other_snapshots(
    spark, folder
):
    null_fields = dict.fromkeys(["reporter", "date_submitted", "updated", "resolution"])
    rows = [
        raw_row(1, day, project="APP ", **null_fields)
        for day in ("2025-03-03", "2025-03-10")
    ]
    existing_facts = [make_fact(1, 1, 20250303, project_id=1, status_id=CLOSED)]
    assert collect_sorted(
        preview_amendments(spark, folder(fact_bug=existing_facts, dump_rows=rows))
    ) == [
        (march(3), 1, "status_name", "closed", "new"),
        (march(3), 1, "summary", "Stored", "Crash"),
    ]


def test_cube_rollups_count_distinct_bugs(spark, folder):
    facts = [
        make_fact(n, bug_id, 20250303, project_id=n % 2 + 1)
        for n, bug_id in enumerate([1, 1, 2])
    ]
    cube_df = slice_and_dice_cube(spark, folder(fact_bug=facts))
    cells = collect_sorted(cube_df, "project_name", "current_bugs")
    assert cells == [(None, 2)] * 8 + [("app", 2)] * 8 + [("lib", 1)] * 8

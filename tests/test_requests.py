"""Tests for ad hoc reports: groupings, user-supplied filters, cards and drill-through."""

from __future__ import annotations

from dataclasses import replace

import pytest

from bugmart.model import measures as m
from bugmart.model.summarize import get_contributing_facts, summarize
from bugmart.plans.reports.headlines import all_measures_by_year, kpi_scorecard
from bugmart.plans.reports.requests import (
    ad_hoc_measure_query,
    drill_through,
    measure_movement,
    sliced_report_cards,
)
from bugmart.sources.tables import read_star
from tests.builders import make_fact, write_tables
from tests.comparing import collect_sorted


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Bug 1 was fixed in two days, bug 2 has two current rows, and bug 3 has missing dates."""
    dates = {"date_submitted_id": 20250301, "date_updated_id": 20250303}
    app_keys = {"project_id": 1, "os_id": 1, "category_id": 1, **dates}
    facts = [
        make_fact(1, 1, 20250303, 20250309, status_id=1, **app_keys),
        make_fact(2, 1, 20250310, resolution_id=2, assignee_id=1, **app_keys),
        make_fact(3, 2, 20250303, resolution_id=2, **app_keys),
        make_fact(4, 2, 20250310, status_id=1, **app_keys),
        make_fact(
            5, 3, 20250310, resolution_id=2, project_id=2, os_id=2, category_id=2
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("requests"),
        fact_bug=facts,
        dim_project=[(1, "Vélo App"), (2, "Lib")],
        dim_status=[(1, "new"), (2, "fixed")],
        dim_user=[(1, "Ann")],
        dim_os=[(1, "PC", "Debian", "12"), (2, "PC", "Windows", "11")],
        dim_category=[(1, "ui"), (2, "core")],
    )


@pytest.mark.parametrize(
    ("where", "bugs"),
    [
        ({"project_name": "Vélo App"}, 2),
        ({"project_name": ["VÉLO APP  ", "no such project"]}, 2),
        ({"project_name": ["Velo App", " Lib"]}, None),
        ({"project_name": {"not": ["vÉlo app"]}}, 1),
        ({"project_name": []}, None),
        ({"os_family": ["Linux", "WINDOWS"], "os_version": 11}, 1),
        ({"user_name": "ANN"}, 1),
    ],
)
def test_filters_ignore_case_and_trailing_spaces(spark, data_dir, where, bugs):
    report = ad_hoc_measure_query(
        spark, data_dir, ["current_bugs"], [], where, drill={}
    )
    assert collect_sorted(report) == [(bugs,)]


def test_drill_down_can_overlap_grouping_columns(spark, data_dir):
    assert collect_sorted(
        ad_hoc_measure_query(spark, data_dir, ["all_bugs"], ["cal_year"])
    ) == [(1900, 3)]
    report = ad_hoc_measure_query(
        spark, data_dir, ["all_bugs"], ["os_name"] * 2, drill={"os": 2}
    )
    assert collect_sorted(report) == [
        ("debian", None, 2),
        ("debian", "pc", 2),
        ("windows", None, 1),
        ("windows", "pc", 1),
    ]


def test_cards_combine_with_numeric_measures_even_when_grouped_by_card_attribute(
    spark, data_dir
):
    measure_names = ["top_os", "history_rows", "top_developer", "top_category"]
    top_developer = "Ann : 1 bugs (2.0 d/bug)"
    assert collect_sorted(
        ad_hoc_measure_query(spark, data_dir, measure_names, [], drill={"os": 2})
    ) == [
        (None, None, "debian", 5, top_developer, "ui"),
        ("pc", None, "debian", 5, top_developer, "ui"),
        ("pc", "debian", "debian", 4, top_developer, "ui"),
        ("pc", "windows", "windows", 1, "Aucune donnée", "core"),
    ]
    no_match_filter = {"project_name": "none"}
    cards_df = ad_hoc_measure_query(
        spark, data_dir, ["top_os", "top_developer"], [], no_match_filter, {}
    )
    assert collect_sorted(cards_df) == [(None, "Aucune donnée")]


def test_kpis_deduplicate_current_rows_in_every_report(spark, data_dir):
    kpi_names = [name for name in m.BY_NAME if name.startswith("kpi_")]
    expected = pytest.approx((3, 2, 1, 200 / 3, 2.0, 100 / 3))
    assert collect_sorted(kpi_scorecard(spark, data_dir))[0][1:] == expected
    assert (
        collect_sorted(all_measures_by_year(spark, data_dir), *kpi_names)
        == [expected] * 2
    )
    assert collect_sorted(
        ad_hoc_measure_query(spark, data_dir, kpi_names, [], drill={})
    ) == [expected]
    movement_df = measure_movement(
        spark, data_dir, "2025-03-05", ["kpi_total", "kpi_fixed"], by=[]
    )
    assert collect_sorted(movement_df) == [(2, 3, 1, 1, 2, 1)]


@pytest.mark.parametrize(
    ("measure", "keys"),
    [
        ("avg_resolution_days", [2, 3]),
        ("kpi_resolution_days", [2]),
        ("kpi_total", [2, 4, 5]),
        ("history_rows", [1, 2, 3, 4, 5]),
        ("top_developer", [2]),
    ],
)
def test_drill_through_returns_only_contributing_rows(spark, data_dir, measure, keys):
    detail_df = drill_through(spark, data_dir, measure)
    assert [key for (key,) in collect_sorted(detail_df, "bug_fact_key")] == keys


@pytest.mark.parametrize("name", m.BY_NAME)
def test_contributing_facts_reproduce_measure_value(spark, data_dir, name):
    star = read_star(spark, data_dir)
    measures = {name: m.BY_NAME[name]}
    filtered_star = replace(star, facts=get_contributing_facts(star, measures[name]))
    assert collect_sorted(summarize(filtered_star, measures)) == collect_sorted(
        summarize(star, measures)
    )


def test_measure_movement_reports_previous_and_current_card_values(spark, data_dir):
    movement_df = measure_movement(
        spark, data_dir, "2025-03-05", ["top_os", "current_bugs"]
    )
    assert collect_sorted(movement_df) == [
        (None, "debian", "debian", False, 2, 3, 1),
        ("lib", None, "windows", True, None, 1, 1),
        ("vélo app", "debian", "debian", False, 2, 2, 0),
    ]


def test_sliced_cards_use_only_facts_in_their_group(spark, data_dir):
    where = {"category_name": ["UI ", "core"], "resolution_name": "Fixed"}
    assert collect_sorted(
        sliced_report_cards(spark, data_dir, by=["project_name"], where=where)
    ) == [
        (None, 3, 3, 3, 1.0, 2.0, "Ann : 1 bugs (2.0 d/bug)", "debian", "ui"),
        ("lib", 1, 1, 1, 1.0, None, "Aucune donnée", "windows", "core"),
        ("vélo app", 2, 2, 2, 1.0, 2.0, "Ann : 1 bugs (2.0 d/bug)", "debian", "ui"),
    ]

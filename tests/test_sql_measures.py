"""Tests for measures published as SQL functions and queried from a separate session."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from bugmart.model import cards
from bugmart.model.sql_measures import FIGURES, publish_measures
from bugmart.sources.tables import register_star_tables, read_star
from tests.comparing import assert_same_rows
from tests.plans import get_operators_above_scans


def create_session_for_database(spark, database):
    session = spark.newSession()
    session.sql(f"USE {database}")
    return session


@pytest.fixture(scope="module")
def client(spark, awkward_dir):
    register_star_tables(spark, awkward_dir, "asked")
    publish_measures(spark, "asked")
    return create_session_for_database(spark, "asked")


def test_each_sql_function_matches_its_measure(spark, client, awkward_dir):
    star = read_star(spark, awkward_dir)
    expected = cards.report(
        star, FIGURES, ["severity_name"], where={"cal_year": 2025}
    ).collect()
    assert expected
    for name in FIGURES:
        result_df = client.sql(f"SELECT member, value FROM {name}(2025, 'severity')")
        assert_same_rows(
            result_df.collect(), [(row.severity_name, row[name]) for row in expected]
        )


def test_query_scans_facts_once_and_only_required_dimensions(client):
    result_df = client.sql("SELECT * FROM open_bugs(grouped_by => 'project')")
    expected = {
        "fact_bug": 1,
        "dim_project": 1,
        "dim_status": 1,
        "dim_calendar": 0,
        "dim_rating": 0,
    }
    assert {
        name: len(get_operators_above_scans(result_df, name)) for name in expected
    } == expected


def test_unknown_grouping_raises(client):
    with pytest.raises(PySparkException, match="no such grouping"):
        client.sql("SELECT * FROM open_bugs(2025, 'colour')").collect()


def test_registration_rejects_database_used_by_other_tables(spark, client, empty_dir):
    with pytest.raises(ValueError, match="already in use"):
        register_star_tables(spark, empty_dir, "asked")


def test_measure_that_overrides_grouping_is_rejected_before_any_change(spark, client):
    with pytest.raises(ValueError, match="its own group"):
        publish_measures(spark, "asked", groupings={"outcome": "resolution_name"})
    assert client.table("asked.published_measures").count() == len(FIGURES)

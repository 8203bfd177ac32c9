"""Tests for how bucketing, clustering and Bloom filters affect load shuffles and query scans."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from bugmart.model.measures import HISTORY_ROWS
from bugmart.model.sql_measures import publish_measures
from bugmart.operators import sizing
from bugmart.operators.staging import stage_rows
from bugmart.operators.versioning import backfill
from bugmart.plans.loads.storage import reorganize_fact_storage
from bugmart.schema import CALENDAR, FACT_TYPES, NAME_KEYS
from bugmart.sources import layout
from bugmart.sources.revisions import read_published
from bugmart.sources.tables import read_star
from bugmart.sources.warehouse import Warehouse
from tests.builders import make_df, raw_row, write_tables
from tests.comparing import collect_sorted
from tests.plans import count_scanned_rows, get_operators_above_scans

VALIDITY_COLUMNS = ("bug_id", "start_date_id", "end_date_id", "is_current")
FACT_COUNT = 200_000


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 10)


@pytest.fixture
def writes(monkeypatch):
    """Record, for each fact write, the plan operators above each scan of the stored facts."""
    captured = []
    original_write = layout.write_clustered

    def spy_write(df, *args, **kwargs):
        captured.append(get_operators_above_scans(df, "fact_bug_revisions"))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(layout, "write_clustered", spy_write)
    return captured


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write twenty years of synthetic facts with bug IDs uncorrelated with submission dates."""
    folder = tmp_path_factory.mktemp("large")
    facts_df = spark.range(FACT_COUNT).selectExpr(
        "id AS bug_fact_key",
        "id * 7919 % 100000 AS bug_id",
        "20250106L AS start_date_id",
        "bigint(NULL) AS end_date_id",
        "true AS is_current",
        "string(id) AS summary",
        "(2006 + pmod(hash(id), 20)) * 10000L + 101 + id % 28 AS date_submitted_id",
        *(f"0L AS {key}" for key in ("date_updated_id", *NAME_KEYS)),
    )
    return write_tables(folder, fact_bug=facts_df.toArrow().to_pylist())


def week(month_day, bug_ids=range(40)):
    return [raw_row(bug_id, f"2025-{month_day}") for bug_id in bug_ids]


def assert_matches_backfill(warehouse, rows):
    expected_df = backfill(stage_rows(make_df(warehouse.spark, "dump_rows", rows)))
    assert collect_sorted(warehouse.facts(), *VALIDITY_COLUMNS) == collect_sorted(
        expected_df, *VALIDITY_COLUMNS
    )
    assert (
        len(set(collect_sorted(warehouse.facts(), "bug_fact_key")))
        == expected_df.count()
    )


def is_shuffled(scans):
    return any("Exchange" in operator for operators in scans for operator in operators)


def count_files_per_bucket(facts_df):
    paths = facts_df.inputFiles()
    return Counter(
        re.search(r"period=(\d+)/.*_(\d+)\.c\d+", path).groups() for path in paths
    )


@pytest.mark.parametrize(("group_rows", "is_narrow"), [(100_000, True), (5_000, False)])
def test_scan_parallelism_is_limited_by_row_group_count(
    spark, settings, monkeypatch, tmp_path, group_rows, is_narrow
):
    monkeypatch.setattr(sizing, "_LEAST_TASK_BYTES", 50_000)
    settings({"spark.sql.files.maxPartitionBytes": "50000"})
    path = str(tmp_path / "numbers.parquet")
    pq.write_table(spark.range(100_000).toArrow(), path, row_group_size=group_rows)
    assert sizing.scan_fits_task_limit(spark.read.parquet(path), 2) == is_narrow
    assert not sizing.scan_fits_task_limit(spark.read.parquet(path).limit(0), 0)


def test_year_and_bug_filters_prune_scan_of_reorganized_table(
    spark, large_dir, tmp_path
):
    results_df = reorganize_fact_storage(
        spark, large_dir, str(tmp_path), year=2015, bug_id=50_000
    )
    facts_df = read_star(spark, large_dir).facts
    conditions = {"year": "date_submitted_id div 10000 = 2015", "bug": "bug_id = 50000"}
    for request, condition in conditions.items():
        actual_df = results_df.where(col("request") == request).select(*FACT_TYPES)
        assert (
            collect_sorted(actual_df) == collect_sorted(facts_df.where(condition)) != []
        )
        assert (
            count_scanned_rows(actual_df)
            < FACT_COUNT * {"year": 0.2, "bug": 0.05}[request]
        )

    # Without bucket metadata, a reader can only use the Bloom filters to skip data.
    published_df = read_published(spark, "fact_bug", str(tmp_path))
    assert count_scanned_rows(published_df.where(conditions["bug"])) < FACT_COUNT * 0.1
    assert count_scanned_rows(facts_df.where(conditions["bug"])) == FACT_COUNT


def test_sql_year_argument_prunes_scan(spark, large_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "pruned").create(
        read_star(spark, large_dir)
    )
    calendar_row = (20150101, dt.date(2015, 1, 1), 1, 1, 2015)
    warehouse.add_members(CALENDAR, make_df(spark, "dim_calendar", [calendar_row]))
    publish_measures(spark, "pruned", {"versions": HISTORY_ROWS})
    client_session = spark.newSession()
    client_session.sql("USE pruned")
    result_df = client_session.sql("SELECT value FROM versions(2015)")
    assert count_scanned_rows(result_df) < FACT_COUNT * 0.2
    assert (
        result_df.first().value
        == warehouse.facts().where("date_submitted_id = 20150101").count()
    )


def test_year_and_bug_filters_prune_scan_of_new_warehouse(spark, large_dir, tmp_path):
    facts_df = (
        Warehouse(spark, str(tmp_path))
        .create(read_star(spark, large_dir))
        .table("fact_bug")
    )
    year_df = facts_df.where("date_submitted_id BETWEEN 20150101 AND 20151231")
    assert count_scanned_rows(year_df) < FACT_COUNT * 0.2
    assert count_scanned_rows(facts_df.where("bug_id = 50000")) < FACT_COUNT * 0.1

"""Tests for warehouse loading: database ownership, dashboard publishing, reruns and failures."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from bugmart.plans.history.integrity import audit_history_intervals, check_foreign_keys
from bugmart.plans.loads.publishing import load_and_publish_dashboards
from bugmart.schema import FACT_TABLE, USER, WAREHOUSE_TYPES
from bugmart.sources.tables import read_star, read_table
from bugmart.sources.warehouse import Warehouse
from tests.builders import raw_row, write_tables
from tests.comparing import collect_sorted

VALIDITY_COLUMNS = ("bug_id", "start_date_id", "end_date_id", "is_current")


def collect_warehouse_tables(warehouse):
    return {name: collect_sorted(warehouse.table(name)) for name in WAREHOUSE_TYPES}


def test_database_is_bound_to_one_warehouse_location(spark, awkward_dir, tmp_path):
    location = str(tmp_path / "our warehouse")
    Warehouse(spark, location, "ours").create(read_star(spark, awkward_dir))
    for action in (Warehouse.create, Warehouse.drop):
        with pytest.raises(ValueError, match="already in use"):
            action(Warehouse(spark, str(tmp_path / "another"), "ours"))
    assert not spark.table("ours.fact_bug").isEmpty()

    Warehouse(spark, location).drop().create()
    reopened = Warehouse(spark, location, "ours").create()
    assert reopened.table(FACT_TABLE).isEmpty()
    assert collect_sorted(reopened.table(USER.table)) == [(0, "Unknown")]


def test_dashboards_are_published_only_after_successful_load(spark, tmp_path):
    rows = [
        raw_row(1, assigned_to="ANN ", resolution="fixed"),
        raw_row(2, assigned_to="Zoe"),
    ]
    data_dir = write_tables(tmp_path / "data", dump_rows=rows, dim_user=[(4, "Ann")])
    output_dirs = [str(tmp_path / name) for name in ("warehouse", "reports")]
    metrics = collect_sorted(load_and_publish_dashboards(spark, data_dir, *output_dirs))
    assert {
        ("dashboard_general_activity", "9", None, "correction_rate", 0.5, None),
        ("dashboard_general_activity", None, None, "open_bugs", 1.0, None),
        ("dashboard_developer_performance", "ann", 4, "avg_resolution_days", 1.0, None),
        ("dashboard_developer_performance", "zoe", None, "resolved_bugs", None, None),
        (
            "dashboard_functional_analysis",
            "unknown",
            None,
            "top_severities",
            None,
            "unknown",
        ),
    } < set(metrics)
    assert len(metrics) == 2 * 6 + 2 * 4 + 6 + 6 + 2 * 4
    assert (
        collect_sorted(load_and_publish_dashboards(spark, data_dir, *output_dirs))
        == metrics
    )

    (tmp_path / "data" / "dump_rows.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="dump_rows"):
        load_and_publish_dashboards(
            spark, data_dir, output_dirs[0], str(tmp_path / "none")
        )
    assert not (tmp_path / "none").exists()

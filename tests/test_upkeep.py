"""Tests for withdrawing warehouse snapshots and repairing a warehouse built from corrupt data."""

from __future__ import annotations

import datetime as dt

import pytest
from bugmart.cli import main
from bugmart.operators.versioning import backfill
from bugmart.plans.history.integrity import audit_history_intervals, check_foreign_keys
from bugmart.plans.history.maintenance import repair_history, restore_erased_members
from bugmart.plans.loads.storage import expire_superseded
from bugmart.schema import FACT_TABLE, USER, WAREHOUSE_TYPES
from bugmart.sources.tables import read_star
from bugmart.sources.warehouse import Warehouse
from tests.comparing import collect_sorted

VALIDITY_COLUMNS = ("bug_id", "start_date_id", "end_date_id", "is_current")


def test_repair_passes_integrity_checks_and_is_idempotent(spark, awkward_dir, tmp_path):
    location = str(tmp_path)
    warehouse = Warehouse(spark, location).create(read_star(spark, awkward_dir))

    assert main(["mend", location]) == 0

    assert audit_history_intervals(spark, location).isEmpty()
    assert set(collect_sorted(check_foreign_keys(spark, location), "orphan_rows")) == {
        (0,)
    }
    expected_history = collect_sorted(
        repair_history(spark, awkward_dir), *VALIDITY_COLUMNS
    )
    assert (
        collect_sorted(warehouse.table(FACT_TABLE), *VALIDITY_COLUMNS)
        == expected_history
    )
    repaired_tables = {
        name: collect_sorted(warehouse.table(name)) for name in WAREHOUSE_TYPES
    }
    assert (8, "Erased 8") in repaired_tables[USER.table]
    assert (20250310, dt.date(2025, 3, 10), 10, 3, 2025) in repaired_tables[
        "dim_calendar"
    ]

    assert main(["mend", location]) == 0
    assert {
        name: collect_sorted(warehouse.table(name)) for name in WAREHOUSE_TYPES
    } == repaired_tables


def test_restore_erased_members_leaves_no_orphaned_foreign_keys(
    spark, awkward_dir, tmp_path
):
    assert max(
        collect_sorted(check_foreign_keys(spark, awkward_dir), "orphan_rows")
    ) > (0,)
    restore_erased_members(spark, awkward_dir, str(tmp_path))
    assert set(
        collect_sorted(check_foreign_keys(spark, str(tmp_path)), "orphan_rows")
    ) == {(0,)}


def test_invalid_location_exits_without_creating_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["withdraw", str(tmp_path), "2025-09-01"])
    assert not list(tmp_path.iterdir())

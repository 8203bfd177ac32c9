"""Tests that incrementally refreshed summaries match counts over the full history."""

from __future__ import annotations

import datetime as dt

import pytest

from bugmart import slice_store, upkeep
from bugmart.model.summarize import TOTAL
from bugmart.operators.id_sets import (
    build_id_sets,
    reconcile_id_sets,
    count_distinct_ids,
)
from bugmart.plans.loads.slicing import load_and_count_slices
from bugmart.plans.reports.exploration import exact_slice_counts
from bugmart.slice_store import SliceStore
from bugmart.sources.tables import read_star
from bugmart.sources.warehouse import Warehouse
from bugmart.storage import materialize
from tests.builders import make_fact, write_tables
from tests.comparing import collect_sorted


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(spark, tmp_path):
    return SliceStore(spark, str(tmp_path / "out"))


def collect_project_counts(store):
    """Return row, bug, current bug and reporter counts by project, with the total keyed by None."""
    rows = store.count({"all": {}}, ["project_name"], TOTAL).collect()
    return {row.project_name: row[2:] for row in rows}


def test_ids_are_deduplicated_across_dense_and_sparse_chunks(spark):
    dense = build_id_sets(spark.range(300), [])
    sparse = build_id_sets(spark.range(298, 70_000, 20_000), [])
    id_sets = reconcile_id_sets(
        materialize(dense.unionByName(sparse).unionByName(sparse))
    )
    assert collect_sorted(count_distinct_ids(id_sets, [])) == [(303,)]


def test_incremental_counts_match_full_recompute(spark, awkward_dir, tmp_path):
    actual = load_and_count_slices(spark, awkward_dir, str(tmp_path))
    assert collect_sorted(actual) == collect_sorted(
        exact_slice_counts(spark, str(tmp_path))
    )


def test_refresh_is_atomic_and_reassigns_historical_facts_to_restored_member(
    spark, warehouse, store, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError

    closed_fact = make_fact(1, 1, 20250106, 20250112, project_id=7, reporter_id=3)
    warehouse.create(
        read_star(spark, write_tables(tmp_path / "data", fact_bug=[closed_fact]))
    )
    store.refresh(warehouse)
    upkeep.withdraw(warehouse, dt.date(2025, 10, 6))
    store.refresh(warehouse)
    upkeep.restore_missing_members(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(slice_store, "side_by_side", raise_connection_error)
        store.refresh(warehouse)
    assert collect_project_counts(store).keys() == {None, "unknown"}
    assert store.refresh(warehouse)
    assert collect_project_counts(store) == {
        None: (1, 1, None, 1),
        "erased 7": (1, 1, None, 1),
    }

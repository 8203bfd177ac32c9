"""Tests for concurrent, stalled or crashed writers: one proceeds, the other raises, and no data is lost."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from bugmart.sources import claims
from bugmart.sources.claims import ClaimLostError, list_abandoned_drafts, claimed
from bugmart.sources.warehouse import Warehouse
from tests.builders import raw_row
from tests.comparing import collect_sorted

FIRST_SNAPSHOT = [raw_row(1, "2025-10-06", reporter="ann"), raw_row(None, "2025-10-06")]
SECOND_SNAPSHOT = [
    raw_row(bug_id, "2025-10-13", reporter="ben") for bug_id in (1, 2, None)
]
EXPECTED_HISTORY = [
    (1, 20251006, 20251012, "ann"),
    (1, 20251013, None, "ben"),
    (2, 20251013, None, "ben"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def history(warehouse):
    columns = ("bug_id", "start_date_id", "end_date_id", "reporter_name")
    return collect_sorted(warehouse.star().select(*columns))


def logged_days(warehouse):
    return [
        snapshot_date.day
        for (snapshot_date,) in collect_sorted(warehouse.load_log(), "snapshot_date")
    ]


def test_concurrent_claims_get_unique_numbers(spark, tmp_path):
    barrier = Barrier(8)

    def acquire_claim(_):
        barrier.wait(timeout=60)
        with claimed(spark, str(tmp_path)) as claim:
            return claim.number

    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(acquire_claim, range(8))) == list(range(1, 9))


@pytest.mark.parametrize("way", ["creating", "adding_to"])
def test_writer_preempted_after_claim_check_cannot_commit(
    spark, tmp_path, monkeypatch, way
):
    claims_dir = str(tmp_path / "claims")
    original_move = claims.move
    (tmp_path / "table").mkdir()

    def preempt_then_move(*args):
        monkeypatch.setattr(claims, "move", original_move)
        with claimed(spark, claims_dir):
            original_move(*args)

    monkeypatch.setattr(claims, "move", preempt_then_move)
    target_dir = str(tmp_path / "table" / ("new" if way == "creating" else ""))
    with pytest.raises(ClaimLostError), claimed(spark, claims_dir) as claim:
        with getattr(claim, way)(target_dir) as staging_dir:
            spark.range(1).write.parquet(staging_dir)
    assert not list((tmp_path / "table").iterdir())
    assert (
        list(tmp_path.rglob("*.parquet"))
        and len(list_abandoned_drafts(spark, claims_dir)) == 1
    )

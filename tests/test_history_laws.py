"""Tests for invariants across the versioning, merge and maintenance jobs."""

from __future__ import annotations

from pyspark.sql.functions import col

from bugmart.operators import dimensions, versioning
from bugmart.operators.foreign_keys import find_orphaned_keys
from bugmart.plans.history.backlog import backlog_flow
from bugmart.plans.history.integrity import audit_history_intervals
from bugmart.plans.history.lifecycle import field_change_log
from bugmart.plans.history.maintenance import compact_history, repair_history
from bugmart.plans.ingest.staging import stage_dump_rows
from bugmart.plans.loads.versions import scd2_apply_snapshot
from bugmart.schema import CALENDAR, FACT_TABLE, FACT_TYPES, NAME_DIMENSIONS
from bugmart.sources.revisions import read_published
from bugmart.sources.tables import read_star
from bugmart.sources.warehouse import Warehouse
from bugmart.storage import materialize
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparing import collect_sorted

VALIDITY_COLUMNS = ("bug_id", "start_date_id", "end_date_id", "is_current")


def after(job, spark, awkward_dir, tmp_path):
    """Run a maintenance job and return an edge-case data directory with its output fact table."""
    job(spark, awkward_dir, str(tmp_path))
    fact_rows = (
        read_published(spark, FACT_TABLE, str(tmp_path)).select(*FACT_TYPES).collect()
    )
    return write_tables(
        tmp_path / "after", **generate_edge_case_tables() | {FACT_TABLE: fact_rows}
    )


def test_backfill_matches_applying_snapshots_incrementally(spark, awkward_dir):
    staged_df = materialize(stage_dump_rows(spark, awkward_dir))
    version_keys_df = dimensions.with_date_keys(staged_df).select(
        *versioning.VERSION_KEY
    )
    history_df = versioning.backfill(staged_df).select(*VALIDITY_COLUMNS).limit(0)
    for (start_date_id,) in collect_sorted(
        version_keys_df.select("start_date_id").distinct()
    ):
        snapshot_df = version_keys_df.where(col("start_date_id") == start_date_id)
        history_df = materialize(versioning.apply_snapshot(history_df, snapshot_df))
    assert collect_sorted(history_df, *VALIDITY_COLUMNS) == collect_sorted(
        versioning.backfill(staged_df), *VALIDITY_COLUMNS
    )


def test_snapshot_inserts_have_unique_new_keys_and_valid_foreign_keys(
    spark, awkward_dir, tmp_path
):
    scd2_apply_snapshot(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    inserted_df = warehouse.facts().where("action = 'inserted'")
    new_keys = [key for (key,) in collect_sorted(inserted_df, "bug_fact_key")]
    (max_existing_key,) = max(
        collect_sorted(read_star(spark, awkward_dir).facts, "bug_fact_key")
    )
    assert len(set(new_keys)) == len(new_keys) and min(new_keys) > max_existing_key
    assert find_orphaned_keys(inserted_df, warehouse.star().tables()).isEmpty()


def test_dimension_merge_is_idempotent(spark, awkward_dir):
    staged_df = materialize(stage_dump_rows(spark, awkward_dir))
    star = read_star(spark, awkward_dir)
    tables = {dim: star.dimension(dim) for dim in NAME_DIMENSIONS}
    first_merge_df = materialize(dimensions.merge_members(staged_df, tables))
    second_merge_df = dimensions.merge_members(
        staged_df,
        {
            dim: dimensions.select_dimension_rows(first_merge_df, dim)
            for dim in NAME_DIMENSIONS
        },
    )
    columns = ("dimension", "member_id", "names")
    assert collect_sorted(second_merge_df, *columns) == collect_sorted(
        first_merge_df, *columns
    )

    calendar_df = star.dimension(CALENDAR)
    extended_df = calendar_df.union(
        dimensions.find_new_calendar_rows(staged_df, calendar_df)
    )
    assert dimensions.find_new_calendar_rows(staged_df, extended_df).isEmpty()


def test_history_repair_passes_audit_and_is_idempotent(spark, awkward_dir, tmp_path):
    repaired_dir = after(repair_history, spark, awkward_dir, tmp_path)
    assert not audit_history_intervals(spark, awkward_dir).isEmpty()
    assert audit_history_intervals(spark, repaired_dir).isEmpty()
    rerun_df = repair_history(spark, repaired_dir)
    assert set(collect_sorted(rerun_df, "was_changed", "dropped_repeats")) == {
        (False, 0)
    }

    def collect_preserved_columns(data_dir):
        return set(
            collect_sorted(
                read_star(spark, data_dir).facts.drop("end_date_id", "is_current")
            )
        )

    assert collect_preserved_columns(repaired_dir) < collect_preserved_columns(
        awkward_dir
    )


def test_compaction_shrinks_history_and_preserves_change_log_and_backlog(
    spark, awkward_dir, tmp_path
):
    compacted_dir = after(compact_history, spark, awkward_dir, tmp_path)
    versions_df = read_star(spark, awkward_dir).versions().facts
    assert read_star(spark, compacted_dir).facts.count() < versions_df.count()
    assert audit_history_intervals(spark, compacted_dir).isEmpty()
    for job in (field_change_log, backlog_flow):
        assert collect_sorted(job(spark, compacted_dir)) == collect_sorted(
            job(spark, awkward_dir)
        )

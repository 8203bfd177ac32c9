"""Tests for query plan properties that determine whether jobs scale to large datasets."""

from __future__ import annotations

import re

import pytest

from bugmart.operators.sizing import estimated_bytes
from bugmart.plans.catalog import discover_jobs
from bugmart.plans.definitions import load_job_sql
from bugmart.sources.tables import read_star
from tests.comparing import assert_matches_sql
from tests.plans import get_fixed_partition_counts

JOBS = discover_jobs()
REPORTS = [
    name for name, job in JOBS.items() if re.search("reports|lifecycle", job.__module__)
]


@pytest.fixture(autouse=True)
def unstored_verdicts(monkeypatch):
    """Disable materialization so that dump file parsing appears in the job's query plan."""
    monkeypatch.setattr("bugmart.plans.ingest.files.materialize", lambda df: df)


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(job_name):
        JOBS[job_name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, flags=re.MULTILINE))


@pytest.mark.parametrize(
    "name", [*REPORTS, "validate_dump_files", "extract_listing_links"]
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan(name))


def test_staging_uses_one_scan_and_one_pre_aggregated_shuffle(plan):
    plan_text = plan("stage_dump_rows")
    assert (
        count(plan_text, "Scan"),
        count(plan_text, "Exchange"),
        count(plan_text, "Window"),
    ) == (1, 1, 0)
    assert "partial_min" in plan_text


def test_unused_staged_columns_are_pruned_before_shuffle(plan):
    plan_text = plan("snapshot_profile")
    (shuffled_struct,) = re.findall(r"struct\(reporter_name, .* AS _whole", plan_text)
    assert ", summary, " not in shuffled_struct
    assert "partial_min(_whole" in plan_text and "partial_max(_whole" not in plan_text


@pytest.mark.parametrize(
    "name", ["stage_dump_rows", "validate_dump_files", "lookup_fact_keys"]
)
def test_codegen_methods_fit_jit_size_limit(spark, settings, sample_dir, capsys, name):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.hugeMethodLimit": "65535",
        }
    )
    JOBS[name](spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_distinct_counts_use_one_pruned_scan_and_only_referenced_dimensions(plan):
    plan_text = plan("model_measures")
    tables = sorted(re.findall(r"(\w+)\.parquet\]", plan_text))
    assert tables == ["dim_project", "dim_rating", "dim_status", "fact_bug"]
    assert count(plan_text, "Expand") == 0 and "summary" not in plan_text


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(is_current,true)" in plan("kpi_scorecard")
    assert "In(date_submitted_id, [2025" in plan("dashboard_environment")
    assert "LessThanOrEqual(start_date_id,20250518)" in plan("bugs_as_of_date")


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"rank\(.*\), 5, Partial", plan("top_reporters_with_ties"))


@pytest.mark.parametrize(
    "name", ["field_change_log", "quarantine_dump_rows", "collaboration_groups"]
)
def test_results_match_sql_with_auto_broadcast_disabled(
    spark, settings, awkward_dir, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_job_sql(JOBS[name]), awkward_dir
    )


@pytest.fixture
def a_task_for_each_copy(spark, awkward_dir, monkeypatch):
    """Set the bytes per aggregation task to the fact table size, even if that leaves cores idle."""
    fact_bytes = estimated_bytes(read_star(spark, awkward_dir).facts)
    monkeypatch.setattr("bugmart.operators.sizing.GROUPED_BYTES", fact_bytes)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)


@pytest.mark.usefixtures("a_task_for_each_copy")
def test_cube_partition_count_scales_with_grouping_sets(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("bugmart.plans.reports.exploration.publish", lambda df, *_: df)
    job = JOBS["slice_and_dice_cube"]
    cube_df = job(spark, awkward_dir)
    assert get_fixed_partition_counts(cube_df) == {16}
    assert_matches_sql(cube_df, load_job_sql(job), awkward_dir)


@pytest.mark.usefixtures("a_task_for_each_copy")
def test_member_usage_partition_count_scales_with_dimension_roles(spark, awkward_dir):
    job = JOBS["dimension_member_usage"]
    usage_df = job(spark, awkward_dir)
    assert get_fixed_partition_counts(usage_df) == {13}
    assert_matches_sql(usage_df, load_job_sql(job), awkward_dir)

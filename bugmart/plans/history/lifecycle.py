"""Bug lifecycle reports based on changes between consecutive versions.

Except for ``bugs_as_of_date``, these jobs rely only on start date order, so replayed loads and
incorrect end dates do not affect them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    min_by,
)

from bugmart.operators.dimensions import union_stored_members
from bugmart.operators.lookup import Lookup, lookup_all
from bugmart.operators.ranking import get_max_row_per_group
from bugmart.operators.versioning import (
    VERSION_KEY,
    merge_unchanged_versions,
    version_window,
)
from bugmart.schema import ROLES, UNKNOWN_MATCH
from bugmart.sources.tables import read_star

TRACKED_FIELDS = (
    "status",
    "resolution",
    "assignee",
    "priority",
    "severity",
    "reproducibility",
    "category",
    "version_fixed",
)


def bugs_as_of_date(
    spark: SparkSession, data_dir: str, day: datetime.date | str = "2025-05-18"
) -> DataFrame:
    """Return a point-in-time view of every bug, using the stored validity intervals."""
    star = read_star(spark, data_dir).as_of(day).current()
    roles = [ROLES[name] for name in ("assignee", "priority", "status", "resolution")]
    dim_cols = [role.columns[0] for role in roles]
    fact_cols = ("bug_id", "bug_fact_key", "start_date_id", "summary")
    versions = star.select(*fact_cols, *(role.key for role in roles))
    bugs = get_max_row_per_group(
        versions, per=["bug_id"], by=["start_date_id", "bug_fact_key"]
    )
    return star.describe(bugs, *dim_cols).select(*fact_cols, *dim_cols)


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of field changes, with dates and old and new values, from the weekly versions.

    Compares dimension keys and looks up names only for the keys that changed.
    """
    star = read_star(spark, data_dir)
    roles = [ROLES[name] for name in TRACKED_FIELDS]
    window = version_window()
    change_structs = ", ".join(
        f"struct('{role.name}' AS field_name, '{role.dimension.name}' AS dimension,"
        f" old_{role.key} AS old_id, {role.key} AS new_id)"
        for role in roles
    )
    changes = (
        star.versions()
        .select(*VERSION_KEY, "started_on", *(role.key for role in roles))
        .withColumns({f"old_{role.key}": lag(role.key).over(window) for role in roles})
        .selectExpr(
            "bug_id", "started_on AS changed_on", f"inline(array({change_structs}))"
        )
        .where("old_id != new_id")
    )
    members = union_stored_members(star.tables(role.dimension for role in roles))
    lookups = [
        Lookup(
            members.selectExpr(
                "dimension", f"member_id AS {side}_id", f"match[0] AS {side}_name"
            ),
            ["dimension", f"{side}_id"],
        )
        for side in ("old", "new")
    ]
    return (
        lookup_all(changes, lookups, costly=True)
        .select("bug_id", "changed_on", "field_name", "old_name", "new_name")
        .fillna(UNKNOWN_MATCH, ["old_name", "new_name"])
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive versions, including self-transitions."""
    window = version_window()
    return (
        read_star(spark, data_dir)
        .versions()
        .select(*VERSION_KEY, "started_on", "status_name")
        .select(
            "bug_id",
            col("status_name").alias("from_status"),
            lead("status_name").over(window).alias("to_status"),
            datediff(lead("started_on").over(window), "started_on").alias("gap_days"),
        )
        .where("to_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("bug_id").alias("bugs"),
            expr("count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share"),
            avg("gap_days").alias("avg_gap_days"),
        )
    )


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bug's history into status intervals, measuring the last up to the latest load."""
    star = read_star(spark, data_dir)
    intervals = merge_unchanged_versions(
        star.versions().select(*VERSION_KEY, "started_on", "status_name"), "status_name"
    )
    return intervals.select(
        "bug_id",
        col("run_no").alias("spell_no"),
        "status_name",
        col("started_on").alias("entered_on"),
        col("next_run_on").alias("left_on"),
        datediff(coalesce("next_run_on", star.last_load()), "started_on").alias(
            "spell_days"
        ),
    )


def reopen_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reopening of a resolved bug, with its previous assignee and resolution dates."""
    window = version_window()
    versions = (
        read_star(spark, data_dir)
        .versions()
        .select(
            *VERSION_KEY, "started_on", "is_resolved", "resolution_name", "assignee_id"
        )
        .withColumns(
            {
                "previous_resolution": lag("resolution_name").over(window),
                "previous_assignee_id": lag("assignee_id").over(window),
            }
        )
    )
    # Open and resolved runs alternate, so the runs before and after an open run are resolved.
    return (
        merge_unchanged_versions(versions, "is_resolved")
        .withColumn("resolved_since", lag("started_on").over(window))
        .where("NOT is_resolved AND run_no > 1")
        .selectExpr(
            "bug_id",
            "started_on AS reopened_on",
            "previous_resolution",
            "previous_assignee_id",
            "resolved_since",
            "next_run_on AS resolved_again_on",
        )
    )


def time_to_first_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many new bugs get assigned and the days to first assignment, by priority.

    Bugs submitted before the first load are excluded because their assignment date is unknown.
    """
    star = read_star(spark, data_dir)
    bugs = (
        star.versions()
        .select(
            "bug_id", "started_on", "is_assigned", "priority_id", "date_submitted_id"
        )
        .groupBy("bug_id")
        .agg(
            min_by("priority_id", "started_on").alias("priority_id"),
            min_by("date_submitted_id", "started_on").alias("date_submitted_id"),
            expr("min(IF(is_assigned, started_on, NULL)) AS assigned_on"),
        )
    )
    wait_days = expr(
        "IF(assigned_on < submitted_on, 0, datediff(assigned_on, submitted_on))"
    )
    return (
        star.describe(bugs, "priority_name", "submitted_on")
        .where(col("submitted_on") >= star.first_load())
        .groupBy("priority_name")
        .agg(
            count("*").alias("bugs"),
            count("assigned_on").alias("assigned_bugs"),
            avg(wait_days).alias("avg_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )

"""Open bug backlog reports: size over time, aging and bugs missing from recent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
)

from bugmart.functions.dates import monday_on_or_after, weekly_sequence
from bugmart.operators.ranking import get_max_row_per_group
from bugmart.operators.versioning import VERSION_KEY, version_window
from bugmart.sources.tables import read_star


def weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's known, open and unassigned bugs as of every Monday.

    To avoid joining bugs to weeks, each version emits +1 on its first Monday and -1 on the next
    version's first Monday. Running sums of these deltas give the weekly counts.
    """
    star = read_star(spark, data_dir)
    deltas = (
        star.versions()
        .select(
            *VERSION_KEY, "started_on", "project_name", "is_resolved", "is_assigned"
        )
        .withColumn("first_week", monday_on_or_after("started_on"))
        .withColumn("next_week", lead("first_week").over(version_window()))
        .selectExpr("*", "stack(2, first_week, 1, next_week, -1) AS (week, step)")
        .where("week IS NOT NULL")
        .groupBy("project_name", "week")
        .agg(
            expr("sum(step) AS known_bugs"),
            expr("sum(IF(is_resolved, 0, step)) AS open_bugs"),
            expr("sum(IF(is_resolved OR is_assigned, 0, step)) AS unassigned_open"),
        )
    )
    count_cols = ("known_bugs", "open_bugs", "unassigned_open")
    window = Window.partitionBy("project_name").orderBy("week")
    return (
        deltas.withColumns({name: F.sum(name).over(window) for name in count_cols})
        .withColumn(
            "until", least(date_sub(lead("week").over(window), 1), star.last_load())
        )
        .where("known_bugs > 0")
        .withColumn("week_start", explode(weekly_sequence("week", "until")))
        .select("week_start", "project_name", *count_cols)
    )


def backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load's change in the open backlog into arrived, resolved and reopened bugs.

    A bug that is already resolved when first loaded counts as both arrived and resolved, so the
    sum of ``net_change`` over all rows equals the number of bugs open at the latest load.
    """
    return (
        read_star(spark, data_dir)
        .versions()
        .select(*VERSION_KEY, "started_on", "project_name", "is_resolved")
        .withColumn("was_resolved", lag("is_resolved").over(version_window()))
        .where("NOT is_resolved <=> was_resolved")
        .groupBy(col("started_on").alias("load_date"), "project_name")
        .agg(
            expr("count_if(was_resolved IS NULL) AS arrived_bugs"),
            expr("count_if(is_resolved) AS resolved_bugs"),
            expr("count_if(was_resolved) AS reopened_bugs"),
        )
        .withColumn("net_change", expr("arrived_bugs + reopened_bugs - resolved_bugs"))
    )


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and unassigned bugs and idle time by project and age band at the latest load."""
    star = read_star(spark, data_dir)
    age_band = expr(
        "CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365'"
        " WHEN age > 365 THEN 'over 365' ELSE 'unknown' END AS age_band"
    )
    return (
        star.latest()
        .select(
            "project_name", "is_resolved", "is_assigned", "submitted_on", "updated_on"
        )
        .where("NOT is_resolved")
        .withColumn("today", star.last_load())
        .withColumn("age", datediff("today", "submitted_on"))
        .groupBy("project_name", age_band)
        .agg(
            count("*").alias("open_bugs"),
            expr("count_if(NOT is_assigned) AS unassigned_bugs"),
            avg(datediff("today", "updated_on")).alias("avg_idle_days"),
        )
    )


def vanished_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bugs that are still open but missing from the latest loads."""
    star = read_star(spark, data_dir)
    # There is at most one load date per day, few enough to sort in one task and broadcast.
    latest_first = Window.orderBy(desc("load_date"))
    earlier_loads = (
        star.load_dates()
        .select(
            col("load_date").alias("started_on"),
            (count("*").over(latest_first) - 1).alias("missed_loads"),
            datediff(first("load_date").over(latest_first), "load_date").alias(
                "days_unseen"
            ),
        )
        .where("missed_loads > 0")
    )
    latest_versions = get_max_row_per_group(
        star.select(
            "bug_id",
            "started_on",
            "bug_fact_key",
            "project_id",
            "status_id",
            "resolution_id",
        ),
        per=["bug_id"],
        by=["started_on", "bug_fact_key"],
    )
    missing_bugs = latest_versions.join(broadcast(earlier_loads), "started_on")
    return (
        star.describe(missing_bugs, "project_name", "status_name", "is_resolved")
        .where("NOT is_resolved")
        .selectExpr(
            "bug_id",
            "started_on AS last_seen",
            "missed_loads",
            "days_unseen",
            "project_name",
            "status_name",
        )
    )

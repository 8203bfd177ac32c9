"""Summary tables for the five dashboards. Counts are of distinct bugs, with null instead of 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bugmart.model import measures as m
from bugmart.model.cards import leaders
from bugmart.model.star import Star
from bugmart.model.summarize import TOTAL, summarize
from bugmart.operators.ranking import rank_by_count, with_count_rank
from bugmart.schema import UNKNOWN_KEY
from bugmart.storage import materialize


def general_activity(star: Star) -> DataFrame:
    """Count created, open, resolved and fixed bugs by submission month, with a grand total."""
    return summarize(
        star,
        {
            "history_rows": m.HISTORY_ROWS,
            "bugs_created": m.CREATED_BUGS,
            "open_bugs": m.OPEN_BUGS,
            "resolved_bugs": m.RESOLVED_BUGS,
            "fixed_bugs": m.FIXED_BUGS,
            "correction_rate": m.CORRECTION_RATE,
        },
        by=["cal_month"],
        subtotals=TOTAL,
    ).withColumnRenamed("cal_month", "submit_month")


def developer_performance(star: Star) -> DataFrame:
    """Return assigned and resolved bug counts, rank and average fix time per developer."""
    star = star.current()
    developers_df = summarize(
        star.where(col("assignee_id") != UNKNOWN_KEY),
        {
            "assigned_bugs": m.ASSIGNED_BUGS,
            "resolved_bugs": m.RESOLVED_BY_DEVELOPER,
            "avg_resolution_days": m.AVG_RESOLUTION_DAYS,
        },
        by=["assignee_id"],
    )
    ranked_df = with_count_rank(
        materialize(developers_df), "resolved_bugs", "resolved_rank"
    )
    return star.with_username(ranked_df, "assignee_id").select(
        "assignee_id",
        "username",
        "assigned_bugs",
        "resolved_bugs",
        "resolved_rank",
        "avg_resolution_days",
    )


def product_quality(star: Star) -> DataFrame:
    """Rank versions by bugs created and by fixes contained, and compute their correction rates."""
    return summarize(
        star.current(),
        {
            "bugs_created": m.CREATED_BUGS,
            "bugs_resolved": m.RESOLVED_BUGS,
            "correction_rate": m.CORRECTION_RATE,
            "fixes_contained": m.FIXED_BUGS.using(version="version_fixed"),
        },
        by=["version_name"],
    ).withColumns(
        {
            "created_rank": rank_by_count("bugs_created"),
            "fixes_rank": rank_by_count("fixes_contained"),
        }
    )


def functional_analysis(star: Star) -> DataFrame:
    """Rank categories by bugs created, with their open-to-fixed ratio and top severities."""
    star = star.current()
    categories_df = summarize(
        star,
        {
            "bugs_created": m.CREATED_BUGS,
            "open_bugs": m.OPEN_BUGS,
            "fixed_bugs": m.FIXED_BUGS,
            "open_to_fixed": m.OPEN_BUGS / m.FIXED_BUGS,
        },
        by=["category_name"],
    )
    severities_df = leaders(
        star, "severity_name", m.CURRENT_BUGS, ", ", by=["category_name"]
    )
    return categories_df.join(severities_df, "category_name").select(
        "category_name",
        "bugs_created",
        rank_by_count("bugs_created").alias("created_rank"),
        "open_bugs",
        "fixed_bugs",
        "open_to_fixed",
        col("leaders").alias("top_severities"),
    )


def environment(star: Star) -> DataFrame:
    """Rank operating systems by bug count, with the count and ratio of always-reproducible bugs."""
    os_summary_df = summarize(
        star,
        {
            "current_bugs": m.CURRENT_BUGS,
            "always_reproducible": m.ALWAYS_REPRODUCIBLE,
            "always_ratio": m.ALWAYS_REPRODUCIBLE_RATIO,
        },
        by=["os_name"],
        subtotals=TOTAL,
        depth="depth",
    )
    return os_summary_df.select(
        "os_name",
        "current_bugs",
        when(col("depth") > 0, rank_by_count("current_bugs", "depth")).alias("os_rank"),
        "always_reproducible",
        "always_ratio",
    )

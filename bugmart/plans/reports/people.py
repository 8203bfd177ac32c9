"""Reports on reporters and developers. Usernames are joined only after aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from bugmart.model import measures as m
from bugmart.model.measure import distinct_concat, maximum, single_value
from bugmart.model.summarize import TOTAL, summarize
from bugmart.operators.ranking import top_with_ties
from bugmart.schema import UNKNOWN_KEY, USER
from bugmart.sources.tables import read_star


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's bugs as reporter and as assignee, including users with no bugs."""
    star = read_star(spark, data_dir).current()
    counts_df = summarize(
        star,
        {
            "reported_bugs": m.CURRENT_BUGS.using(user="reporter"),
            "reported_fixed": m.FIXED_BUGS.using(user="reporter"),
            "assigned_bugs": m.ASSIGNED_BUGS,
            "assigned_resolved": m.RESOLVED_BY_DEVELOPER,
            "self_assigned": m.ASSIGNED_BUGS.within(is_self_assigned=True),
        },
        by=["user_id"],
    )
    return star.dimension(USER).join(counts_df, "user_id", "left")


def closure_by_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed and unclosed counts, their ratio and simple mean closure time per assignee."""
    star = read_star(spark, data_dir).current()
    measures = {
        "closed_bugs": m.CLOSED_BUGS,
        "unclosed_bugs": m.UNCLOSED_BUGS,
        "open_closed_ratio": m.OPEN_CLOSED_RATIO,
        "avg_closure_days": m.AVG_CLOSURE_DAYS,
    }
    assignees_df = summarize(star, measures, by=["assignee_id"])
    return star.with_username(assignees_df, "assignee_id").select(
        "assignee_id", "username", *measures
    )


def ever_fixed_and_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bugs ever assigned, ever fixed, reopened and unfixed, per assignee and overall."""
    return summarize(
        read_star(spark, data_dir),
        {
            "all_bugs": m.ALL_BUGS,
            "ever_fixed_bugs": m.EVER_FIXED_BY_ASSIGNEE,
            "reopened_bugs": m.REOPENED_BUGS,
            "unfixed_bugs": m.UNFIXED_BUGS,
        },
        by=["assignee_id"],
        subtotals=TOTAL,
    )


def top_reporters_with_ties(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the most active reporters per project, including ties."""
    star = read_star(spark, data_dir).current().where(col("reporter_id") != UNKNOWN_KEY)
    counts_df = summarize(
        star, {"reported_bugs": m.CURRENT_BUGS}, by=["project_name", "reporter_id"]
    )
    top_reporters_df = top_with_ties(
        counts_df, top, ["project_name"], [desc("reported_bugs")], "reporter_rank"
    )
    return star.with_username(top_reporters_df, "reporter_id").select(
        "project_name", "reporter_id", "username", "reported_bugs", "reporter_rank"
    )


def developer_leaderboard(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top developers per category by bugs resolved, then speed, including ties."""
    developers_df = summarize(
        read_star(spark, data_dir).current().where(col("assignee_id") != UNKNOWN_KEY),
        {
            "resolved_bugs": m.RESOLVED_BY_DEVELOPER,
            "avg_resolution_days": m.AVG_RESOLUTION_DAYS,
        },
        by=["category_name", "assignee_id"],
    ).where("avg_resolution_days IS NOT NULL")
    sort_order = [desc("resolved_bugs"), asc("avg_resolution_days")]
    return top_with_ties(
        developers_df, top, ["category_name"], sort_order, "developer_rank"
    )


def reporter_footprint(
    spark: SparkSession, data_dir: str, min_bugs: int = 3
) -> DataFrame:
    """Summarize frequent reporters: bug count, project if only one, categories and last report."""
    return summarize(
        read_star(spark, data_dir).current().where(col("reporter_id") != UNKNOWN_KEY),
        {
            "reported_bugs": m.CURRENT_BUGS,
            "only_project": single_value("project_name"),
            "categories": distinct_concat("category_name", "; "),
            "last_submitted": maximum("submitted_on"),
        },
        by=["reporter_id"],
    ).where(col("reported_bugs") >= min_bugs)

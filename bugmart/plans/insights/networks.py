"""Graph analytics on users linked by bug reports, assignments and handoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag

from bugmart.operators.graph import connected_components, page_rank
from bugmart.operators.versioning import version_window
from bugmart.schema import UNKNOWN_KEY
from bugmart.sources.tables import read_star


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the reporter-assignee graph.

    Each group is identified by its smallest user id. The Unknown user is excluded from the graph.
    """
    edges = (
        read_star(spark, data_dir)
        .facts.selectExpr(
            f"IF(reporter_id = {UNKNOWN_KEY}, assignee_id, reporter_id) AS src",
            f"IF(assignee_id = {UNKNOWN_KEY}, reporter_id, assignee_id) AS dst",
        )
        .where(col("src") != UNKNOWN_KEY)
    )
    return connected_components(edges).toDF("user_id", "group_id", "group_size")


def handoff_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank developers by the reassigned work they receive, using PageRank on the handoff graph.

    A handoff is a change from one known assignee to another between two versions of a bug.
    """
    handoffs = (
        read_star(spark, data_dir)
        .versions()
        .facts.select(
            lag("assignee_id").over(version_window()).alias("src"),
            col("assignee_id").alias("dst"),
        )
        .where(f"src != dst AND src != {UNKNOWN_KEY} AND dst != {UNKNOWN_KEY}")
    )
    return page_rank(handoffs, steps, damping).toDF(
        "assignee_id", "handoffs_in", "handoffs_out", "score"
    )

"""Time series reports on bug activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lag,
    lead,
    lit,
    months_between,
    trunc,
)

from bugmart.model import measures as m
from bugmart.model.measure import row_count
from bugmart.model.summarize import summarize
from bugmart.sources.tables import read_star


def created_vs_resolved_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bugs created and resolved and versions started and ended, by month of each event."""
    return summarize(
        read_star(spark, data_dir),
        {
            "bugs_created": m.CREATED_TREND,
            "bugs_resolved": m.RESOLVED_TREND,
            "versions_started": row_count().using(calendar="start"),
            "versions_ended": row_count().using(calendar="end"),
        },
        by=["cal_year", "cal_month"],
    ).where("cal_year IS NOT NULL")


def created_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bugs created per project and month, with a running total and the prior-year count.

    Gaps between a project's first and last month are filled with zero counts.
    """
    monthly_counts_df = (
        read_star(spark, data_dir)
        .latest()
        .select("project_name", "submitted_on")
        .groupBy("project_name", trunc("submitted_on", "month").alias("month"))
        .agg(count("submitted_on").alias("bugs"))
        .where("bugs > 0")
    )
    next_month = lead("month").over(Window.partitionBy("project_name").orderBy("month"))
    gap_months = coalesce(months_between(next_month, "month").cast("int"), lit(1))
    gap_filled_df = (
        monthly_counts_df.withColumn("gap", gap_months)
        .withColumn("offset", expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            "project_name",
            "add_months(month, offset) AS month_start",
            "IF(offset = 0, bugs, 0) AS bugs_created",
        )
    )
    project_window = Window.partitionBy("project_name").orderBy("month_start")
    return gap_filled_df.withColumns(
        {
            "running_total": F.sum("bugs_created").over(project_window),
            "year_earlier": lag("bugs_created", 12).over(project_window),
        }
    )

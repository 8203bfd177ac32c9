"""Reports on bug resolution times.

Durations are whole days, so each job first counts bugs per duration. Exact percentiles and
curves are then computed from this histogram, whose size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    product,
    trunc,
    try_divide,
    when,
)

from bugmart.model.measure import row_count
from bugmart.model.summarize import summarize
from bugmart.sources.tables import read_star


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of days to fix, per severity and overall."""
    histogram_df = summarize(
        read_star(spark, data_dir).current(),
        {"fixes": row_count()},
        by=["severity_name", "fix_days"],
        subtotals=[["fix_days"]],
    ).where("fix_days IS NOT NULL")
    severity_window = Window.partitionBy("severity_name")
    return (
        histogram_df.withColumns(
            {
                "reached": F.sum("fixes").over(severity_window.orderBy("fix_days")),
                "all_fixes": F.sum("fixes").over(severity_window),
            }
        )
        .groupBy("severity_name")
        .agg(
            expr("sum(fixes) AS fixed_rows"),
            expr("sum(fixes * fix_days) / sum(fixes) AS avg_days"),
            expr("min(IF(2 * reached >= all_fixes, fix_days, NULL)) AS median_days"),
            expr("min(IF(10 * reached >= 9 * all_fixes, fix_days, NULL)) AS p90_days"),
            expr("max(fix_days) AS max_days"),
        )
    )


def cohort_fix_rates(
    spark: SparkSession, data_dir: str, within_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the share of bugs fixed within each of ``within_days``, per submission month."""
    fix_days = col("fix_days")
    bug_count = count("submitted_on")
    return (
        read_star(spark, data_dir)
        .latest()
        .select("submitted_on", "fix_days")
        .groupBy(trunc("submitted_on", "month").alias("cohort_month"))
        .agg(
            bug_count.alias("bugs"),
            *(
                try_divide(count_if(fix_days <= days), bug_count).alias(
                    f"fixed_{days}_share"
                )
                for days in within_days
            ),
        )
        .where("bugs > 0")
    )


def resolution_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier probability that a bug is unresolved after N days, per severity.

    Unlike a mean, this includes open bugs, which are right-censored at the last load date.
    """
    star = read_star(spark, data_dir)
    end_date = when(col("is_resolved"), col("updated_on")).otherwise(star.last_load())
    histogram_df = (
        star.latest()
        .select("severity_name", "is_resolved", "submitted_on", "updated_on")
        .withColumn("duration_days", datediff(end_date, "submitted_on"))
        .groupBy("severity_name", "duration_days")
        .agg(count("*").alias("bugs"), count_if("is_resolved").alias("resolved_bugs"))
    )
    severity_window = Window.partitionBy("severity_name")
    at_risk = F.sum("bugs").over(severity_window.orderBy(desc("duration_days")))
    survival_factor = expr("1 - resolved_bugs / at_risk")
    return (
        histogram_df.withColumn("at_risk", at_risk)
        .where("duration_days >= 0 AND resolved_bugs > 0")
        .withColumn(
            "survival",
            product(survival_factor).over(severity_window.orderBy("duration_days")),
        )
        .select(
            "severity_name", "duration_days", "at_risk", "resolved_bugs", "survival"
        )
    )

"""Headline report metrics: measures, KPIs and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugmart.model import cards
from bugmart.model import measures as m
from bugmart.model.summarize import TOTAL, rollup, summarize
from bugmart.sources.tables import read_star


def model_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main counts, ratios and durations per project and overall in one fact scan."""
    return summarize(
        read_star(spark, data_dir), m.MAIN, by=["project_name"], subtotals=TOTAL
    )


def all_measures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every built-in measure per year and overall, to compare their definitions.

    Measures use the submission year, except ``resolved_trend``, which uses the last update year.
    """
    measures = m.BY_NAME | cards.BY_NAME
    return cards.report(
        read_star(spark, data_dir), measures, by=["cal_year"], subtotals=TOTAL
    )


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six headline KPIs per submission year and overall, counting each bug once.

    Here, workflow status rather than resolution determines whether a bug is open.
    """
    return summarize(
        read_star(spark, data_dir),
        {
            "total_bugs": m.KPI_TOTAL,
            "fixed_bugs": m.KPI_FIXED,
            "open_bugs": m.KPI_OPEN,
            "fix_rate_pct": m.KPI_FIX_RATE,
            "avg_resolution_days": m.KPI_RESOLUTION_DAYS,
            "assigned_rate_pct": m.KPI_ASSIGNED_RATE,
        },
        by=["submit_year"],
        subtotals=TOTAL,
    )


def current_bug_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current row with the flags and durations used to compute the KPIs."""
    flag_columns = ("is_open", "is_fixed", "is_assigned")
    duration_columns = ("age_days", "time_to_resolution_days")
    return (
        read_star(spark, data_dir)
        .current()
        .select("bug_fact_key", "bug_id", *flag_columns, *duration_columns)
        .selectExpr(
            "bug_fact_key",
            "bug_id",
            "1 AS issue_count",
            *(f"int({flag}) AS {flag}" for flag in flag_columns),
            *duration_columns,
        )
    )


def top_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top developer per submission year and overall: most resolved, then fastest."""
    star = read_star(spark, data_dir).current()
    return cards.top_developer_card(star, by=["submit_year"], subtotals=TOTAL)


def top_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top operating system per project and overall, by history row count."""
    card_df = cards.top_os_card(
        read_star(spark, data_dir), by=["project_name"], subtotals=TOTAL
    )
    return card_df.toDF("project_name", "top_os", "history_rows", "tied_names")


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category per submission month, per year and overall, by bugs created."""
    group_columns = ["submit_year", "submit_month"]
    star = read_star(spark, data_dir).current()
    card_df = cards.top_category_card(
        star, by=group_columns, subtotals=rollup(group_columns)
    )
    return card_df.drop("tied").toDF(*group_columns, "top_category", "bugs_created")

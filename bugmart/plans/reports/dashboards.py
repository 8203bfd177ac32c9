"""The five dashboards. Each covers the bugs submitted in ``year``, or all bugs if it is None."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugmart.model import dashboards
from bugmart.sources.tables import read_star

REPORT_YEAR = 2025


def dashboard_general_activity(
    spark: SparkSession, data_dir: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Count the bugs created per month and overall, and how many are open, resolved or fixed."""
    return dashboards.general_activity(read_star(spark, data_dir).submitted_in(year))


def dashboard_developer_performance(
    spark: SparkSession, data_dir: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Return each developer's assigned and resolved bug counts, rank and mean time to fix."""
    return dashboards.developer_performance(
        read_star(spark, data_dir).submitted_in(year)
    )


def dashboard_product_quality(
    spark: SparkSession, data_dir: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Compare product versions by bug count, fix count and correction rate."""
    return dashboards.product_quality(read_star(spark, data_dir).submitted_in(year))


def dashboard_functional_analysis(
    spark: SparkSession, data_dir: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Compare categories by bug count, open-to-fixed ratio and top severities."""
    return dashboards.functional_analysis(read_star(spark, data_dir).submitted_in(year))


def dashboard_environment(
    spark: SparkSession, data_dir: str, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Compare operating systems by reported and always-reproducible bug counts."""
    return dashboards.environment(read_star(spark, data_dir).submitted_in(year))

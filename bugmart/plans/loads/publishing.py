"""End-to-end weekly pipeline: load the dumps, then publish the dashboards."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from bugmart.functions.text import match_form
from bugmart.loader import load_rows
from bugmart.model import dashboards
from bugmart.plans.loads.warehouse import open_warehouse
from bugmart.plans.reports.dashboards import REPORT_YEAR
from bugmart.schema import USER
from bugmart.session import side_by_side
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_repartitioned, read_star
from bugmart.storage import new_folder_path

# Maps each published table to its builder function and row label column.
DASHBOARDS = {
    "dashboard_general_activity": (dashboards.general_activity, "submit_month"),
    "dashboard_developer_performance": (dashboards.developer_performance, "username"),
    "dashboard_product_quality": (dashboards.product_quality, "version_name"),
    "dashboard_functional_analysis": (dashboards.functional_analysis, "category_name"),
    "dashboard_environment": (dashboards.environment, "os_name"),
}


def load_and_publish_dashboards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    year: int | None = REPORT_YEAR,
) -> DataFrame:
    """Load the pending dumps, then publish all five dashboards from the resulting warehouse state.

    If the load fails, nothing is published. The result lists every metric in the published tables.
    ``stored_user_id`` is null for developers absent from the star schema in ``data_dir``.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    stored = read_star(spark, data_dir)
    load_rows(warehouse, read_repartitioned(spark, data_dir, "dump_rows"), stored)
    star = warehouse.star().submitted_in(year)
    publish_dir = output_dir or new_folder_path(spark, "output")

    def publish_dashboard(name: str) -> DataFrame:
        build_fn, label_column = DASHBOARDS[name]
        return _unpivot_dashboard(
            publish(build_fn(star), name, publish_dir), name, label_column
        )

    published = side_by_side(
        spark, *(partial(publish_dashboard, name) for name in DASHBOARDS)
    )
    max_stored_id = stored.dimension(USER).select(F.max(USER.key)).scalar()
    user_id = col("stored_user_id")
    was_stored = user_id <= greatest(max_stored_id, lit(warehouse.counter(USER.table)))
    return reduce(DataFrame.union, published).withColumn(
        "stored_user_id", when(was_stored, user_id)
    )


def _unpivot_dashboard(df: DataFrame, name: str, label_column: str) -> DataFrame:
    """Unpivot a dashboard to one row per input row and metric."""
    stack_args = [
        (
            f"'{column}', double(NULL), {column}"
            if dtype == "string"
            else f"'{column}', double({column}), string(NULL)"
        )
        for column, dtype in df.drop(label_column, "assignee_id").dtypes
    ]
    user_id = (
        col("assignee_id") if "assignee_id" in df.columns else lit(None).cast("bigint")
    )
    return df.select(
        lit(name).alias("dashboard"),
        match_form(col(label_column).cast("string")).alias("member"),
        user_id.alias("stored_user_id"),
        expr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (figure, number_value, text_value)"
        ),
    )

"""Publish the measures as SQL functions and query them from a SQL-only client session."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bugmart.functions.text import to_sql_literals
from bugmart.model.sql_measures import (
    NUMERIC_MEASURES_FUNCTION,
    MEASURE_LISTING_NAME,
    TOTAL,
    publish_measures,
)
from bugmart.plans.reports.dashboards import REPORT_YEAR
from bugmart.session import side_by_side
from bugmart.sources.tables import register_star_tables
from bugmart.storage import new_folder_path

_OUTPUT_COLUMNS = (
    "measure_name, report_year, grouped_by, member, number_value, text_value"
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def publish_sql_measures(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    years: Sequence[int | None] = (REPORT_YEAR, None),
    groupings: Sequence[str] = ("project", "priority", TOTAL),
) -> DataFrame:
    """Publish the measures as SQL functions in the tables' database and return their results.

    A separate client session uses only SQL to list the measures and query each one for every
    combination of ``years`` and ``groupings``. A year of None selects all facts.
    """
    database = register_star_tables(spark, data_dir, database)
    publish_measures(spark, database)

    client = spark.newSession()
    results_dir = new_folder_path(spark, "output")
    client.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    client.sql(f"USE {database}")
    is_numeric_by_name = dict(
        client.sql(
            f"SELECT measure_name, is_number FROM {MEASURE_LISTING_NAME}"
        ).collect()
    )
    queries = [
        _build_measure_query(is_numeric_by_name, year, grouping)
        for year in years
        for grouping in groupings
    ]

    def write_query_result(index: int) -> str:
        client.sql(queries[index]).write.parquet(f"{results_dir}/{index}")
        return f"{results_dir}/{index}"

    result_paths = side_by_side(
        client, *(partial(write_query_result, index) for index in range(len(queries)))
    )
    return spark.read.parquet(*result_paths)


def _build_measure_query(
    is_numeric_by_name: dict[str, bool], year: int | None, grouping: str
) -> str:
    """Build SQL for all measures for one year and grouping. Numeric measures share one call."""
    year_sql = f"int({'NULL' if year is None else int(year)})"
    grouping_sql = to_sql_literals([grouping])
    arguments = f"({year_sql}, {grouping_sql})"
    stack_args = [
        f"'{name}', double({name})"
        for name, is_numeric in is_numeric_by_name.items()
        if is_numeric
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure_name, number_value)"
    subqueries = [
        f"SELECT member, {stack_expr}, string(NULL) AS text_value FROM {NUMERIC_MEASURES_FUNCTION}{arguments}"
    ]
    subqueries += [
        f"SELECT member, '{name}', NULL, value FROM {name}{arguments}"
        for name, is_numeric in is_numeric_by_name.items()
        if not is_numeric
    ]
    select_clause = f"SELECT *, {year_sql} AS report_year, {grouping_sql} AS grouped_by"
    return f"SELECT {_OUTPUT_COLUMNS} FROM ({select_clause} FROM ({' UNION ALL '.join(subqueries)}))"

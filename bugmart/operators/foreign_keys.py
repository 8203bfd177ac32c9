"""Fact table foreign keys, and placeholder rows for missing dimension members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    lit,
    posexplode,
    when,
)

from bugmart.functions.dates import UNKNOWN_DATE, date_from_key
from bugmart.functions.text import to_sql_literals
from bugmart.operators.dimensions import Tables, calendar_columns
from bugmart.schema import CALENDAR, ROLES, UNKNOWN, UNKNOWN_KEY, Dimension

FOREIGN_KEYS = tuple(role.key for role in ROLES.values())


def count_key_usage(facts_df: DataFrame) -> DataFrame:
    """Count the ``uses`` of each ``member_id`` per ``fact_column``, along with its ``dimension``.

    Pre-aggregating means downstream joins process a key once, however many facts reference it.
    """
    dimensions_sql = to_sql_literals(role.dimension.name for role in ROLES.values())
    return (
        facts_df.select(posexplode(array(*FOREIGN_KEYS)).alias("role", "member_id"))
        .groupBy("role", "member_id")
        .agg(count("*").alias("uses"))
        .selectExpr(
            f"array({to_sql_literals(FOREIGN_KEYS)})[role] AS fact_column",
            f"array({dimensions_sql})[role] AS dimension",
            "member_id",
            "uses",
        )
    )


def get_member_keys(tables: Tables) -> DataFrame:
    """Return the ``dimension`` and ``member_id`` of every member."""
    key_dfs = (
        table.selectExpr(
            f"'{dimension.name}' AS dimension", f"{dimension.key} AS member_id"
        )
        for dimension, table in tables.items()
    )
    return reduce(DataFrame.union, key_dfs)


def find_orphaned_keys(facts_df: DataFrame, tables: Tables) -> DataFrame:
    """Return foreign keys that match no member, with a placeholder ``member_name`` and ``uses``.

    Calendar members are named by the date encoded in their key. Other names cannot be recovered,
    so the placeholder includes the key, which keeps different members' bugs separate in reports.
    """
    date = coalesce(
        date_from_key("member_id").cast("string"), lit(UNKNOWN_DATE.isoformat())
    )
    member_name = (
        when(col("dimension") == CALENDAR.name, date)
        .when(col("member_id") == UNKNOWN_KEY, UNKNOWN)
        .otherwise(format_string("Erased %d", "member_id"))
    )
    return (
        count_key_usage(facts_df)
        .where("member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(F.sum("uses").alias("uses"))
        .join(get_member_keys(tables), ["dimension", "member_id"], "left_anti")
        .select("dimension", "member_id", member_name.alias("member_name"), "uses")
    )


def build_placeholder_rows(orphaned_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Project one dimension's rows from ``find_orphaned_keys`` to its table schema."""
    member_name = col("member_name")
    if dimension == CALENDAR:
        values = calendar_columns(member_name.cast("date"))
    else:
        values = [member_name.alias(column) for column in dimension.columns]
    return orphaned_df.where(col("dimension") == dimension.name).select(
        col("member_id").alias(dimension.key), *values
    )

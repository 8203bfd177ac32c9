"""Standalone jobs for the dimension steps of a load.

Merges are insert-only and idempotent, so existing surrogate keys never change. Name matching
ignores case and trailing spaces. ``stored_id`` is null for new members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bugmart.operators.dimensions import (
    Tables,
    merge_members,
    find_new_calendar_rows,
    with_dimension_keys,
)
from bugmart.operators.os_spellings import (
    MAPPING_TABLE,
    SPELLING_COLUMNS,
    build_spelling_mapping,
)
from bugmart.operators.versioning import VERSION_KEY
from bugmart.plans.ingest.staging import stage_dump_rows
from bugmart.schema import (
    CALENDAR,
    CATEGORY,
    NAME_COLUMNS,
    NAME_DIMENSIONS,
    NAME_KEYS,
    OS,
    PROJECT,
    RATINGS,
    STATUS,
    USER,
    VERSION,
    Dimension,
    get_dimension_roles,
)
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_dimension
from bugmart.storage import scratch


def merge_user_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new reporters and assignees into the user dimension, and write it."""
    users = _merge_dimensions(spark, data_dir, USER).selectExpr(
        "match[0] AS match_name",
        "stored_id",
        "member_id AS user_id",
        "names[0] AS username",
        "first_seen",
    )
    return publish(users, USER.table, output_dir)


def merge_name_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new projects, versions, categories, statuses and ratings, and write all members."""
    members = _merge_dimensions(
        spark, data_dir, PROJECT, VERSION, CATEGORY, STATUS, *RATINGS
    ).selectExpr(
        "dimension",
        "match[0] AS match_name",
        "stored_id",
        "member_id",
        "names[0] AS member_name",
        "first_seen",
    )
    return publish(members, "name_dimensions", output_dir)


def merge_os_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new (platform, OS, version) combinations, and write the dimension.

    A partially unknown combination is treated as a regular member.
    """
    os_members = _merge_dimensions(spark, data_dir, OS).selectExpr(
        "match[0] AS match_platform",
        "match[1] AS match_name",
        "match[2] AS match_version",
        "stored_id",
        "member_id AS os_id",
        "uses AS staged_rows",
        *(f"names[{i}] AS {column}" for i, column in enumerate(OS.columns)),
    )
    return publish(os_members, OS.table, output_dir).drop(*OS.columns)


def normalize_os_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping from each staged OS name and version to its canonical spelling.

    Reports join to it to group the spelling variants of an OS. The dimension is not modified.
    """
    with scratch(spark) as materialize_temp:
        mapping = build_spelling_mapping(
            stage_dump_rows(spark, data_dir, SPELLING_COLUMNS), materialize_temp
        )
        return publish(mapping, MAPPING_TABLE, output_dir)


def merge_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new dates from the pending snapshots to the sparse calendar dimension, and write it."""
    stored = read_dimension(spark, data_dir, CALENDAR)
    new_dates = find_new_calendar_rows(
        stage_dump_rows(spark, data_dir, ["date_submitted", "date_updated"]), stored
    )
    calendar = stored.withColumn("is_new", lit(False)).union(
        new_dates.select("*", lit(True))
    )
    return publish(calendar, CALENDAR.table, output_dir)


def lookup_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged names and dates to stored dimension keys; unmatched values get key 0."""
    tables = _read(spark, data_dir, *NAME_DIMENSIONS)
    staged = stage_dump_rows(
        spark, data_dir, [*NAME_COLUMNS, "date_submitted", "date_updated"]
    )
    return with_dimension_keys(staged, tables, costly=True).selectExpr(
        *VERSION_KEY,
        "date_submitted_id",
        "date_updated_id",
        *NAME_KEYS,
        "missed_lookups",
    )


def _merge_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    columns = [
        name
        for dimension in dimensions
        for role in get_dimension_roles(dimension)
        for name in role.columns
    ]
    staged = stage_dump_rows(spark, data_dir, columns)
    return merge_members(staged, _read(spark, data_dir, *dimensions))


def _read(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> Tables:
    return {
        dimension: read_dimension(spark, data_dir, dimension)
        for dimension in dimensions
    }

"""Jobs that write a repaired or compacted copy of a stored table.

``bugmart.upkeep`` applies the same steps to a warehouse in place.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from bugmart.functions.dates import UNKNOWN_DATE, as_date
from bugmart.operators.foreign_keys import find_orphaned_keys
from bugmart.operators.versioning import (
    VERSION_KEY,
    rebuild_validity_intervals,
    merge_unchanged_versions,
    with_validity_end,
    get_full_versions,
    withdraw,
)
from bugmart.plans.loads.warehouse import open_warehouse
from bugmart.schema import DIMENSIONS, FACT_TABLE, FACT_TYPES, NAME_KEYS
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_star
from bugmart.upkeep import restore_missing_members


def repair_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate versions and rebuild end dates and current flags after replayed loads."""
    validity = struct("end_date_id", "is_current")
    versions = get_full_versions(read_star(spark, data_dir).facts).withColumn(
        "stored", validity
    )
    repaired = rebuild_validity_intervals(versions).select(
        *FACT_TYPES,
        (col("stored") != validity).alias("was_changed"),
        expr("copies - 1 AS dropped_repeats"),
    )
    return publish(repaired, FACT_TABLE, output_dir).select(
        "bug_fact_key",
        *VERSION_KEY,
        "end_date_id",
        "is_current",
        "was_changed",
        "dropped_repeats",
    )


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the history by merging consecutive unchanged versions of each bug."""
    versions = get_full_versions(read_star(spark, data_dir).facts)
    changes = merge_unchanged_versions(
        versions, "summary", "date_submitted_id", "date_updated_id", *NAME_KEYS
    )
    audit_columns = ("last_seen_date_id", "merged_versions")
    compacted = with_validity_end(changes, col("next_run_on")).select(
        *FACT_TYPES, *audit_columns
    )
    return publish(compacted, FACT_TABLE, output_dir).select(
        *VERSION_KEY, "bug_fact_key", "end_date_id", "is_current", *audit_columns
    )


def withdraw_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: datetime.date | str | None = None,
) -> DataFrame:
    """Roll back a snapshot load, by default the latest, and reopen the rows it closed."""
    star = read_star(spark, data_dir)
    day = (
        day or star.load_dates().agg(F.max("load_date")).collect()[0][0] or UNKNOWN_DATE
    )
    return publish(withdraw(star.facts, as_date(day)), FACT_TABLE, output_dir).select(
        "bug_fact_key", *VERSION_KEY, "end_date_id", "is_current", "action"
    )


def restore_erased_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a warehouse in which every foreign key resolves, adding placeholder members as needed.

    Returns the added members, read back from the warehouse, with their reference count (``uses``).
    """
    stored = read_star(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir).create(stored)
    restore_missing_members(warehouse)
    orphaned_keys = find_orphaned_keys(stored.facts, stored.tables()).drop(
        "member_name"
    )
    member_dfs = (
        warehouse.dimension(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS member_id",
            f"string({dimension.columns[0]}) AS member_name",
        )
        for dimension in DIMENSIONS
    )
    return reduce(DataFrame.union, member_dfs).join(
        orphaned_keys, ["dimension", "member_id"]
    )

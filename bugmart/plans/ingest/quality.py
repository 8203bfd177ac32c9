"""Data quality checks to run on an export before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, length

from bugmart.functions.dates import parse_timestamp
from bugmart.functions.text import concat_matching_names, null_if_missing
from bugmart.operators.lookup import lookup
from bugmart.operators.staging import with_snapshot_date, find_conflicts, sound_rows
from bugmart.schema import DATE_FIELDS, FIELDS, STAGED_KEY, STAGED_VALUES, Field
from bugmart.sources.tables import read_repartitioned
from bugmart.storage import materialize


def check_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, over-length and unparseable values per file and column.

    All columns are aggregated in a single pass, and only the per-file totals are unpivoted.
    """
    row_metrics = read_repartitioned(spark, data_dir, "dump_rows").select(
        "file_name",
        "bug_id",
        *(length(null_if_missing(field.raw)).alias(field.raw) for field in FIELDS[1:]),
        *(
            parse_timestamp(col(field.raw)).alias(f"{field.raw}_parsed")
            for field in DATE_FIELDS
        ),
    )
    return (
        row_metrics.groupBy("file_name")
        .agg(array(*map(_column_counts, FIELDS)).alias("columns"))
        .select("file_name", inline("columns"))
    )


def check_unique_bug_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bugs with conflicting rows within a snapshot, and list the columns that differ."""
    raw = read_repartitioned(spark, data_dir, "dump_rows")
    conflicting_rows = lookup(
        with_snapshot_date(raw), find_conflicts(raw), *STAGED_KEY, how="left_semi"
    )
    variants = (
        sound_rows(materialize(conflicting_rows.drop("snapshot_date")))
        .groupBy(*STAGED_KEY, *STAGED_VALUES)
        .agg(count("*").alias("copies"))
    )
    conflict_flags = {
        name: expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in STAGED_VALUES
    }
    return variants.groupBy(*STAGED_KEY).agg(
        count("*").alias("variants"),
        F.sum("copies").alias("raw_rows"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
    )


def _column_counts(field: Field) -> Column:
    """Build the quality aggregates for a column of value lengths, where null means missing."""
    length_column = field.raw
    too_long = f"count_if({length_column} > {field.limit})" if field.limit else "0L"
    is_date = field in DATE_FIELDS
    unparseable = (
        f"count({length_column}) - count({field.raw}_parsed)" if is_date else "0L"
    )
    max_length = f"max({length_column})" if field.limit or is_date else "int(NULL)"
    return expr(
        f"struct('{field.raw}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({length_column}) AS missing_values, {too_long} AS too_long,"
        f" {unparseable} AS unreadable, {max_length} AS max_length)"
    )

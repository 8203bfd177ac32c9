"""Data profiling, drift detection and diffs for pending snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from bugmart.functions.text import match_form, concat_matching_names
from bugmart.operators.ranking import top_with_ties
from bugmart.operators.versioning import version_window
from bugmart.plans.ingest.staging import stage_dump_rows
from bugmart.schema import STAGED_KEY, STAGED_VALUES, TEXT_FIELDS, UNKNOWN_MATCH
from bugmart.storage import materialize

PROFILED_COLUMNS = (
    "priority_name",
    "severity_name",
    "category_name",
    "os_name",
    "status_name",
    "resolution_name",
)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot: size, reporters, assigned, public and fixed shares, and date range."""
    bug_count = count("*")
    assigned_count = count_if(match_form("assignee_name") != UNKNOWN_MATCH)
    known_reporter = nullif(match_form("reporter_name"), lit(UNKNOWN_MATCH))
    name_columns = (
        "reporter_name",
        "assignee_name",
        "view_status_name",
        "resolution_name",
    )
    return (
        stage_dump_rows(spark, data_dir, [*name_columns, "date_submitted"])
        .groupBy("snapshot_date")
        .agg(
            bug_count.alias("bugs"),
            count_distinct(known_reporter).alias("reporters"),
            assigned_count.alias("assigned_bugs"),
            (assigned_count / bug_count).alias("assigned_share"),
            (count_if(match_form("view_status_name") == "public") / bug_count).alias(
                "public_share"
            ),
            (count_if(match_form("resolution_name") == "fixed") / bug_count).alias(
                "fixed_share"
            ),
            F.min("date_submitted").cast("date").alias("first_submitted"),
            F.max("date_submitted").cast("date").alias("last_submitted"),
        )
    )


def snapshot_frequent_values(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the most frequent values per snapshot and profiled column, including ties."""
    counts = _count_values(stage_dump_rows(spark, data_dir, PROFILED_COLUMNS))
    return (
        top_with_ties(
            counts, top, ["snapshot_date", "column_name"], [desc("bugs")], "value_rank"
        )
        .withColumn("share", expr("bugs / max(bugs) OVER (PARTITION BY snapshot_date)"))
        .where("column_name != ''")
        .select(
            "snapshot_date", "column_name", "value_text", "bugs", "share", "value_rank"
        )
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each column's value distribution since the previous snapshot.

    This detects swapped or emptied columns, which pass row-level validation. ``drift`` is the
    total variation distance, from 0 to 1: the share of bugs that would have to change value to
    restore the previous distribution. ``new_values`` counts values not in the previous snapshot.
    """
    counts = materialize(
        _count_values(stage_dump_rows(spark, data_dir, PROFILED_COLUMNS))
    )
    snapshot_sizes = counts.where("column_name = ''").selectExpr(
        "snapshot_date", "bugs AS size"
    )
    value_window = Window.partitionBy("column_name", "value_text").orderBy(
        "snapshot_date"
    )
    in_previous_snapshot = lag("snapshot_date").over(value_window) == col(
        "previous_date"
    )
    return (
        _with_neighbouring_dates(counts.where("column_name != ''"), snapshot_sizes)
        .withColumn("share", expr("bugs / size"))
        .withColumn(
            "previous_share",
            when(in_previous_snapshot, lag("share").over(value_window)),
        )
        .where("previous_date IS NOT NULL")
        .groupBy("snapshot_date", "column_name", "previous_date")
        .agg(
            expr("sum(greatest(share - coalesce(previous_share, 0), 0)) AS drift"),
            expr("count_if(previous_share IS NULL) AS new_values"),
        )
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bugs added, removed or changed between consecutive pending snapshots.

    Uses lag and lead over each bug's rows to avoid joining snapshots pairwise.
    """
    staged = stage_dump_rows(spark, data_dir)
    normalized_columns = {
        field.staged: match_form(field.staged) for field in TEXT_FIELDS
    }
    states = staged.withColumns(normalized_columns).select(
        *STAGED_KEY, struct(*STAGED_VALUES).alias("now")
    )
    bug_window = version_window("snapshot_date")
    window_columns = {
        "before": lag("now").over(bug_window),
        "was_listed": lag("snapshot_date")
        .over(bug_window)
        .eqNullSafe(col("previous_date")),
        "stays_listed": lead("snapshot_date")
        .over(bug_window)
        .eqNullSafe(col("next_date")),
    }
    change_flags = {
        name: expr(f"NOT now.{name} <=> before.{name}") for name in STAGED_VALUES
    }
    events_expr = """stack(3,
        NOT was_listed, snapshot_date, previous_date, 'added', NULL,
        was_listed AND changed IS NOT NULL, snapshot_date, previous_date, 'changed', changed,
        NOT stays_listed, next_date, snapshot_date, 'removed', NULL
    ) AS (happened, snapshot_date, previous_date, change_kind, changed_columns)"""
    return (
        _with_neighbouring_dates(states, staged.select("snapshot_date").distinct())
        .withColumns(window_columns)
        .withColumn("changed", concat_matching_names(change_flags))
        .selectExpr("bug_id", events_expr)
        .where("happened AND previous_date IS NOT NULL")
        .select(*STAGED_KEY, "previous_date", "change_kind", "changed_columns")
    )


def _count_values(staged: DataFrame) -> DataFrame:
    """Count bugs per snapshot, profiled column and value. An empty ``column_name`` marks totals."""
    values = array(*map(match_form, PROFILED_COLUMNS), lit(""))
    return (
        staged.select(
            "snapshot_date", posexplode(values).alias("position", "value_text")
        )
        .groupBy("snapshot_date", "position", "value_text")
        .agg(count("*").alias("bugs"))
        .withColumn("column_name", get(lit([*PROFILED_COLUMNS, ""]), "position"))
        .drop("position")
    )


def _with_neighbouring_dates(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``next_date`` and the other columns of each row's snapshot.

    There is at most one snapshot per day, so they can be sorted in one partition and broadcast.
    """
    date_window = Window.orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": lag("snapshot_date").over(date_window),
        "next_date": lead("snapshot_date").over(date_window),
    }
    return df.join(
        broadcast(snapshots.withColumns(adjacent_dates)), "snapshot_date", "left"
    )

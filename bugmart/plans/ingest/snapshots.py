"""Compare pending snapshots with the stored history to preview the effect of loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    lit,
)

from bugmart.functions.dates import (
    date_key,
    date_from_key,
    monday_on_or_before,
    weekly_sequence,
)
from bugmart.functions.text import match_form
from bugmart.operators.dimensions import with_date_keys
from bugmart.operators.staging import (
    with_snapshot_date,
    clean_and_deduplicate,
    stage_rows,
)
from bugmart.operators.versioning import VERSION_KEY, version_window
from bugmart.schema import NAME_COLUMNS, STAGED_KEY
from bugmart.sources.tables import read_repartitioned, read_star, read_table
from bugmart.storage import materialize


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw, rejected, duplicate and inserted row counts of each pending snapshot.

    Inserted rows are split further into those that follow an earlier version of their bug, those
    that replace a stored version, and those that are a bug's first version.
    """
    pending = clean_and_deduplicate(
        read_repartitioned(spark, data_dir, "dump_rows"), columns=()
    ).select(
        *STAGED_KEY,
        date_key("snapshot_date").alias("start_date_id"),
        "raw_rows",
        "sound_rows",
        "agree",
    )
    stored_keys = read_star(spark, data_dir).facts.select(*VERSION_KEY).distinct()
    bug_window = version_window()
    first_start = F.min(expr("IF(is_stored OR agree, start_date_id, NULL)")).over(
        bug_window
    )
    return (
        pending.unionByName(stored_keys, allowMissingColumns=True)
        .withColumn("is_stored", isnull("raw_rows"))
        .withColumns(
            {
                "follows": first_start < col("start_date_id"),
                "replaces": F.max("is_stored").over(bug_window.rangeBetween(0, 0)),
            }
        )
        .where("NOT is_stored")
        .groupBy("snapshot_date")
        .agg(
            expr("sum(raw_rows) AS raw_rows"),
            expr("sum(raw_rows - IF(agree, sound_rows, 0)) AS rejected_rows"),
            expr("sum(IF(agree, sound_rows - 1, 0)) AS repeated_rows"),
            expr("count_if(agree) AS inserted_rows"),
            expr("count_if(agree AND follows) AS closing_rows"),
            expr("count_if(agree AND replaces) AS replacing_rows"),
            expr("count_if(agree AND NOT follows AND NOT replaces) AS first_rows"),
        )
    )


def preview_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored values that a resent snapshot would overwrite, alongside the new values.

    Only snapshots whose date is already loaded are staged. Names are returned in normalized form
    and dates as date keys.
    """
    star = read_star(spark, data_dir)
    loaded_dates = broadcast(star.load_dates().toDF("snapshot_date"))
    raw = with_snapshot_date(read_table(spark, data_dir, "dump_rows"))
    resent = stage_rows(
        raw.join(loaded_dates, "snapshot_date", "left_semi").drop("snapshot_date")
    )

    fact_columns = ("summary", "date_submitted_id", "date_updated_id")
    compared_columns = (*NAME_COLUMNS, *fact_columns)
    string_values = (col(column).cast("string") for column in fact_columns)
    values = array(*map(match_form, NAME_COLUMNS), *string_values)
    amendments = materialize(
        with_date_keys(resent).select(*VERSION_KEY, values.alias("new_value"))
    )
    start_date_ids = [
        date_id
        for (date_id,) in amendments.select("start_date_id").distinct().collect()
    ]
    stored = star.where(col("start_date_id").isin(start_date_ids)).versions().facts
    matched = stored.join(amendments, list(VERSION_KEY))
    return (
        star.describe(matched, "started_on", *NAME_COLUMNS)
        .withColumns({"column_name": lit(list(compared_columns)), "old_value": values})
        .selectExpr(
            "started_on AS snapshot_date",
            "bug_id",
            "inline(arrays_zip(column_name, old_value, new_value))",
        )
        .where("old_value != new_value")
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's dump status (loaded, waiting, resent or missing) and fetch delay."""
    stored_counts = (
        read_star(spark, data_dir)
        .facts.groupBy("start_date_id")
        .agg(count("*").alias("stored"))
        .select(date_from_key("start_date_id").alias("snapshot_date"), "stored")
    )
    pending_counts = (
        read_table(spark, data_dir, "dump_rows")
        .groupBy("file_name", expr("date(fetched_at) AS fetched_at"))
        .agg(count("*").alias("waiting"))
    )
    weekly_counts = (
        stored_counts.unionByName(
            with_snapshot_date(pending_counts), allowMissingColumns=True
        )
        .groupBy(monday_on_or_before("snapshot_date").alias("week"))
        .agg(
            F.sum("stored").alias("stored"),
            F.sum("waiting").alias("waiting"),
            F.max(datediff("fetched_at", "snapshot_date")).alias("delay"),
        )
        .where("week IS NOT NULL")
    )
    # Fill gaps by exploding each populated week into itself and the empty weeks after it.
    fill_until = coalesce(
        date_sub(lead("week").over(Window.orderBy("week")), 7), "week"
    )
    return (
        weekly_counts.withColumn("until", fill_until)
        .withColumn("week_start", explode(weekly_sequence("week", "until")))
        .selectExpr(
            "week_start",
            "IF(week_start = week, coalesce(stored, 0), 0) AS stored_rows",
            "IF(week_start = week, coalesce(waiting, 0), 0) AS waiting_rows",
            "CASE WHEN week_start != week THEN 'missing' WHEN waiting IS NULL THEN 'loaded'"
            " WHEN stored IS NULL THEN 'waiting' ELSE 'resent' END AS coverage",
            "IF(week_start = week, delay, NULL) AS max_delay_days",
        )
    )

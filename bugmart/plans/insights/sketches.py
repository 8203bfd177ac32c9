"""Approximate aggregates from sketches built map-side, so raw rows are never shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    struct,
    trunc,
    zeroifnull,
)

from bugmart.functions.dates import date_from_key
from bugmart.functions.text import match_form, null_if_missing
from bugmart.operators.sizing import task_group_id
from bugmart.schema import UNKNOWN_KEY, UNKNOWN_MATCH
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_star, read_table

# 2^14 registers give a standard error of 0.8%, in 16 KB at most.
DISTINCT_SKETCH_BITS = 14
# Enough counters per frequent name to keep the count error below 10% of the share threshold.
COUNTERS_PER_NAME = 40


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct bugs and reporters per load month, per project, for both and overall.

    HyperLogLog sketches are written per load date and project. All totals are unions of these,
    so any other period can be queried later without rescanning the history.
    """
    known_reporter = nullif("reporter_id", lit(UNKNOWN_KEY))
    sketches = (
        read_star(spark, data_dir)
        .facts.withColumn("tasks", task_group_id())
        .groupBy("start_date_id", "project_id", "tasks")
        .agg(
            count("*").alias("history_rows"),
            hll_sketch_agg("bug_id", DISTINCT_SKETCH_BITS).alias("bugs"),
            hll_sketch_agg(known_reporter, DISTINCT_SKETCH_BITS).alias("reporters"),
        )
        .groupBy("start_date_id", "project_id")
        .agg(
            F.sum("history_rows").alias("history_rows"),
            hll_union_agg("bugs").alias("bugs"),
            hll_union_agg("reporters").alias("reporters"),
        )
        .withColumn("load_date", date_from_key("start_date_id"))
        .where("load_date IS NOT NULL")
        .drop("start_date_id")
    )
    published = publish(sketches, "load_summaries", output_dir)
    estimates = (
        zeroifnull(F.sum("history_rows")).alias("history_rows"),
        hll_sketch_estimate(hll_union_agg("bugs")).alias("approx_bugs"),
        hll_sketch_estimate(hll_union_agg("reporters")).alias("approx_reporters"),
    )
    group_columns = ["load_month", "project_id"]
    return (
        published.withColumn("load_month", trunc("load_date", "month"))
        .groupingSets([group_columns, ["load_month"], ["project_id"]], *group_columns)
        .agg(*estimates)
        .unionByName(published.agg(*estimates), allowMissingColumns=True)
    )


def approx_backlog_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 age of open bugs at each load.

    Ages are whole days, so each task's partial aggregate is a lossless histogram.
    """
    facts = read_star(spark, data_dir).select(
        "started_on", "submitted_on", "is_resolved"
    )
    load_window = Window.partitionBy("load_date")
    quantiles = (
        expr(
            f"min(IF(100 * up_to >= {percentile} * total, age, NULL)) AS p{percentile}_days"
        )
        for percentile in (50, 90, 99)
    )
    return (
        facts.where("NOT is_resolved")
        .selectExpr(
            "started_on AS load_date", "datediff(started_on, submitted_on) AS age"
        )
        .groupBy("load_date", "age")
        .agg(count("age").alias("n"))
        .where("n > 0")
        .withColumn("up_to", F.sum("n").over(load_window.orderBy("age")))
        .withColumn("total", F.sum("n").over(load_window))
        .groupBy("load_date")
        .agg(F.sum("n").alias("open_rows"), *quantiles)
    )


def approx_frequent_users(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find reporters and assignees who account for at least ``share`` of their role's raw rows.

    Counts are approximate, so the cutoff is lowered to 90% of ``share`` to avoid false
    negatives.
    """
    cutoff = 0.9 * share
    user_structs = [
        struct(
            lit(role).alias("user_role"),
            match_form(null_if_missing(role)).alias("user_name"),
        )
        for role in ("reporter", "assigned_to")
    ]
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(COUNTERS_PER_NAME / share)
    return (
        read_table(spark, data_dir, "dump_rows")
        .select(inline(array(*user_structs)))
        .where(col("user_name") != UNKNOWN_MATCH)
        .withColumn("tasks", task_group_id())
        .groupBy("user_role", "tasks")
        .agg(
            expr(f"approx_top_k_accumulate(user_name, {max_items_tracked}) AS sketch"),
            count("*").alias("role_rows"),
        )
        .groupBy("user_role")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("role_rows").alias("role_rows"),
        )
        .withColumn("frequent", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr(
            "user_role", "inline(frequent) AS (user_name, approx_rows)", "role_rows"
        )
        .where(col("approx_rows") >= col("role_rows") * cutoff)
    )

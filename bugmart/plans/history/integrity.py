"""Warehouse integrity checks that replace the constraints a database would enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    when,
)

from bugmart.functions.dates import date_key, previous_day_key, date_from_key
from bugmart.functions.text import to_sql_literals
from bugmart.operators.foreign_keys import (
    FOREIGN_KEYS,
    count_key_usage,
    get_member_keys,
)
from bugmart.operators.sizing import repartition_for_fanout
from bugmart.operators.versioning import VERSION_KEY, version_window
from bugmart.schema import (
    NAME_DIMENSIONS,
    NAME_KEYS,
    NAME_ROLES,
    UNKNOWN_KEY,
    Role,
    get_dimension_roles,
)
from bugmart.sources.tables import read_star


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unknown and orphaned values of each of the fact table's 17 foreign keys.

    Facts are aggregated by key first, so only distinct keys are joined to the dimensions.
    """
    star = read_star(spark, data_dir)
    members = get_member_keys(star.tables()).withColumn("is_member", lit(True))
    zero_counts = spark.sql(
        f"SELECT explode(array({to_sql_literals(FOREIGN_KEYS)})) AS fact_column, 0L AS uses"
    )
    return (
        count_key_usage(star.facts)
        .join(members, ["dimension", "member_id"], "left")
        .unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("orphan", expr("IF(is_member, NULL, member_id)"))
        .groupBy("fact_column")
        .agg(
            expr("sum(IF(member_id IS NULL, uses, 0)) AS null_rows"),
            expr(f"sum(IF(member_id = {UNKNOWN_KEY}, uses, 0)) AS unknown_rows"),
            expr("sum(IF(orphan IS NULL, 0, uses)) AS orphan_rows"),
            count("orphan").alias("orphan_keys"),
            F.min("orphan").alias("first_orphan"),
        )
    )


def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage counts for every dimension member, including those no fact references."""
    star = read_star(spark, data_dir)
    # Aggregate by dimension index and resolve names afterwards: much faster than grouping by name.
    dim_indexes = lit([NAME_DIMENSIONS.index(role.dimension) for role in NAME_ROLES])
    dim_names = lit([dimension.name for dimension in NAME_DIMENSIONS])
    member_key = ("position", "member_id")

    def unpivot_keys(facts: DataFrame, column: str) -> DataFrame:
        keys = posexplode(array(*map(_deduplicate_role_key, NAME_ROLES)))
        exploded = facts.select(column, keys.alias("role", "member_id"))
        return exploded.select(
            get(dim_indexes, "role").alias("position"), "member_id", column
        )

    history_usage = (
        unpivot_keys(star.facts, "start_date_id")
        .groupBy(*member_key)
        .agg(
            count("*").alias("history_rows"),
            F.max("start_date_id").alias("last_start_date_id"),
        )
    )
    # Repartition before aggregating, or each scan task would hold its bugs in memory once per role.
    # Deduplicate before that, since duplicate rows would all hash to one partition and cause skew.
    current_facts = star.current().facts.select("bug_id", *NAME_KEYS).distinct()
    current_usage = (
        repartition_for_fanout(
            unpivot_keys(current_facts, "bug_id"),
            [*member_key, "bug_id"],
            star.facts,
            len(NAME_ROLES),
        )
        .groupBy(*member_key)
        .agg(count_distinct("bug_id").alias("current_bugs"))
    )
    usage = history_usage.join(current_usage, list(member_key), "left").withColumn(
        "dimension", get(dim_names, "position")
    )
    return (
        get_member_keys(star.tables(NAME_DIMENSIONS))
        .join(usage, ["dimension", "member_id"], "left")
        .select(
            "dimension",
            "member_id",
            "history_rows",
            "current_bugs",
            "last_start_date_id",
        )
        .fillna(0, ["history_rows", "current_bugs"])
    )


def audit_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bugs with duplicate starts, inverted intervals, gaps, overlaps or current rows != 1."""
    versions = (
        read_star(spark, data_dir)
        .facts.groupBy(*VERSION_KEY)
        .agg(
            count("*").alias("copies"),
            count_if("is_current").alias("current_rows"),
            expr("count_if(end_date_id < start_date_id) AS inverted_rows"),
            max_by("end_date_id", "bug_fact_key").alias("end_date_id"),
        )
        .withColumn("started_on", date_from_key("start_date_id"))
    )
    # Null start dates sort first, so the row after a dated version is always the next version.
    window = version_window("started_on")
    next_start = when(isnotnull("started_on"), lead("started_on").over(window))
    end_key = col("end_date_id")
    next_start_key = date_key("next_start")
    return (
        versions.withColumn("next_start", next_start)
        .groupBy("bug_id")
        .agg(
            F.sum("copies").alias("history_rows"),
            F.sum("current_rows").alias("current_rows"),
            expr("sum(copies - 1) AS repeated_starts"),
            F.sum("inverted_rows").alias("inverted_rows"),
            count_if(coalesce(end_key, next_start_key) >= next_start_key).alias(
                "overlap_count"
            ),
            count_if(end_key < previous_day_key("next_start")).alias("gap_count"),
        )
        .where(
            "current_rows != 1 OR repeated_starts + inverted_rows + overlap_count + gap_count > 0"
        )
    )


def _deduplicate_role_key(role: Role) -> Column:
    """Return a role's key, or null if an earlier role has that member, to count it once per row."""
    dim_roles = get_dimension_roles(role.dimension)
    earlier_keys = [col(other.key) for other in dim_roles[: dim_roles.index(role)]]
    key = col(role.key)
    return when(~key.isin(earlier_keys), key) if earlier_keys else key

"""Insert-only dimension maintenance and surrogate key lookups for staged rows.

All name dimensions are processed in one pass, in long format with one row per member. The columns
are ``dimension``, ``names`` (one name, or three for an operating system) and ``match``, the
normalized names used as the join key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    dayofmonth,
    expr,
    lit,
    month,
    posexplode,
    struct,
    transform,
    year,
)

from bugmart.functions.dates import UNKNOWN_DATE, date_key, date_key_or_unknown
from bugmart.functions.text import match_form, to_sql_literals
from bugmart.operators.lookup import Lookup, lookup_all
from bugmart.operators.numbering import number_rows
from bugmart.schema import (
    CALENDAR,
    NAME_COLUMNS,
    NAME_KEYS,
    NAME_ROLES,
    UNKNOWN,
    UNKNOWN_KEY,
    UNKNOWN_MATCH,
    USER,
    Dimension,
    Role,
    get_dimension_roles,
)
from bugmart.storage import Materializer, materialize

Tables = Mapping[Dimension, DataFrame]


def build_unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build a dimension's Unknown member (key 0), used for missing values and failed lookups."""
    key = lit(UNKNOWN_KEY).cast("bigint").alias(dimension.key)
    if dimension == CALENDAR:
        values = calendar_columns(lit(UNKNOWN_DATE.isoformat()).cast("date"))
    else:
        values = [lit(UNKNOWN).alias(column) for column in dimension.columns]
    return spark.range(1, numPartitions=1).select(key, *values)


def extract_staged_members(
    staged_df: DataFrame, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Return the distinct staged members across all roles, with ``first_seen`` and ``uses``.

    If a member has several spellings, keep the one from the earliest snapshot, breaking ties by
    the lowest sort order.
    """
    roles = [
        role for dimension in dimensions for role in get_dimension_roles(dimension)
    ]
    return (
        reduce(DataFrame.unionByName, _spellings(staged_df, roles))
        .groupBy("dimension", _match_key())
        .agg(
            F.min(struct("first_seen", "names")).alias("first"),
            F.sum("uses").alias("uses"),
        )
        .select("dimension", "match", "first.*", "uses")
    )


def union_stored_members(tables: Tables) -> DataFrame:
    """Union the dimension tables in long format, aliasing each key to ``member_id``."""
    member_dfs = (
        table.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS member_id",
            f"array({', '.join(dimension.columns)}) AS names",
        )
        for dimension, table in tables.items()
    )
    return reduce(DataFrame.union, member_dfs).select("*", _match_key())


def find_new_members(
    incoming_df: DataFrame,
    stored: DataFrame,
    reserved_keys: Mapping[Dimension, int] | None = None,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return incoming members missing from ``stored``, with newly assigned surrogate keys.

    New keys start above all stored and reserved keys. They are assigned by first snapshot and then
    by name, so a backfill produces the same keys as weekly incremental loads.
    """
    reserved_keys_sql = "".join(
        f", IF(dimension = '{dimension.name}', {key}, NULL)"
        for dimension, key in (reserved_keys or {}).items()
    )
    new_df = incoming_df.where(
        f"exists(match, name -> name != '{UNKNOWN_MATCH}')"
    ).join(stored, ["dimension", "match"], "left_anti")
    ranked_df = number_rows(
        new_df, "position", ["first_seen", "match"], ["dimension"], materializer
    )
    max_keys_df = stored.groupBy("dimension").agg(F.max("member_id").alias("last_key"))
    return ranked_df.join(broadcast(max_keys_df), "dimension", "left").selectExpr(
        "dimension",
        f"greatest(last_key, {UNKNOWN_KEY}{reserved_keys_sql}) + position AS member_id",
        "names",
        "match",
    )


def merge_members(staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Union stored and new members. ``stored_id`` is null for new members."""
    incoming_df = materialize(extract_staged_members(staged_df, tables))
    stored_df = union_stored_members(tables)
    all_df = stored_df.withColumn("stored_id", col("member_id")).unionByName(
        find_new_members(incoming_df, stored_df), allowMissingColumns=True
    )
    return all_df.join(
        incoming_df.drop("names"), ["dimension", "match"], "left"
    ).fillna(0, "uses")


def select_dimension_rows(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's members from long format and project them to its table schema."""
    name_exprs = (
        f"names[{i}] AS {column}" for i, column in enumerate(dimension.columns)
    )
    return members_df.where(col("dimension") == dimension.name).selectExpr(
        f"member_id AS {dimension.key}", *name_exprs
    )


def find_new_calendar_rows(staged_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return calendar rows for staged dates that are missing from ``calendar_df``.

    Includes the day before each snapshot, which is the end date of the versions it closes.
    """
    dates = "date(date_submitted), date(date_updated), snapshot_date, date_sub(snapshot_date, 1)"
    return (
        staged_df.selectExpr(f"explode(array({dates})) AS day")
        .where("day IS NOT NULL")
        .distinct()
        .select(date_key("day").alias(CALENDAR.key), *calendar_columns(col("day")))
        .join(calendar_df, CALENDAR.key, "left_anti")
    )


def calendar_columns(date_col: Column) -> list[Column]:
    """Return the calendar dimension's non-key columns for a date."""
    values = (date_col, dayofmonth(date_col), month(date_col), year(date_col))
    return [value.alias(column) for value, column in zip(values, CALENDAR.columns)]


def with_date_keys(staged_df: DataFrame) -> DataFrame:
    """Add the three fact date keys. They are derived directly, so no calendar join is needed."""
    return staged_df.withColumns(
        {
            "start_date_id": date_key("snapshot_date"),
            "date_submitted_id": date_key_or_unknown("date_submitted"),
            "date_updated_id": date_key_or_unknown("date_updated"),
        }
    )


def with_dimension_keys(
    staged_df: DataFrame, tables: Tables, costly: bool = False
) -> DataFrame:
    """Replace the names in staged rows with dimension keys, and add date keys.

    If several members match, the smallest key is used. Names with no match in ``tables`` get the
    Unknown key and are counted in ``missed_lookups``. See ``lookup_all`` for ``costly``.
    """
    key_dfs = {
        dimension: table.groupBy(*map(match_form, dimension.columns)).agg(
            F.min(dimension.key)
        )
        for dimension, table in tables.items()
    }
    # User lookups may shuffle, so run them last, once compact keys have replaced the other names.
    lookups = [
        Lookup(
            key_dfs[role.dimension].toDF(*role.columns, role.key),
            role.columns,
            few=role.key == "assignee_id",
        )
        for role in sorted(NAME_ROLES, key=lambda role: role.dimension == USER)
        if role.dimension in key_dfs
    ]
    null_keys = {
        r.key: expr("bigint(NULL)") for r in NAME_ROLES if r.dimension not in key_dfs
    }
    normalized_cols = {name: match_form(name) for name in NAME_COLUMNS}
    normalized_df = with_date_keys(staged_df).withColumns(normalized_cols | null_keys)
    miss_count_sql = " + ".join(f"int({key} IS NULL)" for key in NAME_KEYS)
    return (
        lookup_all(normalized_df, lookups, costly=costly)
        .withColumn("missed_lookups", expr(miss_count_sql))
        .fillna(UNKNOWN_KEY, list(NAME_KEYS))
        .drop(*NAME_COLUMNS)
    )


def to_fact_rows(staged_df: DataFrame, tables: Tables, *extra_exprs: str) -> DataFrame:
    """Map staged rows to the fact schema, without the surrogate key, end date and current flag."""
    columns = (
        "bug_id",
        "start_date_id",
        "summary",
        "date_submitted_id",
        "date_updated_id",
    )
    return with_dimension_keys(staged_df, tables).selectExpr(
        *columns, *NAME_KEYS, *extra_exprs
    )


def _spellings(df: DataFrame, roles: Sequence[Role]) -> Iterator[DataFrame]:
    """Yield usage counts per spelling. Grouping by scalar names is cheaper than by arrays."""
    aggs = (F.min("snapshot_date").alias("first_seen"), count("*").alias("uses"))
    scalar_roles = [role for role in roles if len(role.columns) == 1]
    if scalar_roles:
        names = array(*(role.columns[0] for role in scalar_roles))
        dimension = f"array({to_sql_literals(role.dimension.name for role in scalar_roles)})[role]"
        yield (
            df.select("snapshot_date", posexplode(names).alias("role", "name"))
            .groupBy("role", "name")
            .agg(*aggs)
            .selectExpr(
                f"{dimension} AS dimension",
                "array(name) AS names",
                "first_seen",
                "uses",
            )
        )
    for role in roles:
        if role not in scalar_roles:
            member_cols = {
                "dimension": lit(role.dimension.name),
                "names": array(*role.columns),
            }
            yield df.groupBy(*role.columns).agg(*aggs).withColumns(member_cols).drop(
                *role.columns
            )


def _match_key() -> Column:
    return transform("names", lambda name: match_form(name)).alias("match")

"""The star schema: the fact table, its dimensions, and the base views used by reports."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from bugmart.functions.dates import UNKNOWN_DATE, as_date, date_from_key, to_date_key
from bugmart.functions.text import match_form
from bugmart.model.attributes import DERIVED_ATTRIBUTES, ROLE_BY_COLUMN
from bugmart.operators.lookup import Lookup, lookup_all
from bugmart.operators.sizing import fits_broadcast
from bugmart.schema import CALENDAR, DIMENSIONS, UNKNOWN_MATCH, USER, Dimension

_UNKNOWN_DAY = {
    "cal_date": f"DATE '{UNKNOWN_DATE}'",
    "cal_day": UNKNOWN_DATE.day,
    "cal_month": UNKNOWN_DATE.month,
    "cal_year": UNKNOWN_DATE.year,
}


@dataclass(frozen=True)
class Star:
    """A fact table and a dimension reader. Dimensions are read only when a query uses them.

    If the facts contain multiple warehouse snapshots, the ``moment`` columns identify each one.
    """

    facts: DataFrame
    dimension: Callable[[Dimension], DataFrame]
    moment: tuple[str, ...] = ()

    def tables(
        self, dimensions: Iterable[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DataFrame]:
        """Return the table for each of ``dimensions``."""
        return {dimension: self.dimension(dimension) for dimension in dimensions}

    def where(self, condition: Column | str) -> Star:
        """Filter the facts by a condition on fact table columns."""
        return replace(self, facts=self.facts.where(condition))

    def with_members(self, dimension: Dimension, dim_df: DataFrame) -> Star:
        """Return a copy with one dimension table replaced by ``dim_df``."""
        read_dim = self.dimension
        return replace(
            self, dimension=lambda dim: dim_df if dim == dimension else read_dim(dim)
        )

    def submitted_in(self, year: int | None) -> Star:
        """Filter to facts submitted in calendar year ``year``, or keep all facts if it is None.

        The year's date keys are collected first so the filter is pushed down to the fact scan.
        """
        if year is None:
            return self
        dates_df = (
            self.dimension(CALENDAR).where(col("cal_year") == year).select(CALENDAR.key)
        )
        date_keys = ", ".join(str(key) for (key,) in dates_df.collect())
        return self.where(f"date_submitted_id IN ({date_keys or 'NULL'})")

    def as_of(self, day: datetime.date | str | None) -> Star:
        """Return a point-in-time view of the facts as of ``day``, or as of today if it is None.

        Rows that started later are excluded, and rows valid on that day are marked as current.
        """
        if day is None:
            return self
        date_key = to_date_key(as_date(day))
        was_valid = expr(f"end_date_id IS NULL OR end_date_id >= {date_key}")
        facts = self.facts.where(f"start_date_id <= {date_key}").withColumns(
            {
                "is_current": was_valid,
                "end_date_id": when(~was_valid, col("end_date_id")),
            }
        )
        return replace(self, facts=facts)

    def current(self) -> Star:
        """Filter to rows flagged as current. A bug with corrupt history may have several or none."""
        return self.where("is_current")

    def latest(self, among: DataFrame | None = None) -> Star:
        """Return the most recently loaded current row for each bug.

        ``among`` optionally lists the bugs the caller needs. If it is small enough to broadcast,
        all other bugs are filtered out before the shuffle.
        """
        facts = self.current().facts
        if among is not None and fits_broadcast(among):
            facts = facts.join(broadcast(among.select("bug_id")), "bug_id", "left_semi")
        return replace(self, facts=facts)._loaded_last("bug_id", *self.moment)

    def versions(self) -> Star:
        """Return the most recently loaded row for each bug and known start date.

        ``copies`` holds the row count before deduplication.
        """
        dated_star = self.where(date_from_key("start_date_id").isNotNull())
        return dated_star._loaded_last("bug_id", "start_date_id")

    def load_dates(self) -> DataFrame:
        """Return distinct known start dates as ``load_date``. The calendar bounds the row count."""
        start_dates_df = self.facts.select("start_date_id").distinct()
        return start_dates_df.select(
            date_from_key("start_date_id").alias("load_date")
        ).dropna()

    def first_load(self) -> Column:
        """Return the earliest known start date as a scalar subquery."""
        return self.facts.select(F.min(date_from_key("start_date_id"))).scalar()

    def last_load(self) -> Column:
        """Return the latest known start date as a scalar subquery."""
        return self.facts.select(F.max(date_from_key("start_date_id"))).scalar()

    def select(self, *attributes: str) -> DataFrame:
        """Return one row per fact with the given attributes."""
        return self.describe(self.facts, *attributes).selectExpr(*attributes)

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add any missing ``attributes`` to ``df`` using its foreign keys.

        Names are normalized with ``match_form``. An unmatched key resolves to the Unknown member.
        A null key, which occurs only for an open-ended row's end date, resolves to null.
        """
        missing = resolve_dependencies(attributes, set(df.columns))
        lookup_cols = [name for name in missing if name in ROLE_BY_COLUMN]
        if lookup_cols:
            df = self._join_members(df, lookup_cols, as_stored=False).withColumns(
                {name: coalesce_unknown(name) for name in lookup_cols}
            )
        for name in missing:
            if name in DERIVED_ATTRIBUTES:
                df = df.withColumn(name, DERIVED_ATTRIBUTES[name].column())
        return df

    def spell_out(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add dimension attributes exactly as stored, with nulls for unmatched keys."""
        return self._join_members(df, attributes, as_stored=True)

    def with_username(self, totals_df: DataFrame, key: str) -> DataFrame:
        """Add the stored ``username`` to per-user aggregates, whose join key is not skewed."""
        return totals_df.join(
            self.dimension(USER).withColumnRenamed(USER.key, key), key, "left"
        )

    def _join_members(
        self, df: DataFrame, attributes: Sequence[str], as_stored: bool
    ) -> DataFrame:
        requested = set(attributes)
        roles = dict.fromkeys(ROLE_BY_COLUMN[name] for name in attributes)
        tables = {}
        for dimension in dict.fromkeys(role.dimension for role in roles):
            dim_df = self.dimension(dimension)
            if not as_stored and dimension != CALENDAR:
                dim_df = dim_df.withColumns(
                    {name: match_form(name) for name in dimension.columns}
                )
            tables[dimension] = dim_df
        lookups = []
        # User joins may need a shuffle, so run them first, while the rows are still narrow.
        for role in sorted(roles, key=lambda role: role.dimension != USER):
            renames = zip(role.dimension.columns, role.columns)
            dim_df = tables[role.dimension].selectExpr(
                f"{role.dimension.key} AS {role.key}",
                *(
                    f"{column} AS {name}"
                    for column, name in renames
                    if name in requested
                ),
            )
            lookups.append(Lookup(dim_df, [role.key], few=role.key == "assignee_id"))
        return lookup_all(df, lookups)

    def _loaded_last(self, *keys: str) -> Star:
        # Use one aggregate per column instead of a window: partial aggregation reduces duplicates
        # before the shuffle, and unused columns are pruned from the scan.
        latest_cols = (
            expr(f"max_by({column}, bug_fact_key) AS {column}")
            for column in self.facts.columns
            if column not in (*keys, "copies")
        )
        facts = self.facts.groupBy(*keys).agg(*latest_cols, expr("count(*) AS copies"))
        return replace(self, facts=facts)


def resolve_dependencies(attributes: Iterable[str], available: set[str]) -> list[str]:
    """Return the attributes and dependencies missing from ``available``, in dependency order."""
    ordered: dict[str, None] = {}
    for name in attributes:
        if name in available:
            continue
        if name in DERIVED_ATTRIBUTES:
            ordered.update(
                dict.fromkeys(
                    resolve_dependencies(DERIVED_ATTRIBUTES[name].needs, available)
                )
            )
        elif name not in ROLE_BY_COLUMN:
            raise ValueError(f"There is no attribute named {name!r}.")
        ordered[name] = None
    return list(ordered)


def coalesce_unknown(attribute: str) -> Column:
    """Default a dimension attribute to the Unknown member's value for unmatched non-null keys."""
    role = ROLE_BY_COLUMN[attribute]
    column = role.dimension.columns[role.columns.index(attribute)]
    unknown = _UNKNOWN_DAY.get(column, f"'{UNKNOWN_MATCH}'")
    return expr(f"IF({role.key} IS NULL, NULL, coalesce({attribute}, {unknown}))")

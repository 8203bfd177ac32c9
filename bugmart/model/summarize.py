"""Evaluate measures with grouping, filters, dimension roles and subtotals.

Distinct counts dominate the cost. Spark would expand every fact once per distinct count and again
per subtotal. Instead, facts are pre-aggregated to one row per group and bug, with a column for
each count, so a dozen counts need only one scan and one shuffle. The shuffle key includes both
the group and the bug, which avoids skew from a dominant project or user.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import combinations
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from bugmart.model.attributes import (
    HIGH_CARDINALITY_ATTRIBUTES,
    resolve_roles,
    resolve_attribute,
)
from bugmart.model.measure import (
    Aggregate,
    Filter,
    Measure,
    all_of,
    as_filters,
    distinct_count,
)
from bugmart.model.star import Star
from bugmart.operators.sizing import repartition_for_fanout

Levels = Sequence[Sequence[str]]

TOTAL: Levels = ((),)


def rollup(by: Sequence[str]) -> Levels:
    """Return the subtotal levels of a hierarchy, ending with the grand total."""
    return [by[:depth] for depth in reversed(range(len(by)))]


def cube(by: Sequence[str]) -> Levels:
    """Return a subtotal level for every proper subset of the attributes."""
    return [
        subset for size in reversed(range(len(by))) for subset in combinations(by, size)
    ]


def summarize(
    star: Star,
    measures: Mapping[str, Measure],
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    roles: Mapping[str, str] | None = None,
    subtotals: Levels = (),
    keep_filters: bool = False,
    depth: str | None = None,
    level: str | None = None,
) -> DataFrame:
    """Group the facts by the ``by`` attributes and return one column per measure.

    ``where`` maps attributes to conditions, and ``roles`` selects roles for role-playing
    dimensions. Each of ``subtotals`` is an additional grouping set drawn from ``by``; the other
    ``by`` columns are null in its rows. ``depth`` names a column holding the size of the row's
    grouping set, and ``level`` names one that numbers the subtotals from 1. A measure's ``where``
    overrides the grouping and filter on the same attribute unless ``keep_filters`` is set.
    """
    if not measures:
        raise ValueError("At least one measure is needed.")
    levels = [tuple(by), *map(tuple, subtotals)]
    filters = as_filters(where or {})
    aggregates = dict.fromkeys(
        agg for measure in measures.values() for agg in measure.aggregates()
    )
    aliases = {aggregate: f"_value_{n}" for n, aggregate in enumerate(aggregates)}

    scopes: dict[_Scope, dict[str, Aggregate]] = {}
    for aggregate, name in aliases.items():
        scope, resolved = _place(aggregate, by, filters, roles or {}, keep_filters)
        scopes.setdefault(scope, {})[name] = resolved

    # Aggregates over the full grouping determine the output rows. Coarser-grained aggregates
    # are repeated on every row they cover.
    full_scopes = {
        scope: aggs for scope, aggs in scopes.items() if len(scope.by) == len(by)
    }
    if not full_scopes:
        scope, row_count = _place(
            Aggregate(F.sum), by, filters, roles or {}, keep_filters
        )
        full_scopes = {scope: {"_rows": row_count}}
    df = _evaluate_scopes(star, full_scopes, by, levels)
    for scope, aggs in scopes.items():
        if scope not in full_scopes:
            keys = [name for name, _ in scope.by]
            coarser_df = _evaluate_scopes(star, {scope: aggs}, keys, levels)
            df = _join_coarser_aggregates(
                df, coarser_df, ["_level", *keys] if subtotals else keys, aggs
            )

    agg_cols = {aggregate: col(name) for aggregate, name in aliases.items()}
    depths = ", ".join(str(len(grouping_set)) for grouping_set in levels)
    return df.select(
        *([col("_level").alias(level)] if level else []),
        *([expr(f"array({depths})[_level]").alias(depth)] if depth else []),
        *by,
        *(measure.column(agg_cols).alias(name) for name, measure in measures.items()),
    )


def get_contributing_facts(
    star: Star,
    measure: Measure,
    where: Mapping[str, Any] | None = None,
    roles: Mapping[str, str] | None = None,
    keep_filters: bool = False,
) -> DataFrame:
    """Return the fact rows that contribute to a measure in the equivalent ``summarize`` call."""
    filters, filter_sets = as_filters(where or {}), {}
    for aggregate in measure.aggregates():
        scope, resolved = _place(aggregate, (), filters, roles or {}, keep_filters)
        has_value = Filter(resolved.attribute or "bug_id", isnotnull)
        conditions = (*scope.filters, *resolved.filters, has_value)
        filter_sets.setdefault(scope.latest, []).append(conditions)

    def filter_facts(latest: bool) -> DataFrame:
        required = (
            item.attribute for filter_set in filter_sets[latest] for item in filter_set
        )
        df = star.describe((star.latest() if latest else star).facts, *required)
        is_used = reduce(operator.or_, map(all_of, filter_sets[latest]))
        return df.where(is_used).select(star.facts.columns)

    return reduce(
        lambda acc, df: acc.union(df).distinct(), map(filter_facts, filter_sets)
    )


def resolve_simple_aggregates(
    measures: Mapping[str, Measure], by: Sequence[str]
) -> dict[Aggregate, Aggregate]:
    """Map each of the measures' aggregates to a copy with role-playing attributes resolved.

    Every aggregate must be simple under the grouping ``by``: it reads only its own group's facts,
    and any distinct count is over bugs. Such measures can be evaluated from one row per group
    and bug.
    """
    base_scope, _ = _place(Aggregate(F.sum), by, (), {}, False)
    distinct_bugs = distinct_count("bug_id")
    resolved = {}
    for name, measure in measures.items():
        for aggregate in measure.aggregates():
            scope, agg = _place(aggregate, by, (), {}, False)
            if (
                scope != base_scope
                or agg.distinct
                and replace(agg, filters=()) != distinct_bugs
            ):
                raise ValueError(
                    f"{name} needs more than the facts and bugs of its own group."
                )
            resolved[aggregate] = agg
    return resolved


class _Scope(NamedTuple):
    """An aggregate's context: (alias, attribute) grouping pairs, filters and a latest-only flag."""

    by: tuple[tuple[str, str], ...]
    filters: tuple[Filter, ...]
    latest: bool


def _place(
    aggregate: Aggregate,
    by: Sequence[str],
    filters: Sequence[Filter],
    roles: Mapping[str, str],
    keep_filters: bool,
) -> tuple[_Scope, Aggregate]:
    """Return an aggregate's scope and a copy of it with role-playing attributes resolved."""
    roles = resolve_roles(roles, dict(aggregate.roles))

    def resolve_filters(items: Sequence[Filter]) -> tuple[Filter, ...]:
        return tuple(
            item._replace(attribute=resolve_attribute(item.attribute, roles))
            for item in items
        )

    agg_filters = resolve_filters(aggregate.filters)
    ignored = {
        item.attribute for item in agg_filters if item.overrides and not keep_filters
    }
    ignored.update(resolve_attribute(name, roles) for name in aggregate.ignored)
    scope = _Scope(
        tuple(
            (name, resolve_attribute(name, roles))
            for name in by
            if resolve_attribute(name, roles) not in ignored
        ),
        tuple(
            item for item in resolve_filters(filters) if item.attribute not in ignored
        ),
        aggregate.latest,
    )
    attribute = aggregate.attribute and resolve_attribute(aggregate.attribute, roles)
    return scope, Aggregate(
        aggregate.reduce, attribute, aggregate.distinct, agg_filters
    )


def _evaluate_scopes(
    star: Star,
    scopes: Mapping[_Scope, Mapping[str, Aggregate]],
    by: Sequence[str],
    levels: Levels,
) -> DataFrame:
    """Evaluate scopes that share grouping columns, returning one column per aggregate.

    Partial results are unioned and aggregated together to avoid an outer join.
    """
    partials = []
    for scope, aggs in scopes.items():
        # Compute non-distinct aggregates in the same pass as the first distinct aggregate.
        grains = list(
            dict.fromkeys(agg.attribute for agg in aggs.values() if agg.distinct)
        )
        for n, grain in enumerate(grains or [None]):
            grain_aggs = {
                name: agg
                for name, agg in aggs.items()
                if (agg.attribute == grain if agg.distinct else n == 0)
            }
            partials.append(
                _compute_partial_aggregates(star, scope, grain_aggs, grain, levels)
            )
    if () in levels:
        # Emit a grand total row even if there are no facts.
        partials.append(
            star.facts.sparkSession.sql(f"SELECT {levels.index(())} AS _level")
        )
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), partials
    )
    return df.groupBy("_level", *by).agg(
        *(
            agg.reduce(col(name)).alias(name)
            for aggs in scopes.values()
            for name, agg in aggs.items()
        )
    )


def _compute_partial_aggregates(
    star: Star,
    scope: _Scope,
    aggs: Mapping[str, Aggregate],
    grain: str | None,
    levels: Levels,
) -> DataFrame:
    """Compute partial aggregates for each level, group and ``grain`` value."""
    facts = (star.latest() if scope.latest else star).facts
    df = star.describe(facts, *(item.attribute for item in scope.filters))
    if scope.filters:
        df = df.where(all_of(scope.filters))
    required = [attribute for _, attribute in scope.by]
    for agg in aggs.values():
        required += agg.needs()
    df = star.describe(df, *required)

    def pre_aggregate(agg: Aggregate, value: Column) -> Column:
        return F.max(value) if agg.distinct else agg.reduce(value)

    keys = [*scope.by, *([("_grain", grain)] if grain else [])]
    partial_df = df.groupBy(
        *(expr(f"{attribute} AS {name}") for name, attribute in keys)
    ).agg(
        *(pre_aggregate(agg, agg.row_value()).alias(name) for name, agg in aggs.items())
    )
    if len(levels) == 1:
        return partial_df.withColumn("_level", lit(0)).drop("_grain")

    # Co-locate each bug's few rows so that expanding them to every level needs no further shuffle.
    # Skip this for high-cardinality groupings such as user, where rows per bug are unbounded.
    if grain and HIGH_CARDINALITY_ATTRIBUTES.isdisjoint(
        attribute for _, attribute in scope.by
    ):
        partial_df = repartition_for_fanout(
            partial_df, ["_grain"], star.facts, len(levels)
        )
    expanded_df = _expand_grouping_levels(partial_df, scope, levels)
    if not grain:
        return expanded_df
    return (
        expanded_df.groupBy("_level", *(name for name, _ in keys))
        .agg(*(pre_aggregate(agg, col(name)).alias(name) for name, agg in aggs.items()))
        .drop("_grain")
    )


def _expand_grouping_levels(df: DataFrame, scope: _Scope, levels: Levels) -> DataFrame:
    def null_if_rolled_up(name: str) -> Column:
        level_ids = ", ".join(str(n) for n, level in enumerate(levels) if name in level)
        return expr(f"IF(_level IN ({level_ids}), {name}, NULL)")

    level_id = expr(f"explode(sequence(0, {len(levels) - 1}))")
    return df.withColumn("_level", level_id).withColumns(
        {name: null_if_rolled_up(name) for name, _ in scope.by}
    )


def _join_coarser_aggregates(
    df: DataFrame,
    coarser_df: DataFrame,
    join_keys: Sequence[str],
    agg_cols: Collection[str],
) -> DataFrame:
    """Add ``agg_cols`` from the coarser-grained row that matches on ``join_keys``."""
    if not join_keys:
        overall = coarser_df.select(struct(*agg_cols)).scalar()
        return df.withColumn("_overall", overall).select(*df.columns, "_overall.*")
    key = struct(*join_keys).alias("_key")
    return (
        df.select("*", key)
        .join(coarser_df.select(key, *agg_cols), "_key", "left")
        .drop("_key")
    )

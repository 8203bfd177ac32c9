"""Measures: aggregates that are defined once and evaluated under any grouping and filter.

Derive new measures from existing ones with filters, role overrides and arithmetic::

    severe = OPEN_BUGS.where(severity_name=["major", "crash"])
    severe_share = severe / OPEN_BUGS

A condition is a value, a collection of values, an ``other_than`` exclusion, or a function from the
attribute's column to a Boolean column. Name matching ignores case and trailing spaces.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from bugmart.functions.numbers import ratio
from bugmart.functions.text import concat_distinct, to_sql_literals
from bugmart.model.attributes import NAMES

Reducer = Callable[[Column], Column]


class Filter(NamedTuple):
    """A condition on one attribute. With ``overrides``, it replaces the caller's filter on it."""

    attribute: str
    condition: Any
    overrides: bool = False
    negated: bool = False

    def test(self) -> Column:
        """Build the Boolean predicate for this filter."""
        if callable(self.condition):
            predicate = self.condition(col(self.attribute))
        elif self.attribute in NAMES and self.condition:
            names = (
                f"lower(rtrim({to_sql_literals([str(name)])}))"
                for name in self.condition
            )
            predicate = expr(f"{NAMES[self.attribute]} IN ({', '.join(names)})")
        else:
            predicate = col(self.attribute).isin(list(self.condition))
        return ~predicate if self.negated else predicate


def as_filters(
    conditions: Mapping[str, Any], overrides: bool = False
) -> tuple[Filter, ...]:
    """Convert an ``{attribute: condition}`` mapping to filters."""

    def build_filter(attribute: str, condition: Any) -> Filter:
        if isinstance(condition, Mapping):
            return build_filter(attribute, condition["not"])._replace(negated=True)
        if isinstance(condition, (list, tuple, set, frozenset, range)):
            return Filter(attribute, tuple(condition), overrides)
        return Filter(
            attribute, condition if callable(condition) else (condition,), overrides
        )

    return tuple(build_filter(*item) for item in conditions.items())


def all_of(filters: Iterable[Filter]) -> Column:
    """Combine the filters into a single predicate with AND."""
    return reduce(operator.and_, [item.test() for item in filters] or [lit(True)])


def other_than(*values: Any) -> Mapping[str, Any]:
    """Return a JSON-serializable condition that excludes ``values``."""
    return {"not": values}


class Measure(ABC):
    """A value computed per group of facts. Empty counts are null, so reports show them as blank."""

    def where(self, **conditions: Any) -> Measure:
        """Filter the facts, overriding the caller's filters and grouping on the same attributes."""
        filters = as_filters(conditions, overrides=True)
        return self._map(lambda agg: replace(agg, filters=agg.filters + filters))

    def within(self, **conditions: Any) -> Measure:
        """Filter the facts further, preserving the caller's filters and grouping."""
        filters = as_filters(conditions)
        return self._map(lambda agg: replace(agg, filters=agg.filters + filters))

    def ignoring(self, *attributes: str) -> Measure:
        """Ignore the caller's filters and grouping on ``attributes`` to total across them."""
        return self._map(lambda agg: replace(agg, ignored=agg.ignored + attributes))

    def using(self, **roles: str) -> Measure:
        """Use the given roles for shared dimensions, e.g. ``using(calendar="updated")``."""
        return self._map(
            lambda agg: replace(agg, roles=tuple(roles.items()) + agg.roles)
        )

    def per_bug(self) -> Measure:
        """Deduplicate to the row that ``Star.latest`` selects for each bug, before any filter."""
        return self._map(lambda agg: replace(agg, latest=True))

    def or_zero(self) -> Measure:
        """Replace null results with zero."""
        return Formula(lambda value: coalesce(value, lit(0)), (self,))

    def __add__(self, other: Measure) -> Measure:
        return Formula(_make_null_safe(operator.add), (self, other))

    def __sub__(self, other: Measure) -> Measure:
        return Formula(_make_null_safe(operator.sub), (self, other))

    def __mul__(self, factor: float) -> Measure:
        return Formula(lambda value: value * factor, (self,))

    def __truediv__(self, other: Measure) -> Measure:
        return Formula(ratio, (self, other))

    @abstractmethod
    def aggregates(self) -> Iterator[Aggregate]:
        """Yield the aggregates this measure depends on."""

    @abstractmethod
    def column(self, agg_columns: Mapping[Aggregate, Column]) -> Column:
        """Build this measure's column expression from its computed aggregates."""

    @abstractmethod
    def _map(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        """Return a copy of this measure with ``transform`` applied to each aggregate."""


@dataclass(frozen=True)
class Aggregate(Measure):
    """A measure that applies ``reduce`` to an attribute (or a literal 1) over the filtered facts.

    If ``distinct`` is set, values are deduplicated first. Otherwise ``reduce`` computes partial
    aggregates and is applied again to merge them, which is valid for a sum, minimum or maximum.
    """

    reduce: Reducer
    attribute: str | None = None
    distinct: bool = False
    filters: tuple[Filter, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()
    ignored: tuple[str, ...] = ()
    latest: bool = False

    def needs(self) -> list[str]:
        """Return the attributes that ``row_value`` depends on."""
        return [
            *filter(None, [self.attribute]),
            *(item.attribute for item in self.filters),
        ]

    def row_value(self) -> Column:
        """Return the per-row input to the aggregation, which is null for filtered-out rows."""
        value = col(self.attribute) if self.attribute else lit(1)
        return when(all_of(self.filters), value) if self.filters else value

    def aggregates(self) -> Iterator[Aggregate]:
        yield self

    def column(self, agg_columns: Mapping[Aggregate, Column]) -> Column:
        return agg_columns[self]

    def _map(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        return transform(self)


@dataclass(frozen=True)
class Formula(Measure):
    """A measure defined as a column expression over other measures in the same group."""

    combine: Callable[..., Column]
    parts: tuple[Measure, ...]

    def aggregates(self) -> Iterator[Aggregate]:
        for operand in self.parts:
            yield from operand.aggregates()

    def column(self, agg_columns: Mapping[Aggregate, Column]) -> Column:
        return self.combine(*(operand.column(agg_columns) for operand in self.parts))

    def _map(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        return replace(
            self, parts=tuple(operand._map(transform) for operand in self.parts)
        )


def row_count() -> Measure:
    """Count fact rows."""
    return Aggregate(F.sum)


def value_count(attribute: str) -> Measure:
    """Count the rows where an attribute is not null."""
    return row_count().within(**{attribute: isnotnull})


def distinct_count(attribute: str) -> Measure:
    """Compute the exact distinct count of an attribute."""
    return Aggregate(_count_or_null, attribute, distinct=True)


def total(attribute: str) -> Measure:
    """Compute the sum of an attribute."""
    return Aggregate(F.sum, attribute)


def average(attribute: str) -> Measure:
    """Compute the mean of an attribute, ignoring nulls."""
    return Formula(try_divide, (total(attribute), value_count(attribute)))


def minimum(attribute: str) -> Measure:
    """Compute the minimum of an attribute."""
    return Aggregate(F.min, attribute)


def maximum(attribute: str) -> Measure:
    """Compute the maximum of an attribute."""
    return Aggregate(F.max, attribute)


def single_value(attribute: str) -> Measure:
    """Return an attribute's value if the group has exactly one distinct value, otherwise null."""
    bounds = (minimum(attribute), maximum(attribute))
    return Formula(lambda low, high: when(low == high, low), bounds)


def distinct_concat(attribute: str, separator: str = ", ") -> Measure:
    """Concatenate the sorted distinct names of a low-cardinality dimension."""
    return Aggregate(
        lambda names: concat_distinct(names, separator), attribute, distinct=True
    )


def _count_or_null(values: Column) -> Column:
    return nullifzero(count(values))


def _make_null_safe(
    binary_op: Callable[[Column, Column], Column],
) -> Callable[..., Column]:
    """Wrap ``binary_op`` to treat null as zero, returning null if both operands are null."""

    def apply(left: Column, right: Column) -> Column:
        has_value = coalesce(left, right).isNotNull()
        return when(has_value, binary_op(zeroifnull(left), zeroifnull(right)))

    return apply

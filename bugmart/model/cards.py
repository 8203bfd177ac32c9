"""Cards: measures whose value is the top-ranked member of a dimension.

Each accepts the ``by``, ``where``, ``roles``, ``subtotals`` and ``level`` arguments of
``summarize`` and returns one row per group, even if no member qualifies. ``report`` combines cards
with numeric measures.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from bugmart.functions.numbers import format_decimal
from bugmart.functions.text import concat_distinct
from bugmart.model import measures
from bugmart.model.measure import Measure, other_than, row_count
from bugmart.model.star import Star
from bugmart.model.summarize import Levels, summarize
from bugmart.operators.ranking import top_with_ties
from bugmart.schema import UNKNOWN_MATCH

# Label template for the developer card, and the fallback when no developer qualifies.
DEVELOPER_LABEL = "%s : %d bugs (%s d/bug)"
NO_DEVELOPER_LABEL = "Aucune donnée"

DEVELOPER_MEASURES = {
    "bugs": measures.RESOLVED_BY_DEVELOPER,
    "days": measures.AVG_RESOLUTION_DAYS,
}
_NAMED_OS_ROWS = row_count().within(os_name=other_than(UNKNOWN_MATCH, ""))


def top_developer_card(
    star: Star,
    by: Sequence[str] = (),
    subtotals: Levels = (),
    level: str | None = None,
    **request: Any,
) -> DataFrame:
    """Return the ``label`` of the developer who resolved the most bugs in each group.

    Ties are broken by lowest average resolution time, then by username descending.
    """
    developers_df = star.with_username(
        _summarize_by_candidate(
            star, "user_id", DEVELOPER_MEASURES, by, subtotals, request
        ),
        "_candidate",
    )
    return (
        developers_df.groupBy("_level", *by)
        .agg(F.max(developer_sort_key()).alias("best"))
        .select(*_alias_level_column(level), *by, developer_label().alias("label"))
    )


def developer_sort_key() -> Column:
    """Build the sort key for a ``_candidate``, or null if it lacks metrics or a ``username``."""
    return expr(
        "IF(bugs > 0 AND days IS NOT NULL AND username IS NOT NULL, named_struct('bugs', bugs,"
        " 'speed', -days, 'name', lower(username), 'key', _candidate, 'username', username), NULL)"
    )


def developer_label() -> Column:
    """Format the developer card label from the ``best`` struct column."""
    label = format_string(
        DEVELOPER_LABEL,
        "best.username",
        "best.bugs",
        format_decimal(-col("best.speed"), 1),
    )
    return when(isnull("best"), NO_DEVELOPER_LABEL).otherwise(label)


def top_os_card(star: Star, by: Sequence[str] = (), **request: Any) -> DataFrame:
    """Return the known OS with the most history rows. Ties are concatenated with no separator."""
    return BY_NAME["top_os"].evaluate(star, by, **request)


def top_category_card(star: Star, by: Sequence[str] = (), **request: Any) -> DataFrame:
    """Return the category with the most bugs created."""
    return BY_NAME["top_category"].evaluate(star, by, **request)


def leaders(
    star: Star,
    attribute: str,
    measure: Measure,
    separator: str,
    by: Sequence[str] = (),
    subtotals: Levels = (),
    level: str | None = None,
    **request: Any,
) -> DataFrame:
    """Find the top members of a low-cardinality dimension by ``measure``.

    Each group gets the member names (``leaders``), their ``value`` and their count (``tied``).
    """
    candidates_df = _summarize_by_candidate(
        star, attribute, {"value": measure}, by, subtotals, request
    )
    top_df = top_with_ties(
        candidates_df, 1, ["_level", *by], [desc_nulls_last("value")]
    )
    return (
        top_df.groupBy("_level", *by)
        .agg(
            concat_distinct(
                expr("IF(value IS NULL, NULL, _candidate)"), separator
            ).alias("leaders"),
            F.max("value").alias("value"),
            expr("int(count(value)) AS tied"),
        )
        .select(*_alias_level_column(level), *by, "leaders", "value", "tied")
    )


class Card(NamedTuple):
    """A card definition that can be used as a measure in reports.

    ``column`` names the output column of ``evaluate``, and ``blank`` is the fallback text for
    groups with no value. Members of the ``candidate`` attribute are ranked over the facts selected
    by the ``basis`` measure. Cards that list all tied members concatenate them with ``separator``.
    """

    evaluate: Callable[..., DataFrame]
    column: str
    candidate: str
    basis: Measure
    separator: str | None = None
    blank: str | None = None

    def on(self, star: Star) -> Card:
        """Return a copy bound to ``star``, regardless of the facts the rest of the report uses."""
        return self._replace(
            evaluate=lambda _, by, **request: self.evaluate(star, by, **request)
        )


def build_leader_card(attribute: str, measure: Measure, separator: str) -> Card:
    """Build a card that lists the ``leaders`` of a low-cardinality dimension."""

    def evaluate(star: Star, by: Sequence[str] = (), **request: Any) -> DataFrame:
        return leaders(star, attribute, measure, separator, by, **request)

    return Card(evaluate, "leaders", attribute, measure, separator)


BY_NAME = {
    "top_developer": Card(
        top_developer_card,
        "label",
        "user_id",
        DEVELOPER_MEASURES["bugs"],
        blank=NO_DEVELOPER_LABEL,
    ),
    "top_os": build_leader_card("os_name", _NAMED_OS_ROWS, ""),
    "top_category": build_leader_card("category_name", measures.CREATED_BUGS, ", "),
}


def report(
    star: Star,
    metrics: Mapping[str, Measure | Card],
    by: Sequence[str] = (),
    **request: Any,
) -> DataFrame:
    """Aggregate like ``summarize``, accepting any mix of numeric measures and cards."""
    cards = {name: card for name, card in metrics.items() if isinstance(card, Card)}
    numeric_measures = {
        name: measure for name, measure in metrics.items() if name not in cards
    }
    if not cards:
        return summarize(star, numeric_measures, by, **request)
    request["level"] = "_level"
    join_key = struct("_level", *by).alias("_row")
    metric_dfs = [
        card.evaluate(star, by, **request).select(
            join_key, col(card.column).alias(name)
        )
        for name, card in cards.items()
    ]
    if numeric_measures:
        metric_dfs.append(
            summarize(star, numeric_measures, by, **request).select(
                join_key, *numeric_measures
            )
        )
    filled_columns = {
        name: coalesce(name, lit(card.blank)) for name, card in cards.items()
    }
    joined_df = reduce(lambda left, right: left.join(right, "_row", "full"), metric_dfs)
    return (
        joined_df.withColumns(filled_columns).select("_row.*", *metrics).drop("_level")
    )


def _alias_level_column(name: str | None) -> list[Column]:
    return [col("_level").alias(name)] if name else []


def _summarize_by_candidate(
    star: Star,
    candidate: str,
    metrics: Mapping[str, Measure],
    by: Sequence[str],
    subtotals: Levels,
    request: Mapping[str, Any],
) -> DataFrame:
    """Aggregate per group and ``_candidate``. A grand total gets a row even with no candidates."""
    grouping_sets = [list(by), *map(list, subtotals)]
    levels = [list(dict.fromkeys([*level, candidate])) for level in grouping_sets]
    summary_df = summarize(
        star, metrics, levels[0], subtotals=levels[1:], level="_level", **request
    )
    # The candidate attribute may also be in ``by``. It must be null in subtotals that roll it up.
    is_grouped = col("_level").isin(
        [i for i, level in enumerate(grouping_sets) if candidate in level]
    )
    member = col(candidate)
    summary_df = summary_df.withColumns(
        {"_candidate": member, candidate: when(is_grouped, member)}
    )
    if all(grouping_sets):
        return summary_df
    placeholder_df = star.facts.sparkSession.sql(
        f"SELECT {grouping_sets.index([])} AS _level"
    )
    return summary_df.unionByName(placeholder_df, allowMissingColumns=True)

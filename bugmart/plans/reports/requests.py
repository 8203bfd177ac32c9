"""Ad hoc reports built from caller-supplied measures, groupings, filters and roles."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bugmart.model import cards
from bugmart.model import measures as m
from bugmart.model.attributes import HIERARCHIES
from bugmart.model.measure import Measure, other_than
from bugmart.model.summarize import get_contributing_facts, rollup, summarize
from bugmart.sources.tables import read_star

FIGURES = m.BY_NAME | cards.BY_NAME

# Example filters as an analyst might enter them, with inconsistent case and whitespace.
TYPED_FILTERS = {
    "priority_name": ["Normal", "HIGH ", "urgent"],
    "project_name": other_than(
        "Quorvane Studio", "VÉLDRUNE STUDIO", "Veldrune Server", " Belmith Studio"
    ),
}
CARD_FIGURES = (
    "history_rows",
    "current_bugs",
    "resolved_bugs",
    "correction_rate",
    "avg_resolution_days",
    *cards.BY_NAME,
)

_SEVERE_OPEN = m.OPEN_BUGS.within(severity_name=["major", "crash", "block"])
_SEVERE_UNASSIGNED = _SEVERE_OPEN.within(is_assigned=False)
NEGLECT_MEASURES = {
    "open_bugs": m.OPEN_BUGS,
    "severe_open": _SEVERE_OPEN,
    "severe_unassigned": _SEVERE_UNASSIGNED,
    "neglect_ratio": _SEVERE_UNASSIGNED / m.OPEN_BUGS,
}


def ad_hoc_measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "created_bugs",
        "open_bugs",
        "correction_rate",
        "resolved_trend",
    ),
    by: Sequence[str] = ("os_family",),
    where: Mapping[str, Any] | None = None,
    drill: Mapping[str, int] | None = None,
    roles: Mapping[str, str] | None = None,
    keep_filters: bool = False,
    as_of: datetime.date | str | None = None,
) -> DataFrame:
    """Evaluate built-in measures and cards with the given grouping, filters and roles.

    ``drill`` maps hierarchies to the number of levels to expand, each with its subtotals. By
    default the calendar is expanded to years; ``{}`` disables drill-down. ``where``, ``roles`` and
    ``keep_filters`` behave as in ``summarize``. ``as_of`` runs a point-in-time query.
    """
    grouping_sets = [list(by)]
    for hierarchy, depth in ({"calendar": 1} if drill is None else drill).items():
        levels = _resolve_choice(HIERARCHIES, hierarchy, "hierarchy")
        if not 0 <= depth <= len(levels):
            raise ValueError(
                f"The {hierarchy} hierarchy has {len(levels)} levels, not {depth}."
            )
        grouping_sets = [
            [*grouping, *levels[:n]]
            for grouping in grouping_sets
            for n in range(depth, -1, -1)
        ]
    # Deduplicate so that columns already in ``by`` are neither expanded again nor rolled up.
    group_columns, *subtotals = dict.fromkeys(
        tuple(dict.fromkeys(grouping)) for grouping in grouping_sets
    )
    return cards.report(
        read_star(spark, data_dir).as_of(as_of),
        {name: _resolve_choice(FIGURES, name, "measure") for name in measures},
        by=group_columns,
        where=where,
        roles=roles,
        subtotals=subtotals,
        keep_filters=keep_filters,
    )


def sliced_report_cards(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = CARD_FIGURES,
    by: Sequence[str] = ("severity_name",),
    where: Mapping[str, Any] = TYPED_FILTERS,
) -> DataFrame:
    """Return the top developer, OS and category with numeric measures for a slice of the facts.

    Each metric uses only the filtered facts in its group. Subtotals are a rollup of ``by``.
    """
    metrics = {name: _resolve_choice(FIGURES, name, "measure") for name in measures}
    star = read_star(spark, data_dir)
    return cards.report(
        star, metrics, by, where=where, subtotals=rollup(by), keep_filters=True
    )


def custom_measure(
    spark: SparkSession,
    data_dir: str,
    measures: Mapping[str, Measure] = NEGLECT_MEASURES,
    by: Sequence[str] = ("project_name", "category_name"),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Evaluate user-defined measures over the current bugs.

    The default measures show where severe open bugs are unassigned.
    """
    return summarize(read_star(spark, data_dir).current(), measures, by, where)


def drill_through(
    spark: SparkSession,
    data_dir: str,
    measure: str = "open_bugs",
    where: Mapping[str, Any] | None = None,
    roles: Mapping[str, str] | None = None,
    keep_filters: bool = False,
    attributes: Sequence[str] = (
        "project_name",
        "severity_name",
        "assignee_name",
        "resolution_name",
    ),
) -> DataFrame:
    """Return the fact rows that contribute to one report cell, with the given ``attributes``.

    ``where`` specifies the cell's group and filters. If omitted, the cell is the grand total.
    """
    star = read_star(spark, data_dir)
    metric = _resolve_choice(FIGURES, measure, "measure")
    base_measure = metric.basis if isinstance(metric, cards.Card) else metric
    contributing_df = get_contributing_facts(
        star, base_measure, where, roles, keep_filters
    )
    columns = dict.fromkeys(
        ("bug_fact_key", "bug_id", "started_on", "summary", *attributes)
    )
    return star.describe(contributing_df, *columns).select(*columns)


def measure_movement(
    spark: SparkSession,
    data_dir: str,
    since: datetime.date | str = "2025-05-18",
    measures: Sequence[str] = ("open_bugs", "resolved_bugs", "correction_rate"),
    by: Sequence[str] = ("project_name",),
) -> DataFrame:
    """Return each measure's value as of ``since``, its current value and the change.

    For a card, the change is a boolean indicating whether its text differs.
    """
    star = read_star(spark, data_dir)
    selected_metrics = {n: _resolve_choice(FIGURES, n, "measure") for n in measures}
    past_star = star.as_of(since)
    snapshot_dfs = (
        snapshot.facts.withColumn("is_past", lit(snapshot is past_star))
        for snapshot in (past_star, star)
    )
    metrics, change_columns = {}, {}
    for name, metric in selected_metrics.items():
        if isinstance(metric, cards.Card):
            metrics |= {f"{name}_before": metric.on(past_star), name: metric.on(star)}
            change_columns[f"{name}_change"] = ~col(name).eqNullSafe(
                col(f"{name}_before")
            )
        else:
            previous = metric.within(is_past=True)
            current = metric.within(is_past=False)
            metrics |= {
                f"{name}_before": previous,
                name: current,
                f"{name}_change": current - previous,
            }
    combined_star = replace(
        star, facts=DataFrame.union(*snapshot_dfs), moment=("is_past",)
    )
    output_columns = (
        f"{name}{suffix}"
        for name in selected_metrics
        for suffix in ("_before", "", "_change")
    )
    report_df = cards.report(combined_star, metrics, by, subtotals=rollup(by))
    return report_df.withColumns(change_columns).select(*by, *output_columns)


def _resolve_choice(choices: Mapping[str, Any], name: str, kind: str) -> Any:
    if name not in choices:
        raise ValueError(
            f"There is no {kind} named {name!r}; choose from {', '.join(choices)}."
        )
    return choices[name]

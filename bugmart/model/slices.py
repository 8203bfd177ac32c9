"""Pre-aggregated summaries that give exact distinct counts for any filter on their attributes.

A cube stores final counts, which are not additive across members: a bug that was both major and
a crash would be counted twice. These summaries store the underlying ID sets instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from bugmart.model import measures as m
from bugmart.model.measure import Measure, all_of, as_filters
from bugmart.model.star import Star
from bugmart.model.summarize import Levels
from bugmart.operators.id_sets import build_id_sets, count_distinct_ids
from bugmart.storage import Materializer, materialize

GRAIN = ("project_name", "severity_name", "status_name", "submit_year")
COUNTS = {
    "all_bugs": m.ALL_BUGS,
    "current_bugs": m.CURRENT_BUGS,
    "reporters": m.REPORTERS,
}

_ROWS = "history_rows"


def build_slice_summaries(
    star: Star,
    grain: Sequence[str] = GRAIN,
    counts: Mapping[str, Measure] = COUNTS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Build the row count and the ID sets for ``counts`` per combination of ``grain`` attributes.

    Each measure must be a distinct count of a key, optionally filtered. Scans the facts once.
    """
    aggregates = {}
    for name, measure in counts.items():
        agg, *rest = measure.aggregates()
        if rest or not agg.distinct or not agg.attribute.endswith("_id") or agg.latest:
            raise ValueError(f"{name} is not a distinct count of a key.")
        aggregates[name] = agg
    id_cols = {name: agg.row_value() for name, agg in aggregates.items()} | {
        _ROWS: lit(None)
    }
    entries = (
        struct(lit(name).alias("counted"), value.cast("bigint").alias("id"))
        for name, value in id_cols.items()
    )
    df = star.describe(
        star.facts, *grain, *(n for agg in aggregates.values() for n in agg.needs())
    )
    unpivoted_df = df.select(*grain, inline(array(*entries)))
    filtered_df = unpivoted_df.where(f"id IS NOT NULL OR counted = '{_ROWS}'")
    return build_id_sets(filtered_df, [*grain, "counted"], keep)


def count_slices(
    stored: DataFrame,
    slices: Mapping[str, Mapping[str, Any]],
    by: Sequence[str] = (),
    subtotals: Levels = (),
    counts: Sequence[str] = tuple(COUNTS),
) -> DataFrame:
    """Return the row count and ``counts`` for each slice, grouped by ``by`` and ``subtotals``.

    ``stored`` is the output of ``build_slice_summaries``. A slice maps grain attributes to
    conditions that must all hold for the same fact. A grand total has a row even if no facts
    match, and a count over no rows is null.
    """
    if not slices:
        raise ValueError("At least one slice is needed.")
    if missing := {*by, *(name for spec in slices.values() for name in spec)} - {
        *stored.columns
    }:
        raise ValueError(f"The summaries are not kept by {', '.join(sorted(missing))}.")
    levels = [tuple(by), *map(tuple, subtotals)]

    def build_group_key(n: int) -> Column:
        group_cols = (
            when(lit(name in levels[n]), col(name)).alias(name) for name in by
        )
        return struct(lit(n).alias("_level"), *group_cols)

    matches = (
        when(all_of(as_filters(conditions)), name)
        for name, conditions in slices.items()
    )
    keys = ["slice_name", "_group"]
    df = stored.withColumn(
        "slice_name", explode(array_compact(array(*matches)))
    ).withColumn("_group", explode(array(*map(build_group_key, range(len(levels))))))
    is_row_count = col("counted") == _ROWS
    counts_df = count_distinct_ids(df.where(~is_row_count), [*keys, "counted"]).union(
        df.where(is_row_count).select(*keys, "counted", "n_rows")
    )
    if () in levels:
        null_df = stored.sparkSession.range(1, numPartitions=1).withColumns(
            {name: lit(None).cast(stored.schema[name].dataType) for name in by}
        )
        total_df = null_df.select(
            explode(lit(list(slices))), build_group_key(levels.index(()))
        )
        counts_df = counts_df.unionByName(
            total_df.toDF(*keys), allowMissingColumns=True
        )
    cols = [_ROWS, *counts]
    sums = (
        F.sum(when(col("counted") == name, col("n_ids"))).alias(name) for name in cols
    )
    return (
        counts_df.groupBy(*keys)
        .agg(*sums)
        .select("slice_name", "_group.*", *cols)
        .drop("_level")
    )

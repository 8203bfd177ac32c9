"""Incremental refresh of the summaries used for exact distinct counts per slice.

An ID cannot be removed from a set without knowing whether another fact still references it. ID sets
are therefore stored per fact period: a refresh replaces the sets of rewritten periods, and a query
unions them with those of unchanged periods.

An orphan key (one with no dimension member) is summarised as Unknown, but its member may arrive at
any time. Orphan keys are tracked with their periods, and unchanged history is reread only when one
of them is resolved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bugmart.model.attributes import ROLE_BY_COLUMN
from bugmart.model.measure import Measure
from bugmart.model.slices import COUNTS, GRAIN, count_slices, build_slice_summaries
from bugmart.model.star import Star, resolve_dependencies
from bugmart.model.summarize import Levels
from bugmart.operators.id_sets import reconcile_id_sets
from bugmart.schema import FACT_TYPES, Dimension, to_ddl
from bugmart.session import side_by_side
from bugmart.sources.claims import claimed
from bugmart.sources.revisions import (
    FIRST_PERIOD,
    VersionedTable,
    create_empty_df,
    write_periods,
)
from bugmart.sources.warehouse import CURRENT_PERIOD, HISTORY_PERIOD, Warehouse
from bugmart.storage import find, get_max_sequence_number, make_folder, scratch

_PERIOD_COLUMN = "fact_period"
_NO_PERIOD = CURRENT_PERIOD + 1
_MEMBER_SCHEMA = "dimension string, key bigint"
_ORPHAN_SCHEMA = f"{_MEMBER_SCHEMA}, {_PERIOD_COLUMN} bigint"


class SliceStore:
    """Summaries stored at ``location`` that serve distinct ``counts`` filtered on ``grain``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        grain: Sequence[str] = GRAIN,
        counts: Mapping[str, Measure] = COUNTS,
    ) -> None:
        self.spark = spark
        self.location = location
        self.grain = tuple(grain)
        self.counts = dict(counts)
        self._table = partial(
            VersionedTable, spark, f"{location}/slice_sets", period=_PERIOD_COLUMN
        )
        aggregates = [
            (name, agg)
            for name, measure in self.counts.items()
            for agg in measure.aggregates()
        ]
        self._kind = _digest(
            self.grain, [(name, agg.row_value()) for name, agg in aggregates]
        )
        required_columns = [
            *self.grain,
            *(name for _, agg in aggregates for name in agg.needs()),
        ]
        lookup_columns = (
            name
            for name in resolve_dependencies(required_columns, {*FACT_TYPES})
            if name in ROLE_BY_COLUMN
        )
        self._roles = list(
            dict.fromkeys(ROLE_BY_COLUMN[name] for name in lookup_columns)
        )

    def count(
        self,
        slices: Mapping[str, Mapping[str, Any]],
        by: Sequence[str] = (),
        subtotals: Levels = (),
    ) -> DataFrame:
        """Run ``count_slices`` as of the last refresh, without reading facts or dimensions."""
        if not (revision_dir := self._last_revision()):
            raise FileNotFoundError(f"Nothing has been summarised at {self.location}.")
        if not find(self.spark, revision_dir, f"_shows-{self._kind}-*"):
            raise ValueError(
                f"The summaries at {self.location} have another grain or counts."
            )
        schema = to_ddl(dict(self.spark.read.parquet(f"{revision_dir}/shape").dtypes))
        summaries_df = reconcile_id_sets(self._table(schema).read())
        return count_slices(summaries_df, slices, by, subtotals, tuple(self.counts))

    def refresh(self, warehouse: Warehouse) -> bool:
        """Refresh the summaries from ``warehouse``; return False if already up to date.

        A full refresh runs only on the first call, after a warehouse rebuild, or when the summary
        definition changes. A failed refresh leaves the summaries unchanged.
        """
        if not warehouse.exists():
            raise FileNotFoundError(f"There is no warehouse at {warehouse.location}.")
        marker_prefix = f"_shows-{self._kind}-{_digest(warehouse.folder)}"
        claims_dir = f"{self.location}/slice_claims"
        with claimed(self.spark, claims_dir) as claim, scratch(
            self.spark
        ) as materializer:
            revision_dir = self._last_revision()
            synced_revision = (
                get_max_sequence_number(self.spark, revision_dir, marker_prefix)
                if revision_dir
                else 0
            )
            # List each dimension once so the summaries and orphan detection see the same members.
            read_dimension = cache(warehouse.dimension)
            members_df = self._members(read_dimension)
            orphans_df, first_stale_period = (
                create_empty_df(self.spark, _ORPHAN_SCHEMA),
                FIRST_PERIOD,
            )
            if synced_revision:
                orphans_df = self.spark.read.schema(_ORPHAN_SCHEMA).parquet(
                    f"{revision_dir}/orphans"
                )
                resolved_df = orphans_df.join(
                    members_df, ["dimension", "key"], "left_semi"
                )
                first_stale_period = resolved_df.select(
                    coalesce(F.min(_PERIOD_COLUMN), lit(_NO_PERIOD))
                ).first()[0]
            latest_revision, start_period, facts = warehouse.fact_table.read_changed(
                after=synced_revision, latest=first_stale_period
            )
            if start_period == _NO_PERIOD:
                return False

            facts = facts.selectExpr(
                *FACT_TYPES, f"{HISTORY_PERIOD} AS {_PERIOD_COLUMN}"
            )
            summaries_df = build_slice_summaries(
                Star(facts, read_dimension),
                (*self.grain, _PERIOD_COLUMN),
                self.counts,
                materializer,
            )
            orphans_df = orphans_df.where(
                col(_PERIOD_COLUMN) < start_period
            ).unionByName(
                self._used_keys(facts).join(
                    members_df, ["dimension", "key"], "left_anti"
                )
            )
            table = self._table(
                to_ddl(dict(summaries_df.dtypes)), drafting=claim.creating
            )
            with table.replacing(start_period) as draft_dir:
                write_periods(summaries_df, draft_dir, _PERIOD_COLUMN)
                side_by_side(
                    self.spark,
                    partial(
                        orphans_df.hint("rebalance").write.parquet,
                        f"{draft_dir}/orphans",
                    ),
                    partial(summaries_df.limit(0).write.parquet, f"{draft_dir}/shape"),
                )
                make_folder(
                    self.spark, f"{draft_dir}/{marker_prefix}-{latest_revision}"
                )
        return True

    def expire(self) -> list[str]:
        """Run ``VersionedTable.expire`` on the ID sets superseded by later refreshes."""
        return self._table(schema="").expire()

    def _last_revision(self) -> str | None:
        return next(reversed(self._table(schema="").finished()), None)

    def _members(self, read_dimension: Callable[[Dimension], DataFrame]) -> DataFrame:
        """Return the member keys of the dimensions used for lookups."""
        dimensions = dict.fromkeys(role.dimension for role in self._roles)
        key_dfs = (
            read_dimension(dim).select(lit(dim.name), dim.key) for dim in dimensions
        )
        return reduce(
            DataFrame.union, key_dfs, create_empty_df(self.spark, _MEMBER_SCHEMA)
        )

    def _used_keys(self, facts: DataFrame) -> DataFrame:
        """Return the distinct foreign keys to the lookup dimensions in each fact period."""
        pairs_sql = ", ".join(
            f"('{role.dimension.name}', {role.key} AS key)" for role in self._roles
        )
        keys_sql = (
            f"inline(CAST(array({pairs_sql}) AS array<struct<{_MEMBER_SCHEMA}>>))"
        )
        return facts.selectExpr(keys_sql, _PERIOD_COLUMN).dropna().distinct()


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]

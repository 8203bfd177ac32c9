"""Incremental refresh of the published wide table and report.

The wide table is partitioned like the fact table and records the warehouse revision it reflects.
A refresh compares only the periods rewritten since that revision, whether by one or more loads, a
withdrawal or a repair. Changed rows are denormalized again and applied to the report as deltas.

An unresolved foreign key can be matched by a late-arriving dimension member, however old the fact
is. The few rows with such keys are stored in a dedicated period that every refresh rechecks.

The table, the report and the revision marker are committed as one revision, so a failed refresh
leaves all three unchanged and a repeated refresh is a no-op.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from bugmart.model import measures, wide
from bugmart.model.running import RunningReport, RunningState
from bugmart.model.star import Star
from bugmart.model.summarize import TOTAL
from bugmart.operators.sifting import key_filter, sifted
from bugmart.operators.sizing import fits_broadcast
from bugmart.schema import FACT_TYPES, to_ddl
from bugmart.session import changed_settings, side_by_side
from bugmart.sources.claims import claimed
from bugmart.sources.revisions import FIRST_PERIOD, VersionedTable, write_periods
from bugmart.sources.warehouse import CURRENT_PERIOD, HISTORY_PERIOD, Warehouse
from bugmart.storage import Materializer, get_max_sequence_number, make_folder, scratch

_UNRESOLVED_PERIOD = CURRENT_PERIOD + 1
_PERIOD = f"IF({wide.IS_UNRESOLVED}, {_UNRESOLVED_PERIOD}, {HISTORY_PERIOD})"
_SCHEMA = to_ddl(wide.KEYED_TYPES)
_KEY = "bug_fact_key"
# xxhash64 skips nulls, so include an explicit null flag for the end date.
_DIGEST = f"xxhash64({', '.join(FACT_TYPES)}, end_date_id IS NULL)"
# Up to this many periods, each task keeps one output file open per period.
_MAX_CONCURRENT_WRITERS = 32
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_RowFilter = Callable[[DataFrame], DataFrame]


def refresh_model(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    report: RunningReport | None = None,
) -> Publication:
    """Refresh the publication in ``output_dir`` from the warehouse in ``warehouse_dir``.

    The default report contains the main measures per project, plus a grand total.
    """
    report = report or RunningReport(measures.PUBLISHED, ["project_name"], TOTAL)
    publication = Publication(spark, output_dir)
    publication.refresh(Warehouse(spark, warehouse_dir), report)
    return publication


class Publication:
    """The wide table and report published at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._table = VersionedTable(spark, f"{location}/model", _SCHEMA, _PERIOD)

    def wide_table(self) -> DataFrame:
        """Return the wide table as of the last refresh, unaffected by later refreshes."""
        return self._table.read().select(*wide.WIDE_COLUMNS)

    def report(self) -> DataFrame:
        """Return the report as of the last refresh."""
        if not (revisions := self._table.finished()):
            raise FileNotFoundError(f"Nothing has been published at {self.location}.")
        return self.spark.read.parquet(f"{revisions[-1]}/report")

    def refresh(self, warehouse: Warehouse, report: RunningReport) -> bool:
        """Refresh the table and report from ``warehouse``; return False if already up to date.

        A full refresh runs only on the first call, after a warehouse rebuild, or when the report
        definition changes.
        """
        if not warehouse.exists():
            raise FileNotFoundError(f"There is no warehouse at {warehouse.location}.")
        source_signature = f"{warehouse.folder} {report.definition()}"
        marker_prefix = (
            f"_shows-{hashlib.sha256(source_signature.encode()).hexdigest()[:32]}"
        )
        with claimed(self.spark, f"{self.location}/claims") as claim, scratch(
            self.spark
        ) as materializer:
            table = VersionedTable(
                self.spark, self._table.path, _SCHEMA, _PERIOD, claim.creating
            )
            revision_dir = table.finished()[-1] if table.exists() else None
            synced_revision = (
                get_max_sequence_number(self.spark, revision_dir, marker_prefix)
                if revision_dir
                else 0
            )
            latest_revision, start_period, facts = warehouse.fact_table.read_changed(
                after=synced_revision,
                latest=_UNRESOLVED_PERIOD if synced_revision else FIRST_PERIOD,
            )
            star = Star(facts.select(*FACT_TYPES), warehouse.dimension)
            existing_df = table.read(start_period)
            if (
                latest_revision == synced_revision
                and _build_keyed_wide_rows(star, existing_df)
                .exceptAll(existing_df)
                .isEmpty()
            ):
                return False
            periods = {
                period
                for period in warehouse.fact_table.folders().values()
                if period >= start_period
            }
            with table.replacing(start_period) as draft_dir:
                write = partial(
                    _write,
                    folder=draft_dir,
                    periods=len(periods | {_UNRESOLVED_PERIOD}),
                )
                if synced_revision:
                    changes_df, state = _update_wide_table(
                        star, existing_df, start_period, write, materializer
                    ), self._state_in(revision_dir)
                else:
                    changes_df, state = (
                        _with_weight(write(_build_keyed_wide_rows(star, facts)), 1),
                        None,
                    )
                state = report.advance(
                    state,
                    Star(wide.described(changes_df), star.dimension),
                    materializer,
                )
                self._write_report(report, state, draft_dir)
                make_folder(
                    self.spark, f"{draft_dir}/{marker_prefix}-{latest_revision}"
                )
        return True

    def expire(self) -> list[str]:
        """Run ``VersionedTable.expire`` on the data left by earlier refreshes."""
        return self._table.expire()

    def _state_in(self, folder: str) -> RunningState:
        read_parquet = self.spark.read.parquet
        return RunningState(
            read_parquet(f"{folder}/support"), read_parquet(f"{folder}/totals")
        )

    def _write_report(
        self, report: RunningReport, state: RunningState, folder: str
    ) -> None:
        def write_totals() -> None:
            state.totals.write.parquet(f"{folder}/totals")
            totals_df = self.spark.read.schema(state.totals.schema).parquet(
                f"{folder}/totals"
            )
            report.show(totals_df).write.parquet(f"{folder}/report")

        support_writer = state.support.hint("rebalance").write
        side_by_side(
            self.spark,
            write_totals,
            partial(support_writer.parquet, f"{folder}/support"),
        )


def _update_wide_table(
    star: Star,
    existing_df: DataFrame,
    start_period: int,
    write: Materializer,
    materializer: Materializer,
) -> DataFrame:
    """Rewrite wide rows from ``start_period`` onward; return added (+1) and removed (-1) rows.

    Change detection shuffles only keys and row hashes. Hashes are compared only within a key, so
    the probability of missing a change is 2^-64 regardless of table size.
    """
    unresolved_df = existing_df.where(
        f"({wide.IS_UNRESOLVED}) AND {HISTORY_PERIOD} < {start_period}"
    )
    facts = star.facts.union(unresolved_df.select(*FACT_TYPES))
    comparison_df = materializer(
        existing_df.selectExpr(
            _KEY, f"IF({wide.IS_UNRESOLVED}, NULL, {_DIGEST}) AS digest"
        )
        .union(facts.selectExpr(_KEY, _DIGEST))
        .groupBy(_KEY)
        .agg(expr("count(digest) = 2 AND min(digest) = max(digest) AS is_same"))
    )
    select_unchanged, select_changed = _build_change_filters(
        comparison_df, materializer
    )
    written_df = write(
        select_unchanged(existing_df).unionByName(
            _build_keyed_wide_rows(star, select_changed(facts))
        )
    )
    return select_changed(
        _with_weight(written_df, 1).unionByName(_with_weight(existing_df, -1))
    )


def _build_change_filters(
    comparison_df: DataFrame, materializer: Materializer
) -> tuple[_RowFilter, _RowFilter]:
    """Return filters for unchanged and changed rows, based on ``is_same`` in ``comparison_df``.

    Both join against the smaller key set: typically the changed keys after a weekly load and the
    unchanged keys after a backlog. If that set is too large to broadcast, rows are prefiltered so
    that only candidate matches are shuffled.
    """
    unchanged_count, changed_count = comparison_df.selectExpr(
        "count_if(is_same)", "count_if(NOT is_same)"
    ).first()
    use_unchanged_keys = unchanged_count < changed_count
    keys_df = materializer(
        comparison_df.where(col("is_same") == use_unchanged_keys).select(_KEY)
    )
    key_filter_df = (
        None if fits_broadcast(keys_df) else materializer(key_filter(keys_df, _KEY))
    )

    def filter_by_keys(rows: DataFrame, how: str) -> DataFrame:
        if key_filter_df is None:
            return rows.join(broadcast(keys_df), _KEY, how)
        candidates_df, unmatched_df = sifted(rows, key_filter_df, _KEY)
        joined_df = candidates_df.join(keys_df.hint("merge"), _KEY, how)
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df

    semi_join = partial(filter_by_keys, how="left_semi")
    anti_join = partial(filter_by_keys, how="left_anti")
    return (semi_join, anti_join) if use_unchanged_keys else (anti_join, semi_join)


def _build_keyed_wide_rows(star: Star, facts: DataFrame) -> DataFrame:
    return wide.widened(star, facts.select(*FACT_TYPES), wide.KEYED_TYPES)


def _write(rows: DataFrame, folder: str, periods: int) -> DataFrame:
    """Write wide rows spanning ``periods`` partitions to ``folder`` and read them back.

    Shuffling and sorting would move several times the output size, so each task writes its rows
    directly unless that could produce too many small files.
    """
    spark = rows.sparkSession
    if periods > _MAX_CONCURRENT_WRITERS:
        write_periods(rows, folder, _PERIOD)
    else:
        with changed_settings(
            spark, {_MAX_CONCURRENT_WRITERS_SETTING: str(_MAX_CONCURRENT_WRITERS + 1)}
        ):
            write_periods(rows, folder, _PERIOD, gather=False)
    return spark.read.schema(_SCHEMA).parquet(folder).drop("period")


def _with_weight(rows: DataFrame, weight: int) -> DataFrame:
    return rows.withColumn("weight", lit(weight).cast("bigint"))

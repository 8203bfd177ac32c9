"""Plan and write a new revision of a warehouse's recent facts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from bugmart.sources import layout as layouts
from bugmart.sources.layout import BUCKET_ROWS, Layout
from bugmart.sources.revisions import VersionedTable

# Sized for a bucket's current rows, a month of closed rows and a new week of data, plus headroom.
MAX_ROWS_PER_TASK = 16 * BUCKET_ROWS


class History(NamedTuple):
    """Existing ``facts`` and the ``layout`` for the revision that replaces them.

    ``buckets`` is set when the facts use a bucketed read in that layout, with one task per bucket.
    """

    facts: DataFrame
    layout: Layout
    buckets: int | None = None


@dataclass
class FactRevision:
    """An uncommitted revision with the facts that replace ``history`` and their ``load_log``."""

    history: History
    load_log: DataFrame | None
    folder: str
    table: VersionedTable
    database: str
    settled: DataFrame | None = None
    last_key: int | None = None

    def write(
        self, rows: DataFrame, is_bucketed: bool = False, **metrics: Column
    ) -> dict[str, Any]:
        """Write the facts and return the aggregate ``metrics`` observed during the write.

        The shuffle is skipped if ``is_bucketed`` is set. Metrics are collected in the write tasks
        themselves, where Spark counts each task once regardless of retries.
        """
        layout = self.history.layout
        observation = Observation()
        if self.settled is not None:
            rows = rows.unionByName(self.settled)
        rows = rows.withColumn("period", expr(self.table.period))
        if not is_bucketed:
            rows = layouts.repartition_for_write(rows, layout, "period")
        elif layout.buckets == 1:
            # Spark co-partitions existing and new rows by bucket, unless there is only one bucket.
            rows = rows.coalesce(1)
        metrics["last_key"] = F.max("bug_fact_key")
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        layouts.write_clustered(
            rows, self.folder, layout, "period", database=self.database
        )
        observed_metrics = observation.get
        self.last_key = observed_metrics.get("last_key") or 0
        return observed_metrics


def plan_history_merge(
    table: VersionedTable,
    facts: DataFrame,
    start_period: int,
    snapshot_row_counts: Collection[int],
    database: str,
) -> History:
    """Plan the merge of incoming snapshots into ``facts``, which cover ``start_period`` onward.

    Use a bucketed read unless the data has outgrown its buckets or a task would exceed
    ``MAX_ROWS_PER_TASK``, e.g. due to a skewed bug ID or a large backlog. In those cases, fall
    back to a regular read and shuffle.
    """
    spark = facts.sparkSession
    partition_dirs = [
        folder for folder, period in table.folders().items() if period >= start_period
    ]
    revisions = {folder.partition("/")[0] for folder in partition_dirs}
    stored_bucket_counts = {
        layouts.get_stored_bucket_count(spark, f"{table.path}/{name}")
        for name in revisions
    }
    num_buckets = max(stored_bucket_counts, default=0)
    bucket_stats_df = facts.groupBy(layouts.bucket_id_expr(num_buckets or 1)).agg(
        count("*").alias("rows"), count_if("is_current").alias("current")
    )
    max_bucket_rows, current_row_count = (
        n or 0 for n in bucket_stats_df.agg(F.max("rows"), F.sum("current")).first()
    )

    layout = layouts.choose_layout(
        spark, max([current_row_count, *snapshot_row_counts]), num_buckets
    )
    if (
        stored_bucket_counts != {layout.buckets}
        or max_bucket_rows + sum(snapshot_row_counts) // num_buckets > MAX_ROWS_PER_TASK
    ):
        return History(facts, layout)
    bucketed_df = layouts.read_buckets(
        spark, table.path, table.schema, num_buckets, partition_dirs, database
    )
    return History(bucketed_df, layout, num_buckets)

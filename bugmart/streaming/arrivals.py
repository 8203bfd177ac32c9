"""Volume and delay metrics for the stream of raw dump rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from bugmart.functions.dates import monday_on_or_before
from bugmart.operators.staging import with_snapshot_date
from bugmart.storage import materialized
from bugmart.streaming.sink import Sink

_DAY_NUMBER = "datediff(snapshot_date, DATE '0001-01-01')"
_GROUP_KEYS = ("arrival_week", "snapshot_date")


class ArrivalMonitor(Sink):
    """Tracks row counts, first deliveries and maximum delay per arrival week and snapshot date.

    A separate state table stores the first arrival week of each bug in each snapshot. A batch
    reads and rewrites only the state partitions for its own snapshot dates.
    """

    COLUMNS = ("file_name", "fetched_at", "bug_id")

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._counts = self._table(
            "arrival_counts",
            "arrival_week date, snapshot_date date, raw_rows bigint, no_id_rows bigint,"
            " first_deliveries bigint, max_delay_days int, batch_id bigint",
        )
        self._first_weeks = self._table(
            "first_deliveries",
            "snapshot_date date, bug_id bigint, arrival_week date",
            _DAY_NUMBER,
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so they are written last with the batch ID to detect replays.
        if not self._counts.read().where(col("batch_id") >= batch_id).isEmpty():
            return
        with materialized(_aggregate_deliveries(batch_df)) as deliveries_df:
            days = {
                day
                for (day,) in deliveries_df.selectExpr(_DAY_NUMBER).distinct().collect()
            }
            first_weeks_df = self._update_first_weeks(deliveries_df, days)
            # A first delivery can move to an earlier week, so recount this batch's snapshots.
            unaffected_count = when(
                ~expr(_DAY_NUMBER).isin(days), col("first_deliveries")
            )
            counts_df = _merge_arrival_counts(
                self.read().withColumn("first_deliveries", unaffected_count),
                deliveries_df,
                first_weeks_df.withColumn("first_deliveries", lit(1)),
            )
            self._counts.replace(
                counts_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )

    def read(self) -> DataFrame:
        return self._counts.read().drop("batch_id")

    def _update_first_weeks(
        self, deliveries_df: DataFrame, days: set[int]
    ) -> DataFrame:
        state_df = self._first_weeks.read_periods(days)
        self._first_weeks.replace_periods(
            state_df.union(
                deliveries_df.where("bug_id IS NOT NULL").select(*state_df.columns)
            )
            .groupBy("snapshot_date", "bug_id")
            .agg(F.min("arrival_week").alias("arrival_week"))
        )
        return self._first_weeks.read_periods(days)


def _aggregate_deliveries(raw_df: DataFrame) -> DataFrame:
    return (
        with_snapshot_date(raw_df)
        .where("snapshot_date IS NOT NULL")
        .withColumn("arrival_week", monday_on_or_before(col("fetched_at").cast("date")))
        .groupBy(*_GROUP_KEYS, "bug_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(isnull("bug_id")).alias("no_id_rows"),
            F.max(datediff("fetched_at", "snapshot_date")).alias("max_delay_days"),
        )
    )


def _merge_arrival_counts(
    counts_df: DataFrame, deliveries_df: DataFrame, first_weeks_df: DataFrame
) -> DataFrame:
    return (
        counts_df.unionByName(deliveries_df, allowMissingColumns=True)
        .unionByName(first_weeks_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("no_id_rows").alias("no_id_rows"),
            zeroifnull(F.sum("first_deliveries")).alias("first_deliveries"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
    )

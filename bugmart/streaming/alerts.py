"""Alerts for bugs that are resolved or reopened in incoming dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bugmart.functions.dates import date_key
from bugmart.functions.text import match_form
from bugmart.model.attributes import RESOLVED
from bugmart.model.star import Star
from bugmart.operators.staging import sound_rows
from bugmart.storage import materialized
from bugmart.streaming.sink import Sink


class ResolutionAlerts(Sink):
    """Emits an alert when a dump newer than a bug's stored row first shows it resolved or reopened.

    Alerts are deduplicated by bug and alert type, so duplicate rows and replayed batches add none.
    """

    def __init__(self, spark: SparkSession, location: str, stored: Star) -> None:
        super().__init__(spark, location)
        self._stored = stored
        self._alerts = self._table(
            "alerts",
            "bug_id bigint, alert string, assignee_id bigint, snapshot_date date",
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that at most two rows per bug reach the join, regardless of duplicates.
        resolutions_df = (
            sound_rows(batch_df)
            .withColumn("shows_resolved", match_form("resolution_name").isin(*RESOLVED))
            .groupBy("bug_id", "shows_resolved")
            .agg(F.max("snapshot_date").alias("snapshot_date"))
        )
        with materialized(resolutions_df) as resolutions_df:
            alerts_df = (
                self._stored.latest(among=resolutions_df)
                .select("bug_id", "start_date_id", "assignee_id", "is_resolved")
                .join(resolutions_df, "bug_id")
                .where("shows_resolved != is_resolved")
                .where(date_key("snapshot_date") > col("start_date_id"))
                .withColumn("alert", expr("IF(shows_resolved, 'resolved', 'reopened')"))
            )
            prior_df = self.read()
            self._alerts.append(
                alerts_df.join(prior_df, ["bug_id", "alert"], "left_anti").select(
                    *prior_df.columns
                )
            )

    def read(self) -> DataFrame:
        return self._alerts.read()

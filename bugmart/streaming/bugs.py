"""Streaming sinks that maintain each bug's history and latest state from raw dump rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from bugmart.functions.dates import date_key, previous_day_key
from bugmart.operators.ranking import get_max_row_per_group
from bugmart.operators.staging import (
    DIGEST,
    deduplicate_rows,
    clean_and_deduplicate,
    snapshot_dates,
    sound_rows,
)
from bugmart.operators.versioning import next_non_null, with_validity_end
from bugmart.schema import STAGED_KEY, STAGED_TYPES, STAGED_VALUES, to_ddl
from bugmart.sources.warehouse import HISTORY_PERIOD, history_period
from bugmart.streaming.sink import Sink


class HistorySink(Sink):
    """Maintains the same SCD Type 2 history as staging all received rows in a single batch.

    Late-arriving rows are inserted by snapshot date. Conflicting rows are retracted, even across
    batches, and leave a tombstone so that a later duplicate cannot restore them. A batch rewrites
    only the partitions that can hold versions valid on or after the day before its earliest
    snapshot.

    ``columns`` are the staged columns stored in each version and must not change between runs.
    """

    def __init__(
        self, spark: SparkSession, location: str, columns: Sequence[str] = STAGED_VALUES
    ) -> None:
        super().__init__(spark, location)
        self._columns = columns
        self._types = {name: STAGED_TYPES[name] for name in (*STAGED_KEY, *columns)} | {
            "start_date_id": "bigint",
            "end_date_id": "bigint",
            "is_current": "boolean",
            DIGEST: "bigint",
            "fault": "string",
        }
        self._history = self._table("bug_history", to_ddl(self._types), HISTORY_PERIOD)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        cutoff_key = (
            snapshot_dates(batch_df)
            .agg(previous_day_key(F.min("snapshot_date")))
            .collect()[0][0]
        )
        if cutoff_key is None:
            return
        start_period = history_period(cutoff_key)
        incoming_df = (
            clean_and_deduplicate(batch_df, self._columns)
            .where("sound_rows > 0")
            .withColumn("fault", expr("IF(agree, NULL, 'conflict')"))
        )
        # Both inputs have one row per bug and date, so one shuffle on bug_id covers all later steps.
        df = self._history.read(start_period).unionByName(
            incoming_df, allowMissingColumns=True
        )
        versions_df = deduplicate_rows(df.repartition("bug_id")).withColumn(
            "fault", expr("IF(agree AND sound_rows = raw_rows, NULL, 'conflict')")
        )
        next_start = next_non_null(
            "IF(fault IS NULL, snapshot_date, NULL)", start="snapshot_date"
        )
        # Close tombstones immediately so they are stored in the history partition for their month.
        history_df = with_validity_end(
            versions_df,
            when(isnull("fault"), next_start).otherwise(col("snapshot_date")),
        ).withColumn("start_date_id", date_key("snapshot_date"))
        self._history.replace(history_df.selectExpr(*self._types), start_period)

    def read(self) -> DataFrame:
        return self._history.read().where("fault IS NULL").drop(DIGEST, "fault")


class CurrentStateSink(Sink):
    """Maintains a serving table with one row per bug. Older snapshots never overwrite newer ones.

    The greatest row per bug is kept, comparing columns in ``TYPES`` order. A batch appends rows
    only for its own bugs, and these are merged on read. The table is compacted every
    ``BATCHES_PER_FOLD`` batches to keep reads cheap.
    """

    BATCHES_PER_FOLD = 8
    TYPES = {
        "bug_id": "bigint",
        "snapshot_date": "date",
        "fetched_at": "timestamp_ntz",
        "date_updated": "timestamp_ntz",
        "status_name": "string",
        "resolution_name": "string",
        "assignee_name": "string",
        "summary": "string",
    }

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._states = self._table("current_state", to_ddl(self.TYPES))

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._latest(sound_rows(batch_df).selectExpr(*self.TYPES))
        self._states.append(incoming_df, self._latest, self.BATCHES_PER_FOLD)

    def read(self) -> DataFrame:
        return self._latest(self._states.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        key_column, *order_columns = self.TYPES
        return get_max_row_per_group(df, per=[key_column], by=order_columns)

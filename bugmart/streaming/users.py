"""Register users as soon as they appear in a raw dump row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
)

from bugmart.functions.text import match_form, null_if_missing
from bugmart.operators.numbering import number_rows
from bugmart.schema import (
    FIELDS,
    UNKNOWN_KEY,
    UNKNOWN_MATCH,
    USER,
    WAREHOUSE_TYPES,
    to_ddl,
)
from bugmart.storage import scratch
from bugmart.streaming.sink import Sink

_USER_FIELDS = [field for field in FIELDS if field.raw in ("reporter", "assigned_to")]


class NewUsersSink(Sink):
    """Appends each new reporter and assignee once to a copy of the ``stored`` user dimension.

    The dimension is append-only, so surrogate keys are stable. Late-arriving data can still move
    a name's first fetch time earlier, so fetch times are logged in a separate table.
    """

    COLUMNS = ("fetched_at", *(field.raw for field in _USER_FIELDS))

    def __init__(self, spark: SparkSession, location: str, stored: DataFrame) -> None:
        super().__init__(spark, location)
        self._stored_names = stored.select(match_form("username").alias("match_name"))
        self._sightings = self._table(
            "sightings", "match_name string, fetched_at timestamp_ntz"
        )
        self.users = self._table(USER.table, to_ddl(WAREHOUSE_TYPES[USER.table]))
        if not self.users.exists():
            self.users.replace(stored)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = _get_first_seen_users(batch_df).join(
            self._stored_names, "match_name", "left_anti"
        )
        with scratch(batch_df.sparkSession) as materializer:
            candidates_df = materializer(unmatched_df)
            self._sightings.append(candidates_df.select("match_name", "fetched_at"))
            users_df = self.users.read()
            new_df = candidates_df.join(
                users_df, col("match_name") == match_form("username"), "left_anti"
            )
            max_key = users_df.select(
                greatest(F.max("user_id"), lit(UNKNOWN_KEY))
            ).scalar()
            self.users.append(
                number_rows(
                    new_df, "position", ["fetched_at", "match_name"], keep=materializer
                ).select(
                    (max_key + col("position")).alias("user_id"),
                    col("name").alias("username"),
                )
            )

    def read(self) -> DataFrame:
        first_seen_df = (
            self._sightings.read()
            .groupBy("match_name")
            .agg(F.min("fetched_at").alias("first_fetched_at"))
        )
        users_df = self.users.read().select(
            match_form("username").alias("match_name"), "user_id"
        )
        return users_df.join(first_seen_df, "match_name")


def _get_first_seen_users(raw_df: DataFrame) -> DataFrame:
    """Return each valid normalized username with its earliest ``fetched_at`` and spelling."""
    names = (
        when(length(field.raw) <= field.limit, null_if_missing(field.raw))
        for field in _USER_FIELDS
    )
    return (
        raw_df.select("fetched_at", explode(array(*names)).alias("name"))
        .groupBy("name")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .groupBy(match_form("name").alias("match_name"))
        .agg(F.min(struct("fetched_at", "name")).alias("first"))
        .where(col("match_name") != UNKNOWN_MATCH)
        .select("match_name", "first.*")
    )

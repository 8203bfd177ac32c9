"""Base class for the streaming jobs.

Dumps can arrive months late and must never be dropped, so a watermark could never evict entries
from a state store. The jobs keep their state in Parquet tables instead. Each job is independent of
batch boundaries and arrival order, and is idempotent when Spark replays a batch after a failure.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bugmart.sources.revisions import VersionedTable


class Sink(ABC):
    """A ``foreachBatch`` sink that stores its tables and checkpoint under ``location``.

    ``COLUMNS`` lists the required inputs, as Spark cannot prune columns through ``add_batch``.
    """

    COLUMNS: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._tables: list[VersionedTable] = []

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.select(*self.COLUMNS)
            .writeStream.foreachBatch(self._consume)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the sink's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def tidy_up(self) -> None:
        """Expire old table versions so they do not accumulate in a long-running query."""
        for table in self._tables:
            table.expire()

    def _consume(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add_batch(batch_df, batch_id)
        self.tidy_up()

    def _table(
        self, name: str, schema: str, period: str | None = None
    ) -> VersionedTable:
        self._tables.append(
            VersionedTable(self.spark, f"{self.location}/{name}", schema, period)
        )
        return self._tables[-1]

"""Load snapshot files into the warehouse as they arrive in the download folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from bugmart.functions.dates import date_key, date_from_key
from bugmart.loader import load_snapshots, verdict_log
from bugmart.operators.file_checks import (
    deduplicate_bugs_per_file,
    file_verdicts,
    stage_files,
)
from bugmart.operators.lookup import lookup
from bugmart.schema import STAGED_KEY
from bugmart.sources.dump_folder import DumpFolder
from bugmart.sources.warehouse import Warehouse, history_period
from bugmart.storage import Materializer, scratch
from bugmart.streaming.sink import Sink
from bugmart.upkeep import expire

logger = logging.getLogger(__name__)


class FolderLoader(Sink):
    """Loads the files from ``folder.watch()``, logging and skipping those that fail validation.

    A file counts as processed once its validation result is logged, which happens after its facts
    are written. Failed batches are therefore reprocessed and replays of completed batches are
    no-ops, without collecting file names to the driver.

    If several files contain the same bug and date, the file whose name sorts last takes precedence
    regardless of arrival order. If ``readable`` is set, ``upkeep.expire`` runs after each batch and
    retains that many versions.
    """

    def __init__(
        self, warehouse: Warehouse, folder: DumpFolder, readable: int | None = None
    ) -> None:
        super().__init__(warehouse.spark, warehouse.folder)
        self.warehouse = warehouse.create()
        self.folder = folder
        self._readable = readable

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_df = verdict_log(self.warehouse).read().where("batch_id IS NOT NULL")
        files_df = batch_df.select("*", self.folder.file_name())
        with scratch(self.spark) as materializer:
            new_files_df = materializer(
                files_df.join(processed_df, "file_name", "left_anti")
            )
            if new_files_df.isEmpty():
                return
            raw_df = self.folder.records(new_files_df, materializer)
            bugs_df = materializer(
                deduplicate_bugs_per_file(raw_df, notation=self.folder.notation)
            )
            checks_df = materializer(
                file_verdicts(bugs_df).withColumn("batch_id", lit(batch_id))
            )
            with self.warehouse.claimed() as writer:
                self._load_fit_files(writer, bugs_df, checks_df, materializer)
                verdict_log(writer).append(checks_df)

    def tidy_up(self) -> None:
        if self._readable is not None:
            expire(self.warehouse, self._readable)

    def read(self) -> DataFrame:
        """Return every bug version with its source file name."""
        name_columns = ("assignee_name", "status_name", "resolution_name")
        return (
            self.warehouse.star()
            .describe(self.warehouse.facts(), *name_columns)
            .select(
                "bug_id",
                date_from_key("start_date_id").alias("snapshot_date"),
                date_from_key("end_date_id").alias("end_date"),
                "is_current",
                "file_name",
                "summary",
                *name_columns,
            )
        )

    def _load_fit_files(
        self,
        writer: Warehouse,
        bugs_df: DataFrame,
        checks_df: DataFrame,
        materializer: Materializer,
    ) -> None:
        is_valid = col("verdict") == "ok"
        min_date_key, num_rejected = checks_df.agg(
            date_key(F.min(when(is_valid, col("snapshot_date")))), count_if(~is_valid)
        ).collect()[0]
        if num_rejected:
            logger.warning(
                "%d files were refused; the table file_verdicts says why.", num_rejected
            )
        if min_date_key is not None:
            staged_df = stage_files(
                lookup(bugs_df, checks_df.where(is_valid), "file_name", how="left_semi")
            )
            load_snapshots(
                writer, materializer(self._not_outranked(staged_df, min_date_key))
            )

    def _not_outranked(self, staged_df: DataFrame, min_date_key: int) -> DataFrame:
        loaded_df = (
            self.warehouse.facts(history_period(min_date_key))
            .where(f"start_date_id >= {min_date_key} AND file_name IS NOT NULL")
            .select(date_from_key("start_date_id"), "bug_id", "file_name")
            .toDF(*STAGED_KEY, "loaded_from")
        )
        return (
            staged_df.join(loaded_df, list(STAGED_KEY), "left")
            .where("loaded_from IS NULL OR loaded_from <= file_name")
            .drop("loaded_from")
        )

"""Build the staging table used by all loads, and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bugmart.operators.staging import find_rejected, stage_rows
from bugmart.schema import STAGED_VALUES
from bugmart.sources.revisions import publish
from bugmart.sources.staging_export import read_staging_files, write_staging_files
from bugmart.sources.tables import read_repartitioned
from bugmart.storage import new_folder_path


def stage_dump_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = STAGED_VALUES
) -> DataFrame:
    """Clean and deduplicate the raw dump rows to one row per snapshot date and bug.

    Missing text becomes ``Unknown``, categorical values are lower-cased and unparseable dates
    become null. Rows with a missing id, an invalid snapshot date or over-length text are
    rejected, as are all conflicting rows of a bug within a snapshot.
    Every value is validated, but only ``columns`` are shuffled and returned.
    """
    return stage_rows(read_repartitioned(spark, data_dir, "dump_rows"), columns)


def quarantine_dump_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cannot be loaded, so they can be corrected at the source.

    The full rows are written with their rejection reason, replacing the previous quarantine table.
    """
    rejected = find_rejected(read_repartitioned(spark, data_dir, "dump_rows"))
    return publish(rejected, "quarantine", output_dir).select(
        "file_name", "fetched_at", "bug_id", "reason", "long_columns", "summary"
    )


def export_staging_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged rows as CSV partitioned by snapshot date, then read them back."""
    export_dir = f"{output_dir or new_folder_path(spark, 'output')}/staging_files"
    write_staging_files(stage_dump_rows(spark, data_dir), export_dir)
    return read_staging_files(spark, export_dir)

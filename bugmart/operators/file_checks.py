"""File-level validation of dumps. A file is loaded completely or not at all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from bugmart.functions.dates import contains_date
from bugmart.operators.ranking import get_max_row_per_group
from bugmart.operators.staging import (
    DEFAULT_DUMP_FORMAT,
    DumpFormat,
    select_accepted,
    clean_rows,
    deduplicate_rows,
    project_with_digest,
)
from bugmart.schema import STAGED_KEY, STAGED_VALUES

VERDICT_SCHEMA = (
    "file_name string, snapshot_date date, verdict string, record_count bigint"
)


def deduplicate_bugs_per_file(
    raw_df: DataFrame,
    columns: Sequence[str] = STAGED_VALUES,
    notation: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> DataFrame:
    """Clean dump records and deduplicate them to one row per file and bug."""
    cleaned_df = project_with_digest(clean_rows(raw_df, notation), columns)
    return deduplicate_rows(cleaned_df, "file_name", "flaw", "is_record")


def file_verdicts(bugs_df: DataFrame) -> DataFrame:
    """Return each file's first failed validation check, or ``ok``.

    Expects the output of ``deduplicate_bugs_per_file``.
    """
    files_df = bugs_df.groupBy("file_name", "snapshot_date").agg(
        expr(
            "CASE WHEN max(flaw) IS NOT NULL THEN max(flaw)"
            " WHEN bool_or(is_record AND bug_id IS NULL) THEN 'bad_id'"
            " WHEN bool_or(is_record AND sound_rows < raw_rows) THEN 'too_long'"
            " WHEN bool_or(NOT agree) THEN 'conflict' ELSE 'ok' END AS content"
        ),
        expr("sum(IF(is_record, raw_rows, 0)) AS record_count"),
    )
    has_invalid_date = isnull("snapshot_date") & contains_date("file_name")
    status = when(has_invalid_date, "bad_date").otherwise(col("content"))
    return files_df.select(
        "file_name", "snapshot_date", status.alias("verdict"), "record_count"
    )


def stage_files(bugs_df: DataFrame) -> DataFrame:
    """Return staged rows with their ``file_name``.

    If a bug appears in several files for one date, keep the row whose file name sorts last.
    """
    return get_max_row_per_group(
        select_accepted(bugs_df, "file_name"), per=STAGED_KEY, by=["file_name"]
    )

"""Catalog and validate the downloaded files archived in the ``dump_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, octet_length, when

from bugmart.functions.dates import contains_date
from bugmart.operators.csv_records import (
    SPLIT_BYTES,
    get_bytes_per_task,
    records_from_texts,
)
from bugmart.operators.file_checks import deduplicate_bugs_per_file, file_verdicts
from bugmart.operators.numbering import number_rows
from bugmart.operators.staging import with_snapshot_date
from bugmart.operators.sizing import estimated_bytes
from bugmart.sources.dump_folder import is_dump
from bugmart.sources.tables import read_repartitioned, read_table
from bugmart.storage import materialize


def catalog_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshot files, derive each file's date and assign the snapshot load order."""
    date_source = (
        when(~contains_date("file_name"), "fetched")
        .when(isnull("snapshot_date"), "impossible")
        .otherwise("name")
    )
    files = with_snapshot_date(read_table(spark, data_dir, "dump_files")).select(
        "file_name",
        is_dump(col("file_name")).alias("is_selected"),
        "snapshot_date",
        date_source.alias("date_source"),
        octet_length("csv_text").cast("bigint").alias("size_bytes"),
    )
    return number_rows(
        files, "position", order=["file_name"], within=["is_selected"]
    ).selectExpr(
        "file_name",
        "is_selected",
        "snapshot_date",
        "date_source",
        "IF(is_selected, position, NULL) AS load_order",
        "size_bytes",
    )


def validate_dump_files(
    spark: SparkSession, data_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return a validation result for each snapshot file before it is loaded.

    The result is the first match among ``bad_date`` (in the file name), ``missing_column``,
    ``unclosed_quote``, ``bad_id``, ``too_long``, ``conflict`` (two different records for one bug)
    and ``ok``. If a file exceeds ``split_bytes`` or one core's share of the total input, its
    records are distributed across all tasks for validation.
    """
    files = read_repartitioned(spark, data_dir, "dump_files").where(
        is_dump(col("file_name"))
    )
    is_large = octet_length("csv_text") > get_bytes_per_task(
        spark, estimated_bytes(files), split_bytes
    )
    results = materialize(_validate_files(records_from_texts(files.where(~is_large))))
    # The size filter cannot be pushed down, so rescan only if large files were excluded.
    if results.count() == files.count():
        return results
    return results.union(
        _validate_files(records_from_texts(files.where(is_large), lit(True)))
    )


def _validate_files(records: DataFrame) -> DataFrame:
    return file_verdicts(deduplicate_bugs_per_file(records, columns=()))

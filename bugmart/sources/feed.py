"""Streaming readers for files arriving in a folder. Files must be complete when they appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bugmart.schema import RAW_TYPES, to_ddl


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default, Spark skips old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_dump_row_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw dump rows from Parquet files arriving in ``folder`` or its subfolders."""
    reader = _create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(RAW_TYPES)
    )
    return reader.parquet(folder, recursiveFileLookup=True)

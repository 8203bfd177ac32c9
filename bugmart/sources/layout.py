"""Physical layout of the fact table, designed to minimize I/O and shuffles in loads and queries.

* Files are bucketed by ``bug_id``. A load processes each bucket's stored rows without a shuffle,
  so only the incoming rows are shuffled.
* Each file is sorted by submission date and split into small row groups. A report on one year uses
  row group statistics to skip the other years.
* Each row group has a Bloom filter on ``bug_id``, so a point lookup skips row groups that do not
  contain the bug, even in tools that are unaware of the bucketing.

Spark only supports bucketing on catalog tables, so a table is registered for the duration of a
call. These tables are external, so dropping them does not delete their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from bugmart.functions.text import to_sql_literals
from bugmart.operators.numbering import MAX_KEY_PARTITIONS
from bugmart.storage import get_max_sequence_number, make_folder

# Target rows per bucket for one snapshot, and the minimum row count that justifies a task.
BUCKET_ROWS = 2_000_000
_MIN_BUCKET_ROWS = 4_000

_ROW_GROUPS_PER_FILE = 16
_FEWEST_GROUP_ROWS = 2_000
_MOST_GROUP_ROWS = 250_000
_BUCKETS = "_buckets"

# Parquet does not write a Bloom filter for a fully dictionary-encoded column.
_BLOOM_FILTER_OPTIONS = {
    "parquet.enable.dictionary#bug_id": "false",
    "parquet.bloom.filter.enabled#bug_id": "true",
    "parquet.bloom.filter.fpp#bug_id": "0.005",
}


class Layout(NamedTuple):
    """The number of ``buckets`` and the maximum number of rows per row group."""

    buckets: int
    group_rows: int


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return a power-of-two bucket count that aims for at most ``BUCKET_ROWS`` rows per bucket.

    Small tables get extra buckets to use the available cores.
    """
    parallelism = min(rows // _MIN_BUCKET_ROWS, spark.sparkContext.defaultParallelism)
    target_buckets = max(-(-rows // BUCKET_ROWS), parallelism, 1)
    return min(1 << (target_buckets - 1).bit_length(), MAX_KEY_PARTITIONS)


def choose_layout(spark: SparkSession, rows: int, buckets_so_far: int = 0) -> Layout:
    """Choose the layout for a row count.

    Rebucketing requires a shuffle, so it is deferred until four times as many buckets are needed.
    """
    target_buckets = choose_bucket_count(spark, rows)
    buckets = buckets_so_far if target_buckets < 4 * buckets_so_far else target_buckets
    group_rows = rows // (buckets * _ROW_GROUPS_PER_FILE)
    return Layout(buckets, min(max(group_rows, _FEWEST_GROUP_ROWS), _MOST_GROUP_ROWS))


def bucket_id_expr(buckets: int) -> Column:
    """Return an expression for the bucket ID that Spark assigns to a row."""
    return pmod(F.hash("bug_id"), lit(buckets))


def repartition_for_write(
    rows: DataFrame, layout: Layout, *partitions: str
) -> DataFrame:
    """Repartition by partition columns and bucket to avoid one small file per task and bucket.

    A bucket can have several files, so Spark is free to split one that a hot ``bug_id`` has skewed.
    """
    bucketed_df = rows.withColumn("_bucket", bucket_id_expr(layout.buckets))
    return bucketed_df.hint("rebalance", *partitions, "_bucket").drop("_bucket")


def write_clustered(
    rows: DataFrame,
    folder: str,
    layout: Layout,
    *partitions: str,
    database: str | None = None,
) -> None:
    """Write fact rows to a new folder as bucketed, sorted Parquet files.

    ``rows`` should come from ``repartition_for_write`` or already be partitioned by bucket.
    """
    spark = rows.sparkSession
    options = _BLOOM_FILTER_OPTIONS | {
        "parquet.bloom.filter.expected.ndv#bug_id": layout.group_rows,
        "parquet.block.row.count.limit": layout.group_rows,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer = rows.write.bucketBy(layout.buckets, "bug_id").sortBy(
        "date_submitted_id", "bug_id"
    )
    with _temporary_table(spark, database) as table:
        writer.saveAsTable(
            table, "parquet", partitionBy=partitions or None, path=folder, **options
        )
    make_folder(spark, f"{folder}/{_BUCKETS}-{layout.buckets}")


def get_stored_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the bucket count that ``write_clustered`` recorded for a folder, or 0 if none."""
    return get_max_sequence_number(spark, folder, _BUCKETS)


def read_buckets(
    spark: SparkSession,
    folder: str,
    schema: str,
    buckets: int,
    parts: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Read the fact rows in a folder, or only in its subfolders ``parts``, as a bucketed table."""
    path = f"{folder}/{{{','.join(parts)}}}" if parts else folder
    with _temporary_table(spark, database) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet OPTIONS (path {to_sql_literals([path])})"
            f" CLUSTERED BY (bug_id) INTO {buckets} BUCKETS"
        )
        # Drop the column's table qualifier, or Spark loses the bucketing information in a union.
        return spark.table(table).withColumn("bug_id", col("bug_id"))


@contextmanager
def _temporary_table(spark: SparkSession, database: str | None) -> Iterator[str]:
    table = f"{database or spark.catalog.currentDatabase()}.buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")

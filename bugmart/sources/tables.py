"""Readers for a data folder of raw input and a star schema, one ``<name>.parquet`` per table."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bugmart.functions.text import to_sql_literals
from bugmart.model.star import Star
from bugmart.operators.sizing import estimated_bytes, scan_fits_task_limit
from bugmart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    RATINGS,
    RAW_TYPES,
    WAREHOUSE_TYPES,
    Dimension,
    to_ddl,
)
from bugmart.sources.warehouse import Warehouse, is_warehouse
from bugmart.storage import qualify_path, new_folder_path

TABLE_TYPES = {
    **WAREHOUSE_TYPES,
    "dim_rating": {"kind": "string", "rating_id": "bigint", "rating_name": "string"},
    "dump_rows": RAW_TYPES,
    "corrected_rows": RAW_TYPES | {"replaces_file": "string"},
    "dump_files": {
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
}

# Keep tasks small: cleaning the megabytes of compressed text in a scan task would take seconds.
_WORK_TASK_BYTES = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, such as cleaning or parsing.

    If the table has so few bytes or row groups that its scan would leave most cores idle, it is
    repartitioned by row index. Otherwise it keeps the partitioning of the scan.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = min(
        estimated_bytes(df) // _WORK_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    needs_repartition = scan_fits_task_limit(df, num_partitions // 4)
    return (
        df.repartition(num_partitions, "_metadata.row_index")
        if needs_repartition
        else df
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from a data folder, or from a warehouse that loads wrote there."""
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).star()
    return Star(
        read_table(spark, data_dir, FACT_TABLE),
        partial(read_dimension, spark, data_dir),
    )


def register_star_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> str:
    """Register the eleven ``read_star`` tables in a database for SQL access and return its name.

    No data is copied. A warehouse's database is kept up to date by loads that use the same
    database name.
    """
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir, database).create().database
    folder = qualify_path(spark, data_dir)
    database = (
        database or f"bugmart_data_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    )
    ddl_clauses = f"COMMENT {to_sql_literals([folder])} LOCATION {to_sql_literals([new_folder_path(spark, 'database')])}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {ddl_clauses}")
    if spark.catalog.getDatabase(database).description != folder:
        raise ValueError(f"The database {database} is already in use for other tables.")
    non_rating_tables = (dim.table for dim in DIMENSIONS if dim not in RATINGS)
    for name in (FACT_TABLE, "dim_rating", *non_rating_tables):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({to_ddl(TABLE_TYPES[name])})"
            f" USING parquet OPTIONS (path {to_sql_literals([f'{folder}/{name}.parquet'])})"
        )
    for dim in RATINGS:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{dim.table} ({dim.key}, {dim.columns[0]}) AS"
            f" SELECT rating_id, rating_name FROM {database}.dim_rating WHERE kind = '{dim.name}'"
        )
    return database


def read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read a dimension. Priority, severity and reproducibility share the ``dim_rating`` table."""
    if dimension not in RATINGS:
        return read_table(spark, data_dir, dimension.table)
    return (
        read_table(spark, data_dir, "dim_rating")
        .where(f"kind = '{dimension.name}'")
        .selectExpr(
            f"rating_id AS {dimension.key}", f"rating_name AS {dimension.columns[0]}"
        )
    )

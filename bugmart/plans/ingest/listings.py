"""Discover downloadable files from the tracker sites' directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bugmart.operators.links import extract_links
from bugmart.sources.dump_folder import DUMP_SUFFIX
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_repartitioned, read_table


def extract_listing_links(
    spark: SparkSession, data_dir: str, element: str = "table"
) -> DataFrame:
    """List the links in the first table of every fetched directory page, in document order."""
    pages = read_repartitioned(spark, data_dir, "listing_pages")
    return extract_links(pages.select("page_id", "html"), element)


def discover_new_dumps(
    spark: SparkSession,
    data_dir: str,
    token: str = "tracker",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a manifest of the listed CSV files that have not been downloaded yet.

    Only file names containing ``token`` are included. This job does not download the files.
    """
    href = col("href")
    listed_files = (
        extract_links(read_repartitioned(spark, data_dir, "listing_pages"))
        .where(href.contains(token) & href.endswith(DUMP_SUFFIX))
        .groupBy("url", href.alias("file_name"))
        .agg(F.min("fetched_at").alias("first_listed_at"))
    )
    downloaded_files = read_table(spark, data_dir, "dump_files")
    new_files = listed_files.join(
        downloaded_files, "file_name", "left_anti"
    ).selectExpr(
        "url", "file_name", "concat(url, file_name) AS download_url", "first_listed_at"
    )
    return publish(new_files, "files_to_fetch", output_dir)

"""Corpus table readers and helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32, isnotnull, max_by, struct

from bugmart.operators.sizing import estimated_bytes, scan_fits_task_limit
from bugmart.session import changed_settings
from bugmart.storage import Materializer, scratch

_BYTES_PER_TASK = 512 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions for expensive per-document work."""
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition a table with so few bytes or row groups that its scan leaves most cores idle."""
    size_bytes = estimated_bytes(docs)
    num_tasks = min(
        size_bytes // _BYTES_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(num_tasks, "doc_id")
        if scan_fits_task_limit(docs, num_tasks // 2)
        else docs
    )


def fold(id_column: str, num_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id, which other tools can reproduce."""
    return crc32(col(id_column).cast("string")) % num_folds


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The duplicate check reads only the ids, so full rows are shuffled only if duplicates exist.
    """
    docs = docs.where(isnotnull("doc_id"))
    if (
        docs.groupBy("doc_id").agg(count("*").alias("rows")).where("rows > 1").count()
        == 0
    ):
        return docs
    max_text_row = max_by(struct("*"), struct("text"))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


@contextmanager
def working_storage(spark: SparkSession) -> Iterator[Materializer]:
    """Provide ``scratch`` storage for a multi-step job, deleting shuffle files after each step.

    Otherwise Spark retains them until garbage collection, and the disks must fit all steps at once.
    """
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch(spark) as materializer:
        yield materializer

"""Broadcast and partitioning heuristics based on table and cluster size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

MAX_BROADCAST_ROWS = 1_000_000
_ROW_COUNT_THRESHOLD_BYTES = 1024 * 1024
_TASK_COUNT_UPPER_BOUND = 10**8
_TASK_GROUPS = 128
# Spark assigns at least 4 MB to a scan task, and no common writer produces row groups over 1 GB.
_LEAST_TASK_BYTES = 4 * 1024 * 1024
_MAX_GROUP_BYTES = 1024 * 1024 * 1024
# On-disk size of about a million fact rows, which one task can aggregate in a few hundred MB.
GROUPED_BYTES = 32 * 1024 * 1024
# Spark's default estimate for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and does not trigger a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold`` and ``BROADCAST_ROWS``.

    Keys compress so well that a few megabytes of files can hold millions of them, so the rows of
    all but the smallest tables are counted too.
    """
    size = estimated_bytes(table)
    if size > table.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    return size <= _ROW_COUNT_THRESHOLD_BYTES or table.count() <= MAX_BROADCAST_ROWS


def scan_fits_task_limit(table: DataFrame, max_tasks: int) -> bool:
    """Return whether scanning a stored table yields at most ``max_tasks`` non-empty partitions.

    Spark splits files by byte range, but each row group belongs to a single split. If size and
    file count are inconclusive, the non-empty partitions are counted, which reads only the footers.
    """
    size = estimated_bytes(table)
    if size < max_tasks * _LEAST_TASK_BYTES:
        return True
    if size >= max_tasks * _MAX_GROUP_BYTES or len(table.inputFiles()) > max_tasks:
        return False
    return table.select(spark_partition_id()).distinct().count() <= max_tasks


def repartition_for_fanout(
    rows: DataFrame, by: Sequence[str], source: DataFrame, fanout: int
) -> DataFrame:
    """Repartition ``rows`` on ``by``, sized to aggregate ``fanout`` rows per ``source`` row.

    Spark would size tasks by compressed input bytes, a poor predictor of hash table size. Instead,
    the partition count scales with the size of the ``source`` files, without triggering a job.
    """
    spark = rows.sparkSession
    scans = source._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
    num_partitions = (
        get_shuffle_partitions(spark)
        if size >= _UNKNOWN_BYTES
        else -(-size * fanout // GROUPED_BYTES)
    )
    is_large = num_partitions > spark.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *by) if is_large else rows.repartition(*by)


def task_group_id() -> Column:
    """Map each row's partition ID to one of a fixed number of groups.

    Every task emits its own sketch. Merging by group first avoids merging them all in a single
    task, while scan tasks stay small and cheap to retry.
    """
    return spark_partition_id() % _TASK_GROUPS


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses consecutive operators into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. A ``coalesce`` ends the codegen stage.
    """
    return rows.coalesce(_TASK_COUNT_UPPER_BOUND)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Row numbers and surrogate keys, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from bugmart.storage import Materializer, materialize

MAX_KEY_PARTITIONS = 1 << 16
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK_ID = 1 << 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    keep: Materializer = materialize,
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, sorted by ``order``.

    Intended for a few groups of any size. Rows are range-partitioned and numbered within each
    partition. Only the row counts, one per partition and group, are then summed into offsets and
    broadcast.
    """
    sorted_df = keep(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*within).orderBy("_range")
    preceding_rows = F.sum("_rows").over(window) - col("_rows")
    offsets_df = (
        sorted_df.groupBy("_range", *within)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_range", *within, (preceding_rows - col("_first") + 1).alias("_offset")
        )
    )
    return sorted_df.join(broadcast(offsets_df), ["_range", *within]).select(
        *df.columns, expr("_place + _offset").alias(output_col)
    )


def with_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[str], lanes: int
) -> DataFrame:
    """Add unique, deterministic, positive keys to a table too large to number sequentially.

    Rows are hash-partitioned into ``lanes`` partitions on the first column of ``order``, and keep
    that partitioning for the next step. Rows must be unique on ``order``. Each partition assigns
    keys with a stride of ``MAX_KEY_PARTITIONS``, so no partition row counts are needed.
    """
    sorted_df = df.repartition(
        min(lanes, MAX_KEY_PARTITIONS), order[0]
    ).sortWithinPartitions(*order)
    row_idx = monotonically_increasing_id() % _ROWS_PER_TASK_ID
    return sorted_df.withColumn(
        key_col, row_idx * MAX_KEY_PARTITIONS + spark_partition_id() + 1
    )

"""Storable, mergeable sets of 64-bit ids, for exact distinct counts that can be re-aggregated.

A set is split into chunks of 32,768 consecutive ids, with one row per non-empty chunk, so no set is
too large for a task. As in Roaring bitmaps (Chambi et al., 2016), dense chunks are stored as
bitmaps and sparse chunks as arrays. Unions use Spark's bitmap aggregates, except for chunks that
are sparse across all sets combined, where a bitmap could cost 4 KB per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_size,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    shiftright,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from bugmart.operators.lookup import lookup
from bugmart.storage import Materializer, materialize

# Spark's bitmaps have 2^15 bits.
_POSITION_BITS = 15
# Minimum number of ids for a chunk to be stored as a bitmap.
BITMAP_THRESHOLD = 256

# Spark sorts the input of bitmap aggregates and sizes tasks by compressed bytes. Ids and bitmaps
# are many times larger in memory, so their tasks are sized by estimated memory use instead.
TASK_BYTES = 128 * 1024 * 1024
_LEAST_TASK_BYTES = 4 * 1024 * 1024
_ID_BYTES = 128
_BITMAP_BYTES = 2**_POSITION_BITS // 8


def build_id_sets(
    df: DataFrame,
    keys: Sequence[str],
    materializer: Materializer = materialize,
    threshold: int = BITMAP_THRESHOLD,
) -> DataFrame:
    """Build the set of ``id`` values for each group, with each chunk's row count in ``n_rows``.

    Null ids are excluded from the sets and counted under a null chunk.
    """
    chunks_df = materializer(
        df.groupBy(*keys, shiftright("id", _POSITION_BITS).alias("chunk")).agg(
            expr(
                f"sort_array(collect_set(int(id & {2**_POSITION_BITS - 1}))) AS positions"
            ),
            count("*").alias("n_rows"),
        )
    )
    is_dense = size("positions") >= threshold
    stats_df = chunks_df.groupBy("chunk").agg(
        (F.sum(size("positions")) >= threshold).alias("is_crowded"),
        count("*").alias("sets"),
    )
    arrays_df = lookup(
        chunks_df.where(~is_dense), materializer(stats_df), "chunk", uses="sets"
    ).drop("sets")
    bitmaps_df = (
        _positions(chunks_df.where(is_dense), keys, in_bitmap=lit(True))
        .groupBy(*keys, "n_rows", "chunk")
        .agg(bitmap_construct_agg("position").alias("bitmap"))
    )
    return arrays_df.unionByName(bitmaps_df, allowMissingColumns=True)


def reconcile_id_sets(
    sets_df: DataFrame,
    materializer: Materializer = materialize,
    threshold: int = BITMAP_THRESHOLD,
) -> DataFrame:
    """Recompute ``is_crowded`` across the stored output of several ``build_id_sets`` calls.

    Separate calls can set the flag differently for the same chunk, which would double-count an id
    through both the bitmap and the array path.
    """
    stats_df = sets_df.groupBy("chunk").agg(
        expr(
            f"sum(coalesce(array_size(positions), {threshold})) >= {threshold} AS is_crowded"
        ),
        count("*").alias("sets"),
    )
    arrays_df = sets_df.where("positions IS NOT NULL").drop("is_crowded")
    reconciled_df = lookup(
        arrays_df, materializer(stats_df), "chunk", uses="sets"
    ).drop("sets")
    return sets_df.where("positions IS NULL").unionByName(reconciled_df)


def count_distinct_ids(sets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct ids (``n_ids``) per group in the output of a single ``build_id_sets`` call.

    The rows may have been filtered, duplicated or regrouped. Groups with no ids are omitted.
    """
    in_bitmap = expr("bitmap IS NOT NULL OR is_crowded")
    ids_df = _positions(
        sets_df.select(*keys, "chunk", "positions", "bitmap", "is_crowded"),
        keys,
        in_bitmap,
    )
    partial_bitmaps = array(bitmap_or_agg("bitmap"), bitmap_construct_agg("position"))
    dense_counts_df = (
        ids_df.where(in_bitmap)
        .groupBy(*keys, "chunk")
        .agg(partial_bitmaps.alias("bitmaps"))
        .select(*keys, "chunk", explode("bitmaps").alias("bitmap"))
        .groupBy(*keys, "chunk")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("n_ids"))
    )
    sparse_df = ids_df.where("NOT is_crowded AND position IS NOT NULL")
    counts_df = dense_counts_df.union(
        sparse_df.select(*keys, "chunk", "position")
        .distinct()
        .select(*keys, "chunk", lit(1))
    )
    return counts_df.groupBy(*keys).agg(F.sum("n_ids").alias("n_ids"))


def _positions(df: DataFrame, keys: Sequence[str], in_bitmap: Column) -> DataFrame:
    """Explode each array to one row per ``position``, keeping rows that have no positions.

    Repartitions by group and chunk, targeting ``TASK_BYTES`` per task. Each bitmap for rows that
    match ``in_bitmap`` is then built in a single task, which avoids shuffling partial bitmaps.
    """
    input_bytes = F.sum(
        coalesce(array_size("positions") * _ID_BYTES, lit(_BITMAP_BYTES))
    )
    n_bitmaps = approx_count_distinct(when(in_bitmap, xxhash64(*keys, "chunk")))
    (n_bytes,) = df.select(
        zeroifnull(input_bytes) + 2 * _BITMAP_BYTES * n_bitmaps
    ).first()
    min_tasks = min(
        n_bytes // _LEAST_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = df.repartition(
        max(-(-n_bytes // TASK_BYTES), min_tasks, 1), *keys, "chunk"
    )
    return partitioned_df.withColumn("position", explode_outer("positions")).drop(
        "positions"
    )

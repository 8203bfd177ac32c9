"""Skew-resistant many-to-one joins for lookup tables of any size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bugmart.operators.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    task_group_id,
)
from bugmart.storage import materialize

HOT_KEY_SHARE = 0.001
MIN_HOT_KEY_ROWS = 100
_SKETCH_COUNTERS = 10_000


class Lookup(NamedTuple):
    """A lookup table that is unique on the join keys ``on``.

    ``uses`` optionally names a column with the number of input rows per key, which avoids a scan
    to detect hot keys. The table must then contain every key with at least ``MIN_HOT_KEY_ROWS``
    uses.

    Set ``few`` if the input is likely to reference only a few keys. A large table is then pruned
    to those keys first, which may make it small enough to broadcast.
    """

    table: DataFrame
    on: Sequence[str]
    uses: str | None = None
    few: bool = False


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *on: str,
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on the join keys ``on``; see ``Lookup``."""
    return lookup_all(df, [Lookup(lookup_df, on, uses)], how)


def lookup_all(
    df: DataFrame, lookups: Sequence[Lookup], how: str = "left", costly: bool = False
) -> DataFrame:
    """Join ``df`` to several lookup tables; ``how`` is left, inner, left_semi or left_anti.

    Tables that pass ``fits_broadcast`` are broadcast. The rest use a shuffle join, with hot keys
    (such as the unassigned user or a reporting bot) salted across all tasks. A single scan of the
    join keys detects hot keys for all large tables. Set ``costly`` if ``df`` is expensive to
    compute, so it is materialized first instead of being recomputed for that scan.
    """
    large = {
        i: spec for i, spec in enumerate(lookups) if not fits_broadcast(spec.table)
    }
    if costly and not all(spec.uses for spec in large.values()):
        df = materialize(df)
    pruned = {i: _prune_lookup(spec, df) for i, spec in large.items() if spec.few}
    lookups = [pruned.get(i, spec) for i, spec in enumerate(lookups)]
    large = {
        i: lookups[i]
        for i in large
        if i not in pruned or not fits_broadcast(pruned[i].table)
    }
    keys_to_scan = {i: spec.on for i, spec in large.items() if not spec.uses}
    hot_keys = dict(
        zip(keys_to_scan, _estimate_hot_key_hashes(df, list(keys_to_scan.values())))
    )
    hot_keys |= {
        i: _collect_hot_key_hashes(spec) for i, spec in large.items() if spec.uses
    }
    for i, (lookup_df, on, *_) in enumerate(lookups):
        if i in large:
            df = _salted_join(df, lookup_df.hint("merge"), on, hot_keys[i], how)
        else:
            df = df.join(broadcast(lookup_df), list(on), how)
    return df


def _prune_lookup(spec: Lookup, df: DataFrame) -> Lookup:
    keys_df = df.select(*spec.on).distinct()
    return spec._replace(
        table=materialize(spec.table.join(keys_df, list(spec.on), "left_semi"))
    )


def _collect_hot_key_hashes(spec: Lookup) -> list[int]:
    df, on, uses, _ = spec
    threshold = greatest(
        df.select(F.sum(uses) * HOT_KEY_SHARE).scalar(), lit(MIN_HOT_KEY_ROWS)
    )
    hot_keys_df = df.where(col(uses) >= threshold).select(xxhash64(*on))
    return [key_hash for (key_hash,) in hot_keys_df.collect()]


def _estimate_hot_key_hashes(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return at most ``2 / HOT_KEY_SHARE`` hashes per join key, covering all of its hot values.

    Each task group reports the values that make up at least ``HOT_KEY_SHARE / 2`` of its rows.
    Even with unreported counts omitted, a hot value's total still reaches that share of all rows.
    """
    if not join_keys:
        return []
    min_share = HOT_KEY_SHARE / 2
    top_k_exprs = (
        f"filter(approx_top_k(xxhash64({', '.join(on)}), {round(1 / min_share)}, {_SKETCH_COUNTERS}),"
        f" found -> found.count >= greatest(2, {min_share} * count(*)))"
        for on in join_keys
    )
    grouped = df.withColumn("_group", task_group_id()).groupBy("_group")
    stats = grouped.agg(
        count("*").alias("rows"), array(*map(expr, top_k_exprs))
    ).collect()
    threshold = max(min_share * sum(group.rows for group in stats), MIN_HOT_KEY_ROWS)
    counters = [Counter() for _ in join_keys]
    for *_, top_k_per_key in stats:
        for counter, top_k in zip(counters, top_k_per_key):
            counter.update(dict(top_k))
    return [
        sorted(value for value, n in counter.items() if n >= threshold)
        for counter in counters
    ]


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    how: str,
) -> DataFrame:
    if not hot_hashes:
        return df.join(lookup_df, list(on), how)
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = expr(f"xxhash64({', '.join(on)}) IN ({', '.join(map(str, hot_hashes))})")
    # Salt by input partition id: it separates exact duplicates and, unlike a random salt, stays
    # the same when a task is retried.
    row_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [*on, "_salt"], how)
        .drop("_salt")
    )

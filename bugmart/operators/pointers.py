"""Resolve parent pointers to their roots by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, count

from bugmart.operators.lookup import lookup
from bugmart.storage import Materializer, materialize

_MAX_ITERATIONS = 64


def find_roots(
    parents_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return each ``node`` in the first column with the root of its chain as ``target``.

    The second column holds the node's parent. Each node must have at most one row, roots must have
    none, and there must be no cycles. Each iteration doubles the distance covered. A root shared
    by most nodes is handled like any other hot key.
    """
    df = parents_df.toDF("node", "target")
    for _ in range(_MAX_ITERATIONS):
        next_df = df.toDF("target", "further")
        metrics = Observation()
        joined_df = lookup(df, next_df, "target").observe(
            metrics, count("further").alias("moved")
        )
        df = materializer(
            joined_df.select("node", coalesce("further", "target").alias("target"))
        )
        if not metrics.get.get("moved"):
            return df
    raise ValueError("The pointers run in a circle.")

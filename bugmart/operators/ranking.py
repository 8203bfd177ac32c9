"""Ranking and top-N operators. Tied rows share a rank and are always retained."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    struct,
    when,
)


def top_with_ties(
    df: DataFrame,
    n: int,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the rows ranked ``n`` or better in each group, including ties.

    Spark applies the limit in each task before the shuffle, which reduces large groups early.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def rank_by_count(count_col: str, *keys: str) -> Column:
    """Rank the members of a small dimension by descending count. Null counts get a null rank."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc_nulls_last(count_col)))
    return when(col(count_col).isNotNull(), rank.cast("bigint"))


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add the same rank as ``rank_by_count`` to a DataFrame of any size.

    The input is scanned twice, but only the distinct counts are sorted. Counts that sum to N have
    fewer than sqrt(2N) distinct values.
    """
    preceding_rows = F.sum("_tied").over(Window.orderBy(desc(count_col))) - col("_tied")
    ranks = (
        df.where(col(count_col).isNotNull())
        .groupBy(count_col)
        .agg(count("*").alias("_tied"))
        .select(count_col, (preceding_rows + 1).alias(rank_col))
    )
    return df.join(broadcast(ranks), count_col, "left")


def get_max_row_per_group(
    df: DataFrame, per: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``by`` values in each group. Nulls sort lowest.

    Uses an aggregate instead of a window to allow partial aggregation before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*per, *by)]
    return (
        df.groupBy(*per)
        .agg(F.max(struct(*by, *other_cols)).alias("_row"))
        .select(*per, "_row.*")
        .select(*df.columns)
    )

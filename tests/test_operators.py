"""Tests for correctness and skew handling in the lookup, numbering and ranking operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from bugmart.operators.lookup import Lookup, lookup, lookup_all
from bugmart.operators.numbering import number_rows, with_surrogate_keys
from bugmart.operators.ranking import (
    get_max_row_per_group,
    rank_by_count,
    top_with_ties,
    with_count_rank,
)
from bugmart.operators.sizing import MAX_BROADCAST_ROWS, estimated_bytes
from bugmart.storage import materialize
from tests.comparing import collect_sorted

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are identical and a quarter have null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(20_000, numPartitions=32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, settings, skewed, how):
    settings(NO_BROADCAST)
    lookup_df = spark.range(0, 10_000, 3).selectExpr("id AS key", "-id AS value")
    assert collect_sorted(lookup(skewed, lookup_df, "key", how=how)) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_large_table_lookup_spreads_hot_keys_across_partitions(spark, settings, skewed):
    settings(NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert max_partition_share(lookup(skewed, lookup_df, "key")) < 0.12


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_table_lookup_broadcasts_small_key_set(
    spark, settings, skewed, capsys, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    lookup_df = spark.range(0, 300_000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_all(skewed, [Lookup(lookup_df, ["key"], few=True)], how)
    joined_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_table_over_row_limit_is_not_broadcast_despite_small_size(
    spark, skewed, capsys
):
    lookup_df = materialize(spark.range(MAX_BROADCAST_ROWS + 1).toDF("key"))
    assert estimated_bytes(lookup_df) < 10 * 1024 * 1024
    lookup(skewed, lookup_df, "key").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rows_are_numbered_in_order_across_partitions(spark, settings):
    settings(NO_COALESCING)
    df = spark.range(5_000).selectExpr(
        "id % 10 = 0 AS rare", "string(id * 7919 % 5003) AS name"
    )
    numbered = collect_sorted(number_rows(df, "n", order=["name"], within=["rare"]))
    for group in (True, False):
        row_numbers = [n for rare, _, n in numbered if rare == group]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert len(numbered) == 5_000


def test_surrogate_keys_are_unique_positive_and_independent_of_partitioning(spark):
    def assign_keys(num_partitions):
        df = spark.range(100_000, numPartitions=num_partitions)
        return dict(with_surrogate_keys(df, "key", ["id"], lanes=4).collect())

    key_by_id = assign_keys(3)
    assert key_by_id == assign_keys(7)
    assert len(set(key_by_id.values())) == 100_000 and min(key_by_id.values()) > 0


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    df = spark.createDataFrame(enumerate([5, 9, 5, None, 1, 9]), "id int, bugs bigint")
    expected = [(0, 3), (1, 1), (2, 3), (3, None), (4, 5), (5, 1)]
    assert collect_sorted(df.select("id", rank_by_count("bugs"))) == expected
    assert collect_sorted(with_count_rank(df, "bugs", "rank"), "id", "rank") == expected
    top_df = top_with_ties(df, 3, [], [desc("bugs")])
    assert collect_sorted(top_df, "id") == [(0,), (1,), (2,), (5,)]


def test_max_row_per_group_treats_null_as_smallest(spark):
    df = spark.createDataFrame(
        [("z", 1, None), ("a", 1, 3), ("b", 2, None)], "text string, bug int, day int"
    )
    assert collect_sorted(get_max_row_per_group(df, per=["bug"], by=["day"])) == [
        ("a", 1, 3),
        ("b", 2, None),
    ]

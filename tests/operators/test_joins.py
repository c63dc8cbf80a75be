import pytest
from pyspark.sql import functions as F

from castlake.operators import joins
from castlake.operators.grouping import (
    count_per_key,
    latest_per_key,
    string_aggregate,
    top_per_key,
)
from castlake.operators.unions import union_shards
from castlake.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


@pytest.fixture
def small_partitions(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def test_join_summary_uses_skew_join_for_hot_key(skewed, small_partitions):
    joined_df = joins.join_summary(
        skewed, count_per_key(skewed, ["key"], "size"), ["key"]
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_salted_join_matches_plain_join(skewed, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_BLOCK_ROWS", 500)
    key_counts_df = materialize(
        count_per_key(skewed, ["key"], "size").filter("key != 1")
    )
    joined_df = joins.join_with_salting(skewed, key_counts_df, "key", "size")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(key_counts_df, "key")
    )


def test_bridge_left_join_uses_skew_join_for_hot_left_key(spark, small_partitions):
    bridge_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    left_df = spark.range(-5, 500).toDF("key")
    right_df = spark.range(900).selectExpr("id", "-id AS name")
    joined_df = joins.bridge_left_join(left_df, bridge_df, right_df, "key", "id")
    assert "skew=true" in get_executed_plan(joined_df)
    expected_df = left_df.join(bridge_df, "key", "left").join(right_df, "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df, *joined_df.columns
    )


@pytest.mark.parametrize("listed, broadcast", [(9, 9), (1, 9), (1, 1)])
def test_prefilter_keeps_all_rows_matching_join_keys(
    spark, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    keys_df = spark.sql("VALUES (-3L), (4), (4), (NULL), (99) AS t(id)")
    filtered_df = joins.prefilter_by_keys(spark.range(-5, 5), keys_df)
    assert collect_sorted_rows(filtered_df.join(keys_df, "id")) == [(-3,), (4,), (4,)]
    assert filtered_df.count() == (2 if broadcast == 9 else 10)


def test_block_join_spreads_hot_key_across_partitions_and_keeps_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 5)
    left_df = spark.range(70).selectExpr(
        "id DIV 60 AS key", "if(id < 60, 60, 10) AS size", "id AS a"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.join_in_blocks(left_df, right_df, "key", "size")
    assert collect_sorted_rows(joined_df, "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key"), "a", "b"
    )
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_repeated_lookup_shuffles_only_lookup_values(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_BLOCK_ROWS", 500)
    key_counts_df = materialize(count_per_key(skewed, ["key"], "size"))
    with joins.repeated_lookup(
        skewed.join(key_counts_df, "key"), "key", "size"
    ) as lookup:
        joined_df = lookup(key_counts_df.withColumn("value", -F.col("key")))
        assert (
            get_executed_plan(joined_df)
            .partition("InMemoryRelation")[0]
            .count("Exchange")
            == 0
        )
        assert joined_df.filter("value = -key").count() == 60_000
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts_df.filter("count >= 20000").isEmpty()


def test_top_per_key_limits_rows_before_shuffle(skewed):
    top_df = top_per_key(skewed, ["key"], [F.desc("id")], 2).filter("key = 0")
    assert collect_sorted_rows(top_df, "place", "id") == [(1, 59_997), (2, 59_994)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.sql("VALUES (1, 'k', 'old'), (2, 'k', NULL) AS t(n, key, value)")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["n"])) == [(2, "k", None)]


def test_string_aggregate_distinguishes_null_from_empty_string(spark):
    df = spark.sql(
        "VALUES (1, NULL), (2, ''), (3, 'é'), (3, 'Z'), (3, 'Z') AS t(key, text)"
    )
    actual_df = string_aggregate(df, ["key"], "text", "texts")
    assert collect_sorted_rows(actual_df) == [(1, None), (2, ""), (3, "Z, Z, é")]


def test_union_shards_matches_columns_by_position_and_keeps_duplicates(spark):
    shards = {
        "01": spark.sql("VALUES (1), (1) AS t(a)"),
        "02": spark.sql("VALUES (1) AS t(b)"),
    }
    assert collect_sorted_rows(union_shards(shards), "shard", "a") == [
        ("01", 1),
        ("01", 1),
        ("02", 1),
    ]

"""Tests for skew handling that keeps hot-key rows from being shuffled to a single task."""

from pyspark.sql import functions as F

from keyloom.operators.skew import (
    build_hot_key_conditions,
    split_hot_keys,
    with_key_aggregates,
)
from tests.support import row_multiset, rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_detects_hot_keys_per_grouping_and_partitions_other_rows_evenly(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS a", "if(id % 5 = 1, NULL, id) AS b"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        is_hot_id, is_hot_a, is_hot_b = build_hot_key_conditions(
            df, ["id"], ["a"], ["b"]
        )
        assert df.where(is_hot_id).isEmpty()
        for key, is_hot, hot_row_count in (
            ("a", is_hot_a, 10_000),
            ("b", is_hot_b, 6_000),
        ):
            regular_df, hot_df = split_hot_keys(df, [key], is_hot)
            partition_sizes = rows(regular_df.select(F.spark_partition_id()))
            assert (
                hot_row_count
                <= hot_df.count()
                == 30_000 - partition_sizes.total()
                < hot_row_count + 100
            )
            assert max(partition_sizes.values()) < 30_000 / 40


def test_key_aggregates_are_added_to_regular_and_hot_rows(spark):
    df = spark.range(5).selectExpr("id", "nullif(id % 2, 0) AS key")
    expected = row_multiset(
        (0, None, 6), (2, None, 6), (4, None, 6), (1, 1, 4), (3, 1, 4)
    )
    for is_hot in (F.isnull("key"), F.isnotnull("key")):
        regular_df, hot_df = split_hot_keys(df, ["key"], is_hot)
        assert (
            rows(with_key_aggregates(regular_df, hot_df, ["key"], total=F.sum("id")))
            == expected
        )

"""Skew handling for multiple per-key operations that share a single shuffle.

Once rows are partitioned by a key, aggregations and windows on that key need no further shuffle. However,
that shuffle has no map-side aggregation, and its partitions cannot be split. Hot keys are therefore
processed separately with regular aggregations and joins. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.relational import null_safe_join, union_all

# A hash bucket is hot if it exceeds four times the mean bucket size (a quarter of an average shuffle partition).
_BUCKETS_PER_PARTITION = 16
_SKEW_FACTOR = 4

# Buckets up to this size cannot overload a task, even if they hold most of a small table.
_SKEW_ROW_THRESHOLD = 1000


def build_hot_key_conditions(df: DataFrame, *groupings: Sequence[str]) -> list[Column]:
    """Build one predicate per list of key columns, matching hot keys and any keys in the same hash buckets.

    Eagerly scans the key columns once for all groupings. Only per-bucket row counts are shuffled and collected.
    """
    bucket_count = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = [F.pmod(F.xxhash64(*keys), bucket_count) for keys in groupings]
    hashed = df.select(F.posexplode(F.array(*buckets)).alias("grouping_no", "bucket"))
    sizes = (
        hashed.groupBy("grouping_no", "bucket")
        .agg(F.count("*").alias("row_qty"))
        .collect()
    )
    row_count = sum(row.row_qty for row in sizes if row.grouping_no == 0)
    hot_buckets = [
        row
        for row in sizes
        if row.row_qty
        > max(_SKEW_ROW_THRESHOLD, _SKEW_FACTOR * row_count / bucket_count)
    ]
    return [
        bucket.isin([row.bucket for row in hot_buckets if row.grouping_no == index])
        for index, bucket in enumerate(buckets)
    ]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into regular rows, repartitioned by ``keys``, and hot-key rows, which are not shuffled."""
    return df.where(~is_hot).repartition(*keys), df.where(is_hot)


def with_key_aggregates(
    regular_df: DataFrame, hot_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named per-key aggregates to every row of both ``split_hot_keys`` outputs and union them."""
    key_window = Window.partitionBy(*keys)
    windowed = regular_df.withColumns(
        {name: expr.over(key_window) for name, expr in aggregates.items()}
    )
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return union_all(windowed, null_safe_join(hot_df, hot_aggregates, keys))

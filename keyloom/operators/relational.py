"""General-purpose joins and aggregations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.keys import quoted
from keyloom.functions.logic import any_of, nulls_last_fields
from keyloom.sources.scratch import materialize


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df``.

    Adaptive execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A plain join to an aggregate would reuse the aggregate's partitioning and lose
    that optimization. Null-safe keys give each side its own shuffle, so skewed partitions are
    split. A side that turns out to be small is broadcast instead.
    """
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls sorting first. The other columns break ties.

    Uses an aggregate instead of a window, so a hot key is reduced before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*df.columns)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Duplicate keys are found first, using only the key column. If there are few, Spark broadcasts them,
    and only their rows are shuffled.
    """
    duplicate_keys = materialize(
        df.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(key)
    )
    return null_safe_join(df, duplicate_keys, [key], "left_anti").union(
        null_safe_join(df, duplicate_keys, [key], "left_semi").distinct()
    )


def flag_last_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_last``, true for exactly one row per group: the last by ``order_by``, with nulls sorting first.

    No group is sorted or moved to a single partition. Each row gets an id, an aggregate selects one
    id per group, and a join on the id flags that row. The rows are materialized with their ids first,
    because a recomputed partition might be assigned different ids.
    """
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    last_row_ids = indexed_df.groupBy(*group_by).agg(
        F.max(F.struct(*order_by, "_row"))["_row"].alias("_row")
    )
    flags_df = last_row_ids.select("_row", F.lit(True).alias("is_last"))
    return (
        indexed_df.join(flags_df, "_row", "left")
        .drop("_row")
        .fillna({"is_last": False})
    )


def concat_ordered(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    separator: str,
) -> DataFrame:
    """Concatenate each group's non-null strings as ``joined`` (null if none) and count them as ``value_qty``.

    Strings are sorted by ``order_by``, nulls last, and then by value. Duplicates are counted before
    the shuffle and expanded only at the end, so a group's state is bounded by the size of its result.
    """
    value_counts = df.groupBy(*dict.fromkeys([*group_by, *order_by, value_column])).agg(
        F.count(value_column).alias("_qty")
    )
    entry = F.struct(
        *nulls_last_fields(*order_by), F.col(value_column).alias("_text"), "_qty"
    )
    sorted_entries = F.sort_array(F.collect_list(F.when(F.col("_qty") > 0, entry)))
    expanded_values = F.transform(
        sorted_entries, lambda e: F.array_repeat(e["_text"], e["_qty"].cast("int"))
    )
    return value_counts.groupBy(*group_by).agg(
        F.when(
            F.sum("_qty") > 0, F.array_join(F.flatten(expanded_values), separator)
        ).alias("joined"),
        F.sum("_qty").alias("value_qty"),
    )


def filtered_counts(
    df: DataFrame, group_by: Sequence[str], condition: Column
) -> DataFrame:
    """Count the rows matching ``condition`` in each group, as ``rowcount``."""
    return (
        df.where(condition)
        .groupBy(*group_by)
        .agg(F.count("*").cast("int").alias("rowcount"))
    )


def union_counts(
    df: DataFrame, group_by: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Compute the distinct union of ``filtered_counts`` for each condition, in one scan and one shuffle."""
    counts = F.array(*[F.count_if(condition).cast("int") for condition in conditions])
    filtered_df = df.where(any_of(conditions))
    group_counts = filtered_df.groupBy(*group_by).agg(
        F.array_remove(F.array_distinct(counts), 0).alias("_counts")
    )
    return group_counts.select(*group_by, F.explode("_counts").alias("rowcount"))


def register_table_function(name: str, df: DataFrame) -> None:
    """Register ``df`` as a session-scoped SQL table function, evaluated on each ``SELECT * FROM name()``."""
    view_name = f"{name}_definition"
    df.createOrReplaceTempView(quoted(view_name))
    df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}() RETURNS TABLE "
        f"RETURN SELECT * FROM {quoted(view_name)}"
    )

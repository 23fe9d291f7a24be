"""Probabilistic sketches of business keys: HyperLogLog, approximate top-k and Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.keys import business_key
from keyloom.operators.relational import union_all

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Sketches are pre-aggregated into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256

# Each Bloom filter block has eight words, and a key sets one bit in each. At 32 keys per block,
# the false positive rate is about 0.1%.
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 32


def estimate_distinct_keys(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct keys per session (``session_keys``) and cumulatively (``total_keys``).

    The cumulative count merges the per-session sketches, which avoids a second scan.
    """
    # Hash the keys first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(business_key(c)), _HLL_BITS).alias(c)
        for c in columns
    ]
    partial = (
        _with_merge_group(staging)
        .groupBy("ssn", "_group")
        .agg(F.count("*").alias("row_qty"), *sketches)
    )
    merged_sketches = [F.hll_union_agg(name).alias(name) for name in columns]
    per_session = partial.groupBy("ssn").agg(
        F.sum("row_qty").alias("row_qty"), *merged_sketches
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("ssn")
    return per_session.unpivot(
        ["ssn", "row_qty"], list(columns), "column_name", "_sketch"
    ).select(
        "ssn",
        "column_name",
        F.hll_sketch_estimate("_sketch").alias("session_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(cumulative_window)).alias(
            "total_keys"
        ),
        "row_qty",
    )


def find_hot_keys(
    staging: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find business keys with a relative frequency of about ``support`` or more, with a ``row_estimate``.

    Returns every key at or above ``support`` and none below ``support / 2``. The estimation error is
    less than ``support / 4`` of the total row count. Only fixed-size sketches are shuffled.
    """
    max_tracked = math.ceil(20 / support)
    keys = staging.select([business_key(name).alias(name) for name in columns])
    partial = (
        _with_merge_group(keys)
        .groupBy("_group")
        .agg(
            F.count("*").alias("_rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", name, F.lit(max_tracked)
                ).alias(name)
                for name in columns
            ],
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {math.ceil(2 / support)})"
    return (
        partial.unpivot("_rows", list(columns), "column_name", "_sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), F.expr(top_k_sql).alias("_top"))
        .select("column_name", "_rows", F.inline("_top").alias("bk", "row_estimate"))
        .where(F.col("row_estimate") >= 0.75 * support * F.col("_rows"))
        .drop("_rows")
    )


def build_bloom_filter(keys: DataFrame, expected_key_count: int) -> DataFrame:
    """Build a Bloom filter over ``bk`` and ``gk``, using two bytes per expected key.

    The filter is a DataFrame with one row per block, so it is not limited to one machine's memory.
    """
    return _merge_blocks(
        _build_key_blocks(keys, max(1, math.ceil(expected_key_count / _KEYS_PER_BLOCK)))
    )


def extend_bloom_filter(bloom_filter: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the Bloom filter with ``keys`` added. Every key inserted into its hub must also be added here."""
    return _merge_blocks(
        union_all(bloom_filter, _build_key_blocks(keys, _get_block_count(bloom_filter)))
    )


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``surely_new``: false for keys in the filter and for rare false positives, otherwise true."""
    probes = keys.withColumns(_bloom_hash_columns(_get_block_count(bloom_filter))).join(
        bloom_filter, "block", "left"
    )
    return probes.select(
        *keys.columns, F.expr(f"({_all_bits_set_sql()}) IS NOT TRUE AS surely_new")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)


def _bloom_hash_columns(block_count: int) -> dict[str, Column]:
    key = ("bk", "gk", F.isnull("gk"))
    return {
        "block": F.pmod(F.xxhash64(*key), block_count),
        "_bits": F.xxhash64(F.lit(1), *key),
    }


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(_bits, {6 * word_index}) & 63 AS int))"


def _all_bits_set_sql() -> str:
    return " AND ".join(
        f"({word} & {_bit_mask_sql(index)}) <> 0"
        for index, word in enumerate(_WORD_COLUMNS)
    )


def _build_key_blocks(keys: DataFrame, block_count: int) -> DataFrame:
    words = [
        f"{_bit_mask_sql(index)} AS {word}" for index, word in enumerate(_WORD_COLUMNS)
    ]
    return keys.withColumns(_bloom_hash_columns(block_count)).selectExpr(
        "block", f"{block_count}L AS block_qty", *words
    )


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block", "block_qty").agg(
        *[F.bit_or(word).alias(word) for word in _WORD_COLUMNS]
    )


def _get_block_count(bloom_filter: DataFrame) -> int:
    first_row = bloom_filter.select("block_qty").first()
    return first_row[0] if first_row else 1

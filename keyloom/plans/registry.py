"""The source registry: a hierarchy of source systems and their tables.

A table's *source name* is ``stg_<system>.<table>``. A name resolves if it matches exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.graph import build_tree_paths
from keyloom.operators.relational import null_safe_join

TABLE_KEY = ("schema_stg", "table_name_stg")


def source_name() -> Column:
    """Build the source name from ``schema_stg`` and ``table_name_stg``; null if either is null."""
    return F.concat("schema_stg", F.lit("."), "table_name_stg")


def get_registered_tables(registry: DataFrame) -> DataFrame:
    """Return the ``src_stm_id``, schema, table and ``source_nm`` of each named entry with a named parent."""
    named_entries = registry.where("nm IS NOT NULL")
    systems = named_entries.selectExpr(
        "src_stm_id AS prn_src_stm_id", "concat('stg_', nm) AS schema_stg"
    )
    tables = named_entries.withColumnRenamed("nm", "table_name_stg").join(
        systems, "prn_src_stm_id"
    )
    return tables.select("src_stm_id", *TABLE_KEY, source_name().alias("source_nm"))


def resolve_names(
    df: DataFrame, registry: DataFrame, join_keys: Sequence[str] = ("source_nm",)
) -> DataFrame:
    """Add ``match_qty`` and, for unique matches, ``registry_id``. Joins on ``source_nm`` or ``TABLE_KEY``."""
    unique_id = F.when(F.count("*") == 1, F.min("src_stm_id")).alias("registry_id")
    matches = (
        get_registered_tables(registry)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("match_qty"), unique_id)
    )
    return null_safe_join(df, matches, join_keys).fillna({"match_qty": 0})


def check_source_ids(mappings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each mapped table's stored source ids with its ``registry_id`` and report the ``outcome``."""
    outcome = (
        F.when(F.col("match_qty") == 0, "unregistered")
        .when(F.col("match_qty") > 1, "ambiguous")
        .when(F.col("registry_id") == F.col("src_stm_id"), "ok")
        .otherwise("differs")
    )
    tables = resolve_names(
        mappings.select(*TABLE_KEY, "src_stm_id").distinct(), registry, TABLE_KEY
    )
    return tables.select(
        *TABLE_KEY, "src_stm_id", "registry_id", outcome.alias("outcome")
    )


def build_source_paths(registry: DataFrame) -> DataFrame:
    """Compute each entry's ``root_id``, ``depth`` and ``nm_path``; null if it has no root system."""
    nodes = registry.selectExpr(
        "src_stm_id AS node", "prn_src_stm_id AS parent", "nm AS name"
    )
    return build_tree_paths(nodes).toDF("src_stm_id", "root_id", "depth", "nm_path")

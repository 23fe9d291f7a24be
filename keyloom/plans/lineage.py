"""Lineage between staging tables and the sources they reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.logic import all_not_null
from keyloom.operators.graph import assign_load_waves, find_reachable_nodes
from keyloom.plans.mappings import DIRECT, ROUTED, reference_type
from keyloom.plans.registry import TABLE_KEY, resolve_names, source_name
from keyloom.plans.routes import routed_sources
from keyloom.sources.scratch import materialize


def resolve_referenced_sources(mappings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the mappings per referenced source name and resolve each name, as written, in the registry."""
    references = mappings.where("ref_to_stg IS NOT NULL").groupBy("ref_to_stg").count()
    names = references.select(
        _explode_source_names(F.col("ref_to_stg"), "source_nm"), "count"
    )
    return resolve_names(
        names.groupBy("source_nm").agg(F.sum("count").alias("mapping_qty")), registry
    )


def build_reference_edges(mappings: DataFrame) -> DataFrame:
    """Build an edge from each mapped table (``src``) to each source name it references (``dst``)."""
    references = mappings.where(all_not_null(*TABLE_KEY, "ref_to_stg"))
    distinct_references = references.select(
        source_name().alias("src"), "ref_to_stg"
    ).distinct()
    return distinct_references.select(
        "src", _explode_source_names(F.trim("ref_to_stg"), "dst")
    )


def find_downstream_tables(mappings: DataFrame) -> DataFrame:
    """Find each source's direct and transitive dependents, excluding itself, with the minimum hop count."""
    paths = find_reachable_nodes(materialize(build_reference_edges(mappings))).where(
        "seed <> node"
    )
    return paths.selectExpr("node AS source_nm", "seed AS dependent_nm", "hops")


def compute_load_order(mappings: DataFrame) -> DataFrame:
    """Assign each table a load ``wave`` in topological order, or null if its dependencies contain a cycle."""
    tables = mappings.where(all_not_null(*TABLE_KEY)).select(source_name())
    return assign_load_waves(tables, build_reference_edges(mappings)).toDF(
        "source_nm", "wave"
    )


def _explode_source_names(direct_name: Column, alias: str) -> Column:
    ref_type = reference_type()
    names = F.when(ref_type == DIRECT, F.array(direct_name)).when(
        ref_type == ROUTED, routed_sources()
    )
    return F.explode(names).alias(alias)

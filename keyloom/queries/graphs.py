"""Graph queries on role memberships, the source registry hierarchy and source dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import graph
from keyloom.plans import lineage, registry
from keyloom.queries.shop import read_current_versions, table

_OWNER_PREFIX = "rdv_owner"


def reachable(spark: SparkSession, data_path: str) -> DataFrame:
    """Return every role that each member belongs to, directly or transitively."""
    return graph.find_reachable_nodes(_read_membership_edges(spark, data_path))


def hub_owner_check(spark: SparkSession, data_path: str) -> DataFrame:
    """Report whether each member has a hub owner role, with the number of such roles and the minimum hop count."""
    edges = _read_membership_edges(spark, data_path)
    owner_roles = edges.where(F.col("rolname").startswith(_OWNER_PREFIX)).select("dst")
    return graph.count_reachable_targets(edges, owner_roles).selectExpr(
        "seed AS member",
        "target_qty > 0 AS is_owner",
        "target_qty AS owner_qty",
        "hops",
    )


def source_paths(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each registry row's path from its root system, or null if it has no root."""
    return registry.build_source_paths(table(spark, data_path, "prm_src_stm"))


def source_impact(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the downstream tables that reference each source, directly or transitively."""
    return lineage.find_downstream_tables(
        read_current_versions(spark, data_path, "prm_s2t_rdv")
    )


def source_load_order(spark: SparkSession, data_path: str) -> DataFrame:
    """Sort tables topologically into load waves, dependencies first; tables that depend on a cycle get no wave."""
    return lineage.compute_load_order(
        read_current_versions(spark, data_path, "prm_s2t_rdv")
    )


def _read_membership_edges(spark: SparkSession, data_path: str) -> DataFrame:
    return table(spark, data_path, "role_members").withColumnsRenamed(
        {"member": "src", "roleid": "dst"}
    )

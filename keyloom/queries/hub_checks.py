"""Data quality checks and maintenance queries for the hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import hub_upkeep
from keyloom.operators import hub_audit, sketches
from keyloom.operators.hubs import PRIMARY_GK_COLUMN, extract_keys
from keyloom.queries import shop
from keyloom.queries.shop import ORDER_LINES, fresh_warehouse, table

_REFERENCES = (shop.BUYER_FEED, shop.PRODUCT_FEED)


def hub_key_collisions(spark: SparkSession, data_path: str) -> DataFrame:
    """Record staged buyers and products whose surrogate key maps to a different business key in the hub."""
    warehouse = fresh_warehouse(spark, data_path)
    return hub_upkeep.record_collisions(
        warehouse, warehouse.catalog.table(ORDER_LINES), _REFERENCES
    )


def hub_split_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Find business keys that map to multiple surrogate keys in a hub."""
    return hub_audit.find_split_keys(table(spark, data_path, "hub_keys"))


def hub_same_as_groups(spark: SparkSession, data_path: str) -> DataFrame:
    """Find groups of business keys connected by shared surrogate keys, which must be repaired together."""
    return hub_audit.find_same_as_groups(table(spark, data_path, "hub_keys"))


def hub_deduplicate(spark: SparkSession, data_path: str) -> DataFrame:
    """Rewrite the hubs without duplicates, keeping each key's earliest load timestamp."""
    return hub_upkeep.deduplicate_hubs(fresh_warehouse(spark, data_path).hubs)


def repair_hub_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Make each hub's key mapping one-to-one and return the old and new surrogate keys for dependent tables."""
    warehouse = fresh_warehouse(spark, data_path)
    hub_upkeep.repair_hubs(warehouse)
    return hub_upkeep.get_repair_history(warehouse).read()


def hub_growth(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the daily count of new keys and the running total for each hub and source."""
    return hub_audit.compute_hub_growth(table(spark, data_path, "hub_keys"))


def reconcile_sessions(spark: SparkSession, data_path: str) -> DataFrame:
    """Count buyers and products missing from the hubs per load session, to identify what needs a backfill."""
    order_lines = table(spark, data_path, ORDER_LINES)
    hub_rows = table(spark, data_path, "hub_keys")
    return hub_audit.reconcile_sessions(order_lines, _REFERENCES, hub_rows).drop(
        "src_stm_id"
    )


def attach_hub_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Look up each order line's buyer in the hub to fill missing surrogate keys and flag mismatches."""
    order_lines = table(spark, data_path, ORDER_LINES)
    hub_rows = table(spark, data_path, "hub_keys")
    enriched_df = hub_audit.attach_hub_keys(order_lines, shop.BUYER_FEED, hub_rows)
    return enriched_df.select("order_id", "line_no", "ssn", "bk", "hub_gk", "outcome")


def ambiguous_composite_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Find order line keys that map to more than one combination of order, line and store."""
    return hub_audit.find_ambiguous_keys(
        table(spark, data_path, ORDER_LINES), shop.ORDER_LINE_KEY, PRIMARY_GK_COLUMN
    )


def approx_new_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Check staged order line keys against the hub's stored Bloom filter, avoiding a lookup for most keys."""
    warehouse = fresh_warehouse(spark, data_path)
    bloom_filter = hub_upkeep.refresh_hub_summary(warehouse, shop.ORDER_LINE_HUB)
    candidate_keys = extract_keys(
        warehouse.catalog.table(ORDER_LINES), [shop.ORDER_LINE_FEED]
    )
    return sketches.probe_bloom_filter(
        candidate_keys.select("bk", "gk").distinct(), bloom_filter
    )

"""Data quality checks for hubs, and reconciliation of staged keys against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.keys import UNKNOWN_KEY, cast_to_string, composite_key, quoted
from keyloom.functions.logic import any_of
from keyloom.operators.graph import components
from keyloom.operators.hubs import (
    HUB_ID_COLUMNS,
    BY_BK,
    HUB_KEY_COLUMNS,
    KeyFeed,
    belongs_to_hub,
    belongs_to_any_hub,
    extract_keys,
)
from keyloom.operators.relational import null_safe_join, union_all
from keyloom.operators.skew import build_hot_key_conditions, split_hot_keys
from keyloom.sources.scratch import materialize


def deduplicate(hub_rows: DataFrame) -> DataFrame:
    """Return one row per key, with its earliest ``upd_dttm`` and the duplicate count (``removed_qty``)."""
    return hub_rows.groupBy(*HUB_KEY_COLUMNS).agg(
        F.min("upd_dttm").alias("upd_dttm"), (F.count("*") - 1).alias("removed_qty")
    )


def compute_hub_growth(hub_rows: DataFrame) -> DataFrame:
    """Count new keys, new keys without a gk, and the running total per hub, source and day."""
    daily_counts = (
        deduplicate(hub_rows)
        .groupBy(*HUB_ID_COLUMNS, F.col("upd_dttm").cast("date").alias("load_dt"))
        .agg(
            F.count("*").alias("new_qty"), F.count_if(F.isnull("gk")).alias("no_gk_qty")
        )
    )
    window = Window.partitionBy(*HUB_ID_COLUMNS).orderBy("load_dt")
    return daily_counts.withColumn("total_qty", F.sum("new_qty").over(window))


def find_split_keys(hub_rows: DataFrame) -> DataFrame:
    """Find business keys with multiple surrogate keys, returning the count and the first and last loaded.

    Both aggregations share one shuffle by business key. Only hot keys, detected by an initial scan, need two.
    """

    def count_gks(df: DataFrame) -> DataFrame:
        # Struct aggregates are sort-based, so both aggregations share one sort and need no hash table.
        per_gk = df.groupBy(*BY_BK, "gk").agg(
            F.min("upd_dttm").alias("first_dttm"),
            F.max(F.struct("upd_dttm", "gk")).alias("last_load"),
        )
        return per_gk.groupBy(*BY_BK).agg(
            F.count("*").alias("gk_qty"),
            F.min(F.struct("first_dttm", "gk"))["gk"].alias("first_gk"),
            F.max("last_load")["gk"].alias("last_gk"),
        )

    (is_hot,) = build_hot_key_conditions(hub_rows, BY_BK)
    regular_rows, hot_rows = split_hot_keys(
        hub_rows.where("gk IS NOT NULL"), BY_BK, is_hot
    )
    per_bk = union_all(count_gks(regular_rows), count_gks(hot_rows))
    return per_bk.where("gk_qty > 1").select(
        *HUB_ID_COLUMNS, "bk", "gk_qty", "first_gk", "last_gk"
    )


def find_same_as_groups(hub_rows: DataFrame) -> DataFrame:
    """Group business keys that are transitively linked by shared surrogate keys within a hub and source.

    Each key is returned with its group's smallest key (``group_bk``) and the ``group_size``.

    Keys sharing a gk are linked to the smallest one, the *anchor*, rather than pairwise, so a hot gk yields
    at most one edge per row. Only the rare keys with multiple anchors go through connected components.
    """
    hub_keys = hub_rows.where("gk IS NOT NULL").select(*HUB_KEY_COLUMNS)
    shared_gks = (
        hub_keys.groupBy(*HUB_ID_COLUMNS, "gk")
        .agg(F.min("bk").alias("anchor"), F.max("bk").alias("greatest"))
        .where("anchor <> greatest")
    )
    edges = materialize(
        null_safe_join(hub_keys, shared_gks, [*HUB_ID_COLUMNS, "gk"], "inner").select(
            *HUB_ID_COLUMNS, "bk", "anchor"
        )
    )
    anchor_bounds = edges.groupBy(*HUB_ID_COLUMNS, "bk").agg(
        F.min("anchor").alias("low"), F.max("anchor").alias("high")
    )
    anchor_edges = null_safe_join(
        edges, anchor_bounds.where("low <> high"), [*HUB_ID_COLUMNS, "bk"], "inner"
    ).select(
        F.struct(*HUB_ID_COLUMNS, F.col("low").alias("anchor")).alias("src"),
        F.struct(*HUB_ID_COLUMNS, "anchor").alias("dst"),
    )
    roots = components(anchor_edges).select(
        "node.*", F.col("component.anchor").alias("root")
    )
    members = null_safe_join(
        anchor_bounds.withColumnRenamed("low", "anchor"),
        roots,
        [*HUB_ID_COLUMNS, "anchor"],
    )
    members = members.select(
        *HUB_ID_COLUMNS, "bk", F.coalesce("root", "anchor").alias("group_bk")
    )
    group_sizes = members.groupBy(*HUB_ID_COLUMNS, "group_bk").agg(
        F.count("*").alias("group_size")
    )
    return null_safe_join(members, group_sizes, [*HUB_ID_COLUMNS, "group_bk"])


def find_key_collisions(
    staging: DataFrame, feeds: Sequence[KeyFeed], hub_rows: DataFrame
) -> DataFrame:
    """Find staged keys (``new_bk``) whose gk already maps to a different ``bk`` in their hub.

    Each row includes the staged key column names and when the colliding key was first loaded into the hub.
    """
    column_names = F.lit([",".join(feed.key_columns) for feed in feeds])
    staged_keys = extract_keys(staging, feeds).withColumn(
        "s2t_col_nm", column_names[F.col("feed_no")]
    )
    staged_keys = staged_keys.select(
        *HUB_ID_COLUMNS, "gk", F.col("bk").alias("new_bk"), "s2t_col_nm"
    ).distinct()
    hub_keys = hub_rows.where(belongs_to_any_hub({feed.hub for feed in feeds})).where(
        "gk IS NOT NULL"
    )
    collisions = null_safe_join(
        deduplicate(hub_keys), staged_keys, [*HUB_ID_COLUMNS, "gk"], "inner"
    ).where("bk <> new_bk")
    source_id = F.col("src_stm_id").alias("hub_src_stm_id")
    return collisions.select(
        "hub_nm", "gk", "bk", "new_bk", "s2t_col_nm", source_id, "upd_dttm"
    )


def reconcile_sessions(
    staging: DataFrame, feeds: Sequence[KeyFeed], hub_rows: DataFrame
) -> DataFrame:
    """Count staged keys, keys missing from the hub, and rows with those missing keys per session and hub."""
    staged_keys = (
        extract_keys(staging, feeds).groupBy("origin", *HUB_KEY_COLUMNS).count()
    )
    hub_keys = (
        hub_rows.where(belongs_to_any_hub({feed.hub for feed in feeds}))
        .select(*HUB_KEY_COLUMNS)
        .distinct()
    )
    is_missing = F.isnull("_known")
    return (
        null_safe_join(
            staged_keys, hub_keys.withColumn("_known", F.lit(True)), HUB_KEY_COLUMNS
        )
        .groupBy(F.col("origin").alias("ssn"), *HUB_ID_COLUMNS)
        .agg(
            F.count("*").alias("key_qty"),
            F.count_if(is_missing).alias("missing_key_qty"),
            F.sum(F.when(is_missing, F.col("count")).otherwise(0)).alias(
                "missing_row_qty"
            ),
        )
    )


def attach_hub_keys(
    staging: DataFrame, feed: KeyFeed, hub_rows: DataFrame
) -> DataFrame:
    """Add each row's ``bk``, the hub's earliest gk for that key (``hub_gk``), and an ``outcome``.

    The outcome is ``unknown`` if the hub has no gk, ``filled`` if only the staged gk is null, and
    ``same`` or ``differs`` otherwise.
    """
    first_gks = (
        hub_rows.where(belongs_to_hub(feed.hub))
        .where("gk IS NOT NULL")
        .groupBy("bk")
        .agg(F.min(F.struct("upd_dttm", "gk"))["gk"].alias("hub_gk"))
    )
    staged_gk = F.col(quoted(feed.gk_column))
    hub_gk = F.col("hub_gk")
    outcome = (
        F.when(hub_gk.isNull(), "unknown")
        .when(staged_gk.isNull(), "filled")
        .when(staged_gk == hub_gk, "same")
        .otherwise("differs")
    )
    staging_with_bk = staging.withColumn("bk", composite_key(feed.key_columns))
    return null_safe_join(staging_with_bk, first_gks, ["bk"]).withColumn(
        "outcome", outcome
    )


def find_ambiguous_keys(
    staging: DataFrame, key_columns: Sequence[str], gk: str
) -> DataFrame:
    """Find business keys produced by more than one combination of source values.

    Returns the number of combinations, rows and distinct gks. A key can be ambiguous only if a part is null,
    empty, the unknown key, or contains the ``|`` delimiter, so all other rows are filtered out at the scan.
    """
    parts = [cast_to_string(name) for name in key_columns]
    may_be_ambiguous = any_of(
        part.isNull() | part.isin("", UNKNOWN_KEY) | part.contains("|")
        for part in parts
    )
    grouped = staging.where(may_be_ambiguous).groupBy(
        composite_key(key_columns).alias("bk")
    )
    return grouped.agg(
        F.count_distinct(F.struct(*parts)).alias("variant_qty"),
        F.count("*").alias("row_qty"),
        F.count_distinct(gk).alias("gk_qty"),
    ).where("variant_qty > 1")

"""Repair hubs so that business keys and surrogate keys map one-to-one.

Within a hub and source, a surrogate key is owned by its earliest business key, ordered by ``upd_dttm``
and then ``bk``. Each business key keeps the earliest surrogate key it owns, or gets a derived one if it owns none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.keys import surrogate_key
from keyloom.functions.logic import nulls_last_fields
from keyloom.operators.hubs import (
    HUB_ID_COLUMNS,
    BY_BK,
    BY_GK,
    HUB_COLUMNS,
    HUB_KEY_COLUMNS,
)
from keyloom.operators.relational import union_all
from keyloom.operators.skew import (
    build_hot_key_conditions,
    split_hot_keys,
    with_key_aggregates,
)
from keyloom.sources.scratch import materialize

KEY_MAP_COLUMNS = (*HUB_KEY_COLUMNS, "reason", "kept_gk", "new_gk")


def plan_repairs(hub_df: DataFrame) -> DataFrame:
    """Return each distinct hub key with its ``kept_gk``, ``new_gk`` and, if it needs repair, the ``reason``.

    The reason is ``missing`` (null gk), ``collision`` (another business key owns the gk) or ``split``
    (the business key keeps a different gk). ``is_first`` flags the earliest loaded row per business key.

    The rows are shuffled twice: by gk to find its owner, and by bk to find the gk to keep.
    """
    is_hot_gk, is_hot_bk = build_hot_key_conditions(hub_df, BY_GK, BY_BK)
    collisions = materialize(_find_collisions(hub_df, is_hot_gk)).withColumn(
        "fault", F.lit("collision")
    )
    # Match collisions to their hub rows in the deduplication aggregate to avoid a join.
    regular_df, hot_df = (
        subset_df.groupBy(*BY_BK, "gk").agg(
            F.min("upd_dttm").alias("upd_dttm"), F.max("fault").alias("fault")
        )
        for subset_df in split_hot_keys(
            union_all(hub_df.select(*HUB_COLUMNS), collisions), BY_BK, is_hot_bk
        )
    )
    load_order = F.struct(*nulls_last_fields("upd_dttm"), "gk")
    owns_gk = F.expr("gk IS NOT NULL AND fault IS NULL")
    resolved_df = with_key_aggregates(
        regular_df,
        hot_df,
        BY_BK,
        oldest=F.min(load_order),
        kept=F.min(F.when(owns_gk, load_order)),
    )
    reason = (
        F.when(F.isnull("gk"), "missing")
        .when(~owns_gk, F.col("fault"))
        .when(F.expr("gk <> kept.gk"), "split")
    )
    is_first = F.expr("gk <=> oldest.gk").alias("is_first")
    # Deriving from hub, source and bk is deterministic and avoids the keys that a load derives from the bk alone.
    derived_gk = surrogate_key(
        F.to_json(F.struct(F.lit(True).alias("repaired"), *HUB_ID_COLUMNS, "bk"))
    )
    new_gk = F.coalesce("kept.gk", derived_gk).alias("new_gk")
    return resolved_df.select(
        *HUB_COLUMNS,
        reason.alias("reason"),
        F.col("kept.gk").alias("kept_gk"),
        new_gk,
        is_first,
    )


def build_key_map(repairs: DataFrame) -> DataFrame:
    """Return the old-to-new mapping of repaired keys, for remapping dependent tables."""
    return repairs.where("reason IS NOT NULL").select(*KEY_MAP_COLUMNS)


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Return one row per business key, with its new surrogate key and earliest ``upd_dttm``."""
    return repairs.where("is_first").select(
        *HUB_ID_COLUMNS, "bk", F.col("new_gk").alias("gk"), "upd_dttm"
    )


def _find_collisions(hub_df: DataFrame, is_hot: Column) -> DataFrame:
    """Return the hub keys whose gk is owned by another business key. The result may contain duplicates."""
    regular_df, hot_df = split_hot_keys(
        hub_df.where("gk IS NOT NULL").select(*HUB_COLUMNS), BY_GK, is_hot
    )
    hot_df = hot_df.groupBy(*HUB_KEY_COLUMNS).agg(F.min("upd_dttm").alias("upd_dttm"))
    with_owner_df = with_key_aggregates(
        regular_df,
        hot_df,
        BY_GK,
        owner=F.min(F.struct(*nulls_last_fields("upd_dttm"), "bk")),
    )
    return with_owner_df.where("NOT bk <=> owner.bk").select(*HUB_KEY_COLUMNS)

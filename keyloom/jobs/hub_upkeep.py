"""Hub maintenance jobs: rebuild, deduplication, repair and monitoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.dates import timestamp_ntz_literal, utc_now
from keyloom.operators import hub_audit, hub_repair, sketches
from keyloom.operators.hubs import (
    HUB_KEY_COLUMNS,
    Hub,
    KeyFeed,
    deduplicate_keys,
    extract_keys,
)
from keyloom.operators.relational import null_safe_join, union_all
from keyloom.sources import schemas
from keyloom.sources.hub_store import HubStore
from keyloom.sources.run_log import Run
from keyloom.sources.scratch import ScratchTable
from keyloom.sources.versioned import AppendOnlyTable, VersionedTable
from keyloom.sources.warehouse import Warehouse


def rebuild_hubs(
    store: HubStore,
    inputs: Iterable[tuple[DataFrame, Sequence[KeyFeed]]],
    load_ts: datetime | None = None,
) -> DataFrame:
    """Overwrite the hub store with all keys from the staging tables, and return the stored rows.

    The previous version stays readable until the rebuild is complete.
    """
    keys_df = deduplicate_keys(
        union_all(*[extract_keys(staging_df, feeds) for staging_df, feeds in inputs])
    )
    return store.rewrite(
        keys_df.withColumn("upd_dttm", timestamp_ntz_literal(load_ts or utc_now())),
        store.version(),
    )


def deduplicate_hubs(store: HubStore) -> DataFrame:
    """Rewrite the hubs without duplicate keys. This also compacts the small files left by many loads."""
    version = store.version()
    return store.rewrite(hub_audit.deduplicate(store.read()), version)


def get_repair_history(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table of old-to-new key mappings from all past repairs."""
    return AppendOnlyTable(
        warehouse.spark,
        warehouse.path("key_repair_hist"),
        StructType.fromDDL(schemas.KEY_REPAIRS_SCHEMA),
    )


def repair_hubs(warehouse: Warehouse) -> Run:
    """Rewrite the hubs so that business and surrogate keys are one-to-one; see ``hub_repair``.

    Each change is recorded exactly once (see ``get_repair_history``) before the hubs are replaced, so an
    interrupted repair leaves the hubs unchanged and is safe to rerun.
    """
    store = warehouse.hubs
    history = get_repair_history(warehouse)
    with warehouse.log.run("hub_repair") as run, run.step("repair_keys") as step:
        version = store.version()
        with ScratchTable(
            hub_repair.plan_repairs(store.read()), upd_qty=F.count("reason")
        ) as repairs:
            if repairs.metrics["upd_qty"]:
                key_map_df = hub_repair.build_key_map(repairs.rows)
                history.append(
                    null_safe_join(
                        key_map_df,
                        history.read(),
                        [*HUB_KEY_COLUMNS, "new_gk"],
                        "left_anti",
                    )
                )
                store.rewrite(hub_repair.apply_repairs(repairs.rows), version)
        step.upd_qty = repairs.metrics["upd_qty"]
    return run


def record_collisions(
    warehouse: Warehouse, staging_df: DataFrame, feeds: Sequence[KeyFeed]
) -> DataFrame:
    """Append newly detected key collisions to ``collision_hist``, and return the full table."""
    hubs_df = warehouse.hubs.read({feed.hub for feed in feeds})
    collisions_df = hub_audit.find_key_collisions(staging_df, feeds, hubs_df)
    history = AppendOnlyTable(
        warehouse.spark, warehouse.path("collision_hist"), collisions_df.schema
    )
    join_keys = [name for name in collisions_df.columns if name != "upd_dttm"]
    history.append(collisions_df.join(history.read(), join_keys, "left_anti"))
    return history.read()


def refresh_hub_summary(
    warehouse: Warehouse, hub: Hub, *, full_refresh: bool = False
) -> DataFrame:
    """Refresh and return the hub's stored Bloom filter, for use with ``sketches.probe_bloom_filter``.

    Only the first call scans the whole hub; later calls add new keys incrementally. The filter has a fixed
    size, so use ``full_refresh`` once the hub has grown by 50% to keep the false positive rate low.
    """
    store = warehouse.hubs
    version = warehouse.hubs.version()
    table = VersionedTable(
        warehouse.spark,
        warehouse.path(f"hub_summary/{hub.source_id}-{quote(hub.name, safe='')}"),
    )
    version_row = (
        table.read().select("hub_version").first()
        if table.version() and not full_refresh
        else None
    )
    if version_row is None:
        keys_df = store.read([hub])
        bloom_filter_df = sketches.build_bloom_filter(keys_df, keys_df.count())
    elif version_row.hub_version < version:
        bloom_filter_df = sketches.extend_bloom_filter(
            table.read(), store.written_after(version_row.hub_version, hub)
        )
    else:
        return table.read()
    return table.write(bloom_filter_df.withColumn("hub_version", F.lit(version)))

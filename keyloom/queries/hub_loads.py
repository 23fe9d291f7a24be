"""Hub load queries. Unless stated otherwise, each returns the inserted rows, read back from the hubs."""

from __future__ import annotations

from contextlib import closing, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.dates import timestamp_ntz_literal
from keyloom.jobs import hub_load, hub_upkeep, link_load
from keyloom.jobs.release import release
from keyloom.operators import hubs
from keyloom.operators.hubs import HUB_COLUMNS, HUB_KEY_COLUMNS
from keyloom.operators.links import LOADED, Link, LinkEnd
from keyloom.operators.sessions import SessionsAfter, select_latest_session
from keyloom.queries import shop
from keyloom.queries.shop import LOAD_DAY, LOAD_TS, ORDER_LINES, fresh_warehouse, table
from keyloom.sources.warehouse import Warehouse

_SOURCES = (shop.ORDER_LINE_SOURCE, shop.PERSON_SOURCE)
_ONE_HUB_COLUMNS = ("bk", "gk", "src_stm_id", "upd_dttm")
_LAST_LOADED_SESSION = 24
_BUYER_LINK = Link(
    "rdv.l_ol_pe",
    (
        LinkEnd("line", "gk_pk", shop.ORDER_LINE_HUB),
        LinkEnd("person", "gk_person_id", shop.PERSON_HUB),
    ),
)
_REAL_SALES = """
    (status = 'PAID' OR status = 'SHIPPED' AND qty > 0)
    AND (store_cd IS NULL OR lower(store_cd) NOT LIKE 'test%')"""


def load_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the latest session of order lines into every hub configured in their metadata."""
    return _load_order_lines(spark, data_path).hubs.stored().select(*HUB_COLUMNS)


def load_hubs_backfill(spark: SparkSession, data_path: str) -> DataFrame:
    """Backfill a JSON list of missed order line sessions using the metadata-driven load."""
    return (
        _load_order_lines(spark, data_path, shop.MISSED_SESSIONS)
        .hubs.stored()
        .select(*HUB_KEY_COLUMNS)
    )


def load_hubs_run_log(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the order lines and return the logged counts of keys read and written per hub."""
    return hub_load.build_hub_report(_load_order_lines(spark, data_path).log.read())


def load_hubs_all_sources(spark: SparkSession, data_path: str) -> DataFrame:
    """Run the nightly load of order lines and persons, which share some target hubs."""
    warehouse = fresh_warehouse(spark, data_path)
    hub_load.load_sources(warehouse, _SOURCES, day=LOAD_DAY, load_ts=LOAD_TS)
    return warehouse.hubs.stored().select(*HUB_KEY_COLUMNS)


def load_audit(spark: SparkSession, data_path: str) -> DataFrame:
    """Run the metadata-driven load for persons and return the logged steps."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        hub_load.load_hubs(warehouse, shop.PERSON_SOURCE, day=LOAD_DAY, load_ts=LOAD_TS)
    return _read_logged_steps(warehouse)


def sync_then_load_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Release the staged mappings, use them to load the order lines, and return the logged steps."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        release(
            warehouse,
            f"shop {LOAD_DAY}",
            [shop.ORDER_LINE_SOURCE],
            day=LOAD_DAY,
            load_ts=LOAD_TS,
        )
    return _read_logged_steps(warehouse)


def load_reference_hub(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the latest session's buyer keys into the person hub."""
    return _load_feeds(spark, data_path, [shop.BUYER_FEED]).select(*_ONE_HUB_COLUMNS)


def load_routed_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the latest session's document keys, routing them to hubs by document type and channel."""
    feeds = hubs.polymorphic_key_feeds("doc_ref", shop.DOCUMENT_ROUTES)
    return _load_feeds(spark, data_path, feeds).select(*HUB_KEY_COLUMNS)


def load_own_hub(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the composite keys of the latest session's valid sales into the order line hub."""
    feed = hubs.primary_key_feed(
        shop.ORDER_LINE_HUB, shop.ORDER_LINE_KEY, F.expr(_REAL_SALES)
    )
    return _load_feeds(spark, data_path, [feed]).select(*_ONE_HUB_COLUMNS)


def load_hubs_catch_up(spark: SparkSession, data_path: str) -> DataFrame:
    """Load buyers and products from all sessions after the watermark; ``ssn`` is each key's first session."""
    warehouse = fresh_warehouse(spark, data_path)
    source_id = shop.ORDER_LINE_HUB.source_id
    warehouse.control.advance(source_id, _LAST_LOADED_SESSION)
    staging_df = warehouse.catalog.table(ORDER_LINES)
    feeds = [shop.BUYER_FEED, shop.PRODUCT_FEED]
    hub_load.catch_up(warehouse, source_id, staging_df, feeds, load_ts=LOAD_TS)
    return warehouse.hubs.stored().select(
        *HUB_KEY_COLUMNS, F.col("origin").alias("ssn")
    )


def load_hubs_restart(spark: SparkSession, data_path: str) -> DataFrame:
    """Interrupt a three-hub load after the first hub, restart it, and return all rows in those hubs."""
    warehouse = fresh_warehouse(spark, data_path)
    feeds = [shop.BUYER_FEED, shop.PRODUCT_FEED, shop.ORDER_DATE_FEED]
    warehouse.hubs.rewrite(warehouse.hubs.read())
    staging_df = warehouse.catalog.table(ORDER_LINES)
    load = partial(
        hub_load.load_hub_by_hub, warehouse, staging_df, feeds, load_ts=LOAD_TS
    )
    with closing(load()) as interrupted_run:
        next(interrupted_run)
    list(load())
    return warehouse.hubs.read().where(
        F.col("hub_nm").isin([feed.hub.name for feed in feeds])
    )


def load_link(spark: SparkSession, data_path: str) -> DataFrame:
    """Link the order lines of all sessions to their buyers and return the loaded and quarantined key pairs."""
    warehouse = fresh_warehouse(spark, data_path)
    link_load.load_link(
        warehouse,
        _BUYER_LINK,
        warehouse.catalog.table(ORDER_LINES),
        SessionsAfter(None),
        load_ts=LOAD_TS,
    )
    link_table, quarantine_table = link_load.get_link_tables(warehouse, _BUYER_LINK)
    return (
        link_table.read()
        .drop("upd_dttm")
        .withColumn("outcome", F.lit(LOADED))
        .unionByName(quarantine_table.read())
    )


def rebuild_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Rebuild the person, product and order line hubs from all staged sessions."""
    warehouse = fresh_warehouse(spark, data_path)
    line_feeds = [shop.BUYER_FEED, shop.PRODUCT_FEED, shop.ORDER_LINE_FEED]
    person_feeds = [
        hubs.primary_key_feed(shop.PERSON_HUB, ["person_id"]),
        hubs.foreign_key_feed(shop.PERSON_HUB, "manager_id"),
    ]
    inputs = [
        (warehouse.catalog.table(ORDER_LINES), line_feeds),
        (warehouse.catalog.table(shop.PERSONS), person_feeds),
    ]
    rebuilt_df = hub_upkeep.rebuild_hubs(warehouse.hubs, inputs, LOAD_TS)
    return rebuilt_df.select(*HUB_KEY_COLUMNS, F.col("origin").alias("first_ssn"))


def load_hub_from_requests(spark: SparkSession, data_path: str) -> DataFrame:
    """Load the person keys found in request documents into the person hub."""
    warehouse = fresh_warehouse(spark, data_path)
    hub_load.load_from_documents(
        warehouse,
        warehouse.catalog.table("request_history"),
        shop.PERSON_HUB,
        id_column="request_history_gid",
        column="properties",
        key="person_id",
        load_ts=LOAD_TS,
    )
    return warehouse.hubs.stored().select(
        "bk", "gk", F.col("origin").alias("first_request_gid")
    )


def append_hub(spark: SparkSession, data_path: str) -> DataFrame:
    """Append new product keys from all sessions to the product hub."""
    warehouse = fresh_warehouse(spark, data_path)
    incoming_keys_df = hubs.extract_keys(
        warehouse.catalog.table(ORDER_LINES), [shop.PRODUCT_FEED]
    )
    new_keys_df = hubs.find_new_keys(
        incoming_keys_df, warehouse.hubs.read([shop.PRODUCT_HUB])
    )
    warehouse.hubs.append(
        hubs.repartition_for_write(new_keys_df).withColumn(
            "upd_dttm", timestamp_ntz_literal(LOAD_TS)
        )
    )
    return warehouse.hubs.stored().select(*HUB_COLUMNS)


def new_hub_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the latest session's order line keys that are missing from their hub, as a dry run."""
    incoming_keys_df = hubs.extract_keys(
        select_latest_session(table(spark, data_path, ORDER_LINES)),
        [shop.ORDER_LINE_FEED],
    )
    existing_keys_df = table(spark, data_path, "hub_keys").where(
        hubs.belongs_to_hub(shop.ORDER_LINE_HUB)
    )
    return hubs.find_new_keys(incoming_keys_df, existing_keys_df).select(
        *HUB_KEY_COLUMNS
    )


def distinct_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the distinct business and surrogate keys of buyers across all sessions."""
    incoming_keys_df = hubs.extract_keys(
        table(spark, data_path, ORDER_LINES), [shop.BUYER_FEED]
    )
    return hubs.deduplicate_keys(incoming_keys_df).select("bk", "gk")


def _load_order_lines(
    spark: SparkSession, data_path: str, sessions: str | None = None
) -> Warehouse:
    """Load the order lines and return the warehouse. A rejected load only logs the reason."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        hub_load.load_hubs(
            warehouse, shop.ORDER_LINE_SOURCE, sessions, day=LOAD_DAY, load_ts=LOAD_TS
        )
    return warehouse


def _load_feeds(
    spark: SparkSession, data_path: str, feeds: list[hubs.KeyFeed]
) -> DataFrame:
    warehouse = fresh_warehouse(spark, data_path)
    hub_load.load_feeds(
        warehouse, warehouse.catalog.table(ORDER_LINES), feeds, load_ts=LOAD_TS
    )
    return warehouse.hubs.stored()


def _read_logged_steps(warehouse: Warehouse) -> DataFrame:
    step_columns = (
        F.col("step_id").cast("int").alias("step_no"),
        "step_nm",
        "step_prm",
        "descr",
        "start_dttm",
        "end_dttm",
    )
    return warehouse.log.read().select(
        *step_columns, "ins_qty", "upd_qty", "del_qty", "log_tp", "err"
    )

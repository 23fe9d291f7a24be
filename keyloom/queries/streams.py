"""Streaming queries over the input tables. Each processes all available data and returns the stored result."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import Refused
from keyloom.operators.hubs import HUB_KEY_COLUMNS
from keyloom.queries import shop
from keyloom.queries.shop import fresh_warehouse
from keyloom.streaming.documents import FlattenedPairs, LatestValues
from keyloom.streaming.history import ObservedHistory
from keyloom.streaming.hubs import stream_into_hubs, stream_source
from keyloom.streaming.step_log import HourlyTotals

_ID = "request_history_gid"
_OBJECT = "object_ref_id"
_TIME = "req_dttm"
_DOCUMENT = "properties"


def stream_load_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Stream buyer, product and order line keys into their hubs, and return the inserted keys."""
    warehouse = fresh_warehouse(spark, data_path)
    lines_df = warehouse.catalog.stream(shop.ORDER_LINES)
    feeds = [shop.BUYER_FEED, shop.PRODUCT_FEED, shop.ORDER_LINE_FEED]
    stream_into_hubs(warehouse, "order_line_hubs", lines_df, feeds).awaitTermination()
    return warehouse.hubs.stored().select(*HUB_KEY_COLUMNS)


def stream_source_hubs(spark: SparkSession, data_path: str) -> DataFrame:
    """Stream the order lines into every hub configured in their metadata, and return the inserted keys."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        stream_source(
            warehouse, shop.ORDER_LINE_SOURCE, day=shop.LOAD_DAY
        ).awaitTermination()
    return warehouse.hubs.stored().select(*HUB_KEY_COLUMNS)


def stream_scd2(spark: SparkSession, data_path: str) -> DataFrame:
    """Maintain an SCD Type 2 history of persons, inserting late-arriving rows in effective date order."""
    warehouse = fresh_warehouse(spark, data_path)
    persons_df = warehouse.catalog.stream(shop.PERSONS)
    history = ObservedHistory(
        warehouse, "observed_persons", persons_df, shop.PERSON_DIMENSION, "act_dt"
    )
    history.start().awaitTermination()
    return shop.with_text_dates(history.versions())


def stream_flatten_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Flatten the request stream into key-value pairs, processing each request exactly once."""
    warehouse = fresh_warehouse(spark, data_path)
    requests_df = warehouse.catalog.stream("request_history").drop(_TIME)
    flattened = FlattenedPairs(warehouse, "request_pairs", requests_df, _ID, _DOCUMENT)
    flattened.start().awaitTermination()
    return flattened.pairs().select(_ID, "pos", _OBJECT, "jkey", "jvalue")


def stream_kv_latest(spark: SparkSession, data_path: str) -> DataFrame:
    """Maintain the latest value per object and key from the request stream."""
    warehouse = fresh_warehouse(spark, data_path)
    requests_df = warehouse.catalog.stream("request_history")
    latest_values = LatestValues(
        warehouse, "object_values", requests_df, _DOCUMENT, _OBJECT, [_TIME, _ID]
    )
    latest_values.start().awaitTermination()
    return latest_values.read().select(_OBJECT, "jkey", "jvalue", _ID, _TIME)


def stream_log_windows(spark: SparkSession, data_path: str) -> DataFrame:
    """Maintain hourly totals of steps, warnings, errors and inserted rows per job."""
    warehouse = fresh_warehouse(spark, data_path)
    totals = HourlyTotals(
        warehouse, "hourly_totals", warehouse.catalog.stream("log_dwh")
    )
    totals.start().awaitTermination()
    return totals.read()

"""Configuration and query helpers for the shop warehouse as of the start of its load date."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.history import as_of
from keyloom.operators.hubs import Hub, Route, primary_key_feed, foreign_key_feed
from keyloom.operators.scd2 import Dimension
from keyloom.sources.catalog import open_catalog
from keyloom.sources.scratch import new_scratch_path
from keyloom.sources.warehouse import Warehouse

LOAD_DAY = date(2024, 3, 10)
LOAD_TS = datetime(2024, 3, 10, 12)

ORDER_LINES = "sdv_shop_order_lines"
PERSONS = "sdv_crm_persons"
ORDER_LINE_SOURCE = "stg_shop.order_lines"
PERSON_SOURCE = "stg_crm.persons"
ORDER_LINE_KEY = ("order_id", "line_no", "store_cd")
MISSED_SESSIONS = '[{"ssn":9},{"ssn":"17"},{"ssn":9},{"ssn":24},{"ssn":99}]'

ORDER_LINE_HUB = Hub("rdv.h_ol", 101)
PRODUCT_HUB = Hub("rdv.h_pr", 102)
CALENDAR_HUB = Hub("rdv.h_ca", 104)
PERSON_HUB = Hub("rdv.h_pe", 201)

ORDER_LINE_FEED = primary_key_feed(ORDER_LINE_HUB, ORDER_LINE_KEY)
BUYER_FEED = foreign_key_feed(PERSON_HUB, "person_id")
PRODUCT_FEED = foreign_key_feed(PRODUCT_HUB, "sku")
ORDER_DATE_FEED = foreign_key_feed(CALENDAR_HUB, "order_dt")

DOCUMENT_ROUTES = (
    Route(Hub("rdv.h_dc", 301), "doc_tp", ("INV", "CRN", "SUB")),
    Route(Hub("rdv.h_ct", 302), "doc_tp", ("CTR", "SUB")),
    Route(Hub("rdv.h_dc", 401), "channel", (4, 5)),
)

PERSON_DIMENSION = Dimension(
    keys=("person_id",),
    tracked=("name", "age", "gender", "segment", "branch_cd", "address"),
    order="row_no",
    flag="apply_f",
)


def table(spark: SparkSession, data_path: str, table_name: str) -> DataFrame:
    """Read an input table from the catalog."""
    return open_catalog(spark, data_path).table(table_name)


def read_current_versions(
    spark: SparkSession, data_path: str, table_name: str
) -> DataFrame:
    """Read the row versions of an input table that are valid on the load date."""
    return as_of(table(spark, data_path, table_name), LOAD_DAY)


def fresh_warehouse(spark: SparkSession, data_path: str) -> Warehouse:
    """Create a warehouse over the input tables, with an empty state directory for one query's writes."""
    return Warehouse(spark, data_path, new_scratch_path(spark, "warehouse"))


def with_text_dates(history_df: DataFrame) -> DataFrame:
    """Cast validity dates to strings, since many clients cannot represent the sentinel end date 9999-12-31."""
    return history_df.withColumns(
        {name: F.col(name).cast("string") for name in ("eff_dt", "end_dt")}
    )

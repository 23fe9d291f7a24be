"""Input tables that are partitioned by load session or registered in the Spark catalog instead of a single directory."""

import pytest

from keyloom.errors import Refused
from keyloom.jobs.hub_load import load_hubs
from keyloom.operators.hubs import HUB_KEY_COLUMNS
from keyloom.operators.sessions import SessionsAfter
from keyloom.queries import hub_loads, shop, streams, streams_sql
from keyloom.sources.catalog import open_catalog
from keyloom.streaming.hubs import stream_into_hubs, stream_source
from tests.support import DAY, row_multiset, make_df, rows

CATALOG_DATA_PATH = "catalog:spark_catalog.control"


@pytest.fixture(scope="module")
def registered(spark, sample):
    """Register the sample metadata, hubs and log in one schema, and session-partitioned order lines in another."""
    file_catalog = open_catalog(spark, sample.path)
    for schema in ("control", "sdv_shop"):
        spark.sql(f"CREATE SCHEMA {schema}")
    for name in (
        "prm_s2t_rdv",
        "prm_s2t_rdv_rule",
        "prm_src_stm",
        "hub_keys",
        "log_dwh",
    ):
        file_catalog.table(name).write.saveAsTable(f"control.{name}")
    file_catalog.table(shop.ORDER_LINES).write.saveAsTable(
        "sdv_shop.order_lines", partitionBy="ssn"
    )
    return open_catalog(spark, CATALOG_DATA_PATH)


@pytest.mark.usefixtures("registered")
def test_batch_and_streaming_results_match_for_catalog_and_file_tables(spark, sample):
    inserted_rows = rows(hub_loads.load_hubs(spark, CATALOG_DATA_PATH))
    assert inserted_rows and inserted_rows == rows(
        hub_loads.load_hubs(spark, sample.path)
    )
    sample.assert_same(
        streams.stream_log_windows(spark, CATALOG_DATA_PATH),
        streams_sql.STREAM_LOG_WINDOWS,
    )


def test_registered_table_conforms_to_declared_schema(spark, registered):
    make_df(spark, "extra int, ROLEID int, member int", [(0, 2, 1)]).write.saveAsTable(
        "control.role_members"
    )
    assert registered.table("role_members").dtypes[:2] == [
        ("member", "bigint"),
        ("roleid", "bigint"),
    ]
    assert rows(registered.table("role_members")) == row_multiset((1, 2, None))
    assert not any(
        map(registered.exists, ["absent", "no_schema.order_lines", "sdv_shop.a b`c"])
    )


@pytest.mark.usefixtures("registered")
def test_metadata_driven_stream_matches_batch_load_of_all_sessions(spark, sample):
    stream_warehouse = shop.fresh_warehouse(spark, CATALOG_DATA_PATH)
    batch_warehouse = shop.fresh_warehouse(spark, sample.path)
    stream_source(stream_warehouse, shop.ORDER_LINE_SOURCE, day=DAY).awaitTermination()
    load_hubs(batch_warehouse, shop.ORDER_LINE_SOURCE, SessionsAfter(None), day=DAY)
    inserted_rows = rows(stream_warehouse.hubs.stored(), *HUB_KEY_COLUMNS, "origin")
    assert inserted_rows and inserted_rows == rows(
        batch_warehouse.hubs.stored(), *HUB_KEY_COLUMNS, "origin"
    )
    with pytest.raises(Refused, match="offers no keys"):
        stream_source(stream_warehouse, -5, day=DAY)


def test_stream_reads_session_from_partition_directory(spark, tables):
    staged_df = make_df(
        spark,
        "ssn bigint, person_id bigint, gk_person_id string",
        [(3, 7, "g7"), (4, None, None)],
    )
    staged_df.write.parquet(
        f"{tables.path}/{shop.ORDER_LINES}.parquet", partitionBy="ssn"
    )
    order_lines_df = tables.warehouse.catalog.stream(shop.ORDER_LINES)
    stream_into_hubs(
        tables.warehouse, "buyers", order_lines_df, [shop.BUYER_FEED]
    ).awaitTermination()
    assert rows(tables.warehouse.hubs.stored(), "bk", "gk", "origin") == row_multiset(
        ("7", "g7", 3), ("-1", None, 4)
    )

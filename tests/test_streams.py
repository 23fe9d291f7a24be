"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import random
from pathlib import Path

import pytest

from keyloom.operators import chunks
from keyloom.operators.step_log import hourly_totals
from keyloom.queries import shop, streams, streams_sql
from keyloom.sources.versioned import VersionedTable
from keyloom.streaming.documents import FlattenedPairs
from keyloom.streaming.hubs import stream_into_hubs
from keyloom.streaming.step_log import HourlyTotals
from tests.support import NOON, SampleDataset, row_multiset, make_document, rows

STREAMS = {
    "stream_load_hubs": "sdv_shop_order_lines",
    "stream_scd2": "sdv_crm_persons",
    "stream_flatten_kv": "request_history",
    "stream_kv_latest": "request_history",
    "stream_log_windows": "log_dwh",
}


def delete_last_checkpoint_commit(state_path):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    latest_commit = max(
        Path(state_path).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_duplicate_and_replayed_rows(
    spark, data_root, tables, monkeypatch, name
):
    source = SampleDataset(data_root / "sf0.001")
    table_name = STREAMS[name]
    records = source.records(f"SELECT * FROM {table_name}")
    random.Random(1).shuffle(records)
    tables.add("hub_keys", source.records("SELECT * FROM hub_keys"))
    monkeypatch.setattr(streams, "fresh_warehouse", lambda *_: tables.warehouse)
    for batch_index in range(3):
        tables.add(table_name, records[batch_index::3] + records[:10])
        result_df = getattr(streams, name)(spark, tables.path)
        if batch_index == 1:
            delete_last_checkpoint_commit(tables.state_path)
            getattr(streams, name)(spark, tables.path)
    SampleDataset(tables.folder).assert_same(
        result_df, getattr(streams_sql, name.upper())
    )


def test_failed_batch_is_retried_and_malformed_documents_are_quarantined(
    tables, monkeypatch
):
    def make_pairs_stream():
        requests_df = tables.warehouse.catalog.stream("request_history").select(
            "request_history_gid", "properties"
        )
        return FlattenedPairs(
            tables.warehouse, "pairs", requests_df, "request_history_gid", "properties"
        )

    # Synthetic data: the second document is truncated JSON.
    records = [
        (1, None, make_document(("a", 1)), None),
        (2, None, '{"valueList":[', None),
    ]
    tables.add("request_history", records)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="NoneType"):
        patch.setattr(VersionedTable, "append", None)
        make_pairs_stream().start().awaitTermination()
    assert not rows(make_pairs_stream().pairs())
    tables.add("request_history", records)
    make_pairs_stream().start().awaitTermination()
    assert rows(make_pairs_stream().pairs()) == row_multiset((1, 1, "a", "1"))
    assert rows(
        make_pairs_stream().quarantined(), "request_history_gid", "problem"
    ) == row_multiset((2, "not_json"))


def test_running_stream_processes_backlog_in_micro_batches_and_ingests_new_files(
    tables,
):
    def add_log_file():
        tables.add("log_dwh", [{"start_dttm": NOON, "log_tp": 3, "ins_qty": 5}])

    add_log_file()
    add_log_file()
    totals_stream = HourlyTotals(
        tables.warehouse,
        "totals",
        tables.warehouse.catalog.stream("log_dwh", batch_bytes=1),
    )
    query = totals_stream.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [1, 1]
        add_log_file()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(totals_stream.read()) == rows(
        hourly_totals(tables.warehouse.catalog.table("log_dwh"))
    )


def test_reused_micro_batch_is_scanned_once(tables):
    for request_ids in ([1, 2, 900], [2, 3, 900, 901]):
        tables.add(
            "request_history",
            [(gid, None, make_document(("a", gid)), None) for gid in request_ids],
        )
        requests_df = tables.warehouse.catalog.stream("request_history")
        pairs_stream = FlattenedPairs(
            tables.warehouse, "pairs", requests_df, "request_history_gid", "properties"
        )
        query = pairs_stream.start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            request_ids
        )
    assert rows(pairs_stream.pairs(), "request_history_gid") == row_multiset(
        (1,), (2,), (3,), (900,), (901,)
    )


@pytest.mark.parametrize(("chunk_records", "scans"), [(2, 1), (1, 2)])
def test_hub_micro_batch_is_scanned_once_per_feed_chunk(
    tables, monkeypatch, chunk_records, scans
):
    monkeypatch.setattr(chunks, "CHUNK_RECORDS", chunk_records)
    tables.add(
        shop.ORDER_LINES,
        [{"person_id": person_id, "sku": "same"} for person_id in range(3)],
    )
    order_lines_df = tables.warehouse.catalog.stream(shop.ORDER_LINES)
    query = stream_into_hubs(
        tables.warehouse, "lines", order_lines_df, [shop.BUYER_FEED, shop.PRODUCT_FEED]
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * scans
    assert rows(tables.warehouse.hubs.read(), "bk") == row_multiset(
        ("0",), ("1",), ("2",), ("same",)
    )

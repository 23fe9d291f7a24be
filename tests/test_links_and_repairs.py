"""Tests for link loads and surrogate key repair."""

from collections import defaultdict
from datetime import datetime

import pytest

from keyloom.errors import Refused
from keyloom.jobs.hub_upkeep import get_repair_history, repair_hubs
from keyloom.jobs.link_load import get_link_tables, load_link
from keyloom.operators.hub_audit import find_split_keys
from keyloom.operators.hubs import Hub
from keyloom.operators.links import Link, LinkEnd
from keyloom.operators.sessions import SessionsAfter
from keyloom.queries import hub_checks
from keyloom.sources import schemas
from keyloom.sources.hub_store import HubStore
from tests.support import NOON, row_multiset, make_df, rows

EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 4, 1)
ORDER = LinkEnd("order", "gk_pk", Hub("rdv.h_or", 10))
BUYER = LinkEnd("buyer", "gk_b", Hub("rdv.h_cu", 11))
SALES_LINK = Link("rdv.l_sale", (ORDER, BUYER))


def test_link_rows_are_quarantined_until_hub_keys_exist(spark, tables):
    staging_rows = [
        (2, "o1", "b1"),
        (1, "o1", "b1"),
        (1, "o1", "b2"),
        (2, "o2", "b2"),
        (2, None, "b1"),
        (3, None, "b1"),
    ]
    staging_df = make_df(spark, "ssn bigint, gk_pk string, gk_b string", staging_rows)
    existing_keys = [
        ("1", "o1", 10, NOON, "rdv.h_or"),
        ("01", "o1", 10, NOON, "rdv.h_or"),
        ("2", "o2", 99, NOON, "rdv.h_or"),
    ]
    tables.add(
        "hub_keys",
        [
            *existing_keys,
            ("1", "b1", 11, NOON, "rdv.h_cu"),
            ("x", None, 10, NOON, "rdv.h_or"),
        ],
    )
    link_table, quarantine_table = get_link_tables(tables.warehouse, SALES_LINK)
    quarantined_rows = [("o2", "b2", 2, "no_order"), (None, "b1", 2, "no_key")]
    for _ in range(2):
        load_link(
            tables.warehouse, SALES_LINK, staging_df, SessionsAfter(None), load_ts=NOON
        )
        assert rows(link_table.read()) == row_multiset(("o1", "b1", 1, NOON))
        assert rows(quarantine_table.read()) == row_multiset(
            *quarantined_rows, ("o1", "b2", 1, "no_buyer")
        )
    tables.add("hub_keys", [("2", "b2", 11, NOON, "rdv.h_cu")])
    step, _ = load_link(tables.warehouse, SALES_LINK, staging_df, load_ts=LATER).steps
    assert (step.ins_qty, step.rej_qty, rows(quarantine_table.read())) == (
        1,
        2,
        row_multiset(*quarantined_rows),
    )
    assert rows(link_table.read()) == row_multiset(
        ("o1", "b1", 1, NOON), ("o1", "b2", 1, LATER)
    )
    with pytest.raises(Refused, match="unknown column gk_b"):
        load_link(tables.warehouse, SALES_LINK, staging_df.drop("gk_b"))


@pytest.mark.parametrize("copies", [0, 1, 600])
def test_find_split_keys_handles_nulls_ties_and_duplicates(spark, copies):
    keys = [
        *[
            ("tie", "g2", NOON),
            ("tie", "g1", NOON),
            ("tie", "g3", NOON),
            ("tie", None, LATER),
        ],
        *[("back", "g2", EARLIER), ("back", "g1", NOON), ("back", "g2", LATER)],
        *[
            (None, "g1", None),
            (None, "g1", LATER),
            (None, "g2", NOON),
            ("", "g2", None),
            ("", "", NOON),
        ],
        *[
            ("whole", "g1", NOON),
            ("whole", "g1", LATER),
            ("whole", None, NOON),
            ("Whole", "g2", NOON),
        ],
    ]
    other_hub_rows = [("whole", "g2", 2, NOON, "h"), ("whole", "g3", 1, NOON, None)]
    hub_df = make_df(
        spark,
        schemas.HUB_KEYS_SCHEMA,
        [*[(bk, gk, 1, load_ts, "h") for bk, gk, load_ts in keys], *other_hub_rows]
        * copies,
    )
    expected = [
        ("tie", 3, "g1", "g3"),
        ("back", 2, "g2", "g2"),
        (None, 2, "g2", "g1"),
        ("", 2, "g2", ""),
    ]
    assert rows(find_split_keys(hub_df)) == row_multiset(
        *[("h", 1, *key) for key in expected if copies]
    )


def test_repair_recovers_from_failure_and_is_idempotent(tables, monkeypatch):
    keys = [
        ("a", "g1", EARLIER),
        ("a", "g1", LATER),
        ("a", "g0", NOON),
        ("a", None, NOON),
        ("b", "g1", EARLIER),
    ]
    tables.add(
        "hub_keys",
        [
            *[(bk, gk, 1, load_ts, "h") for bk, gk, load_ts in keys],
            ("b", "g1", 2, NOON, "h"),
        ],
    )
    original_rows = rows(tables.warehouse.hubs.read())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(HubStore, "rewrite", None)
        repair_hubs(tables.warehouse)
    assert rows(tables.warehouse.hubs.read()) == original_rows
    assert [repair_hubs(tables.warehouse).steps[0].upd_qty for _ in range(2)] == [3, 0]
    history_df = get_repair_history(tables.warehouse).read()
    derived_gk = history_df.where("bk = 'b'").first().new_gk
    assert rows(history_df.drop("hub_nm", "src_stm_id")) == row_multiset(
        ("a", "g0", "split", "g1", "g1"),
        ("a", None, "missing", "g1", "g1"),
        ("b", "g1", "collision", None, derived_gk),
    )
    repaired_rows = rows(tables.warehouse.hubs.read().drop("hub_nm"))
    assert repaired_rows == row_multiset(
        (1, "a", "g1", EARLIER), (1, "b", derived_gk, EARLIER), (2, "b", "g1", NOON)
    )


@pytest.mark.parametrize("copies", [1, 1200])
def test_repair_is_null_safe_and_sorts_null_timestamps_last_regardless_of_duplicates(
    tables, copies
):
    keys = [
        *[
            ("a", "g1", None),
            ("a", "g1", LATER),
            ("a", "g2", None),
            ("a", None, EARLIER),
            ("a", "g3", NOON),
        ],
        *[(None, "g3", NOON), (None, None, None), ("", "", None), ("", "g1", None)],
    ]
    hubs = [(1, "h"), (None, None)]
    tables.add(
        "hub_keys",
        [
            (bk, gk, source, load_ts, hub)
            for bk, gk, load_ts in keys
            for source, hub in hubs
        ]
        * copies,
    )
    assert [repair_hubs(tables.warehouse).steps[0].upd_qty for _ in range(2)] == [10, 0]
    expected_changes = [
        *[
            ("a", "g2", "split", "g1"),
            ("a", None, "missing", "g1"),
            ("a", "g3", "collision", "g1"),
        ],
        *[(None, None, "missing", "g3"), ("", "g1", "collision", "")],
    ]
    history_rows = rows(
        get_repair_history(tables.warehouse).read(),
        "src_stm_id",
        "hub_nm",
        "bk",
        "gk",
        "reason",
        "new_gk",
    )
    assert history_rows == row_multiset(
        *[(*hub, *change) for hub in hubs for change in expected_changes]
    )
    expected_keys = [("a", "g1", EARLIER), (None, "g3", NOON), ("", "", None)]
    repaired_rows = rows(
        tables.warehouse.hubs.read(), "src_stm_id", "hub_nm", "bk", "gk", "upd_dttm"
    )
    assert repaired_rows == row_multiset(
        *[(*hub, *key) for hub in hubs for key in expected_keys]
    )


def test_repair_handles_skewed_business_and_surrogate_keys(tables):
    key_ids = range(1500)
    split_keys = [("-1", f"s{n}", NOON) for n in key_ids]
    colliding_keys = [(f"b{n}", "shared", NOON) for n in key_ids]
    unique_keys = [(f"b{n}", f"g{n}", LATER) for n in key_ids]
    keys = [
        *split_keys,
        *colliding_keys,
        *unique_keys,
        ("-1", "shared", EARLIER),
        ("early", "s7", EARLIER),
    ]
    tables.add("hub_keys", [(bk, gk, 1, load_ts, "h") for bk, gk, load_ts in keys])
    repair_hubs(tables.warehouse)
    assert rows(
        get_repair_history(tables.warehouse).read(), "bk", "gk", "reason", "kept_gk"
    ) == row_multiset(
        *[
            ("-1", gk, "collision" if gk == "s7" else "split", "shared")
            for _, gk, _ in split_keys
        ],
        *[(bk, "shared", "collision", gk) for bk, gk, _ in unique_keys],
    )
    assert rows(tables.warehouse.hubs.read(), "bk", "gk", "upd_dttm") == row_multiset(
        ("-1", "shared", EARLIER),
        ("early", "s7", EARLIER),
        *[(bk, gk, NOON) for bk, gk, _ in unique_keys],
    )


def test_empty_hubs_need_no_repair(tables):
    assert repair_hubs(tables.warehouse).steps[0].upd_qty == 0
    tables.add("hub_keys", [])
    assert repair_hubs(tables.warehouse).steps[0].upd_qty == 0
    assert tables.warehouse.hubs.version() == 0


def test_sample_repairs_match_sequential_reference_implementation(spark, any_sample):
    first_bk_by_gk = {}
    retained_gk_by_bk = {}
    expected = []
    bks_by_new_gk = defaultdict(set)
    keys = any_sample.rows(
        "SELECT hub_nm || src_stm_id, bk, gk FROM hub_keys ORDER BY upd_dttm, bk, gk"
    )
    for hub, bk, gk in keys:
        if gk is not None and first_bk_by_gk.setdefault((hub, gk), bk) == bk:
            retained_gk_by_bk.setdefault((hub, bk), gk)
    for hub, bk, gk in keys:
        if gk is None or gk != retained_gk_by_bk.get((hub, bk)):
            reason = (
                "missing"
                if gk is None
                else "split" if first_bk_by_gk[hub, gk] == bk else "collision"
            )
            expected.append((bk, gk, reason, retained_gk_by_bk.get((hub, bk))))
    repairs_df = hub_checks.repair_hub_keys(spark, any_sample.path)
    assert rows(repairs_df, "bk", "gk", "reason", "kept_gk") == row_multiset(*expected)
    for *hub, bk, new_gk in rows(repairs_df, "hub_nm", "src_stm_id", "bk", "new_gk"):
        bks_by_new_gk[(*hub, new_gk)].add(bk)
    assert all(len(business_keys) == 1 for business_keys in bks_by_new_gk.values())

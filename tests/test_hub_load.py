"""Tests for hub loads driven by metadata and by feeds defined in code."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, nullcontext
from datetime import date, datetime
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from keyloom.errors import ConcurrentWriteError, Refused
from keyloom.jobs import hub_load, hub_upkeep
from keyloom.jobs.release import release
from keyloom.jobs.staging import stage_extracts
from keyloom.operators import chunks, hub_audit, sketches, step_log
from keyloom.operators.conform import TableSpec
from keyloom.operators.hubs import (
    HUB_KEY_COLUMNS,
    Hub,
    KeyFeed,
    extract_keys,
    foreign_key_feed,
)
from keyloom.operators.sessions import parse_session_list
from keyloom.plans.hub_plan import Metadata, build_feed_records, run_preflight_checks
from keyloom.sources import schemas
from keyloom.sources.hub_store import HubStore
from keyloom.sources.journal import LoadControl
from tests.support import DAY, NOON, row_multiset, make_document, make_df, rows, term

EARLIER = datetime(2024, 1, 1)
CUSTOMERS = Hub("rdv.h_cu", 11)
KINDS = Hub("rdv.h_ki", 12)
FEEDS = [foreign_key_feed(CUSTOMERS, "cust"), KeyFeed(KINDS, ("kind",), "gk_pk")]

ORDERS_SCHEMA = "ssn bigint, id int, kind string, qty int, price double, cust int, gk_cust string, gk_pk string"
ORDER_ROWS = [
    (1, 4, "B", 50, 1.0, 5, "g5", "p4"),
    (2, 1, "A", 5, 1.0, 7, "g7", "p1"),
    (2, 1, "A", 5, 1.0, 7, "g7", "p1"),
    (2, 2, "B", 50, 1.0, 8, "g8", "p2"),
    (2, 3, "B", 5, 1.0, None, "g0", "p3"),
    (2, 5, None, 50, 1.0, 9, None, "p5"),
]
REGISTRY = [
    (1, None, "shop"),
    (10, 1, "orders"),
    (11, 1, "customer"),
    (12, 1, "kinds"),
    (13, 1, "visits"),
]

ORDER_TABLE = {"schema_stg": "stg_shop", "table_name_stg": "orders", "src_stm_id": 10}
TARGET_MAPPING = {**ORDER_TABLE, "schema_rdv": "rdv", "table_name_rdv": "s_or_order"}
REFERENCE_MAPPING = {
    **TARGET_MAPPING,
    "column_name_stg": "cust",
    "ref_to_stg": "stg_shop.customer",
    "ref_to_hub": "rdv.h_cu",
}
PRIMARY_KEY_MAPPING = {**TARGET_MAPPING, "column_name_stg": "id", "key_type_src": "PK"}
NEW_CUSTOMERS = [
    (*CUSTOMERS, "7", "g7"),
    (*CUSTOMERS, "-1", "g0"),
    (*CUSTOMERS, "9", None),
]


def make_route(source, hub, field, values):
    return {
        "tbl_nm": f"stg_shop.{source}",
        "ref_to_hub": hub,
        "fld_nm": field,
        "val": values,
    }


def routed(*routes):
    return {**REFERENCE_MAPPING, "ref_to_stg": json.dumps(routes)}


def make_rule(*terms, **columns):
    return {**TARGET_MAPPING, "where_json": json.dumps(terms), **columns}


@pytest.fixture
def shop(tables):
    tables.add(
        "prm_src_stm", REGISTRY, "src_stm_id bigint, prn_src_stm_id bigint, nm string"
    )
    tables.add(
        "hub_keys",
        [("8", "g8", 11, EARLIER, "rdv.h_cu"), ("7", "g7", 99, EARLIER, "rdv.h_cu")],
    )
    tables.add("sdv_shop_orders", ORDER_ROWS, ORDERS_SCHEMA)
    tables.add("prm_s2t_rdv_rule", [])
    return tables


def load(shop, sessions=None, source=10):
    return hub_load.load_hubs(shop.warehouse, source, sessions, day=DAY, load_ts=NOON)


def added(shop, *columns):
    return rows(shop.warehouse.hubs.stored(), *(columns or HUB_KEY_COLUMNS))


def collect_hub_report(shop, run):
    return rows(
        hub_load.build_hub_report(shop.warehouse.log.steps_of(run)).drop("descr")
    )


def orders(shop):
    return shop.warehouse.catalog.table("sdv_shop.orders")


def test_reference_is_loaded_once_under_referenced_source(shop):
    expired_mapping = {
        **REFERENCE_MAPPING,
        "ref_to_hub": "rdv.h_old",
        "end_dt": date(2024, 3, 9),
    }
    shop.add(
        "prm_s2t_rdv",
        [
            REFERENCE_MAPPING,
            REFERENCE_MAPPING,
            expired_mapping,
            {**REFERENCE_MAPPING, "ref_to_stg": "see the list"},
        ],
    )
    assert collect_hub_report(shop, load(shop)) == row_multiset((*CUSTOMERS, 4, 3, 1))
    assert collect_hub_report(
        shop, load(shop, source="stg_shop.orders")
    ) == row_multiset((*CUSTOMERS, 4, 0, 1))
    assert added(shop, *HUB_KEY_COLUMNS, "upd_dttm") == row_multiset(
        *[(*key, NOON) for key in NEW_CUSTOMERS]
    )
    assert rows(
        step_log.summarize_runs(shop.warehouse.log.read()), "ins_qty", "outcome"
    ) == row_multiset((3, "ok"), (0, "ok"))
    assert shop.warehouse.hubs.version() == 1


def test_rules_and_routes_exceeding_chunk_size_load_atomically(shop, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_RECORDS", 2)
    shop.add(
        "prm_s2t_rdv",
        [
            PRIMARY_KEY_MAPPING,
            routed(
                *[make_route("customer", "rdv.h_cu", "id", [n, 1]) for n in (2, 3, 5)]
            ),
        ],
    )
    rules = [
        make_rule(term("id", "=", "1")),
        make_rule(term("id/2", "=", "1")),
        make_rule(term("concat(kind, '')", "=", "''")),
    ]
    shop.add(
        "prm_s2t_rdv_rule",
        [*rules, make_rule(term("absent", "=", "1"), eff_dt=date(2024, 3, 11))],
    )
    with pytest.raises(Refused, match="absent"):
        hub_load.load_hubs(shop.warehouse, 10, day=date(2024, 3, 11))
    assert not added(shop)
    run = load(shop)
    assert added(shop) == row_multiset(
        *NEW_CUSTOMERS, *[("rdv.h_or", 10, str(n), f"p{n}") for n in (1, 2, 3, 5)]
    )
    details = " ".join(
        descr
        for (descr,) in rows(
            step_log.inner_steps(shop.warehouse.log.steps_of(run)), "descr"
        )
    )
    assert (
        "(cust) with gk_cust into rdv.h_cu under source 11" in details
        and "id/2 = 1" in details
    )


def test_listed_sessions_are_replayed_and_empty_list_only_warns(shop):
    shop.add("prm_s2t_rdv", [REFERENCE_MAPPING])
    assert [step.step_nm for step in load(shop, "[]").steps if step.log_tp == 2] == [
        "find_sessions"
    ]
    assert not added(shop)
    load(shop, '[{"ssn":"1"},{"ssn":1},{"ssn":99}]')
    assert added(shop) == row_multiset((*CUSTOMERS, "5", "g5"))


@pytest.mark.parametrize(
    "text", ["", "{}", "[1]", '[{"ssn":1},{}]', '[{"ssn":1.5}]', '[{"ssn":true}]']
)
def test_session_list_requires_integer_id_in_every_element(text):
    with pytest.raises(Refused):
        parse_session_list(text)


def test_row_is_loaded_through_every_matching_route(shop):
    routes = [
        make_route("customer", "rdv.h_aa", "kind", "['A', 'B']"),
        make_route("kinds", "rdv.h_bb", "qty", [50]),
    ]
    shop.add("prm_s2t_rdv", [routed(*routes)])
    load(shop)
    assert added(shop, "hub_nm", "src_stm_id", "bk") == row_multiset(
        *[("rdv.h_aa", 11, key) for key in ("7", "8", "-1")],
        *[("rdv.h_bb", 12, key) for key in ("8", "9")],
    )


def test_primary_keys_require_active_rule_and_rules_respect_session_filter(shop):
    second_key_mapping = {
        **PRIMARY_KEY_MAPPING,
        "column_name_stg": "cust",
        "key_type_src": "PK,FK",
    }
    mapping_without_rule = {**PRIMARY_KEY_MAPPING, "table_name_rdv": "s_au_audit"}
    link_mapping = {**PRIMARY_KEY_MAPPING, "table_name_rdv": "l_or_cu"}
    shop.add(
        "prm_s2t_rdv",
        [PRIMARY_KEY_MAPPING, second_key_mapping, mapping_without_rule, link_mapping],
    )
    or_rule = make_rule(
        term("kind", "=", "'A'"), term("qty", ">", "10", grp=2, link="or")
    )
    shop.add(
        "prm_s2t_rdv_rule",
        [
            or_rule,
            make_rule(end_dt=date(2024, 3, 9)),
            make_rule(table_name_rdv="l_or_cu"),
        ],
    )
    assert collect_hub_report(shop, load(shop)) == row_multiset(
        ("rdv.h_or", 10, 3, 3, 1), ("rdv.h_au", 10, 0, 0, 2)
    )
    assert added(shop, "bk", "gk") == row_multiset(
        ("7||1", "p1"), ("8||2", "p2"), ("9||5", "p5")
    )


# Synthetic metadata with one defect per case, keyed by the expected error message.
INVALID_METADATA_CASES = {
    "unresolved source": (
        {**REFERENCE_MAPPING, "ref_to_stg": "stg_shop.nowhere"},
        make_rule(),
    ),
    "no hub": ({**REFERENCE_MAPPING, "ref_to_hub": None}, make_rule()),
    "unknown column gk_qty": (
        {**REFERENCE_MAPPING, "column_name_stg": "qty"},
        make_rule(),
    ),
    "names no column": ({**REFERENCE_MAPPING, "column_name_stg": None}, make_rule()),
    "cannot be a key": (
        {**PRIMARY_KEY_MAPPING, "column_name_stg": "price"},
        make_rule(),
    ),
    "malformed route": (
        {**REFERENCE_MAPPING, "ref_to_stg": '[{"tbl_nm":'},
        make_rule(),
    ),
    "malformed route of cust": (
        routed(make_route("kinds", "rdv.h_ki", "qty", "1) or (1=1")),
        make_rule(),
    ),
    "malformed rule": (PRIMARY_KEY_MAPPING, make_rule({"grp": 1, "num": 1})),
    "unusable condition 1=1": (PRIMARY_KEY_MAPPING, make_rule(term("kind", ">", "5"))),
    "unusable condition `absent`": (
        routed(make_route("kinds", "rdv.h_ki", "absent", [1])),
        make_rule(),
    ),
}


@pytest.mark.parametrize("reason", INVALID_METADATA_CASES)
def test_invalid_metadata_fails_entire_run_and_is_logged(shop, reason):
    mapping, rule = INVALID_METADATA_CASES[reason]
    shop.add("prm_s2t_rdv", [REFERENCE_MAPPING, mapping])
    shop.add("prm_s2t_rdv_rule", [rule])
    with pytest.raises(Refused, match=reason):
        load(shop)
    assert not added(shop)
    (report_row,) = hub_load.build_hub_report(shop.warehouse.log.read()).collect()
    assert report_row[:5] == (None, None, 0, 0, 3)
    assert reason in report_row.descr


def test_preflight_reports_errors_detectable_from_metadata_alone(shop):
    shop.add("prm_s2t_rdv", [mapping for mapping, _ in INVALID_METADATA_CASES.values()])
    shop.add("prm_s2t_rdv_rule", [rule for _, rule in INVALID_METADATA_CASES.values()])
    metadata = Metadata(
        *map(
            shop.warehouse.catalog.table,
            ["prm_s2t_rdv", "prm_s2t_rdv_rule", "prm_src_stm"],
        )
    )
    assert {record.problem for record in build_feed_records(metadata).collect()} - {
        None
    } == {
        "unresolved source stg_shop.nowhere",
        "no hub for cust",
        "a reference names no column",
        "malformed route of cust",
        "malformed rule of s_or_order",
    }


def test_preflight_detects_tables_and_columns_missing_from_catalog(shop):
    kinds, visits = (
        {"table_name_stg": name, "src_stm_id": source_id}
        for source_id, _, name in REGISTRY[3:]
    )
    uppercase_route, missing_column_route = (
        make_route("kinds", "rdv.h_ki", field, [1]) for field in ("ID", "absent")
    )
    mappings = [
        REFERENCE_MAPPING,
        {**REFERENCE_MAPPING, "column_name_stg": "id"},
        routed(uppercase_route, missing_column_route),
        PRIMARY_KEY_MAPPING,
    ]
    shop.add(
        "prm_s2t_rdv",
        [*mappings, {**REFERENCE_MAPPING, **visits}, {**PRIMARY_KEY_MAPPING, **kinds}],
    )
    shop.add(
        "prm_s2t_rdv_rule", [make_rule(term("lost", "=", "1")), make_rule(**kinds)]
    )
    columns = [("orders", name) for name in ("id", "cust", "gk_cust", "gk_pk")] + [
        ("kinds", "id")
    ]
    shop.add("column_catalog", [("sdv_shop", *column, "text") for column in columns])
    table_names = ["prm_s2t_rdv", "prm_s2t_rdv_rule", "prm_src_stm", "column_catalog"]
    *metadata_dfs, catalog_df = map(shop.warehouse.catalog.table, table_names)
    expected_problems = [None, None, "no staging table sdv_shop.visits"]
    expected_problems += [
        f"unknown column {name}" for name in ("gk_id", "absent", "lost")
    ]
    assert rows(
        run_preflight_checks(Metadata(*metadata_dfs), catalog_df), "problem"
    ) == row_multiset(*zip(expected_problems))


def test_find_staging_logs_missing_table_error(shop):
    shop.add(
        "prm_s2t_rdv",
        [{**REFERENCE_MAPPING, "table_name_stg": "visits", "src_stm_id": 13}],
    )
    with pytest.raises(Refused):
        hub_load.find_staging(shop.warehouse, 13, DAY)
    errors = rows(shop.warehouse.log.read().where("log_tp = 3"), "err")
    assert errors == row_multiset(("The staging table sdv_shop.visits does not exist",))


def test_load_feeds_rejects_float_key_column(shop):
    with pytest.raises(Refused, match="price of type double cannot be a key"):
        hub_load.load_feeds(
            shop.warehouse, orders(shop), [KeyFeed(KINDS, ("price",), "gk_pk")]
        )


def test_empty_staging_table_warns_and_unknown_source_is_rejected(shop):
    shop.add("sdv_shop_visits", [], ORDERS_SCHEMA)
    shop.add(
        "prm_s2t_rdv",
        [{**REFERENCE_MAPPING, "table_name_stg": "visits", "src_stm_id": 13}],
    )
    assert "There is no session to load" in [
        step.descr for step in load(shop, source=13).steps
    ]
    with pytest.raises(Refused, match="does not resolve"):
        load(shop, source="stg_shop.nowhere")
    assert not added(shop)


def test_sources_share_hubs_and_rejected_source_does_not_block_others(shop):
    visits_mapping = {**REFERENCE_MAPPING, "table_name_stg": "visits", "src_stm_id": 13}
    shop.add(
        "sdv_shop_visits",
        [(8, 7, "g7"), (8, 6, "g6")],
        "ssn bigint, cust int, gk_cust string",
    )
    shop.add(
        "prm_s2t_rdv",
        [
            REFERENCE_MAPPING,
            visits_mapping,
            {**REFERENCE_MAPPING, "table_name_stg": "kinds", "src_stm_id": 12},
        ],
    )
    run = hub_load.load_sources(shop.warehouse, [12, 13, "stg_shop.orders"], day=DAY)
    assert added(shop) == row_multiset(*NEW_CUSTOMERS, (*CUSTOMERS, "6", "g6"))
    assert run.failed
    assert [step.descr for step in run.steps if step.step_nm == "source_outcome"] == [
        "Refused: The staging table sdv_shop.kinds does not exist",
        "Loaded sessions [8]",
        "Loaded sessions [2]",
    ]


def test_mid_load_failure_writes_no_keys_and_persists_log(shop):
    failing_expr = F.when(
        F.col("id") == 5, F.raise_error("lost").cast("string")
    ).otherwise(F.col("gk_pk"))
    with pytest.raises(Exception, match="lost"):
        hub_load.load_feeds(
            shop.warehouse, orders(shop).withColumn("gk_pk", failing_expr), FEEDS
        )
    assert not added(shop)
    assert rows(
        step_log.get_restart_status(shop.warehouse.log.read()), "needs_restart"
    ) == row_multiset((True,))


def test_load_interrupted_between_hubs_completes_on_rerun(shop):
    with closing(
        hub_load.load_hub_by_hub(shop.warehouse, orders(shop), FEEDS)
    ) as interrupted_load:
        assert next(interrupted_load) == CUSTOMERS
    assert added(shop) == row_multiset(*NEW_CUSTOMERS)
    assert list(hub_load.load_hub_by_hub(shop.warehouse, orders(shop), FEEDS)) == [
        CUSTOMERS,
        KINDS,
    ]
    expected_kinds = [
        (*KINDS, "A", "p1"),
        (*KINDS, "B", "p2"),
        (*KINDS, "B", "p3"),
        (*KINDS, "-1", "p5"),
    ]
    assert added(shop) == row_multiset(*NEW_CUSTOMERS, *expected_kinds)
    assert rows(
        step_log.summarize_runs(shop.warehouse.log.read()), "outcome"
    ) == row_multiset(("unfinished",), ("ok",))


def test_catch_up_resumes_from_control_table(shop, monkeypatch):
    shop.add(
        "sdv_shop_orders",
        [(3, 6, "A", 1, 1.0, 7, "g7", "p6"), (3, 7, "A", 1, 1.0, 3, "g3", "p7")],
        ORDERS_SCHEMA,
    )
    control = shop.warehouse.control
    control.advance(10, 1)

    def catch_up():
        return hub_load.catch_up(
            shop.warehouse, 10, orders(shop), FEEDS[:1], sessions_per_write=1
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LoadControl, "advance", None)
        catch_up()
    assert (control.last_session(10), added(shop)) == (1, row_multiset(*NEW_CUSTOMERS))
    catch_up()
    assert (control.last_session(10), control.last_session(11)) == (3, None)
    assert added(shop, "bk", "origin") == row_multiset(
        ("7", 2), ("-1", 2), ("9", 2), ("3", 3)
    )
    assert [step.step_nm for step in catch_up().steps] == ["find_sessions", "finish"]


def test_metadata_driven_catch_up_starts_from_first_session(shop):
    shop.add("prm_s2t_rdv", [REFERENCE_MAPPING])
    hub_load.catch_up_source(shop.warehouse, 10, day=DAY)
    assert (shop.warehouse.control.last_session(10), added(shop)) == (
        2,
        row_multiset(*NEW_CUSTOMERS, (*CUSTOMERS, "5", "g5")),
    )
    assert collect_hub_report(
        shop, hub_load.catch_up_source(shop.warehouse, 10, day=DAY)
    ) == row_multiset((*CUSTOMERS, 0, 0, 1))


def test_document_load_skips_existing_keys_regardless_of_surrogate_key(spark, shop):
    request_rows = [
        (3, make_document(("who", 7), ("who", 8))),
        (2, make_document(("who", "7"), ("who", None))),
        (1, "broken"),
    ]
    requests_df = make_df(spark, "id int, body string", request_rows)
    for _ in range(2):
        hub_load.load_from_documents(
            shop.warehouse,
            requests_df,
            CUSTOMERS,
            id_column="id",
            column="body",
            key="who",
        )
        assert added(shop, "bk", "origin") == row_multiset(("7", 2), ("-1", 2))


def test_small_batch_against_large_hub_inserts_only_new_keys(shop):
    existing_keys = [
        (str(number), f"g{number}", 11, EARLIER, "rdv.h_cu") for number in range(8, 200)
    ]
    shop.add("hub_keys", [*existing_keys, ("9", None, 11, EARLIER, "rdv.h_cu")])
    hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1])
    assert added(shop) == row_multiset(*NEW_CUSTOMERS[:2])


def test_release_uses_new_mappings_and_skips_merge_on_rerun(shop):
    staged_mapping = {
        **REFERENCE_MAPPING,
        "column_name_rdv": "cust",
        "row_no": 1,
        "apply_f": 0,
    }
    shop.add("prm_s2t_rdv", [])
    shop.add("stg_s2t_rdv", [staged_mapping])
    first_run = release(shop.warehouse, "spring", [10], day=DAY)
    assert added(shop) == row_multiset(*NEW_CUSTOMERS)
    second_run = release(shop.warehouse, "spring", [10], day=DAY)
    assert (first_run.steps[0].step_nm, second_run.steps[0].step_nm) == (
        "check_source",
        "skip_merge",
    )
    assert added(shop) == row_multiset(*NEW_CUSTOMERS)


def test_deduplication_keeps_earliest_load_timestamp_and_allows_later_loads(shop):
    shop.add("hub_keys", [("8", "g8", 11, NOON, "rdv.h_cu")])
    hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1], [1], load_ts=NOON)
    deduplicated_df = hub_upkeep.deduplicate_hubs(shop.warehouse.hubs)
    assert rows(deduplicated_df, "bk", "upd_dttm", "removed_qty") == row_multiset(
        ("8", EARLIER, 1), ("7", EARLIER, 0), ("5", NOON, 0)
    )
    hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1], [1, 2])
    assert rows(hub_upkeep.deduplicate_hubs(shop.warehouse.hubs), "removed_qty") == {
        (0,): 6
    }


def test_collision_is_recorded_once(shop):
    shop.add(
        "hub_keys",
        [("007", "g7", 11, NOON, "rdv.h_cu"), ("007", "g7", 11, EARLIER, "rdv.h_cu")],
    )
    for _ in range(2):
        history_df = hub_upkeep.record_collisions(
            shop.warehouse, orders(shop), FEEDS[:1]
        )
        assert rows(history_df) == row_multiset(
            ("rdv.h_cu", "g7", "007", "7", "cust", 11, EARLIER)
        )


def test_stored_bloom_filter_reflects_later_loads_and_rewrites(shop):
    candidate_keys_df = (
        extract_keys(orders(shop), FEEDS[:1]).select("bk", "gk").distinct()
    )

    def get_definitely_new_keys():
        probed_df = sketches.probe_bloom_filter(
            candidate_keys_df, hub_upkeep.refresh_hub_summary(shop.warehouse, CUSTOMERS)
        )
        return {row.bk for row in probed_df.where("surely_new").collect()}

    assert (
        get_definitely_new_keys() == get_definitely_new_keys() == {"5", "7", "-1", "9"}
    )
    hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1], [1])
    assert get_definitely_new_keys() == {"7", "-1", "9"}
    hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1], [2])
    hub_upkeep.deduplicate_hubs(shop.warehouse.hubs)
    assert not get_definitely_new_keys()


def test_hubs_with_arbitrary_names_can_share_source(spark, tmp_path):
    hub_names = ["rdv.h_ca", "rdv.h_/ *", "a\x00b", "😀" * 300, ""]
    store = HubStore(spark, str(tmp_path / "hubs [1]"))
    store.append(
        make_df(
            spark,
            schemas.HUB_KEYS_SCHEMA,
            [("k", None, -5, NOON, name) for name in hub_names],
        )
    )
    for name in hub_names:
        assert rows(store.read([Hub(name, -5)])) == row_multiset(
            (name, -5, "k", None, NOON)
        )


def test_concurrent_loads_insert_each_key_once(shop, monkeypatch):
    read_barrier = Barrier(3, timeout=60)
    original_append = HubStore.append

    def append_after_barrier(store, new, based_on, hubs):
        if based_on == 0:
            read_barrier.wait()
        original_append(store, new, based_on, hubs)

    def load_sessions(sessions):
        return hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1], sessions)

    monkeypatch.setattr(HubStore, "append", append_after_barrier)
    with ThreadPoolExecutor(3) as pool:
        runs = list(pool.map(load_sessions, [[2], [1, 2], [2]]))
    assert added(shop) == row_multiset(*NEW_CUSTOMERS, (*CUSTOMERS, "5", "g5"))
    assert sum(step.ins_qty or 0 for run in runs for step in run.steps) == 4
    assert not any(run.failed for run in runs)


@pytest.mark.parametrize("busy_hub", [KINDS, CUSTOMERS])
def test_load_retries_only_on_same_source_conflicts_up_to_max_attempts(
    spark, shop, monkeypatch, busy_hub
):
    original_append, versions = HubStore.append, []

    def append_after_concurrent_write(store, new, based_on, hubs):
        original_append(
            store,
            make_df(
                spark,
                schemas.HUB_KEYS_SCHEMA,
                [(f"other {based_on}", None, busy_hub[1], NOON, busy_hub[0])],
            ),
        )
        versions.append(store.version())
        original_append(store, new, based_on, hubs)

    monkeypatch.setattr(HubStore, "append", append_after_concurrent_write)
    with nullcontext() if busy_hub == KINDS else pytest.raises(ConcurrentWriteError):
        hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1])
    inserted_keys = rows(
        shop.warehouse.hubs.written_after(versions[-1], CUSTOMERS), *HUB_KEY_COLUMNS
    )
    assert (len(versions), inserted_keys) == (
        (1, row_multiset(*NEW_CUSTOMERS))
        if busy_hub == KINDS
        else (hub_load.MAX_ATTEMPTS, row_multiset())
    )
    assert len(list(Path(shop.state_path).glob("hub_keys/version=*"))) == len(
        versions
    ) + bool(inserted_keys)


def test_deduplication_preserves_keys_from_concurrent_load(shop, monkeypatch):
    original_deduplicate = hub_audit.deduplicate

    def deduplicate_with_concurrent_load(hub_df):
        hub_load.load_feeds(shop.warehouse, orders(shop), FEEDS[:1])
        return original_deduplicate(hub_df)

    monkeypatch.setattr(hub_audit, "deduplicate", deduplicate_with_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        hub_upkeep.deduplicate_hubs(shop.warehouse.hubs)
    assert added(shop) == row_multiset(*NEW_CUSTOMERS)


def test_staged_extracts_load_into_hubs_with_other_input_table_sessions(shop, tmp_path):
    # Synthetic data: session 3 has a missing id, a kind that is too long and a non-numeric customer.
    for session, records in {
        2: "1,A,20\n",
        3: "2,B,\n,A,31\n3,long,32\n4,A,n/a\n",
    }.items():
        (tmp_path / f"ssn={session}").mkdir()
        (tmp_path / f"ssn={session}/orders.csv").write_text(f"id,kind,cust\n{records}")
    table_spec = TableSpec.from_ddl("id int NOT NULL, kind varchar(1), cust int")
    shop.add("prm_s2t_rdv", [REFERENCE_MAPPING])
    for expected in [("copy_rows", 2, 3), ("find_sessions", None, None)]:
        step = stage_extracts(
            shop.warehouse,
            "sdv_shop.orders",
            str(tmp_path),
            table_spec,
            ["id"],
            ["cust"],
        ).steps[0]
        assert (step.step_nm, step.ins_qty, step.rej_qty) == expected
    hub_load.catch_up_source(shop.warehouse, 10, day=DAY)
    assert added(shop, "bk", "origin") == row_multiset(("5", 1), ("20", 2), ("-1", 3))

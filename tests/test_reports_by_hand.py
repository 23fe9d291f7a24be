"""Compare hub, metadata, document and log reports with manually computed results."""

import hashlib
import json
from datetime import date, datetime

import pytest

from keyloom import queries
from tests.support import DAY, NOON, row_multiset, make_document, rows

PREVIOUS_DAY = date(2024, 3, 9)
ORDERS = {"src_stm_id": 10, "schema_stg": "stg_shop", "table_name_stg": "orders"}
ITEMS = {"src_stm_id": 11, "schema_stg": "stg_shop", "table_name_stg": "items"}
REGISTRY = [
    (1, None, "shop"),
    (10, 1, "orders"),
    (11, 1, "items"),
    (2, None, "crm"),
    (20, 2, "twin"),
    (21, 2, "twin"),
]
COLUMNS = [
    ("sdv_shop", "orders", "id", "int4"),
    ("sdv_shop", "orders", "gk_pk", "uuid"),
    ("sdv_shop", "orders", "cust", "int4"),
    ("sdv_shop", "orders", "gk_cust", "uuid"),
    ("sdv_shop", "items", "id", "int4"),
    ("stg_shop", "items", "gk_pk", "uuid"),
]


@pytest.fixture
def report(spark, tables):
    tables.add(
        "prm_src_stm", REGISTRY, "src_stm_id bigint, prn_src_stm_id bigint, nm string"
    )
    tables.add("column_catalog", COLUMNS)

    def run_report(query_name, columns, **inputs):
        for table, values in inputs.items():
            tables.add(table, values)
        return rows(
            queries.get_queries()[query_name](spark, tables.path), *columns.split()
        )

    return run_report


def test_hub_growth_counts_keys_only_on_first_load_date(report):
    before_midnight = datetime(2024, 3, 9, 23, 59)
    keys = [
        ("a", "g", 1, before_midnight),
        ("a", "g", 1, NOON),
        ("A", None, 1, NOON),
        ("A", None, 1, NOON),
        ("a", "g", 2, NOON),
    ]
    actual = report(
        "hub_growth",
        "src_stm_id load_dt new_qty no_gk_qty total_qty",
        hub_keys=[(*k, "h") for k in keys],
    )
    assert actual == row_multiset(
        (1, PREVIOUS_DAY, 1, 0, 1), (1, DAY, 1, 1, 2), (2, DAY, 1, 0, 1)
    )


def test_reconciliation_counts_missing_key_in_every_session_containing_it(report):
    staged_keys = [
        (1, 7, "g7"),
        (1, 8, "g8"),
        (1, 8, "g8"),
        (2, 8, "g8"),
        (2, None, None),
    ]
    existing_keys = [
        ("7", "g7", 201),
        ("7", "g7", 201),
        ("8", "g8", 999),
        ("-1", None, 201),
    ]
    assert report(
        "reconcile_sessions",
        "ssn hub_nm key_qty missing_key_qty missing_row_qty",
        sdv_shop_order_lines=[
            {"ssn": ssn, "person_id": bk, "gk_person_id": gk}
            for ssn, bk, gk in staged_keys
        ],
        hub_keys=[(*key, NOON, "rdv.h_pe") for key in existing_keys],
    ) == row_multiset(
        (1, "rdv.h_pe", 2, 1, 2),
        (2, "rdv.h_pe", 2, 1, 1),
        (1, "rdv.h_pr", 1, 1, 3),
        (2, "rdv.h_pr", 1, 1, 2),
    )


def test_mapping_drift_reports_all_schema_mismatches_in_current_mappings(report):
    mappings = [
        {**ORDERS, "column_name_stg": "cust", "ref_to_stg": "stg_crm.twin"},
        {
            **ORDERS,
            "column_name_stg": "id",
            "datatype_stg": "int8",
            "ref_to_stg": " [{}]",
        },
        {
            **ORDERS,
            "column_name_stg": "ID",
            "datatype_stg": "int8",
            "ref_to_stg": "a remark",
        },
        {**ORDERS, "column_name_stg": "expired", "end_dt": PREVIOUS_DAY},
        *[
            {
                **ORDERS,
                "table_name_stg": "gone",
                "column_name_stg": "x",
                "ref_to_stg": "stg_a.b",
            }
        ]
        * 2,
        ORDERS,
    ]
    assert report(
        "mapping_drift", "column_name_stg finding", prm_s2t_rdv=mappings
    ) == row_multiset(
        ("id", "type_differs"),
        ("id", "no_gk_column"),
        ("ID", "no_column"),
        ("x", "no_table"),
    )


def test_staging_table_qualifies_with_reference_or_gk_pk_column(report):
    free_text_mapping = {
        **ITEMS,
        "src_stm_id": 12,
        "schema_stg": "my_stg",
        "ref_to_stg": "a remark",
    }
    mappings = [
        ORDERS,
        {**ITEMS, "ref_to_stg": "  "},
        free_text_mapping,
        {**ITEMS, "src_stm_id": None},
    ]
    columns = "src_stm_id tbl_nm_sdv has_reference has_gk_pk qualifies"
    assert report("find_staging_tables", columns, prm_s2t_rdv=mappings) == row_multiset(
        (10, "sdv_shop.orders", False, True, True),
        (11, "sdv_shop.items", False, False, False),
        (12, "my_stg.items", True, False, True),
    )
    assert report(
        "tables_with_column", "table_name_stg", prm_s2t_rdv=[ORDERS]
    ) == row_multiset(("orders",), ("orders",))


def test_source_ids_are_validated_against_registry(report):
    ambiguous_mapping = {
        "src_stm_id": 20,
        "schema_stg": "stg_crm",
        "table_name_stg": "twin",
    }
    mappings = [
        ORDERS,
        ORDERS,
        {**ITEMS, "src_stm_id": None},
        ambiguous_mapping,
        {**ORDERS, "table_name_stg": None},
    ]
    assert report(
        "attach_source_id", "table_name_stg registry_id outcome", prm_s2t_rdv=mappings
    ) == row_multiset(
        ("orders", 10, "ok"),
        ("items", 11, "differs"),
        ("twin", None, "ambiguous"),
        (None, None, "unregistered"),
    )


def test_references_are_trimmed_for_classification_but_resolved_verbatim(report):
    routes = json.dumps(
        [
            {"tbl_nm": "stg_shop.items"},
            {"tbl_nm": "stg_shop.items"},
            {"tbl_nm": "stg_crm.twin"},
            {},
        ]
    )
    references = [
        "stg_shop.items",
        "stg_shop.items",
        " stg_shop.items",
        routes,
        '[{"tbl_nm":',
        "STG_x",
        " ",
        None,
    ]
    mappings = [
        {**ORDERS, "ref_to_stg": reference, "table_name_rdv": str(index)}
        for index, reference in enumerate(references)
    ]
    assert report(
        "resolve_source",
        "source_nm match_qty src_stm_id mapping_qty",
        prm_s2t_rdv=mappings,
    ) == row_multiset(
        ("stg_shop.items", 1, 11, 3),
        (" stg_shop.items", 0, None, 1),
        ("stg_crm.twin", 2, None, 1),
    )
    expected_types = ["direct", "direct", "routed", "routed", "skipped"]
    assert report("reference_columns", "ref_to_stg ref_tp") == row_multiset(
        *zip(references[1:], expected_types)
    )


def test_own_key_targets_require_surrogate_key_and_exclude_links(report):
    target = {**ORDERS, "schema_rdv": "rdv", "table_name_rdv": " s_or_order"}
    pk_mapping = {**target, "column_name_stg": "id", "key_type_src": "PK"}
    mappings = [
        pk_mapping,
        pk_mapping,
        {**pk_mapping, "column_name_stg": "Z", "key_type_src": "FK,PK"},
        {**pk_mapping, **ITEMS},
    ]
    mappings += [{**pk_mapping, "column_name_stg": "no", "key_type_src": "pk"}]
    mappings += [
        {**pk_mapping, "table_name_rdv": name} for name in (" l_or_cu", "s_au_audit")
    ]
    rules = [
        target,
        target,
        {**target, "where_json": "[]"},
        {**target, "where_json": "", "end_dt": PREVIOUS_DAY},
    ]
    actual = report(
        "own_key_targets",
        "hub_nm key_columns rule_qty",
        prm_s2t_rdv=mappings,
        prm_s2t_rdv_rule=rules,
    )
    assert actual == row_multiset(("rdv.h_or", "Z,id", 2), ("rdv.h_au", "id", 0))


def test_current_versions_are_counted_per_hash_and_per_key(report):
    null_hash, non_ascii_hash = (
        hashlib.md5((first_value + "-1" * 11).encode()).hexdigest()
        for first_value in ("-1", "é")
    )
    mappings = [
        ORDERS,
        {**ORDERS, "schema_rdv": "-1"},
        {**ORDERS, "schema_rdv": "é"},
        {**ORDERS, "end_dt": PREVIOUS_DAY},
        ITEMS,
    ]
    actual = report(
        "current_version_counts",
        "src_stm_id hash_diff version_qty key_version_qty",
        prm_s2t_rdv=mappings,
    )
    assert actual == row_multiset(
        (10, null_hash, 2, 3), (10, non_ascii_hash, 1, 3), (11, null_hash, 1, 1)
    )


def test_missing_keys_reports_keys_absent_from_latest_snapshot(report):
    versions = [{"person_id": person_id} for person_id in (1, 2, 2, None)] + [
        {"person_id": 3, "end_dt": PREVIOUS_DAY}
    ]
    staged = [
        {"ssn": 2, "person_id": 1, "apply_f": 1},
        {"ssn": 1, "person_id": 2},
        {"ssn": 2, "person_id": None},
    ]
    assert report(
        "missing_keys", "person_id", person_hist=versions, sdv_crm_persons=staged
    ) == row_multiset((2,), (2,), (None,))


def test_key_profile_deduplicates_requests(report):
    document = make_document(("a", "x"), ("a", "😀😀"), ("A", None), (None, [1]))
    # Synthetic case: request 3 contains truncated JSON.
    bodies = [
        (1, document),
        (1, document),
        (2, make_document(("a", "x"))),
        (3, document[:-1]),
    ]
    columns = "jkey pair_qty request_qty null_qty value_qty max_length"
    actual = report(
        "kv_key_profile",
        columns,
        request_history=[(gid, None, body, None) for gid, body in bodies],
    )
    assert actual == row_multiset(
        ("a", 3, 2, 0, 2, 2), ("A", 1, 1, 1, 0, None), (None, 1, 1, 0, 1, 3)
    )


def test_flatten_run_log_casts_nested_step_fields_independently(report):
    steps = [
        {"step": "7", "descr": {"a": 1}, "log_tp": 99999, "ins_qty": -3, "other": 1},
        {"Step": 1, "err": "lost"},
    ]
    logs = [
        {"log_id": log_id, "ret_json": payload}
        for log_id, payload in enumerate([json.dumps(steps), "[1]", "", None])
    ]
    assert report(
        "flatten_run_log", "log_id pos step descr log_tp ins_qty err", log_dwh=logs
    ) == row_multiset(
        (0, 1, 7, '{"a":1}', None, -3, None), (0, 2, None, None, None, None, "lost")
    )

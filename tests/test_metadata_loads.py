"""Compare route- and rule-driven queries with a row-by-row reference evaluation of the sample metadata."""

import json
from collections import Counter, defaultdict

import duckdb

from keyloom.queries import hub_loads, mappings, staging
from keyloom.queries import shop_sql as sql
from tests.support import NOON, rows

LINES = "sdv_shop_order_lines"
PERSONS = "sdv_crm_persons"
ORDER_LINES_PREDICATE = "schema_stg = 'stg_shop' AND table_name_stg = 'order_lines'"
INVALID_METADATA_ERRORS = (KeyError, TypeError, ValueError, duckdb.Error)


def get_current_records(sample, table, condition):
    return sample.records(
        f"SELECT * FROM {sql.current_versions(table)} WHERE {condition}"
    )


def resolve_source_id(sample, source_name):
    ((source_id,),) = sample.rows(f"""
        SELECT c.src_stm_id FROM prm_src_stm c JOIN prm_src_stm p ON p.src_stm_id = c.prn_src_stm_id
        WHERE 'stg_' || p.nm || '.' || c.nm = '{source_name}'""")
    return source_id


def build_rule_sql(where_json):
    groups = defaultdict(list)
    for term in sorted(
        json.loads(where_json or "[]"),
        key=lambda term: (int(term["grp"]), int(term["num"])),
    ):
        operand = term["fld_nm" if int(term["where_type"]) == 1 else "func_nm"]
        groups[int(term["grp"])] += [
            term["predicate"],
            f"{operand} {term['equal_type']} {term['val']}",
        ]
    return " ".join(
        [
            "true",
            *[f"{tokens[0]} ({' '.join(tokens[1:])})" for tokens in groups.values()],
        ]
    )


def build_route_sql(route):
    values = route["val"] if isinstance(route["val"], str) else json.dumps(route["val"])
    return f"{route['fld_nm']} IN ({values.replace('[', '').replace(']', '')})"


def offers(sample, source_name, table, sessions=None):
    """Return the incoming keys per hub, with ``None`` for a hub without rules. Raise if the metadata is invalid."""
    source_id = resolve_source_id(sample, source_name)
    keys_by_hub = {}
    targets = defaultdict(set)
    sessions = sessions or f"SELECT max(ssn) FROM {table}"

    def collect_keys(hub, columns, gk_column, condition):
        keys = keys_by_hub[hub] = keys_by_hub.get(hub) or set()
        statement = f"SELECT {gk_column}, {', '.join(columns)} FROM {table} WHERE ssn IN ({sessions}) AND ({condition})"
        for surrogate_key, *parts in sample.rows(statement):
            business_key = "||".join(
                "" if part is None else str(part) for part in parts
            )
            keys.add(("-1" if set(parts) == {None} else business_key, surrogate_key))

    for mapping in get_current_records(
        sample, "prm_s2t_rdv", f"src_stm_id = {source_id}"
    ):
        column = mapping["column_name_stg"]
        reference = (mapping["ref_to_stg"] or "").strip(" ")
        if reference.startswith("stg"):
            collect_keys(
                (
                    mapping["ref_to_hub"],
                    resolve_source_id(sample, mapping["ref_to_stg"]),
                ),
                [column],
                f"gk_{column}",
                "true",
            )
        for route in json.loads(reference) if reference.startswith("[") else ():
            collect_keys(
                (route["ref_to_hub"], resolve_source_id(sample, route["tbl_nm"])),
                [column],
                f"gk_{column}",
                build_route_sql(route),
            )
        target = mapping["schema_rdv"], mapping["table_name_rdv"]
        if "PK" in (mapping["key_type_src"] or "") and None not in (*target, column):
            targets[target].add(column)
    rules = get_current_records(sample, "prm_s2t_rdv_rule", f"src_stm_id = {source_id}")
    for target, columns in targets.items():
        if not target[1].strip(" ").startswith("l_"):
            hub = "rdv.h_" + target[1].strip(" ")[2:4], source_id
            keys_by_hub.setdefault(hub, None)
            for rule in rules:
                if (rule["schema_rdv"], rule["table_name_rdv"]) == target:
                    collect_keys(
                        hub,
                        sorted(columns),
                        "gk_pk",
                        build_rule_sql(rule["where_json"]),
                    )
    if any(hub_nm is None for hub_nm, _ in keys_by_hub):
        raise ValueError("no hub")
    return keys_by_hub


def expected_new_keys(sample, *source_args):
    try:
        keys_by_hub = offers(sample, *source_args)
    except INVALID_METADATA_ERRORS:
        return set()
    existing_keys = sample.rows("SELECT hub_nm, src_stm_id, bk, gk FROM hub_keys")
    return {
        (*hub, *key) for hub, keys in keys_by_hub.items() for key in keys or ()
    } - existing_keys.keys()


def test_sample_has_new_keys_for_multiple_hubs(sample):
    assert (
        len(
            {
                key[:2]
                for key in expected_new_keys(sample, "stg_shop.order_lines", LINES)
            }
        )
        > 5
    )


def test_load_hubs(spark, any_sample):
    expected = Counter(
        (*key, NOON)
        for key in expected_new_keys(any_sample, "stg_shop.order_lines", LINES)
    )
    assert rows(hub_loads.load_hubs(spark, any_sample.path)) == expected


def test_load_hubs_backfill(spark, sample):
    expected = Counter(
        expected_new_keys(sample, "stg_shop.order_lines", LINES, "9, 17, 24, 99")
    )
    assert rows(hub_loads.load_hubs_backfill(spark, sample.path)) == expected


def test_load_hubs_all_sources(spark, any_sample):
    expected = expected_new_keys(
        any_sample, "stg_shop.order_lines", LINES
    ) | expected_new_keys(any_sample, "stg_crm.persons", PERSONS)
    assert rows(hub_loads.load_hubs_all_sources(spark, any_sample.path)) == Counter(
        expected
    )


def test_load_hubs_run_log(spark, sample):
    new_key_counts = Counter(
        key[:2] for key in expected_new_keys(sample, "stg_shop.order_lines", LINES)
    )
    expected = Counter(
        (*hub, len(keys or ()), new_key_counts[hub], 2 if keys is None else 1)
        for hub, keys in offers(sample, "stg_shop.order_lines", LINES).items()
    )
    assert (
        rows(hub_loads.load_hubs_run_log(spark, sample.path).drop("descr")) == expected
    )


def test_load_audit(spark, sample):
    steps = hub_loads.load_audit(spark, sample.path).orderBy("step_no").collect()
    assert sum(step.ins_qty or 0 for step in steps) == len(
        expected_new_keys(sample, "stg_crm.persons", PERSONS)
    )
    assert (steps[0].step_nm, steps[1].step_nm, steps[-1].step_nm) == (
        "start",
        "read_metadata",
        "finish",
    )
    assert [step.start_dttm for step in steps] == sorted(
        step.start_dttm for step in steps
    )


def test_sync_then_load_hubs(spark, sample):
    steps = [
        step.step_nm
        for step in hub_loads.sync_then_load_hubs(spark, sample.path)
        .orderBy("step_no")
        .collect()
    ]
    assert (
        steps.index("write_versions")
        < steps.index("append_keys")
        < steps.index("finish")
    )


def test_hub_load_preflight_matches_load_targets(spark, sample):
    records = (
        mappings.hub_load_preflight(spark, sample.path)
        .where("src_stm_id = 101")
        .collect()
    )
    assert not any(record.problem for record in records)
    target_hubs = {(record.hub_nm, record.owner_id) for record in records}
    assert target_hubs == offers(sample, "stg_shop.order_lines", LINES).keys()


def test_scan_staging(spark, sample):
    sample.assert_same(
        staging.scan_staging(spark, sample.path), f"SELECT * FROM {LINES}"
    )


def test_rule_filter(spark, sample):
    conditions_by_target = defaultdict(list)
    for rule in get_current_records(
        sample,
        "prm_s2t_rdv_rule",
        f"{ORDER_LINES_PREDICATE} AND table_name_rdv IS NOT NULL",
    ):
        conditions_by_target[rule["table_name_rdv"]].append(
            f"({build_rule_sql(rule['where_json'])})"
        )
    columns = "order_id, line_no, store_cd, ssn, status, qty"
    statement = " UNION ALL ".join(
        f"SELECT '{target}' AS table_name_rdv, {columns} FROM {LINES} WHERE {' OR '.join(conditions)}"
        for target, conditions in conditions_by_target.items()
    )
    sample.assert_same(staging.rule_filter(spark, sample.path), statement)


def test_rule_coverage(spark, sample):
    rules = get_current_records(
        sample,
        "prm_s2t_rdv_rule",
        f"{ORDER_LINES_PREDICATE} AND table_name_rdv IS NOT NULL",
    )
    expected = {
        (rule["table_name_rdv"], rule["where_json"], *count): 1
        for rule in rules
        for count in sample.rows(
            f"SELECT count(*) FROM {LINES} WHERE {build_rule_sql(rule['where_json'])}"
        )
    }
    assert (
        rows(
            staging.rule_coverage(spark, sample.path),
            "table_name_rdv",
            "where_json",
            "row_qty",
        )
        == expected
    )


def test_route_coverage(spark, sample):
    route_mappings = get_current_records(
        sample,
        "prm_s2t_rdv",
        f"{ORDER_LINES_PREDICATE} AND column_name_stg = 'doc_ref'",
    )
    routes = {
        json.dumps(route)
        for mapping in route_mappings
        for route in json.loads(mapping["ref_to_stg"] or "[]")
    }
    match_count_sql = " + ".join(
        ["0", *[f"if({build_route_sql(json.loads(route))}, 1, 0)" for route in routes]]
    )
    statement = f"""
        SELECT doc_tp, {match_count_sql} AS route_qty, count(*) AS row_qty, count(DISTINCT doc_ref) AS ref_qty
        FROM {LINES} GROUP BY ALL"""
    sample.assert_same(staging.route_coverage(spark, sample.path), statement)

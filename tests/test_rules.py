"""Tests for row filter rules and routes defined in metadata."""

import json

import pytest

from keyloom.jobs.staging import assign_targets
from keyloom.operators import chunks
from keyloom.plans import routes
from keyloom.plans.rules import (
    with_rule_conditions,
    compute_rule_coverage,
    split_by_rules,
)
from tests.support import row_multiset, make_df, rows, term

ROWS = [(1, "A", 5), (2, "B", 50), (3, "B", 5), (4, "a\\b", 0), (5, None, 50)]
IS_A = term("kind", "=", "'A'")
OR_B = term("kind", "=", "'B'", num=2, link="or")
RULES_SCHEMA = "table_name_rdv string, where_json string"


@pytest.fixture
def staged(spark):
    return make_df(spark, "id int, kind string, qty int", ROWS)


def stored(spark, rules):
    serialized_rules = [
        (target, json.dumps(rule) if isinstance(rule, list) else rule)
        for target, rule in rules
    ]
    return make_df(spark, RULES_SCHEMA, serialized_rules)


def test_each_target_receives_rows_matching_any_of_its_rules(spark, staged):
    cases = {
        "and binds tighter": ([term("qty", ">", "10", num=3), OR_B, IS_A], [1, 2]),
        "groups": ([IS_A, OR_B, term("qty", ">", "10", grp=2)], [2]),
        "group linked by or": (
            [IS_A, term("qty", "between", "10 and 99", grp=10, link="or")],
            [1, 2, 5],
        ),
        "expression": ([term("lower(kind)", "<>", "'a'")], [2, 3, 4]),
        "backslash": ([term("kind", "=", "'a\\b'")], [4]),
        "doubled quote": ([term("length('a''b')", "=", "id")], [3]),
        "quoted name and cast": ([term('"qty"::text', "like", "'5_'")], [2, 5]),
        "null": (None, [1, 2, 3, 4, 5]),
        "blank": ("", [1, 2, 3, 4, 5]),
        "two rules": ([IS_A], [1, 3]),
    }
    rules = [(target, rule) for target, (rule, _) in cases.items()] + [
        ("two rules", [term("qty", "in", "(5)")])
    ]
    matched_df, errors = split_by_rules(staged, stored(spark, rules))
    expected = [
        (target, row_id) for target, (_, row_ids) in cases.items() for row_id in row_ids
    ]
    assert rows(matched_df, "table_name_rdv", "id") == row_multiset(*expected)
    assert not errors


def test_invalid_rules_match_no_rows_and_are_logged(spark, tables, staged):
    # Synthetic cases: truncated JSON, invalid syntax, an unknown column, and a string compared with a number.
    invalid_rules = [
        '[{"grp":',
        [term("kind", "= =", "1")],
        [term("absent", "=", "1")],
        [term("kind", ">", "5")],
    ]
    rules_df = stored(
        spark,
        [
            ("good", [IS_A]),
            ("good", invalid_rules[0]),
            *[("bad", rule) for rule in invalid_rules],
        ],
    )
    assert rows(
        assign_targets(tables.warehouse, "source", staged, rules_df),
        "table_name_rdv",
        "id",
    ) == row_multiset(("good", 1))
    assert rows(
        tables.warehouse.log.read().where("step_nm = 'skip_rule'"), "log_tp"
    ) == {(2,): 5}


def test_rule_coverage_distinguishes_unmatched_from_invalid_rules(spark, staged):
    rules = [
        ("a", [IS_A]),
        ("b", [IS_A]),
        ("dead", [term("qty", "<", "0")]),
        ("broken", [term("absent", "=", "1")]),
    ]
    coverage_df = compute_rule_coverage(
        staged, stored(spark, [*rules, ("cut off", "[")])
    )
    assert rows(
        coverage_df.selectExpr("table_name_rdv", "row_qty", "problem IS NULL")
    ) == row_multiset(
        ("a", 1, True),
        ("b", 1, True),
        ("dead", 0, True),
        ("broken", 0, False),
        ("cut off", 0, False),
    )


def test_empty_rule_set_returns_no_rows(spark, staged):
    assert not rows(split_by_rules(staged, stored(spark, []))[0])


def test_supports_hundreds_of_rules_per_target(spark, staged):
    rules = [("target", [term("qty", "=", str(qty))]) for qty in range(6, 400)]
    assert rows(split_by_rules(staged, stored(spark, rules))[0], "id") == row_multiset(
        (2,), (5,)
    )


def test_rule_terms_are_validated_and_rendered_as_sql(spark):
    cases = {
        "quoted numbers": (
            [{**OR_B, "num": "10"}, {**IS_A, "grp": "1"}],
            "ok",
            "1=1 and (kind = 'A' or kind = 'B')",
        ),
        "no terms": ([], "empty", "1=1"),
        "repeated place": ([IS_A, IS_A], "malformed", None),
        "null member": ([{**IS_A, "val": None}], "malformed", None),
        "wrong operand": ([{**IS_A, "where_type": 2}], "malformed", None),
        "no object": ([IS_A, 1], "malformed", None),
    }
    validated_df = with_rule_conditions(
        stored(spark, [(name, rule) for name, (rule, _, _) in cases.items()])
    )
    assert rows(validated_df.drop("where_json")) == row_multiset(
        *[(name, *expected) for name, (_, *expected) in cases.items()]
    )


def test_route_coverage_counts_distinct_valid_routes(spark, staged):
    kind_route = {"fld_nm": "kind", "val": "['A','B']"}
    qty_route = {"fld_nm": "qty", "val": [50]}
    invalid_routes = [
        {"fld_nm": "absent", "val": [1]},
        {"fld_nm": "kind", "val": [1]},
        {"fld_nm": "qty", "val": "qty"},
    ]
    route_lists = [
        json.dumps([kind_route, kind_route, *invalid_routes]),
        json.dumps([qty_route, kind_route]),
        '[{"fld_nm":',
    ]
    mappings_df = make_df(
        spark,
        "column_name_stg string, ref_to_stg string",
        [("id", routes_json) for routes_json in route_lists],
    )
    assert rows(
        routes.compute_route_coverage(staged, mappings_df, "id", [])
    ) == row_multiset((0, 1, 1), (1, 3, 3), (2, 1, 1))


def test_rules_and_routes_are_applied_across_multiple_chunks(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(chunks, "CHUNK_RECORDS", 2)
    duplicated_df = staged.union(staged)
    rules_df = stored(
        spark,
        [("low", [term("id", "<=", str(upper_bound))]) for upper_bound in range(5)],
    )
    assert rows(split_by_rules(duplicated_df, rules_df)[0], "id") == {
        (row_id,): 2 for row_id in range(1, 5)
    }
    assert rows(
        compute_rule_coverage(duplicated_df, rules_df), "row_qty"
    ) == row_multiset((0,), (2,), (4,), (6,), (8,))
    routes_json = json.dumps(
        [
            {"fld_nm": "ID", "val": list(range(upper_bound))}
            for upper_bound in range(1, 6)
        ]
    )
    mappings_df = make_df(
        spark, "column_name_stg string, ref_to_stg string", [("id", routes_json)]
    )
    assert rows(
        routes.compute_route_coverage(duplicated_df, mappings_df, "id", [])
    ) == row_multiset(*[(match_count, 2, 1) for match_count in range(5)])

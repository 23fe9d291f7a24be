"""Tests for parsing, flattening and validating key/value documents."""

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from keyloom.functions.json_text import MAX_DEPTH
from keyloom.jobs.documents import write_flattened, validate_documents
from keyloom.operators import kv
from keyloom.operators.records import explode_json_records
from keyloom.operators.runs import compute_value_runs
from keyloom.queries import documents as queries
from keyloom.queries import shop_sql
from tests.support import (
    row_multiset,
    make_document,
    make_df,
    make_kv_pairs,
    rows,
    settings,
)

# Synthetic test data; some documents are intentionally malformed.
DOCUMENTS = [
    (
        1,
        make_document(
            ("message", make_kv_pairs(("a", "1"), ("b", None))),
            ("X_ANSWER", "<a>да</a>"),
        ),
    ),
    (
        2,
        make_document(
            ("message", json.dumps(make_kv_pairs(("c", 3)))), ("message", "[cut")
        ),
    ),
    (3, '{"valueList":[{"key":"answer","value":"p"},7,{"key":"answer","value":1.50}]}'),
    (4, make_document()),
    (5, "{}"),
    (6, None),
    (7, '{"valueList":[{"key":"a"'),
    (8, '{"valueList":"text"}'),
]


@pytest.fixture
def documents(spark):
    return make_df(spark, "id int, body string", DOCUMENTS)


def test_flatten_preserves_positions_duplicate_keys_and_raw_values(documents):
    assert rows(kv.flatten(documents.where("id > 2"), "body")) == row_multiset(
        (3, 1, "answer", "p"), (3, 2, None, None), (3, 3, "answer", "1.50")
    )


def test_malformed_documents_are_quarantined_with_their_ids(tables, documents):
    pairs_df = write_flattened(
        tables.warehouse, "pairs", kv.flatten_with_errors(documents, "body")
    )
    assert rows(pairs_df) == rows(kv.flatten(documents, "body"))
    quarantined_df = tables.warehouse.screened("pairs").quarantined()
    assert rows(quarantined_df, "id", "problem", "rejected_text") == row_multiset(
        (7, "not_json", DOCUMENTS[6][1]), (8, "not_array", DOCUMENTS[7][1])
    )


def test_flatten_nested_parses_array_and_string_messages_and_isolates_errors(
    tables, documents
):
    pairs_df = write_flattened(
        tables.warehouse, "messages", kv.flatten_nested(documents, "body")
    )
    assert rows(pairs_df) == row_multiset(
        (1, 1, 1, "a", "1"), (1, 1, 2, "b", None), (2, 1, 1, "c", "3")
    )
    quarantined_df = tables.warehouse.screened("messages").quarantined()
    assert rows(quarantined_df, "id", "pos", "problem") == row_multiset(
        (2, 2, "bad_message"), (7, None, "not_json"), (8, None, "not_array")
    )


def test_flatten_recursive_handles_deeply_nested_messages(spark):
    depth = 11
    pairs = [("leaf", "x"), ("message", []), ("message", None)]
    for level in range(depth - 1):
        inner = make_kv_pairs(*pairs)
        pairs = [("message", json.dumps(inner) if level % 4 == 0 else inner)]
    flattened_df = kv.flatten_recursive(
        make_df(spark, "id int, body string", [(1, make_document(*pairs))]), "body"
    )
    prefix = "1." * (depth - 1)
    assert rows(flattened_df) == row_multiset(
        (1, f"{prefix}1", depth, "leaf", "x"), (1, f"{prefix}3", depth, "message", None)
    )


def test_search_is_case_sensitive_and_measures_length_in_characters(documents):
    assert rows(
        kv.search(documents, "body"), "id", "jkey", "value_length"
    ) == row_multiset((1, "X_ANSWER", 9))


def test_validation_counts_duplicates_and_quarantines_invalid_documents(
    tables, documents
):
    output = validate_documents(
        tables.warehouse, "checked", documents.union(documents.where("id = 1")), "body"
    )
    assert rows(
        output.accepted(), "id", "outcome", "pair_qty", "row_qty"
    ) == row_multiset(
        (1, "ok", 2, 2),
        (3, "ok", 3, 1),
        (4, "empty", 0, 1),
        (5, "no_list", None, 1),
        (6, "null", None, 1),
    )
    assert rows(output.quarantined(), "id", "outcome") == row_multiset(
        (2, "bad_message"), (7, "not_json"), (8, "not_array")
    )


def test_pivot_keeps_last_value_even_if_null(spark):
    bodies = [
        (1, make_document(("a", "x"), ("b", 1), ("a", None), ("b", "2"))),
        (2, "broken"),
    ]
    fields = {"a": None, "b": lambda col: col.cast("int")}
    assert rows(
        kv.pivot(make_df(spark, "id int, body string", bodies), "body", fields)
    ) == row_multiset((1, None, 2), (2, None, None))


def test_record_fields_are_cast_independently(spark):
    json_arrays = [
        (1, '[{"n":"7","s":[1, 2]},{"n":7,"x":0},{"n":" 7"},{"n":70000}]'),
        (2, "[1]"),
        (3, "[]"),
        (4, None),
    ]
    records_df = explode_json_records(
        make_df(spark, "id int, list string", json_arrays),
        "list",
        "n smallint, s string",
    )
    assert rows(records_df) == row_multiset(
        (1, 1, 7, "[1,2]", None),
        (1, 2, 7, None, None),
        (1, 3, None, None, None),
        (1, 4, None, None, None),
        (2, None, None, None, "[1]"),
    )


def parse_answer_xml(xml: str) -> tuple:
    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_text(node):
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            return node.data
        return "".join(map(get_text, node.childNodes))

    try:
        root = minidom.parseString(xml).documentElement
    except ExpatError:
        return False, None, None, None, None
    status, score = (
        next(map(get_text, find_children(root, name)), "").strip(" ")
        for name in ("status", "score")
    )
    checks = [
        get_text(check)
        for group in find_children(root, "checks")
        for check in find_children(group, "check")
    ]
    parsed_score = int(score) if re.fullmatch("[0-9]{1,9}", score) else None
    return True, status or None, parsed_score, len(checks), checks.count("fail")


def test_sample_xml_answers_match_dom_parser(spark, any_sample):
    answers = any_sample.rows(f"""
        SELECT request_history_gid, pos, jvalue FROM {shop_sql.DEDUPLICATED_PAIRS}
        WHERE contains(jkey, 'ANSWER') AND starts_with(jvalue, '<')""")
    expected = Counter(
        (request_id, pos, *parse_answer_xml(xml)) for request_id, pos, xml in answers
    )
    assert rows(queries.parse_xml_answers(spark, any_sample.path)) == expected


def test_xml_parsing_tolerates_malformed_input_and_ignores_external_entities(
    spark, tmp_path
):
    (tmp_path / "private").write_text("private")
    # Synthetic test data, including malformed XML and an XML external entity (XXE) payload.
    answers = [
        "<a><status> R&amp;D </status><status>2nd</status><score> 007 </score></a>",
        "<a><checks><check><![CDATA[fail]]></check><x><check>fail</check></x></checks><checks><check/></checks></a>",
        "<a/><b/>",
        "<a>&undefined;</a>",
        f'<!DOCTYPE a [<!ENTITY x SYSTEM "file://{tmp_path}/private">]><a><status>&x;</status></a>',
    ]
    documents_df = make_df(
        spark, "body string", [(make_document(*[("ANSWER", xml) for xml in answers]),)]
    )
    assert rows(kv.extract_xml_answers(documents_df, "body")) == row_multiset(
        (1, True, "R&D", 7, 0, 0),
        (2, True, None, None, 2, 1),
        (3, False, None, None, None, None),
        (4, False, None, None, None, None),
        (5, True, None, None, 0, 0),
    )


@pytest.mark.parametrize("stickiness", [0.3, 0.995])
def test_value_runs_are_merged_across_range_partitions(spark, stickiness):
    rng = random.Random(1)
    start = datetime(2024, 3, 1)
    value = None
    events = []
    for seq_no in range(1500):
        value = value if rng.random() < stickiness else rng.choice(["a", "b", None])
        events.append(
            (
                rng.choice([1, 5, 5, 5, 5, 9]),
                start + timedelta(minutes=seq_no // 3),
                seq_no,
                value,
            )
        )
    expected = Counter()
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for seq_no, (run, end) in enumerate(zip(runs, end_times), 1):
            expected[key, seq_no, run[0][3], run[0][1], end, len(run)] += 1
    events_df = make_df(
        spark, "key int, at timestamp_ntz, id int, value string", events
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": 23,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, partition_conf):
        result_df = compute_value_runs(events_df, "key", ["at", "id"], "value")
    assert (
        rows(result_df, "key", "run_no", "value", "run_start", "run_end", "event_qty")
        == expected
    )


def test_parses_large_numbers_and_flags_documents_exceeding_max_depth(spark):
    def make_nested_json(depth):
        return (
            '{"valueList":[{"key":"[[[","value":'
            + "[" * (depth - 3)
            + "]" * (depth - 3)
            + "}]}"
        )

    # Synthetic test data; the last document is intentionally truncated.
    bodies = [
        make_document(("n", 10**1200)),
        make_nested_json(MAX_DEPTH),
        make_nested_json(MAX_DEPTH + 1),
        make_nested_json(9)[:-1],
    ]
    documents_df = make_df(spark, "id int, body string", enumerate(bodies))
    outcomes = rows(kv.classify_documents(documents_df, "body"), "id", "outcome")
    assert outcomes == row_multiset(
        (0, "ok"), (1, "ok"), (2, "too_deep"), (3, "not_json")
    )
    assert rows(
        kv.flatten(documents_df.where("id = 0"), "body"), "jvalue"
    ) == row_multiset((str(10**1200),))

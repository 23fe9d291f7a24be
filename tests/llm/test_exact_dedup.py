"""Tests for exact deduplication, which narrows candidates by length, prefix and digest."""

import pytest

from keyloom.llm import queries
from keyloom.llm.exact_dedup import ExactDedup
from tests.llm.support import CLUSTER_LIKE_CONF, documents
from tests.support import row_multiset, get_physical_plan, rows, settings

LONG_PREFIX = "same start " * 30_000
VALUES = [
    (1, None),
    (2, ""),
    (3, "Ab"),
    (4, "aB"),
    (5, "Äb"),
    (6, "äb"),
    (7, LONG_PREFIX + "x"),
    (8, LONG_PREFIX + "y"),
    (9, LONG_PREFIX + "X"),
    (10, "twice"),
    (10, "twice"),
    (10, "other"),
    (None, "ab"),
    (None, "no id"),
]


@pytest.mark.parametrize("filter_bits", [1, 26])
def test_groups_edge_case_rows_regardless_of_filter_size(spark, filter_bits):
    dedup = ExactDedup(ignore_ascii_case=True, keep_last=True, filter_bits=filter_bits)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert rows(dedup.groups(documents(spark, VALUES))) == row_multiset(
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 3, False),
            (4, 4, 3, True),
            (None, 4, 3, False),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
            (10, 10, 2, True),
            (10, 10, 2, False),
            (10, 10, 1, True),
            (None, None, 1, True),
        )


def test_drop_duplicates_keeps_first_occurrence_and_all_columns(spark):
    docs_df = documents(spark, VALUES)
    deduped_df = ExactDedup().drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == row_multiset(*set(VALUES) - {(2, "")})


def test_only_duplicate_candidates_are_fully_hashed(spark):
    hashed_df = (
        ExactDedup()
        ._hash_survivors(documents(spark, VALUES), {})
        .where("digest IS NOT NULL")
    )
    assert set(rows(hashed_df, "row.doc_id")) == {(1,), (2,), (7,), (8,), (9,), (10,)}


def test_empty_input(spark):
    assert not rows(ExactDedup().groups(documents(spark, [])))
    assert not rows(ExactDedup().drop_duplicates(documents(spark, [])))


def test_report_plan_has_no_python_udfs(spark, sample):
    plan = get_physical_plan(queries.exact_duplicates(spark, sample.path))
    assert "Python" not in plan and "Arrow" not in plan

"""Tests that shard assignment is balanced, contiguous and deterministic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import CONFLICTING_COLUMN_NAMES, CLUSTER_LIKE_CONF, documents
from tests.support import get_physical_plan, rows, settings

SHARD_ASSIGNMENT_COLUMNS = ("doc_id", "row_number", "shard", "slot")


def assert_shards_balanced_and_contiguous(assignments: Counter, num_shards: int):
    assert assignments == Counter(
        (position % num_shards, position // num_shards)
        for position in range(assignments.total())
    )


@pytest.mark.parametrize("size", [1, 2, 3, 17, 65, 1000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=5)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    actual = list(
        rows(permuted_df.withColumn("back", permutation.backward(F.col("position"))))
    )
    assert sorted(position for _, position, _ in actual) == list(range(size))
    assert all(row_id == restored_id for row_id, _, restored_id in actual)


def test_permutation_supports_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(10**12 - 50, 10**12 + 7).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    actual = list(
        rows(permuted_df.withColumn("back", permutation.backward(F.col("position"))))
    )
    assert all(
        row_id == restored_id and 0 <= position < permutation.size
        for row_id, position, restored_id in actual
    )


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)])
    assignments = rows(assign_shards(docs_df, 7, ["doc_id"]), *SHARD_ASSIGNMENT_COLUMNS)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            rows(
                assign_shards(docs_df.repartition(5), 7, ["doc_id"]),
                *SHARD_ASSIGNMENT_COLUMNS,
            )
            == assignments
        )
    assert all(doc_id == row_number for doc_id, row_number, _, _ in assignments)
    assert (
        sum(
            row_number == slot * 7 + shard for _, row_number, shard, slot in assignments
        )
        < 10
    )
    assert (
        len(
            rows(
                assign_shards(docs_df, 7, ["doc_id"], seed=1), *SHARD_ASSIGNMENT_COLUMNS
            )
            & assignments
        )
        < 10
    )


def test_null_tied_and_duplicate_rows_get_distinct_slots(spark):
    values = [
        (None, None),
        (None, ""),
        (1, "x" * 300_000),
        *[(2, "same")] * 40,
        (2, "other"),
    ]
    docs_df = documents(spark, values).withColumn("shard", F.lit("replaced"))
    with settings(spark, CLUSTER_LIKE_CONF):
        sharded_df = assign_shards(docs_df, 4, ["doc_id"])
        assert_shards_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 4)
    assert rows(sharded_df, "doc_id", "text", *CONFLICTING_COLUMN_NAMES) == rows(
        docs_df, "doc_id", "text", *CONFLICTING_COLUMN_NAMES
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert not rows(assign_shards(documents(spark, []), 3, ["doc_id"]), "shard", "slot")
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0, ["doc_id"])


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, CLUSTER_LIKE_CONF):
        write_shards(assign_shards(spark.range(101), 2, ["id"]), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(51))


def test_sample_corpus_splits_into_forty_shards_without_python_udfs(spark, sample):
    result = queries.shard_documents(spark, sample.path)
    assert_shards_balanced_and_contiguous(rows(result, "shard", "slot"), 40)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)

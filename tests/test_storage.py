"""Tests for versioned tables, the run log and the shared scratch directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keyloom.operators.records import explode_json_records
from keyloom.operators.step_log import get_restart_status
from keyloom.sources import schemas
from keyloom.sources.run_log import RunLog
from keyloom.sources.scratch import ScratchTable, cleanup_scratch, get_checkpoint_dir
from keyloom.sources.versioned import (
    AppendOnlyTable,
    UpsertTable,
    SessionPartitionedTable,
    VersionedTable,
)
from tests.support import row_multiset, make_df, get_physical_plan, rows


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a [b]"), initial=spark.range(1))
    snapshot_df = table.write(table.read().withColumn("id", F.col("id") + 1))
    table.write(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (rows(snapshot_df), rows(table.read())) == (
        row_multiset((1,)),
        row_multiset((2,)),
    )
    assert sorted(Path(path).name for path in table.superseded()) == ["version=1"]


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), spark.range(1).schema)
    table.append(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.append(spark.range(8).where("id < 7 OR raise_error('lost')"))
    with pytest.raises(InterruptedError), table.writing(spark.range(5), patch=True):
        raise InterruptedError
    table.append(spark.range(1, 2))
    assert rows(table.read()) == row_multiset((0,), (1,))


def test_writer_skips_version_claimed_by_concurrent_writer(
    spark, tmp_path, monkeypatch
):
    first_writer, second_writer = (
        AppendOnlyTable(spark, str(tmp_path), spark.range(1).schema) for _ in range(2)
    )
    first_writer.append(spark.range(1))
    monkeypatch.setattr(second_writer.folder, "find", lambda pattern: [])
    second_writer.append(spark.range(1, 2))
    assert (first_writer.live_versions(), rows(first_writer.read())) == (
        ["version=1", "version=2"],
        row_multiset((0,), (1,)),
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.write(make_df(spark, "part string, id int", [])).dtypes == [
        ("part", "string"),
        ("id", "int"),
    ]


def test_session_partitions_are_replaced_independently(spark, tmp_path):
    table = SessionPartitionedTable(spark, str(tmp_path))
    schema = "ssn bigint, value string"
    table.replace_sessions(
        make_df(spark, schema, [(1, "a"), (2, "a"), (2, "b"), (3, "a")])
    )
    table.replace_sessions(make_df(spark, schema, [(2, "c")]), emptied=[3])
    assert rows(table.read()) == row_multiset((1, "a"), (2, "c"))


def test_upsert_keeps_latest_row_across_compaction(spark, tmp_path):
    schema = "key string, at int, value string"
    table = UpsertTable(
        spark,
        str(tmp_path),
        make_df(spark, schema, []).schema,
        ["key"],
        newest_by=["at"],
        max_patches=2,
    )
    for batch in [
        [("a", 2, "x"), (None, 1, "x")],
        [("a", 1, "late")],
        [(None, 1, None)],
        [("a", None, "later")],
    ]:
        table.upsert(make_df(spark, schema, batch))
    assert rows(table.read()) == row_multiset(("a", 2, "x"), (None, 1, None))
    assert len(table.live_versions()) == 2


def test_file_listing_skips_superseded_versions(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    listed_entries = []
    for generation in range(1, 301):
        generation_dir = tmp_path / f"_generation-{generation}"
        first_version = 30 * generation
        generation_dir.mkdir()
        for version in range(first_version, first_version + 30):
            (
                generation_dir
                / f"_{'patch' if version > first_version else 'full'}={version}={version}"
            ).touch()
    table.publish(spark.range(1))
    original_find = table.folder.find
    monkeypatch.setattr(
        table.folder,
        "find",
        lambda pattern: listed_entries.extend(matches := original_find(pattern))
        or matches,
    )
    assert (table.live_versions(), rows(table.read())) == (
        ["version=9030"],
        row_multiset((0,)),
    )
    assert len(listed_entries) < 40


def test_empty_append_creates_no_version_or_files(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), spark.range(1).schema)
    table.append(spark.range(5).where("id < 0"))
    assert (table.version(), list(tmp_path.iterdir())) == (0, [])


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        spark.range(1).schema,
        ["id"],
        bucket_by=["id"],
        max_patches=1,
    )
    table.upsert(spark.range(100))
    table.upsert(spark.range(50, 200))
    matched_df = table.read_among(spark.range(70, 71))
    assert (rows(matched_df), table.read().count()) == (row_multiset((70,)), 200)
    assert re.search(
        r"PartitionFilters: \[[^]]*\(bucket#\d+L = \d+\)\]",
        get_physical_plan(matched_df),
    )


def test_run_is_logged_on_start(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    with log.run("job", "source"):
        assert rows(get_restart_status(log.read()), "needs_restart") == row_multiset(
            (True,)
        )
    assert rows(get_restart_status(log.read()), "needs_restart") == row_multiset(
        (False,)
    )


def test_failed_run_logs_abort_instead_of_finish(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"), environment="test")
    with pytest.raises(KeyError), log.run("job", "parameter") as run:
        with run.step("count", table="t") as step:
            step.ins_qty = 3
        raise KeyError("lost")
    steps_df = log.steps_of(run)
    assert steps_df.schema == make_df(spark, schemas.STEP_LOG_SCHEMA, []).schema
    timed_steps_df = steps_df.where("start_dttm <= end_dttm")
    assert rows(
        timed_steps_df, "step_nm", "step_prm", "ins_qty", "log_tp", "err", "env_nm"
    ) == row_multiset(
        ("start", None, None, 1, None, "test"),
        ("count", '{"table": "t"}', 3, 1, None, "test"),
        ("abort", None, None, 3, "'lost'", "test"),
    )
    parsed_steps_df = explode_json_records(
        make_df(spark, "log string", [(run.to_json(),)]), "log", "step int, ins_qty int"
    )
    assert rows(parsed_steps_df, "step", "ins_qty") == row_multiset((1, 3), (2, None))


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with ScratchTable(spark.range(3), total=F.sum("id")) as table:
        assert table.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert (table.metrics, table.rows.count()) == ({"total": 3}, 3)
    assert not table.exists()


def test_cleanup_scratch_preserves_directories_of_other_processes(spark):
    table = ScratchTable(spark.range(1))
    other_process_dir = Path(get_checkpoint_dir(spark), "keyloom-of-another-process")
    other_process_dir.mkdir()
    cleanup_scratch(spark)
    assert other_process_dir.exists() and not table.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

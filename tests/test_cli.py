"""Tests for the command-line interface."""

import json

import pytest

from keyloom import cli
from keyloom.queries import (
    documents_sql,
    history_sql,
    hub_checks_sql,
    shop,
    streams_sql,
)
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.history import ObservedHistory


@pytest.fixture
def run(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(
        [*args, "--data", sample.path, "--state", str(tmp_path)]
    )


def test_second_load_reports_no_new_keys(run, capsys):
    insert_counts = []
    for command in (["load-hubs", "stg_crm.persons"], ["load-sources", "201"]):
        assert run(*command, "--day", "2024-03-10") == 0
        insert_counts.append(
            sum(step.get("ins_qty", 0) for step in json.loads(capsys.readouterr().out))
        )
    assert insert_counts[0] > insert_counts[1] == 0


def test_rejected_command_reports_error_and_exit_code(run, capsys):
    assert run("sync-mappings", "--scope", "no_dot") == 1
    assert "schema.table" in capsys.readouterr().err


def test_unknown_table_is_reported_without_traceback(run, capsys):
    assert run("stream-documents", "pairs", "no_such_table", "--id", "id") == 1
    assert "no_such_table" in capsys.readouterr().err


def test_merge_history_accepts_custom_dimension(spark, sample, tmp_path, run):
    column_args = f"--keys person_id --tracked {','.join(shop.PERSON_DIMENSION.tracked)} --order row_no --flag apply_f".split()
    assert (
        run(
            "merge-history",
            "person_hist",
            shop.PERSONS,
            *column_args,
            "--day",
            "2024-03-10",
        )
        == 0
    )
    merged_df = (
        Warehouse(spark, sample.path, str(tmp_path)).history("person_hist").read()
    )
    sample.assert_same(shop.with_text_dates(merged_df), history_sql.SCD2_MERGE)


def test_merge_history_creates_table_and_rejects_backdated_merge(run, capsys):
    merge_args = [
        "merge-history",
        "ages",
        shop.PERSONS,
        "--keys",
        "person_id",
        "--tracked",
        "age",
        "--order",
        "row_no",
    ]
    assert run(*merge_args, "--day", "2024-03-10") == 0
    assert run(*merge_args, "--day", "2024-03-09", "--refuse-backdated") == 1
    assert "start after 2024-03-09" in capsys.readouterr().err


def test_repairs_hubs_and_loads_links(run, capsys):
    assert run("repair-hubs") == 0
    assert json.loads(capsys.readouterr().out)[0]["upd_qty"] > 0
    link_endpoints = ["product:gk_sku:rdv.h_pr:102", "person:gk_person_id:rdv.h_pe:201"]
    assert run("load-link", "rdv.l_pr_pe", "sdv_shop.order_lines", *link_endpoints) == 0
    assert json.loads(capsys.readouterr().out)[0]["ins_qty"] > 0


def test_flattens_documents_and_reports_row_counts(
    spark, sample, tmp_path, run, capsys
):
    assert (
        run("flatten-documents", "pairs", "request_history", "--nested", "message") == 0
    )
    step = json.loads(capsys.readouterr().out)[0]
    output = Warehouse(spark, sample.path, str(tmp_path)).screened("pairs")
    assert (step["ins_qty"], step["rej_qty"]) == (
        output.accepted().count(),
        output.quarantined().count(),
    )
    sample.assert_same(
        output.accepted().drop("req_dttm", "problem", "rejected_text"),
        documents_sql.FLATTEN_NESTED_KV,
    )
    assert (
        run("flatten-documents", "pairs", "request_history", "--column", "req_dttm")
        == 1
    )


def test_stream_history_accepts_custom_dimension(spark, sample, tmp_path, run):
    column_args = f"--keys person_id --tracked {','.join(shop.PERSON_DIMENSION.tracked)} --order row_no --dated-by act_dt".split()
    assert run("stream-history", "persons", shop.PERSONS, *column_args) == 0
    warehouse = Warehouse(spark, sample.path, str(tmp_path))
    history = ObservedHistory(
        warehouse,
        "persons",
        warehouse.catalog.stream(shop.PERSONS),
        shop.PERSON_DIMENSION,
        "act_dt",
    )
    sample.assert_same(
        shop.with_text_dates(history.versions()), streams_sql.STREAM_SCD2
    )


def test_lists_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert "hub_split_keys            Business keys" in capsys.readouterr().out


@pytest.mark.usefixtures("run")
def test_writes_query_result_to_output_directory(spark, sample, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "hub_split_keys",
                "--data",
                sample.path,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    sample.assert_same(
        spark.read.parquet(str(tmp_path / "out")), hub_checks_sql.HUB_SPLIT_KEYS
    )

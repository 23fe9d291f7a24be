"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from keyloom.operators import hub_audit, kv
from keyloom.operators.history import point_in_time_join
from keyloom.operators.relational import null_safe_join
from keyloom.operators.sessions import select_latest_session, summarize_sessions
from keyloom.plans.routes import parse_routes
from keyloom.queries import hub_checks, hub_loads, shop
from keyloom.sources.hub_store import HubStore
from keyloom.sources.versioned import SessionPartitionedTable
from tests.support import row_multiset, get_physical_plan, rows, settings

# Scale the thresholds down so that Spark treats the test tables as large.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture
def lines(spark, sample):
    return shop.table(spark, sample.path, shop.ORDER_LINES)


@pytest.fixture
def hot_lines(spark):
    """Return skewed order lines in which a third of the rows share one buyer."""
    buyer_expr = "if(id % 3 = 0, 0, id) AS person_id"
    return spark.range(0, 90_000, 1, 12).selectExpr(
        buyer_expr, "md5(string(id)) AS gk_person_id", "current_date() AS day"
    )


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def test_load_scans_each_table_once_and_rebalances_only_new_keys(
    spark, sample, monkeypatch
):
    plans, original_append = [], HubStore.append

    def capture_plan_and_append(store, new_keys_df, *conditions):
        plans.append(get_executed_plan(new_keys_df))
        original_append(store, new_keys_df, *conditions)

    monkeypatch.setattr(HubStore, "append", capture_plan_and_append)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        hub_loads.load_hubs(spark, sample.path)
    (plan,) = plans
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)
    assert re.search(
        r"REBALANCE_PARTITIONS_BY_COL.*\n.*Project.*\n.*Filter .*is_new", plan
    )
    assert "EqualTo(ssn,30)" in plan and "note" not in plan


def test_metadata_driven_load_stays_within_spark_job_limit(spark, sample):
    spark.sparkContext.setJobGroup("counted load", "")
    hub_loads.load_hubs(spark, sample.path)
    spark.sparkContext.setJobGroup("", "")
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted load")) <= 19
    )


def test_load_prunes_session_and_hub_partitions(spark, sample, lines, tmp_path):
    staging_table = SessionPartitionedTable(spark, str(tmp_path / "lines"))
    store = HubStore(spark, str(tmp_path / "hubs"))
    staging_table.replace_sessions(lines.where("ssn > 27"))
    store.append(shop.table(spark, sample.path, "hub_keys"))
    assert re.search(
        r"PartitionFilters: \[.*ssn#\d+L = 30",
        get_physical_plan(select_latest_session(staging_table.read())),
    )
    assert all(
        "src_stm_id=201" in file for file in store.read([shop.PERSON_HUB]).inputFiles()
    )


def test_join_to_aggregate_uses_skew_join(spark, hot_lines):
    totals_df = hot_lines.groupBy("person_id").count()
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(
            null_safe_join(hot_lines, totals_df, ["person_id"])
        )


def test_hub_and_history_lookups_use_skew_join(spark, hot_lines):
    persons_df = spark.range(90_000)
    hub_df = persons_df.selectExpr(
        "'rdv.h_pe' hub_nm",
        "201L src_stm_id",
        "string(id) bk",
        "'g' gk",
        "now() upd_dttm",
    )
    history_df = persons_df.selectExpr(
        "id person_id", "date(NULL) eff_dt", "date(NULL) end_dt", "'a' segment"
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(
            hub_audit.attach_hub_keys(hot_lines, shop.BUYER_FEED, hub_df)
        )
        assert "skew=true" in get_executed_plan(
            point_in_time_join(hot_lines, history_df, ["person_id"], "day", ["segment"])
        )


def test_repair_shuffles_hubs_only_by_gk_by_bk_and_for_write(
    spark, sample, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, LARGE_INPUT_CONF):
        hub_checks.repair_hub_keys(spark, sample.path)
    assert re.findall(r"Exchange \w+\((\w+)", "".join(plans)) == [
        "gk",
        "bk",
        "src_stm_id",
    ]


def test_hub_split_keys_uses_one_shuffle_and_one_sort(spark, sample):
    plan = get_physical_plan(hub_checks.hub_split_keys(spark, sample.path))
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)


def test_find_split_keys_distributes_hot_business_key_across_partitions(hot_lines):
    key_exprs = "string(person_id) bk", "gk_person_id gk"
    split_keys_df = hub_audit.find_split_keys(
        hot_lines.selectExpr(
            "'rdv.h_pe' hub_nm", "201L src_stm_id", *key_exprs, "day upd_dttm"
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(bk#[^)]* gk#", get_physical_plan(split_keys_df)
    )
    assert rows(split_keys_df, "bk", "gk_qty") == row_multiset(("0", 30_000))


def test_session_summary_does_not_shuffle_full_rows(spark, lines):
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.debug.maxToStringFields": 100}
    ):
        plan = get_physical_plan(
            summarize_sessions(lines, "order_id", "gk_pk", ["sku"])
        )
    shuffle_nodes = "".join(re.findall(r"(?:Exchange|Aggregate).*", plan))
    assert "order_id" in shuffle_nodes and "gk_store_cd" in plan
    assert not re.search(r"gk_store_cd#\d", shuffle_nodes)


def test_route_lists_are_deduplicated_before_parsing(spark, sample):
    route_lists_df = (
        shop.table(spark, sample.path, "prm_s2t_rdv").select("ref_to_stg").distinct()
    )
    after_shuffle, _, before_shuffle = get_physical_plan(
        parse_routes(route_lists_df)
    ).partition("Exchange")
    assert "_records" in after_shuffle
    assert "_records" not in before_shuffle and "from_json" not in before_shuffle


@pytest.mark.parametrize("operator", [kv.flatten, kv.search])
def test_documents_are_flattened_in_scan_stage_without_python_udfs(
    spark, sample, operator
):
    requests_df = shop.table(spark, sample.path, "request_history")
    plan = get_physical_plan(
        operator(requests_df, "properties").select("jkey", F.length("jvalue"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<properties:string>" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1

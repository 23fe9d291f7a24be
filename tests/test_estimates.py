"""Tests that compare sketch estimates with exact counts and evaluate models on holdout data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keyloom.operators import baselines, sketches, step_log
from keyloom.queries import hub_checks, logs, staging
from keyloom.queries import shop_sql as sql
from keyloom.sources import schemas
from tests.support import make_df, rows

ORDER_LINES_TABLE = "sdv_shop_order_lines"
DURATION_SECONDS_SQL = "datediff('microsecond', start_dttm, end_dttm) / 1e6"
HOLDOUT_PREDICATE = "start_dttm >= '2024-03-01'"


def assert_distinct_estimates(estimates_df, keys):
    """Check distinct-count estimates against ``keys``, the exact row counts by (session, column, key)."""
    key_counts = defaultdict(Counter)
    for (session, column, key), count in keys.items():
        key_counts[session, column][key] += count
    actual = estimates_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(key_counts.keys())
    for session, column, session_keys, total_keys, row_count in actual:
        cumulative_keys = set().union(
            *[
                key_counts[group]
                for group in key_counts
                if group[1] == column and group[0] <= session
            ]
        )
        assert session_keys == pytest.approx(
            len(key_counts[session, column]), rel=0.05, abs=2
        )
        assert total_keys == pytest.approx(len(cumulative_keys), rel=0.05, abs=2)
        assert row_count == key_counts[session, column].total()


def assert_hot_keys(estimates_df, keys, row_count):
    """Check hot-key estimates against ``keys``, the exact row counts by (column, key)."""
    estimated_counts = {
        (column, key): estimate for column, key, estimate in rows(estimates_df)
    }
    assert {
        key for key, count in keys.items() if count >= 0.01 * row_count
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert keys[key] >= 0.005 * row_count
        assert abs(estimate - keys[key]) <= 0.005 * row_count


def build_keys_sql(columns, *extra_columns):
    return sql.each(
        columns,
        f"SELECT {', '.join(extra_columns)} '{{0}}', {sql.business_key('{0}')} FROM {ORDER_LINES_TABLE}",
        " UNION ALL ",
    )


def test_approx_distinct_keys_on_sample_data(spark, any_sample):
    keys = any_sample.rows(build_keys_sql("person_id, sku, doc_ref", "ssn,"))
    assert_distinct_estimates(
        staging.approx_distinct_keys(spark, any_sample.path), keys
    )


def test_approx_hot_keys_on_sample_data(spark, any_sample):
    keys = any_sample.rows(build_keys_sql("person_id, sku, doc_ref, store_cd"))
    assert_hot_keys(
        staging.approx_hot_keys(spark, any_sample.path), keys, keys.total() / 4
    )


def test_sketches_merge_across_partitions_with_many_rare_keys(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 1 THEN '' WHEN id < 5000 THEN 'early'
                  WHEN id % 200 = 2 THEN 'lukewarm' ELSE CAST(id AS string) END AS key"""
    df = spark.range(0, 300_000, 1, 13).selectExpr("id % 2 AS ssn", key_expr)
    keys_df = df.selectExpr("ssn", "'key'", "coalesce(key, '-1')")
    assert_distinct_estimates(
        sketches.estimate_distinct_keys(df, ["key"]), rows(keys_df)
    )
    assert_hot_keys(
        sketches.find_hot_keys(df, ["key"]), rows(keys_df.drop("ssn")), 300_000
    )


def test_hub_bloom_filter_never_flags_existing_keys_as_new(spark, any_sample):
    candidates_sql = sql.offers(ORDER_LINES_TABLE, sql.LINES)
    missing_keys = set(
        any_sample.rows(f"SELECT bk, gk FROM ({sql.absent_from_hubs(candidates_sql)})")
    )
    probe_results = rows(hub_checks.approx_new_keys(spark, any_sample.path))
    assert Counter(row[:2] for row in probe_results.elements()) == any_sample.rows(
        f"SELECT DISTINCT bk, gk FROM ({candidates_sql})"
    )
    new_keys = {(bk, gk) for bk, gk, is_new in probe_results if is_new}
    assert new_keys <= missing_keys
    assert len(new_keys) >= 0.97 * len(missing_keys)


def test_bloom_filter_supports_empty_input_and_incremental_updates(spark):
    keys_df = spark.range(4000).selectExpr(
        "CAST(id AS string) AS bk", "if(id % 2 = 0, NULL, 'g') AS gk", "id"
    )
    empty_filter = sketches.build_bloom_filter(keys_df.where("false"), 0)
    assert rows(sketches.probe_bloom_filter(keys_df, empty_filter), "surely_new") == {
        (True,): 4000
    }
    bloom_filter = sketches.extend_bloom_filter(
        sketches.build_bloom_filter(keys_df.where("id < 1000"), 2000),
        keys_df.where("id < 2000"),
    )
    probe_results = rows(
        sketches.probe_bloom_filter(keys_df, bloom_filter).select(
            F.col("id") < 2000, "surely_new"
        )
    )
    assert probe_results[True, False] == 2000
    assert probe_results[False, True] > 1980


def test_duration_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_sample
):
    groups = any_sample.records(f"""
        SELECT job_nm, step_nm, list_sort(list({DURATION_SECONDS_SQL})) AS durations
        FROM log_dwh WHERE end_dttm >= start_dttm GROUP BY ALL""")
    stats_by_step = {
        row[:2]: row[2:]
        for row in logs.step_duration_quantiles(spark, any_sample.path).collect()
    }
    assert len(stats_by_step) == len(groups)
    for group in groups:
        durations, (count, *quantiles) = (
            group["durations"],
            stats_by_step[group["job_nm"], group["step_nm"]],
        )
        assert count == len(durations)
        for prob, value in zip([0.5, 0.95, 0.99], quantiles):
            assert (
                value
                in durations[
                    max(math.floor((prob - 0.01) * count) - 1, 0) : math.ceil(
                        (prob + 0.01) * count
                    )
                ]
            )


def test_duration_model_outperforms_median_baseline_on_holdout(spark, sample):
    steps_sql = f"SELECT log_id, {DURATION_SECONDS_SQL} FROM log_dwh WHERE end_dttm > start_dttm"
    baseline = statistics.median(
        actual for _, actual in sample.rows(f"{steps_sql} AND NOT {HOLDOUT_PREDICATE}")
    )
    predictions = logs.step_duration_model(spark, sample.path).collect()
    assert Counter(row[:2] for row in predictions) == sample.rows(
        f"{steps_sql} AND {HOLDOUT_PREDICATE}"
    )
    error = statistics.median(
        abs(row.actual_s - row.predicted_s) for row in predictions
    )
    assert error <= 0.6 * statistics.median(
        abs(row.actual_s - baseline) for row in predictions
    )
    assert all(
        row.is_slow == (row.actual_s > 3 * row.predicted_s) for row in predictions
    )


def test_volume_model_outperforms_median_baseline_on_holdout(spark, sample):
    steps_sql = "SELECT log_id, ins_qty FROM log_dwh WHERE ins_qty > 0"
    baseline = statistics.median(
        count for _, count in sample.rows(f"{steps_sql} AND NOT {HOLDOUT_PREDICATE}")
    )
    predictions = logs.load_volume_model(spark, sample.path).collect()
    assert Counter(row[:2] for row in predictions) == sample.rows(
        f"{steps_sql} AND {HOLDOUT_PREDICATE}"
    )
    error = statistics.median(
        abs(math.log(row.ins_qty / row.expected_qty)) for row in predictions
    )
    assert error <= 0.7 * statistics.median(
        abs(math.log(row.ins_qty / baseline)) for row in predictions
    )
    assert all(
        row.is_unusual == (max(row[1:3]) > 5 * min(row[1:3])) for row in predictions
    )


def test_model_ignores_outliers_and_backs_off_for_unseen_features(spark):
    model = baselines.BackoffMedian("y", (("a", "b"), ("a",)), min_rows=3)
    training_rows = (
        [("x", "p", 10.0)] * 3
        + [("x", "p", 1e9)]
        + [("x", None, 100.0)] * 5
        + [(None, "q", 1.0)] * 10
    )
    fitted_df = model.fit(make_df(spark, "a string, b string, y double", training_rows))
    features_df = make_df(
        spark,
        "a string, b string",
        [("x", "p"), ("x", None), ("x", "unseen"), ("unseen", None)],
    )
    estimates = {
        row[:2]: row.estimate for row in model.predict(features_df, fitted_df).collect()
    }
    expected = {
        ("x", "p"): 10,
        ("x", None): 100,
        ("x", "unseen"): 100,
        ("unseen", None): 1,
    }
    assert estimates == pytest.approx(expected, rel=0.01)
    assert not rows(model.predict(features_df, fitted_df.where("false")))


def test_durations_and_hourly_totals_ignore_dst_gap(spark):
    start = datetime(2024, 3, 10, 2, 30)
    log_df = make_df(
        spark,
        schemas.STEP_LOG_SCHEMA,
        [{"start_dttm": start, "end_dttm": start + timedelta(hours=1, seconds=0.25)}],
    )
    assert list(rows(log_df.select(step_log.duration_seconds()))) == [(3600.25,)]
    assert list(rows(step_log.hourly_totals(log_df), "hour_dttm")) == [
        (datetime(2024, 3, 10, 2),)
    ]

"""Reports on the step log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.dates import truncate_to_hour, seconds_between
from keyloom.functions.logic import all_not_null
from keyloom.operators.records import explode_json_records
from keyloom.operators.relational import latest_per_key, null_safe_join
from keyloom.sources.run_log import ERROR, FINISH, WARNING

_COUNT_COLUMNS = ("ins_qty", "upd_qty", "del_qty", "rej_qty")
_NESTED_STEP_SCHEMA = (
    "step int, descr string, log_tp smallint, ins_qty bigint, err string"
)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def duration_seconds() -> Column:
    """Return a step's duration in seconds."""
    return seconds_between(F.col("start_dttm"), F.col("end_dttm"))


def inner_steps(log: DataFrame) -> DataFrame:
    """Extract nested steps from the JSON logs returned by called routines; see ``explode_json_records``."""
    json_logs = log.where("ret_json <> ''").select("log_id", "ret_json")
    return explode_json_records(json_logs, "ret_json", _NESTED_STEP_SCHEMA)


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return each run's time range, totals and ``outcome``, using the latest log entry per step."""
    time_columns = ("start_dttm", "end_dttm")
    steps = log.where("job_id IS NOT NULL").select(
        "job_id",
        "step_id",
        "log_id",
        "job_nm",
        "job_prm",
        "step_nm",
        "log_tp",
        *time_columns,
        *_COUNT_COLUMNS,
    )
    outcome = (
        F.when(_has_log_type(ERROR), "failed")
        .when(~_has_finished(), "unfinished")
        .when(_has_log_type(WARNING), "warning")
        .otherwise("ok")
    )
    return (
        latest_per_key(steps, ["job_id", "step_id"], ["log_id"])
        .groupBy("job_id")
        .agg(
            F.max_by("job_nm", "log_id").alias("job_nm"),
            F.max_by("job_prm", "log_id").alias("job_prm"),
            F.count("*").alias("step_qty"),
            F.min("start_dttm").alias("start_dttm"),
            F.max("end_dttm").alias("end_dttm"),
            *map(_sum_or_zero, _COUNT_COLUMNS),
            outcome.alias("outcome"),
        )
    )


def get_restart_status(log: DataFrame) -> DataFrame:
    """Return the last run, last success and number of subsequent failures for each job and parameter."""
    job_keys = ["job_nm", "job_prm"]
    runs = (
        log.where(all_not_null(*job_keys, "job_id"))
        .groupBy(*job_keys, "job_id")
        .agg(
            F.min("start_dttm").alias("start"),
            (_has_finished() & ~_has_log_type(ERROR)).alias("ok"),
        )
        .where("start IS NOT NULL")
        .select(*job_keys, F.struct("start", "job_id").alias("run"), "ok")
    )
    last_successes = runs.groupBy(*job_keys).agg(
        F.max(F.when(F.col("ok"), F.col("run"))).alias("success")
    )
    failures_since_success = F.count_if(
        F.expr("NOT ok AND (success IS NULL OR run > success)")
    )
    return (
        null_safe_join(runs, last_successes, job_keys)
        .groupBy(*job_keys)
        .agg(
            F.max("run")["job_id"].alias("last_job_id"),
            F.max("success.start").alias("last_success_dttm"),
            failures_since_success.alias("failed_qty"),
            (failures_since_success > 0).alias("needs_restart"),
        )
    )


def compute_duration_quantiles(log: DataFrame) -> DataFrame:
    """Compute the execution count and approximate p50, p95 and p99 durations in seconds per job and step."""
    quantiles = F.percentile_approx(
        duration_seconds(), [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name)
        for index, name in enumerate(["p50_s", "p95_s", "p99_s"])
    ]
    valid_steps = log.where("end_dttm >= start_dttm")
    return valid_steps.groupBy("job_nm", "step_nm").agg(
        F.count("*").alias("step_qty"), *quantile_columns
    )


def hourly_totals(log: DataFrame) -> DataFrame:
    """Count steps, warnings, errors and inserted rows per clock hour and job. Supports streaming input."""
    return (
        log.where("start_dttm IS NOT NULL")
        .groupBy(truncate_to_hour(F.col("start_dttm")).alias("hour_dttm"), "job_nm")
        .agg(
            F.count("*").alias("step_qty"),
            F.count_if(F.col("log_tp") == WARNING).alias("warning_qty"),
            F.count_if(F.col("log_tp") == ERROR).alias("error_qty"),
            _sum_or_zero("ins_qty"),
        )
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _has_log_type(log_type: int) -> Column:
    return F.count_if(F.col("log_tp") == log_type) > 0


def _has_finished() -> Column:
    return F.count_if((F.col("step_nm") == FINISH) & F.isnotnull("end_dttm")) > 0

"""Reports and models built from the warehouse's step log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.dates import timestamp_ntz_literal
from keyloom.jobs.documents import write_flattened
from keyloom.operators import baselines, step_log
from keyloom.queries.shop import fresh_warehouse, table

_LOG = "log_dwh"
_TRAINING_ENDS = datetime(2024, 3, 1)


def flatten_run_log(spark: SparkSession, data_path: str) -> DataFrame:
    """Flatten and write the steps in the JSON logs returned by routines, quarantining malformed logs."""
    warehouse = fresh_warehouse(spark, data_path)
    return write_flattened(
        warehouse, "inner_steps", step_log.inner_steps(warehouse.catalog.table(_LOG))
    )


def job_run_summary(spark: SparkSession, data_path: str) -> DataFrame:
    """Return one audit row per job run."""
    return step_log.summarize_runs(table(spark, data_path, _LOG))


def load_restart_status(spark: SparkSession, data_path: str) -> DataFrame:
    """Report whether each load needs a restart and when it last succeeded."""
    return step_log.get_restart_status(table(spark, data_path, _LOG))


def step_duration_quantiles(spark: SparkSession, data_path: str) -> DataFrame:
    """Compute duration quantiles for each load step."""
    return step_log.compute_duration_quantiles(table(spark, data_path, _LOG))


def step_duration_model(spark: SparkSession, data_path: str) -> DataFrame:
    """Fit and save a step duration baseline on logs through February, then flag later slow steps."""
    training_df, scoring_df = _split_log(spark, data_path)
    model = baselines.DURATION_MODEL.fit(baselines.get_timed_steps(training_df))
    saved_model = (
        fresh_warehouse(spark, data_path).versioned("duration_model").write(model)
    )
    return baselines.flag_slow_steps(scoring_df, saved_model)


def load_volume_model(spark: SparkSession, data_path: str) -> DataFrame:
    """Fit and save an insert volume baseline on logs through February, then flag later anomalies."""
    training_df, scoring_df = _split_log(spark, data_path)
    model = baselines.VOLUME_MODEL.fit(baselines.get_insert_steps(training_df))
    saved_model = (
        fresh_warehouse(spark, data_path).versioned("volume_model").write(model)
    )
    return baselines.flag_volume_anomalies(scoring_df, saved_model)


def _split_log(spark: SparkSession, data_path: str) -> tuple[DataFrame, DataFrame]:
    log_df = table(spark, data_path, _LOG)
    is_training = F.col("start_dttm") < timestamp_ntz_literal(_TRAINING_ENDS)
    return log_df.where(is_training), log_df.where(~is_training)

"""Duration and volume baselines for load steps, fitted on the step log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.relational import null_safe_join
from keyloom.operators.step_log import duration_seconds

SLOW_FACTOR = 3
VOLUME_ANOMALY_FACTOR = 5

# Target values are bucketed into log-scale histogram bins, each one percent wide.
_BINS_PER_LOG_UNIT = 100


@dataclass(frozen=True)
class BackoffMedian:
    """Predicts a positive ``target`` as its median among the most similar training rows.

    ``levels`` lists feature sets from most to least specific. Prediction uses the first level with
    at least ``min_rows`` matching training rows and falls back to the global median. The median is
    robust to outliers, and is computed from integer histogram counts so that it does not depend on
    input partitioning.
    """

    target: str
    levels: tuple[tuple[str, ...], ...]
    min_rows: int

    def fit(self, df: DataFrame) -> DataFrame:
        """Return the fitted model as a table of ``cell`` (feature values as JSON), ``row_qty`` and ``estimate``."""
        bins = F.round(F.ln(self.target) * _BINS_PER_LOG_UNIT).alias("bin")
        histograms = (
            df.groupBy(*self._features(), bins)
            .count()
            .withColumn("cell", F.explode(self._cells()))
            .groupBy("cell", "bin")
            .agg(F.sum("count").alias("count"))
        )
        cell_window = Window.partitionBy("cell")
        upper_half = (
            histograms.withColumn("row_qty", F.sum("count").over(cell_window))
            .withColumn("so_far", F.sum("count").over(cell_window.orderBy("bin")))
            .where(
                f"2 * so_far >= row_qty AND (row_qty >= {self.min_rows} OR cell = '{{}}')"
            )
        )
        median = F.exp(F.min("bin") / _BINS_PER_LOG_UNIT)
        return upper_half.groupBy("cell", "row_qty").agg(median.alias("estimate"))

    def predict(self, df: DataFrame, model: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Return no rows if the model was fitted on empty input."""
        features = self._features()
        estimates = (
            df.select(*features)
            .distinct()
            .select(*features, F.posexplode(self._cells()).alias("level", "cell"))
            .join(model, "cell")
            .groupBy(*features)
            .agg(F.min_by("estimate", "level").alias("estimate"))
        )
        return null_safe_join(df, estimates, features, "inner")

    def _features(self) -> list[str]:
        return sorted({name for level in self.levels for name in level})

    def _cells(self) -> Column:
        cells = [
            F.to_json(F.struct(*level), {"ignoreNullFields": "false"})
            for level in self.levels
        ]
        return F.array(*cells, F.lit("{}"))


DURATION_MODEL = BackoffMedian(
    "actual_s",
    (
        ("job_nm", "step_nm", "size_fine"),
        ("job_nm", "step_nm", "size_coarse"),
        ("size_coarse", "step_nm"),
        ("job_nm", "step_nm"),
        ("size_coarse",),
    ),
    min_rows=5,
)

VOLUME_MODEL = BackoffMedian(
    "ins_qty",
    (
        ("job_nm", "job_prm", "step_nm"),
        ("job_nm", "job_prm"),
        ("job_prm",),
        ("job_nm", "step_nm"),
    ),
    min_rows=3,
)


def get_timed_steps(log: DataFrame) -> DataFrame:
    """Return steps with a positive duration, adding the target and features of ``DURATION_MODEL``."""
    log2_size = F.when(F.col("ins_qty") >= 0, F.log2(F.col("ins_qty") + 1.0))
    size_bins = {
        "size_fine": F.floor(log2_size * 2),
        "size_coarse": F.floor(log2_size / 2),
    }
    return log.where("end_dttm > start_dttm").withColumns(
        {"actual_s": duration_seconds(), **size_bins}
    )


def get_insert_steps(log: DataFrame) -> DataFrame:
    """Return steps that inserted rows, as input for ``VOLUME_MODEL``."""
    return log.where("start_dttm IS NOT NULL AND ins_qty > 0")


def flag_slow_steps(log: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``actual_s``, ``predicted_s`` and an ``is_slow`` flag for each timed step."""
    return DURATION_MODEL.predict(get_timed_steps(log), model).selectExpr(
        "log_id",
        "actual_s",
        "estimate AS predicted_s",
        f"actual_s > {SLOW_FACTOR} * estimate AS is_slow",
    )


def flag_volume_anomalies(log: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``ins_qty``, ``expected_qty`` and ``is_unusual`` (too high or too low) for each insert step."""
    too_many = f"ins_qty > {VOLUME_ANOMALY_FACTOR} * estimate"
    too_few = f"estimate > {VOLUME_ANOMALY_FACTOR}D * ins_qty"
    return VOLUME_MODEL.predict(get_insert_steps(log), model).selectExpr(
        "log_id",
        "ins_qty",
        "estimate AS expected_qty",
        f"{too_many} OR {too_few} AS is_unusual",
    )

"""Find runs of consecutive equal values in each key's events (gaps and islands), tolerating skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.relational import null_safe_join, union_all
from keyloom.sources.scratch import materialize


def compute_value_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per maximal run of a key's events with equal ``value_column``, using null-safe equality.

    ``order_by`` must uniquely order a key's events, and its first column is the event time. The result has
    a 1-based ``run_no``, ``run_start``, ``run_end`` (the next run's start, or null) and ``event_qty``.

    A window per key would sort a hot key in a single task. Instead, the events are evenly
    range-partitioned and runs are computed within each range. Only the first and last run of each
    range are then shuffled by key to be merged and numbered.
    """
    partial_runs = materialize(
        _compute_partial_runs(events, key, order_by, value_column)
    )
    is_boundary = F.expr("_piece_no = 1 OR _is_final")
    boundary_runs = _number_boundary_runs(
        partial_runs.where(is_boundary), key, value_column
    )
    merged_runs = boundary_runs.groupBy(key, "run_no", value_column).agg(
        F.min_by("run_start", "_range").alias("run_start"),
        F.max_by("run_end", "_range").alias("run_end"),
        F.sum("event_qty").alias("event_qty"),
    )
    # Only the first key in a range can have runs in earlier ranges, so this has at most one row per range.
    run_offsets = boundary_runs.where("_piece_no = 1 AND run_no > 1").select(
        key, "_range", "run_no"
    )
    interior_runs = null_safe_join(
        partial_runs.where(~is_boundary), F.broadcast(run_offsets), [key, "_range"]
    )
    interior_runs = interior_runs.withColumn(
        "run_no", F.expr("coalesce(run_no, 1) + _piece_no - 1")
    )
    return union_all(merged_runs, interior_runs.select(*merged_runs.columns))


def _compute_partial_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    partitioned_df = events.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    range_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    unbounded_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = partitioned_df.withColumns(
        {
            "_event_no": F.row_number().over(range_window),
            "_past_end": F.count("*").over(unbounded_window) + 1,
            "_repeats": F.col(value_column).eqNullSafe(
                F.lag(value_column).over(range_window)
            ),
        }
    )
    next_start = F.lead("_event_no").over(range_window)
    return numbered_df.where("_event_no = 1 OR NOT _repeats").select(
        key,
        value_column,
        "_range",
        F.row_number().over(range_window).alias("_piece_no"),
        next_start.isNull().alias("_is_final"),
        F.col(order_by[0]).alias("run_start"),
        F.lead(order_by[0]).over(range_window).alias("run_end"),
        (F.coalesce(next_start, "_past_end") - F.col("_event_no")).alias("event_qty"),
    )


def _number_boundary_runs(
    boundary_runs: DataFrame, key: str, value_column: str
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy("_range", "_piece_no")
    has_previous = F.lag("_range").over(key_window).isNotNull()
    is_continuation = has_previous & F.col(value_column).eqNullSafe(
        F.lag(value_column).over(key_window)
    )
    run_increment = F.when(F.expr("_piece_no > 1"), F.expr("_piece_no - 1")).when(
        is_continuation, 0
    )
    run_end = F.when(F.col("_is_final"), F.lead("run_start").over(key_window))
    increments_df = boundary_runs.withColumns(
        {
            "_runs_begun": run_increment.otherwise(1),
            "run_end": run_end.otherwise(F.col("run_end")),
        }
    )
    return increments_df.withColumn("run_no", F.sum("_runs_begun").over(key_window))

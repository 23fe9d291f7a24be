"""Query, build and validate effective-dated (SCD Type 2) history.

A version is valid from ``eff_dt`` to ``end_dt``, inclusive. Rows are reduced to one per key and day
(or session) before any window function runs, so window partition size is bounded by the date range
regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.dates import (
    MIN_EFFECTIVE_DATE,
    OPEN_END_DATE,
    day_literal,
    is_valid_on,
)
from keyloom.functions.keys import composite_key, hash_diff
from keyloom.functions.logic import all_not_null, nulls_last_fields
from keyloom.operators.relational import latest_per_key, null_safe_join, union_all
from keyloom.sources.parquet import create_local_dataframe

# Day numbers start well before year 1 so that they are never negative.
_DAY_ZERO, _LAST_DAY = -(2**20), 2**31 - 1


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions valid on the given date."""
    return history.where(is_valid_on(as_of_date))


def as_of_days(history: DataFrame, as_of_dates: Iterable[date]) -> DataFrame:
    """Return the versions valid on each given date (``as_of_dt``) in a single scan."""
    exploded_dates = F.explode(F.array(*map(day_literal, as_of_dates))).alias(
        "as_of_dt"
    )
    return history.select(exploded_dates, "*").where(is_valid_on("as_of_dt"))


def diff_snapshots(
    history: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    before_date: date,
    after_date: date,
) -> DataFrame:
    """Return the distinct keys and attributes valid on exactly one of two dates, for a delta feed.

    ``side`` is ``before`` or ``after``. ``change_tp`` classifies the key as a whole as ``new``,
    ``gone`` or ``changed``.
    """
    validity_flags = {
        "_before": is_valid_on(before_date),
        "_after": is_valid_on(after_date),
    }
    versions = history.withColumns(validity_flags).where("_before OR _after")
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in validity_flags]
    changes = (
        versions.groupBy(*keys, *attributes).agg(*flag_aggs).where("_before <> _after")
    )
    change_type = F.expr(
        "CASE WHEN NOT _before THEN 'new' WHEN NOT _after THEN 'gone' ELSE 'changed' END"
    )
    return null_safe_join(
        changes.select(
            *keys, *attributes, F.expr("if(_before, 'before', 'after') AS side")
        ),
        versions.groupBy(*keys)
        .agg(*flag_aggs)
        .select(*keys, change_type.alias("change_tp")),
        keys,
    )


def merge_adjacent_versions(
    history: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Merge overlapping or adjacent versions within each group, counting them in ``version_qty``.

    Null bounds are filled in, and versions with inverted date ranges are dropped.
    """
    intervals = _aggregate_by_start_date(
        _fill_null_bounds(history).where("eff_dt <= end_dt"), group_columns
    )
    window = Window.partitionBy(*group_columns).orderBy("eff_dt")
    is_after_gap = F.datediff("eff_dt", _max_preceding_end_date(window)) > 1
    return (
        intervals.withColumn("_after_gap", is_after_gap)
        .withColumn("_island", F.count_if("_after_gap").over(window))
        .groupBy(*group_columns, "_island")
        .agg(
            F.min("eff_dt").alias("eff_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("version_qty").alias("version_qty"),
        )
        .drop("_island")
    )


def find_interval_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with inverted date ranges, overlaps or gaps, with a count of each."""
    is_valid_range = F.expr("eff_dt <= end_dt")
    intervals = (
        _fill_null_bounds(history)
        .groupBy(*keys, "eff_dt")
        .agg(
            F.max(F.when(is_valid_range, F.col("end_dt"))).alias("end_dt"),
            F.count("*").alias("_all"),
            F.count_if(is_valid_range).alias("_proper"),
        )
    )
    prev_max_end = _max_preceding_end_date(Window.partitionBy(*keys).orderBy("eff_dt"))
    gap_days = F.when(F.expr("_proper > 0"), F.datediff("eff_dt", prev_max_end) - 1)
    # When versions share a start date, all but the first count as overlaps.
    overlap_count = "sum(greatest(_proper - 1, 0)) + count_if(_uncovered < 0)"
    return (
        intervals.withColumn("_uncovered", gap_days)
        .groupBy(*keys)
        .agg(
            F.expr("sum(_all) AS version_qty"),
            F.expr("sum(_all - _proper) AS inverted_qty"),
            F.expr(f"{overlap_count} AS overlap_qty"),
            F.expr("count_if(_uncovered > 0) AS gap_qty"),
            F.expr("sum(greatest(_uncovered, 0)) AS gap_days"),
        )
        .where("inverted_qty + overlap_qty + gap_qty > 0")
    )


def count_active_keys_by_day(
    history: DataFrame,
    keys: Sequence[str],
    group_columns: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count distinct active keys (``key_qty``) per day (``as_of_dt``) and group.

    To avoid exploding versions into daily rows, each merged interval emits +1 on its start date and
    -1 on the day after its end date. Only the running totals are exploded by day.
    """
    clipped = history.select(
        *keys,
        *group_columns,
        F.greatest("eff_dt", day_literal(start_date)).alias("eff_dt"),
        F.least("end_dt", day_literal(end_date)).alias("end_dt"),
    )
    deltas = merge_adjacent_versions(clipped, [*keys, *group_columns]).select(
        *group_columns,
        F.expr("stack(2, eff_dt, 1, date_add(end_dt, 1), -1) AS (_day, _step)"),
    )
    window = Window.partitionBy(*group_columns).orderBy("_day")
    running_totals = (
        deltas.groupBy(*group_columns, "_day")
        .agg(F.sum("_step").alias("_step"))
        .withColumn("key_qty", F.sum("_step").over(window))
        .withColumn("_until", F.date_sub(F.lead("_day").over(window), 1))
    )
    exploded_dates = F.explode(F.sequence("_day", "_until")).alias("as_of_dt")
    return running_totals.where("key_qty > 0").select(
        exploded_dates, *group_columns, "key_qty"
    )


def history_from_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    date_column: str,
    order_by: str,
) -> DataFrame:
    """Build a history from full snapshots, one per value of ``date_column``.

    Each snapshot is deduplicated to the latest row per key by ``order_by``. That row is valid until
    the next snapshot, so a key missing from a snapshot gets a gap in its history.
    """
    # One row per snapshot date, so the date range bounds the size of the collect and the broadcast.
    start_dates = sorted(
        row[0] for row in snapshots.select(date_column).distinct().collect()
    )
    end_dates = [next_date - timedelta(days=1) for next_date in start_dates[1:]] + [
        OPEN_END_DATE
    ]
    intervals = create_local_dataframe(
        snapshots.sparkSession, zip(start_dates, end_dates), "eff_dt date, end_dt date"
    )
    rows = snapshots.where(all_not_null(*keys)).select(
        *keys, *attributes, order_by, F.col(date_column).alias("eff_dt")
    )
    versions = latest_per_key(rows, [*keys, "eff_dt"], [order_by]).join(
        F.broadcast(intervals), "eff_dt"
    )
    return merge_adjacent_versions(versions, [*keys, *attributes]).drop("version_qty")


def build_session_versions(
    staging: DataFrame,
    key_columns: Sequence[str],
    tracked_columns: Sequence[str],
    changed_at_column: str,
) -> DataFrame:
    """Build versions (``bk``, ``from_ssn``, ``to_ssn``, ``hash_diff``) from incremental sessions.

    Only the latest change per key and session is kept. It opens a new version only if its hash differs
    from that of the key's previous session.
    """
    hashed = staging.select(
        composite_key(key_columns).alias("bk"),
        F.col("ssn").alias("from_ssn"),
        changed_at_column,
        hash_diff(tracked_columns).alias("hash_diff"),
    )
    window = Window.partitionBy("bk").orderBy("from_ssn")
    to_ssn = (F.lead("from_ssn").over(window) - 1).alias("to_ssn")
    return (
        latest_per_key(hashed, ["bk", "from_ssn"], [changed_at_column, "hash_diff"])
        .withColumn("_previous", F.lag("hash_diff").over(window))
        .where("hash_diff IS DISTINCT FROM _previous")
        .select("bk", "from_ssn", to_ssn, "hash_diff")
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to its key's ``attributes`` as of ``date_column``, and add a ``has_version`` flag.

    If several versions match, the latest start date wins, then the smallest attribute values (nulls last).

    Each distinct key and date is resolved once, by a sweep that considers each date and version pair at most
    once. The time axis is bisected recursively, as in an interval tree. Each version is split at the coarsest
    boundary it crosses, so each half covers every day between its endpoint and that boundary. Sweeping towards
    the boundary, the running minimum gives the best match at that level. There are about twenty levels.
    """
    start_day = F.coalesce(_day_number("eff_dt"), F.lit(0))
    end_day = F.coalesce(_day_number("end_dt"), F.lit(_LAST_DAY))
    endpoints = history.where(all_not_null(*keys) & (start_day <= end_day)).select(
        *keys,
        F.explode(F.array(start_day, end_day)).alias("_number"),
        (F.length(F.bin(start_day.bitwiseXOR(end_day))) - 1).alias("_level"),
        F.struct(
            F.negate(start_day).alias("_age"), *nulls_last_fields(*attributes)
        ).alias("_version"),
    )
    best_per_endpoint = endpoints.groupBy(*keys, "_number", "_level").agg(
        F.min("_version").alias("_version")
    )
    lookups = (
        facts.where(all_not_null(*keys, date_column))
        .select(*keys, date_column, _day_number(date_column).alias("_number"))
        .distinct()
    )
    levels = F.when(
        F.isnull("_level"), F.collect_set("_level").over(Window.partitionBy(*keys))
    )
    bucket = F.expr("shiftright(_number, _level)")
    sweep_order = F.when(bucket % 2 == 0, F.col("_number")).otherwise(-F.col("_number"))
    sweep_window = Window.partitionBy(*keys, "_level", bucket).orderBy(sweep_order)
    matches = (
        union_all(best_per_endpoint, lookups)
        .withColumn("_levels", F.coalesce(levels, F.array("_level")))
        .withColumn("_level", F.explode("_levels"))
        .withColumn("_version", F.min("_version").over(sweep_window))
        .where(all_not_null(date_column, "_version"))
        .groupBy(*keys, date_column)
        .agg(F.min("_version").alias("_version"))
    )
    matched_attributes = [F.col("_version")[name].alias(name) for name in attributes]
    return null_safe_join(facts, matches, [*keys, date_column]).select(
        *facts.columns,
        F.isnotnull("_version").alias("has_version"),
        *matched_attributes,
    )


def remove_overlaps(
    history: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Keep at most one version per key and day, using the precedence rules of ``point_in_time_join``.

    The selected version can change only on a start date or the day after an end date, so it is resolved
    at each such boundary and applies until the next. Gaps are preserved and equal adjacent versions merged.
    """
    versions = _fill_null_bounds(history).where("eff_dt <= end_dt")
    day_after_end = F.when(
        F.col("end_dt") < day_literal(OPEN_END_DATE), F.date_add("end_dt", 1)
    )
    boundaries = versions.select(
        *keys, F.explode(F.array("eff_dt", day_after_end)).alias("_day")
    )
    resolved = point_in_time_join(
        boundaries.where("_day IS NOT NULL").distinct(),
        versions,
        keys,
        "_day",
        attributes,
    )
    end_date = F.date_sub(
        F.lead("_day").over(Window.partitionBy(*keys).orderBy("_day")), 1
    )
    intervals = resolved.withColumns(
        {"eff_dt": F.col("_day"), "end_dt": end_date}
    ).where("has_version")
    return merge_adjacent_versions(intervals, [*keys, *attributes]).drop("version_qty")


def _day_number(date_column: str) -> Column:
    return F.unix_date(date_column) - _DAY_ZERO


def _fill_null_bounds(history: DataFrame) -> DataFrame:
    return history.withColumns(
        {
            "eff_dt": F.coalesce("eff_dt", day_literal(MIN_EFFECTIVE_DATE)),
            "end_dt": F.coalesce("end_dt", day_literal(OPEN_END_DATE)),
        }
    )


def _aggregate_by_start_date(
    history: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    grouped = history.groupBy(*group_columns, "eff_dt")
    return grouped.agg(
        F.max("end_dt").alias("end_dt"), F.count("*").alias("version_qty")
    )


def _max_preceding_end_date(window: WindowSpec) -> Column:
    return F.max("end_dt").over(window.rowsBetween(Window.unboundedPreceding, -1))

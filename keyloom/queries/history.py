"""Queries that merge, build, read and validate the history of persons and order lines."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import Refused
from keyloom.jobs.history_merge import catch_up_history, compact_history, merge_history
from keyloom.operators import history, scd2
from keyloom.operators.relational import null_safe_join, union_all
from keyloom.operators.sessions import select_latest_session
from keyloom.queries import shop
from keyloom.queries.shop import (
    LOAD_DAY,
    PERSON_DIMENSION,
    read_current_versions,
    fresh_warehouse,
    table,
    with_text_dates,
)

_HISTORY = "person_hist"
_A_YEAR_AGO = date(2023, 3, 11)
_HALF_YEAR_END = date(2023, 6, 30)
_YEAR_END = date(2023, 12, 31)


def scd2_merge(spark: SparkSession, data_path: str) -> DataFrame:
    """Merge the latest person snapshot into the SCD2 table and return the stored history."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        merge_history(
            warehouse,
            _HISTORY,
            _read_latest_snapshot(spark, data_path),
            PERSON_DIMENSION,
            LOAD_DAY,
        )
    return with_text_dates(warehouse.history(_HISTORY).read())


def scd2_catch_up(spark: SparkSession, data_path: str) -> DataFrame:
    """Merge each person snapshot into the SCD2 table as of its snapshot date and return the history."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        catch_up_history(
            warehouse,
            _HISTORY,
            table(spark, data_path, shop.PERSONS),
            PERSON_DIMENSION,
            "act_dt",
        )
    return with_text_dates(warehouse.history(_HISTORY).read())


def scd2_classify_changes(spark: SparkSession, data_path: str) -> DataFrame:
    """Dry-run the merge, returning each person's change type and changed columns."""
    return _classify_person_changes(spark, data_path).select(
        "person_id", "change_tp", "changed_columns"
    )


def change_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Count the persons the merge would insert and update, and the versions it would expire."""
    totals = [total.alias(name) for name, total in scd2.change_totals().items()]
    return _classify_person_changes(spark, data_path).agg(*totals)


def scd2_insert_new(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the versions that the merge inserts for new and returning persons."""
    new_df = scd2.filter_by_change_type(
        _classify_person_changes(spark, data_path), scd2.NEW
    )
    return with_text_dates(scd2.open_versions(new_df, PERSON_DIMENSION, LOAD_DAY))


def scd2_version_changed(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the versions that the merge expires and inserts for changed persons."""
    changed_df = scd2.filter_by_change_type(
        _classify_person_changes(spark, data_path), scd2.CHANGED
    )
    superseded_versions = null_safe_join(
        read_current_versions(spark, data_path, _HISTORY),
        changed_df,
        PERSON_DIMENSION.keys,
        "left_semi",
    )
    new_versions = scd2.open_versions(changed_df, PERSON_DIMENSION, LOAD_DAY)
    return with_text_dates(
        union_all(scd2.expire_versions(superseded_versions, LOAD_DAY), new_versions)
    )


def missing_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the current versions of persons missing from the snapshot."""
    return with_text_dates(_find_missing_keys(spark, data_path))


def scd2_close_missing(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the versions of persons missing from the snapshot, as expired by the merge."""
    return with_text_dates(
        scd2.expire_versions(_find_missing_keys(spark, data_path), LOAD_DAY)
    )


def purge_inverted(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the history, excluding versions that end before they start."""
    return with_text_dates(scd2.purge_inverted(table(spark, data_path, _HISTORY)))


def scd2_build_history(spark: SparkSession, data_path: str) -> DataFrame:
    """Build and write the SCD2 history from all person snapshots."""
    snapshots = table(spark, data_path, shop.PERSONS)
    versions = history.history_from_snapshots(
        snapshots, PERSON_DIMENSION.keys, PERSON_DIMENSION.tracked, "act_dt", "row_no"
    )
    return with_text_dates(
        fresh_warehouse(spark, data_path).history(_HISTORY).write(versions, LOAD_DAY)
    )


def scd2_compact_versions(spark: SparkSession, data_path: str) -> DataFrame:
    """Rewrite the history, dropping inverted intervals and merging adjacent versions with identical attributes."""
    return with_text_dates(
        compact_history(fresh_warehouse(spark, data_path), _HISTORY, LOAD_DAY)
    )


def scd2_as_of(spark: SparkSession, data_path: str) -> DataFrame:
    """Return person snapshots as of mid-year, year end and the load date."""
    as_of_dates = [_HALF_YEAR_END, _YEAR_END, LOAD_DAY]
    return with_text_dates(
        history.as_of_days(table(spark, data_path, _HISTORY), as_of_dates)
    )


def scd2_diff_days(spark: SparkSession, data_path: str) -> DataFrame:
    """Return a change feed for persons between year end and the load date."""
    versions = table(spark, data_path, _HISTORY)
    return history.diff_snapshots(
        versions, PERSON_DIMENSION.keys, PERSON_DIMENSION.tracked, _YEAR_END, LOAD_DAY
    )


def scd2_daily_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Count persons per segment for each day of the past year."""
    versions = table(spark, data_path, _HISTORY)
    counts = history.count_active_keys_by_day(
        versions, PERSON_DIMENSION.keys, ["segment"], _A_YEAR_AGO, LOAD_DAY
    )
    return counts.withColumnRenamed("key_qty", "person_qty")


def scd2_interval_check(spark: SparkSession, data_path: str) -> DataFrame:
    """Find persons whose validity intervals are inverted, overlap or have gaps."""
    return history.find_interval_violations(
        table(spark, data_path, _HISTORY), PERSON_DIMENSION.keys
    )


def scd2_remove_overlaps(spark: SparkSession, data_path: str) -> DataFrame:
    """Resolve overlaps to one version per person and day, preferring the latest start date."""
    versions = table(spark, data_path, _HISTORY)
    return with_text_dates(
        history.remove_overlaps(
            versions, PERSON_DIMENSION.keys, PERSON_DIMENSION.tracked
        )
    )


def point_in_time_join(spark: SparkSession, data_path: str) -> DataFrame:
    """Join each order line to its buyer's segment and branch as of the order date."""
    order_lines = table(spark, data_path, shop.ORDER_LINES)
    return history.point_in_time_join(
        order_lines.select("order_id", "line_no", "ssn", "person_id", "order_dt"),
        table(spark, data_path, _HISTORY),
        PERSON_DIMENSION.keys,
        "order_dt",
        ["segment", "branch_cd"],
    )


def order_line_versions(spark: SparkSession, data_path: str) -> DataFrame:
    """Write a version for each load session in which an order line's status, quantity or amount changed."""
    order_lines = table(spark, data_path, shop.ORDER_LINES)
    tracked_columns = ["status", "qty", "amount"]
    versions = history.build_session_versions(
        order_lines, shop.ORDER_LINE_KEY, tracked_columns, "dml_dttm"
    )
    return (
        fresh_warehouse(spark, data_path)
        .versioned("order_line_versions")
        .write(versions)
    )


def _read_latest_snapshot(spark: SparkSession, data_path: str) -> DataFrame:
    return select_latest_session(table(spark, data_path, shop.PERSONS))


def _classify_person_changes(spark: SparkSession, data_path: str) -> DataFrame:
    return scd2.classify_changes(
        read_current_versions(spark, data_path, _HISTORY),
        _read_latest_snapshot(spark, data_path),
        PERSON_DIMENSION,
    )


def _find_missing_keys(spark: SparkSession, data_path: str) -> DataFrame:
    return scd2.missing_keys(
        read_current_versions(spark, data_path, _HISTORY),
        _read_latest_snapshot(spark, data_path),
        PERSON_DIMENSION,
    )

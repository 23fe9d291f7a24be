"""Merge a full snapshot into a slowly changing dimension (SCD Type 2) history.

``classify_changes`` assigns a change type to each key, and the other functions apply those changes.
Both sides are aggregated to one row per key before the join, so a key may have any number of staged
rows or current versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.dates import OPEN_END_DATE, day_literal, is_inverted, is_valid_on
from keyloom.functions.keys import hash_diff, quoted
from keyloom.functions.logic import any_of, concat_matching_names, all_not_null
from keyloom.operators.relational import null_safe_join, union_all

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
MISSING = "missing"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Dimension:
    """Configuration for comparing a table's snapshots with its history.

    Attributes:
        keys: Columns that identify an entity. A key containing a null never matches.
        tracked: Columns whose changes open a new version.
        carried: Columns copied from the snapshot into a new version, but not compared.
        inherited: Columns absent from the snapshot. A new version gets the minimum over the versions it replaces.
        order: Column that ranks a key's pending rows. The row with the highest value is used.
        flag: Column that is 0 on pending rows and 1 on applied ones. If unset, all rows are pending.
        by_hash: Whether to compare by hash diff instead of column by column.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    inherited: tuple[str, ...] = ()
    order: str | None = None
    flag: str | None = None
    by_hash: bool = False

    @property
    def staged(self) -> tuple[str, ...]:
        """The non-key columns that a new version takes from the snapshot."""
        return (*self.tracked, *self.carried)


def classify_changes(
    current_df: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per key in the current versions or the snapshot, with its ``change_tp``.

    The change type is ``missing`` (not in the snapshot), ``skipped`` (no pending row), ``new`` (no current
    version), ``changed`` (any current version differs) or ``unchanged``. Each row also has the values
    for a new version, ``changed_columns``, and the key's counts of current versions
    (``version_qty``) and pending rows (``pending_qty``).
    """
    keys = list(dimension.keys)
    is_pending = F.col(dimension.flag) == 0 if dimension.flag else F.lit(True)
    rank = F.col(dimension.order) if dimension.order else F.lit(0)
    source_df = (
        snapshot.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.max(
                F.when(is_pending, F.struct(rank.alias("_rank"), *dimension.staged))
            ).alias("_row"),
            F.count_if(is_pending).alias("pending_qty"),
        )
        .select(*keys, "_row.*", "pending_qty")
    )
    compare_columns = dimension.tracked
    if dimension.by_hash:
        compare_columns = ("hash_diff",)
        change_hash = hash_diff(dimension.tracked)
        source_df, current_df = (
            df.withColumn("hash_diff", change_hash) for df in (source_df, current_df)
        )
    target_df = current_df.groupBy(*keys).agg(
        *_min_max_aggregates(compare_columns),
        *[F.min(name).alias(name) for name in dimension.inherited],
        F.count("*").alias("version_qty"),
    )
    diff_flags = _column_diff_flags(compare_columns)
    change_type = (
        F.when(F.isnull("pending_qty"), MISSING)
        .when(F.col("pending_qty") == 0, SKIPPED)
        .when(F.isnull("version_qty"), NEW)
        .when(any_of(diff_flags.values()), CHANGED)
        .otherwise(UNCHANGED)
    )
    return source_df.join(target_df, keys, "full").select(
        *keys,
        change_type.alias("change_tp"),
        F.when(change_type == CHANGED, concat_matching_names(diff_flags)).alias(
            "changed_columns"
        ),
        *dimension.staged,
        *dimension.inherited,
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("version_qty", "pending_qty")
        ],
    )


def change_totals() -> dict[str, Column]:
    """Return aggregates that count inserted keys, updated keys and closed versions of missing keys."""
    change_type = F.col("change_tp")
    closed_count = F.sum(F.when(change_type == MISSING, F.col("version_qty")))
    return {
        "ins_qty": F.count_if(change_type == NEW),
        "upd_qty": F.count_if(change_type == CHANGED),
        "del_qty": F.coalesce(closed_count, F.lit(0)),
    }


def filter_by_change_type(changes: DataFrame, *change_types: str) -> DataFrame:
    """Filter classified changes to the given change types."""
    return changes.where(F.col("change_tp").isin(*change_types))


def alters_history() -> Column:
    """Return a predicate matching classified changes that open or close a version."""
    return F.col("change_tp").isin(NEW, CHANGED, MISSING)


def open_versions(
    changes: DataFrame, dimension: Dimension, effective_date: date
) -> DataFrame:
    """Build open-ended versions for new and changed keys, starting on ``effective_date``."""
    return filter_by_change_type(changes, NEW, CHANGED).select(
        *dimension.keys,
        *dimension.staged,
        *dimension.inherited,
        day_literal(effective_date).alias("eff_dt"),
        day_literal(OPEN_END_DATE).alias("end_dt"),
    )


def expire_versions(
    versions: DataFrame, effective_date: date, condition: Column | None = None
) -> DataFrame:
    """Set ``end_dt`` to the day before ``effective_date``, only where ``condition`` is true if one is given."""
    end_date = day_literal(effective_date - timedelta(days=1))
    if condition is not None:
        end_date = F.when(condition, end_date).otherwise(F.col("end_dt"))
    return versions.withColumn("end_dt", end_date)


def cap_at_next_version(
    new_versions: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    effective_date: date,
) -> DataFrame:
    """End each version opened on ``effective_date`` the day before its key's next version in the history, if any."""
    future_versions = purge_inverted(history).where(
        F.col("eff_dt") > day_literal(effective_date)
    )
    end_limits = future_versions.groupBy(*keys).agg(
        F.date_sub(F.min("eff_dt"), 1).alias("_limit")
    )
    return (
        null_safe_join(new_versions, end_limits, keys)
        .withColumn("end_dt", F.least("end_dt", "_limit"))
        .drop("_limit")
    )


def close_versions(
    current_df: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    effective_date: date,
) -> DataFrame:
    """Return all current versions, expiring those of changed and missing keys the day before ``effective_date``."""
    expiring_keys = filter_by_change_type(changes, CHANGED, MISSING).select(
        *dimension.keys, F.lit(True).alias("_ends")
    )
    return expire_versions(
        null_safe_join(current_df, expiring_keys, dimension.keys),
        effective_date,
        F.col("_ends"),
    ).drop("_ends")


def purge_inverted(history: DataFrame) -> DataFrame:
    """Drop versions that end before they start, such as one opened and replaced on the same day."""
    return history.where(~is_inverted())


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    effective_date: date,
    scope: Column | None = None,
    *,
    until_next: bool = False,
) -> DataFrame:
    """Return the full history with the changes applied. Only current versions in ``scope`` are joined.

    New versions are open-ended or, with ``until_next``, end before any version starting after ``effective_date``.
    """
    is_current = (
        is_valid_on(effective_date)
        if scope is None
        else is_valid_on(effective_date) & scope.eqNullSafe(True)
    )
    new_versions = open_versions(changes, dimension, effective_date)
    return purge_inverted(
        union_all(
            history.where(~is_current),
            close_versions(
                history.where(is_current), changes, dimension, effective_date
            ),
            (
                cap_at_next_version(
                    new_versions, history, dimension.keys, effective_date
                )
                if until_next
                else new_versions
            ),
        )
    )


def missing_keys(
    current_df: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the current versions whose key is absent from the snapshot, counting both pending and applied rows."""
    snapshot_keys = (
        snapshot.where(all_not_null(*dimension.keys)).select(*dimension.keys).distinct()
    )
    return null_safe_join(current_df, snapshot_keys, dimension.keys, "left_anti")


def mark_applied(
    snapshot: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Set the snapshot's flag column to 1 on every row of a new or changed key."""
    applied_keys = filter_by_change_type(changes, NEW, CHANGED).select(
        *dimension.keys, F.lit(1).alias("_applied")
    )
    flagged_df = null_safe_join(snapshot, applied_keys, dimension.keys)
    return flagged_df.withColumn(
        dimension.flag, F.coalesce("_applied", dimension.flag)
    ).drop("_applied")


def count_versions(current_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count current versions per combination of key, inherited values and hash diff, and in total per key."""
    change_hash = hash_diff(dimension.tracked).alias("hash_diff")
    variant_groups = current_df.groupBy(
        *dimension.keys, *dimension.inherited, change_hash
    )
    key_counts = current_df.groupBy(*dimension.keys).agg(
        F.count("*").alias("key_version_qty")
    )
    return null_safe_join(
        variant_groups.agg(F.count("*").alias("version_qty")),
        key_counts,
        dimension.keys,
    )


def find_hash_diff_misses(
    current_df: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return staged rows that differ from a current version despite an equal hash diff, with ``changed_columns``."""
    change_hash = hash_diff(dimension.tracked)
    join_keys = [*dimension.keys, "_hash"]
    versions = current_df.where(all_not_null(*dimension.keys)).withColumn(
        "_hash", change_hash
    )
    target_df = versions.groupBy(*join_keys).agg(
        *_min_max_aggregates(dimension.tracked)
    )
    matched_df = null_safe_join(
        snapshot.withColumn("_hash", change_hash), target_df, join_keys, "inner"
    )
    changed_columns = concat_matching_names(
        _column_diff_flags(dimension.tracked)
    ).alias("changed_columns")
    return matched_df.select(*snapshot.columns, changed_columns).where(
        "changed_columns <> ''"
    )


def _min_max_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build min, max and has-null aggregates, which suffice to tell if any row in a group differs from a value."""
    return [
        F.expr(
            f"struct(min({column}), max({column}), bool_or({column} IS NULL)) AS _seen_{index}"
        )
        for index, column in enumerate(map(quoted, columns))
    ]


def _column_diff_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Return a flag per column, true if its value differs from any value aggregated by ``_min_max_aggregates``."""
    return {
        name: F.expr(f"struct({column}, {column}, {column} IS NULL) <> _seen_{index}")
        for index, (name, column) in enumerate(zip(columns, map(quoted, columns)))
    }

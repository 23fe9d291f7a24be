"""Jobs that merge full dimension snapshots into SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.dates import day_literal, is_inverted, utc_now
from keyloom.functions.logic import all_not_null
from keyloom.operators import scd2
from keyloom.operators.history import as_of, merge_adjacent_versions
from keyloom.operators.sessions import get_max_session, select_sessions
from keyloom.sources.journal import Journal
from keyloom.sources.run_log import Run
from keyloom.sources.scratch import ScratchTable, materialize
from keyloom.sources.warehouse import Warehouse


def merge_history(
    warehouse: Warehouse,
    table: str,
    snapshot_df: DataFrame,
    dimension: scd2.Dimension,
    merge_date: date,
    *,
    refuse_backdated: bool = False,
) -> Run:
    """Insert, replace and expire versions so that ``table`` matches the snapshot from ``merge_date`` onward.

    A missing history table is treated as empty. Snapshot rows with a null key are quarantined in
    ``<table>_rejected``. Raises ``Refused`` if no valid rows remain, which would expire every version, or if
    pending rows have duplicate keys and the dimension has no ordering column. With ``refuse_backdated``, also
    raises if any version starts after ``merge_date``, since a new open-ended version could overlap it.
    """
    with warehouse.log.run("history_merge", table) as run:
        _merge(
            run,
            warehouse,
            table,
            snapshot_df,
            dimension,
            merge_date,
            f"{table}_rejected",
            refuse_backdated=refuse_backdated,
        )
    return run


def catch_up_history(
    warehouse: Warehouse,
    table: str,
    snapshots_df: DataFrame,
    dimension: scd2.Dimension,
    date_column: str,
) -> Run:
    """Merge all snapshot sessions after the catch-up watermark into ``table``, in session order.

    Each session is merged as of its maximum ``date_column`` value and journaled after the write. If the job
    stops between the two, the session is merged again, which is idempotent. A rejected session aborts the run.
    Rows with a null key are quarantined in ``<table>_rejected_<session>``. If the history already extends
    past a session's date, a new version ends the day before the next version of the same key.
    """
    journal = Journal(
        warehouse.spark,
        warehouse.path(f"{table}_sessions"),
        "ssn bigint, merge_dt date",
    )
    with warehouse.log.run("history_catch_up", table) as run:
        watermark = get_max_session(journal.read())
        pending_df = (
            snapshots_df
            if watermark is None
            else snapshots_df.where(F.col("ssn") > watermark)
        )
        for session, merge_date in sorted(
            pending_df.groupBy("ssn").agg(F.max(date_column)).collect()
        ):
            with run.step("take_snapshot", ssn=session, day=str(merge_date)):
                if type(merge_date) is not date:
                    raise Refused(f"Session {session} has no date in {date_column}")
            snapshot_df = select_sessions(snapshots_df, [session])
            _merge(
                run,
                warehouse,
                table,
                snapshot_df,
                dimension,
                merge_date,
                f"{table}_rejected_{session}",
                until_next=True,
            )
            journal.add((session, merge_date))
    return run


def needs_rewrite(history_df: DataFrame, change_counts: Mapping[str, int]) -> bool:
    """Check whether a merge with these ``change_totals`` would apply changes or purge inverted versions."""
    return (
        any(change_counts[name] for name in scd2.change_totals())
        or not history_df.where(is_inverted()).isEmpty()
    )


def compact_history(
    warehouse: Warehouse, table: str, as_of_date: date | None = None
) -> DataFrame:
    """Rewrite a history table, dropping inverted versions and merging adjacent identical ones.

    This also compacts the files from previous merges. Returns the stored versions with an extra
    ``version_qty`` column that counts the original versions merged into each.
    """
    history_df, commit = warehouse.history(table).revise(
        as_of_date or utc_now().date(), whole=True
    )
    compacted_df = materialize(
        merge_adjacent_versions(
            history_df,
            [name for name in history_df.columns if name not in ("eff_dt", "end_dt")],
        )
    )
    commit(compacted_df.select(history_df.columns))
    return compacted_df


def _merge(
    run: Run,
    warehouse: Warehouse,
    table: str,
    snapshot_df: DataFrame,
    dimension: scd2.Dimension,
    merge_date: date,
    quarantine_table: str,
    *,
    refuse_backdated: bool = False,
    until_next: bool = False,
) -> None:
    has_key = all_not_null(*dimension.keys)
    validity_columns = [
        day_literal(merge_date).alias(name) for name in ("eff_dt", "end_dt")
    ]
    with run.step("check_source") as check_step:
        schema = snapshot_df.select(
            *dimension.keys, *dimension.staged, *validity_columns
        ).schema
        history_df, commit = warehouse.history(table, schema).revise(merge_date)
        valid_count, check_step.rej_qty = snapshot_df.agg(
            F.count_if(has_key), F.count_if(~has_key)
        ).first()
        if not valid_count:
            raise Refused("The snapshot is empty")
        if (
            refuse_backdated
            and not history_df.where(
                F.col("eff_dt") > day_literal(merge_date)
            ).isEmpty()
        ):
            raise Refused(f"The history has versions that start after {merge_date}")
    changes_df = scd2.classify_changes(
        as_of(history_df, merge_date), snapshot_df, dimension
    )
    is_duplicate = F.col("pending_qty") > 1
    changed_or_duplicate_df = changes_df.where(scd2.alters_history() | is_duplicate)
    with (
        run.step("write_versions") as write_step,
        ScratchTable(
            changed_or_duplicate_df,
            repeated_qty=F.count_if(is_duplicate),
            **scd2.change_totals(),
        ) as staged_changes,
    ):
        if staged_changes.metrics["repeated_qty"] and dimension.order is None:
            raise Refused(
                "The snapshot repeats a key, and no column says which row counts"
            )
        if check_step.rej_qty:
            warehouse.versioned(quarantine_table).publish(snapshot_df.where(~has_key))
            check_step.warn(
                f"{check_step.rej_qty} rows with a null key are in {quarantine_table}"
            )
        if needs_rewrite(history_df, staged_changes.metrics):
            commit(
                scd2.apply_changes(
                    history_df,
                    staged_changes.rows,
                    dimension,
                    merge_date,
                    until_next=until_next,
                )
            )
        write_step.set_counts(staged_changes.metrics)

"""Jobs that ingest data into staging and prepare it for the Data Vault."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.keys import quoted
from keyloom.operators.conform import WHOLE_ROW, TableSpec, conform, violation
from keyloom.operators.hubs import add_surrogate_keys, find_key_column_errors
from keyloom.operators.sessions import select_sessions
from keyloom.plans.rules import split_by_rules
from keyloom.sources.extracts import list_delivered_sessions, read_extracts
from keyloom.sources.run_log import Run
from keyloom.sources.screened import ValidatedTable
from keyloom.sources.warehouse import Warehouse

_EXTRACT_JOB = "stage_extract"


def ingest_extracts(
    warehouse: Warehouse,
    table: str,
    path: str,
    table_spec: TableSpec,
    sessions: Iterable[int] | None = None,
    **reader_options: str,
) -> ValidatedTable:
    """Load extract files for the given sessions (by default, all delivered sessions) into a typed table.

    Records that fail validation against ``table_spec`` are quarantined with their ``violations``.
    Reloading a session overwrites both its valid and its quarantined rows.
    """
    with warehouse.log.run(_EXTRACT_JOB, table) as run:
        return _ingest(
            run, warehouse, table, path, table_spec, sessions, **reader_options
        )


def stage_extracts(
    warehouse: Warehouse,
    table: str,
    path: str,
    table_spec: TableSpec,
    key_columns: Sequence[str],
    reference_columns: Sequence[str] = (),
    sessions: Iterable[int] | None = None,
    **reader_options: str,
) -> Run:
    """Ingest extract files, add surrogate keys, and write the staging table that hub loads read.

    Defaults to the delivered sessions missing from the table, so a rerun completes an interrupted run.
    Explicitly listed sessions are overwritten. Invalid records go to the quarantine of ``<table>_extracts``.
    """
    target = warehouse.keyed(table)
    with warehouse.log.run(_EXTRACT_JOB, table) as run:
        if sessions is None:
            sessions = (
                set(list_delivered_sessions(warehouse.spark, path)) - target.sessions()
            )
        if not (sessions := sorted(set(sessions))):
            run.note("find_sessions").warn("There is no session to stage")
            return run
        validated_table = _ingest(
            run,
            warehouse,
            f"{table}_extracts",
            path,
            table_spec,
            sessions,
            **reader_options,
        )
        with run.step("add_keys", sessions=sessions):
            valid_df = select_sessions(validated_table.accepted(), sessions).select(
                "ssn", *map(quoted, table_spec.names)
            )
            if errors := find_key_column_errors(
                valid_df, [*key_columns, *reference_columns]
            ):
                raise Refused("; ".join(sorted(errors)))
            target.replace_sessions(
                add_surrogate_keys(valid_df, key_columns, reference_columns), sessions
            )
    return run


def write_conformed_table(
    warehouse: Warehouse, table: str, df: DataFrame, table_spec: TableSpec
) -> ValidatedTable:
    """Write rows that conform to ``table_spec``, and quarantine the rest with their ``violations``."""
    target = warehouse.screened(table)
    target.write(conform(df, table_spec), F.size("violations") > 0)
    return target


def write_keyed_staging(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    reference_columns: Iterable[str],
) -> DataFrame:
    """Write staged rows with derived surrogate keys, overwriting their sessions, and return the table."""
    target = warehouse.keyed(table)
    target.replace_sessions(add_surrogate_keys(df, key_columns, reference_columns))
    return target.read()


def assign_targets(
    warehouse: Warehouse, source: str, staging_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Route a source's rows to vault tables according to its rules, logging each invalid rule."""
    with warehouse.log.run("rule_filter", source) as run:
        with run.step("check_rules") as step:
            routed_df, rule_errors = split_by_rules(staging_df, rules_df)
            step.rej_qty = len(rule_errors)
        for error in rule_errors:
            run.note(
                "skip_rule", target=error.table_name_rdv, rule=error.where_json
            ).warn(error.reason)
    return routed_df


def _ingest(
    run: Run,
    warehouse: Warehouse,
    table: str,
    path: str,
    table_spec: TableSpec,
    sessions: Iterable[int] | None,
    **reader_options: str,
) -> ValidatedTable:
    target = warehouse.screened(table, by_session=True)
    with run.step("copy_rows") as step:
        delivered_sessions = list_delivered_sessions(warehouse.spark, path)
        sessions = delivered_sessions if sessions is None else sorted(set(sessions))
        if missing_sessions := set(sessions).difference(delivered_sessions):
            raise Refused(
                f"No extract was delivered for sessions {sorted(missing_sessions)}"
            )
        raw_df = read_extracts(
            warehouse.spark, path, table_spec.names, sessions, **reader_options
        )
        corrupt_record = F.col("broken_record")
        violations = F.when(corrupt_record.isNull(), F.col("violations")).otherwise(
            F.array(violation("wrong_field_count", WHOLE_ROW, corrupt_record))
        )
        validated_df = (
            conform(raw_df, table_spec)
            .withColumn("violations", violations)
            .drop(corrupt_record)
        )
        step.ins_qty, step.rej_qty = target.write(
            validated_df, F.size("violations") > 0, sessions
        )
        if step.rej_qty:
            step.warn(f"{step.rej_qty} records do not fit the declaration of {table}")
    return target

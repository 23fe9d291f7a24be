"""Merge the staged mappings, a full snapshot for one staging schema, into their SCD2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.dates import utc_now
from keyloom.jobs.history_merge import needs_rewrite
from keyloom.operators import scd2
from keyloom.operators.history import as_of
from keyloom.operators.sessions import check_single_source
from keyloom.plans.mappings import MAPPING_DIMENSION, in_scope
from keyloom.plans.registry import resolve_names, source_name
from keyloom.sources import schemas
from keyloom.sources.history_table import HistoryTable
from keyloom.sources.run_log import Run
from keyloom.sources.scratch import ScratchTable
from keyloom.sources.versioned import VersionedTable
from keyloom.sources.warehouse import Warehouse

MAPPINGS, STAGE = "prm_s2t_rdv", "stg_s2t_rdv"
WRITE_STEP = "write_versions"

# Error logged when a new mapping references an unregistered table.
UNREGISTERED_SOURCE_MESSAGE = "The src_stm_id in sys_dwh.prm_src_stm is empty"


def get_mapping_history(warehouse: Warehouse) -> HistoryTable:
    """Return the mapping history table. If no such input table exists, the first merge initializes the history."""
    return warehouse.history(MAPPINGS, schemas.SCHEMAS_BY_TABLE[MAPPINGS])


def sync_mappings(
    warehouse: Warehouse, scope: str | None = None, *, day: date | None = None
) -> Run:
    """Merge the stage into the mappings, for all its tables or for just ``schema.table``.

    New keys get the id of their table in the registry, changed keys a new version, and vanished keys
    are closed. Raises ``Refused``, having logged why and changed nothing, unless the stage holds exactly
    one schema and the tables of all new keys are registered.

    Every run merges the stage as it is delivered now. A copy in the state folder has the rows that were
    applied flagged. Its column ``delivery`` identifies the content that it came from, so that the flags
    of several runs on one delivery add up, and never pass to the next.
    """
    with warehouse.log.run("mapping_sync", scope or "*") as run:
        sync_mappings_in_run(run, warehouse, scope, day or utc_now().date())
    return run


def sync_mappings_in_run(
    run: Run, warehouse: Warehouse, scope: str | None, day: date
) -> None:
    """Execute the steps of ``sync_mappings`` within an existing run."""
    history_df, replace_history = get_mapping_history(warehouse).revise(day)
    stage_df = warehouse.catalog.table(STAGE)
    stage_copy = warehouse.versioned(STAGE)
    with run.step("check_source", scope=scope):
        is_in_scope = in_scope(scope)
        schema, err, checksum = check_single_source(
            stage_df, "schema_stg", _content_checksum()
        ).first()
        if err:
            raise Refused(err)
    is_merge_target = is_in_scope & (F.col("schema_stg") == schema)
    changes_df = scd2.classify_changes(
        as_of(history_df, day).where(is_merge_target),
        stage_df.where(is_in_scope),
        MAPPING_DIMENSION,
    )
    changes_df = _with_source_ids(changes_df, warehouse.catalog.table("prm_src_stm"))
    unregistered_count = F.count_if(
        (F.col("change_tp") == scd2.NEW) & F.isnull("src_stm_id")
    )
    with (
        run.step(WRITE_STEP, schema_stg=schema) as step,
        ScratchTable(
            changes_df, unregistered_qty=unregistered_count, **scd2.change_totals()
        ) as scratch,
    ):
        if scratch.metrics["unregistered_qty"]:
            raise Refused(UNREGISTERED_SOURCE_MESSAGE)
        flagged_df = _read_stage_copy(stage_copy, checksum)
        if (
            must_rewrite := needs_rewrite(history_df, scratch.metrics)
        ) or flagged_df is None:
            flagged_df = (
                stage_df.withColumn("delivery", F.lit(checksum))
                if flagged_df is None
                else flagged_df
            )
            # Commit the flags last so that a row is only flagged once its history version is stored.
            with stage_copy.writing(
                scd2.mark_applied(flagged_df, scratch.rows, MAPPING_DIMENSION)
            ):
                if must_rewrite:
                    replace_history(
                        scd2.apply_changes(
                            history_df,
                            scratch.rows,
                            MAPPING_DIMENSION,
                            day,
                            is_merge_target,
                        )
                    )
        step.set_counts(scratch.metrics)


def build_sync_report(log_df: DataFrame) -> DataFrame:
    """Return one row per merge from the run log, with either its schema and row counts or its error."""
    schema = F.when(F.isnull("err"), F.get_json_object("step_prm", "$.schema_stg"))
    count_columns = ["ins_qty", "upd_qty", "del_qty"]
    steps_df = log_df.where((F.col("step_nm") == WRITE_STEP) | F.isnotnull("err"))
    return steps_df.select(
        schema.alias("schema_stg"), *count_columns, "log_tp", "err"
    ).fillna(0, count_columns)


def _content_checksum() -> Column:
    """Return an aggregate expression for a table checksum that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28)")))


def _read_stage_copy(stage_copy: VersionedTable, checksum: str) -> DataFrame | None:
    """Return the stored copy of the staged snapshot if its checksum matches, otherwise ``None``."""
    df = stage_copy.read()
    return (
        df
        if "delivery" in df.columns and df.select("delivery").first()[0] == checksum
        else None
    )


def _with_source_ids(changes_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Filter to changes that modify the history, and look up source ids for new keys in the registry."""
    effective_df = changes_df.where(scd2.alters_history())
    resolved_df = resolve_names(
        effective_df.withColumn("source_nm", source_name()), registry_df
    )
    source_id = F.when(F.col("change_tp") == scd2.NEW, F.col("registry_id"))
    with_ids_df = resolved_df.withColumn(
        "src_stm_id", source_id.otherwise(F.col("src_stm_id"))
    )
    return with_ids_df.select(*changes_df.columns)

"""Link load jobs that insert new relationships and quarantine those whose hub keys are not loaded yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.dates import timestamp_ntz_literal, utc_now
from keyloom.functions.keys import quoted
from keyloom.operators.links import LOADED, Link
from keyloom.operators.relational import union_all
from keyloom.operators.sessions import Sessions, find_sessions, select_sessions
from keyloom.sources.run_log import Run
from keyloom.sources.scratch import ScratchTable
from keyloom.sources.versioned import AppendOnlyTable
from keyloom.sources.warehouse import Warehouse


def get_link_tables(
    warehouse: Warehouse, link: Link
) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Return the insert-only link table (with ``upd_dttm``) and its quarantine table (with ``outcome``)."""
    path = warehouse.path(f"links/{link.table.replace('.', '_')}")
    columns_ddl = ", ".join(
        [*(f"{quoted(key)} string" for key in link.keys), "first_ssn bigint"]
    )
    return (
        AppendOnlyTable(
            warehouse.spark,
            path,
            StructType.fromDDL(f"{columns_ddl}, upd_dttm timestamp_ntz"),
        ),
        AppendOnlyTable(
            warehouse.spark,
            f"{path}_quarantine",
            StructType.fromDDL(f"{columns_ddl}, outcome string"),
        ),
    )


def load_link(
    warehouse: Warehouse,
    link: Link,
    staging_df: DataFrame,
    sessions: Sessions = None,
    *,
    load_ts: datetime | None = None,
) -> Run:
    """Append new relationships from the given sessions to the link, and quarantine those with unresolved keys.

    Every run also retries quarantined rows. The link table is written before the quarantine table, so a
    failure between the two writes loses no data.
    """
    link_table, quarantine = get_link_tables(warehouse, link)
    with warehouse.log.run("link_load", link.table) as run, run.step(
        "append_links"
    ) as step:
        link_version = link_table.version()
        quarantine_version = quarantine.version()
        candidates_df = union_all(
            link.offers(
                select_sessions(staging_df, find_sessions(staging_df, sessions))
            ),
            quarantine.read(),
        )
        classified_df = link.judge(
            link.unknown(candidates_df, link_table.read()),
            warehouse.hubs.read({end.hub for end in link.ends}),
        )
        is_loaded = F.col("outcome") == LOADED
        with ScratchTable(
            classified_df, ins_qty=F.count_if(is_loaded), rej_qty=F.count_if(~is_loaded)
        ) as scratch:
            new_links_df = scratch.rows.where(is_loaded).drop("outcome")
            link_table.append(
                new_links_df.withColumn(
                    "upd_dttm", timestamp_ntz_literal(load_ts or utc_now())
                ),
                based_on=link_version,
            )
            quarantine.publish(
                scratch.rows.where(~is_loaded), based_on=quarantine_version
            )
        step.ins_qty, step.rej_qty = (
            scratch.metrics["ins_qty"],
            scratch.metrics["rej_qty"],
        )
        if step.rej_qty:
            step.warn(
                f"{step.rej_qty} relationships lack a key, or wait for one to reach its hub"
            )
    return run

"""Release job that merges the staged mappings, then uses them to load the hubs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import functions as F

from keyloom.functions.dates import utc_now
from keyloom.jobs.hub_load import load_sources_in_run
from keyloom.jobs.mapping_sync import WRITE_STEP, sync_mappings_in_run
from keyloom.plans.hub_plan import Source
from keyloom.sources.run_log import INFO, Run
from keyloom.sources.warehouse import Warehouse

JOB_NAME = "release"


def release(
    warehouse: Warehouse,
    name: str,
    sources: Sequence[Source],
    *,
    day: date | None = None,
    load_ts: datetime | None = None,
) -> Run:
    """Merge the mappings and load the hubs in one run. If the merge fails validation, no hub is loaded.

    The log is flushed as soon as the merge completes. A rerun with the same name finds that entry
    and resumes at the hub load, even if a newer mapping snapshot has been staged since.
    """
    day = day or utc_now().date()
    with warehouse.log.run(JOB_NAME, name) as run:
        if _has_merged(warehouse, name):
            run.note("skip_merge").descr = (
                "An earlier run of this release merged the mappings"
            )
        else:
            sync_mappings_in_run(run, warehouse, None, day)
            warehouse.log.flush(run)
        load_sources_in_run(run, warehouse, sources, day, load_ts)
    return run


def _has_merged(warehouse: Warehouse, name: str) -> bool:
    is_same_release = (F.col("job_nm") == JOB_NAME) & (F.col("job_prm") == name)
    is_successful_merge = (F.col("step_nm") == WRITE_STEP) & (F.col("log_tp") == INFO)
    return (
        not warehouse.log.read().where(is_same_release & is_successful_merge).isEmpty()
    )

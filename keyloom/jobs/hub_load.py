"""Hub load jobs that insert new business keys from staging into the hubs.

Loads are idempotent: each checks the existing hubs before appending, so a rerun after a success or a
failure at any point inserts only the missing keys. If a load detects a concurrent write to its hubs
after writing, it repeats the comparison and the write to avoid inserting duplicate keys.
After ``MAX_ATTEMPTS`` attempts it raises ``ConcurrentWriteError``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import ConcurrentWriteError, Refused
from keyloom.functions.dates import timestamp_ntz_literal, utc_now
from keyloom.functions.keys import business_key, surrogate_key
from keyloom.operators import kv
from keyloom.operators.history import as_of
from keyloom.operators.hubs import (
    Hub,
    KeyFeed,
    prepare_keys_for_append,
    extract_keys_in_chunks,
)
from keyloom.operators.relational import union_all
from keyloom.operators.sessions import (
    SessionsAfter,
    Sessions,
    find_sessions,
    select_latest_session,
    select_sessions,
)
from keyloom.plans.hub_plan import Metadata, Source, SourcePlan, plan_sources
from keyloom.sources.hub_store import HubStore
from keyloom.sources.run_log import ERROR, Run
from keyloom.sources.warehouse import Warehouse

MAX_ATTEMPTS = 5

_JOB, _CATCH_UP_JOB = "hub_load", "hub_catch_up"
_HUB_STEP = "count_keys"


@dataclass
class HubLoadBatch:
    """Candidate keys from any number of tables, to be loaded in a single write.

    ``offers`` holds the candidate keys for ``hubs``; ``unruled`` holds the hubs of targets with no rule.
    """

    offers: list[DataFrame] = field(default_factory=list)
    hubs: set[Hub] = field(default_factory=set)
    unruled: set[Hub] = field(default_factory=set)

    def add(
        self, staging: DataFrame, sessions: Sequence[int], feeds: Iterable[KeyFeed]
    ) -> HubLoadBatch:
        """Add the feeds' candidate keys for the given sessions. Adds nothing if iterating ``feeds`` raises."""
        hubs = set()

        def track_hub(feed: KeyFeed) -> KeyFeed:
            hubs.add(feed.hub)
            return feed

        candidates_df = extract_keys_in_chunks(
            select_sessions(staging, sessions), map(track_hub, feeds)
        )
        if candidates_df is not None and sessions:
            self.offers.append(candidates_df)
        self.hubs |= hubs
        return self


def load_hubs(
    warehouse: Warehouse,
    source: Source,
    sessions: Sessions = None,
    *,
    day: date | None = None,
    load_ts: datetime | None = None,
) -> Run:
    """Load a source, given by id or name, into every hub it is mapped to as of ``day``.

    If the metadata is invalid, logs the reason and raises ``Refused`` without writing any keys.
    """
    with warehouse.log.run(_JOB, str(source)) as run:
        batch = HubLoadBatch()
        (plan,) = _read_plans(run, warehouse, [source], day)
        _add_source_to_batch(run, warehouse, batch, plan, sessions)
        register_hub_keys(run, warehouse.hubs, batch, load_ts)
    return run


def load_sources(
    warehouse: Warehouse,
    sources: Sequence[Source],
    *,
    day: date | None = None,
    load_ts: datetime | None = None,
) -> Run:
    """Load the latest session of each source, scanning shared hubs only once.

    A source that fails validation is logged and skipped, and the run is marked as ``failed``.
    """
    with warehouse.log.run(_JOB, ",".join(sorted(map(str, sources)))) as run:
        load_sources_in_run(run, warehouse, sources, day, load_ts)
    return run


def load_sources_in_run(
    run: Run,
    warehouse: Warehouse,
    sources: Sequence[Source],
    day: date | None,
    load_ts: datetime | None,
) -> None:
    """Execute the steps of ``load_sources`` within an existing run."""
    batch, outcomes = HubLoadBatch(), {}
    for plan in _read_plans(run, warehouse, sources, day):
        try:
            outcomes[plan.source] = (
                f"Loaded sessions {_add_source_to_batch(run, warehouse, batch, plan, None)}"
            )
        except Refused as exc:
            outcomes[plan.source] = f"Refused: {exc}"
    register_hub_keys(run, warehouse.hubs, batch, load_ts)
    for source, outcome in outcomes.items():
        run.note("source_outcome", source=source).descr = outcome


def find_staging(
    warehouse: Warehouse, source: Source, day: date | None = None
) -> DataFrame | None:
    """Return the source's staging table, or ``None`` if its mappings define nothing to load.

    Logs the reason and raises ``Refused`` unless the mappings reference exactly one existing table.
    """
    with warehouse.log.run("find_staging", str(source)) as run:
        (plan,) = _read_plans(run, warehouse, [source], day)
        return _find_table(run, warehouse, plan)


def plan_stream(
    warehouse: Warehouse, source: Source, day: date | None = None
) -> tuple[str, list[KeyFeed]]:
    """Return a source's staging table name and feeds as of ``day``, validated against its latest session.

    Logs the reason and raises ``Refused`` if the metadata is invalid or yields no key feeds.
    """
    with warehouse.log.run("hub_stream_start", str(source)) as run:
        (plan,) = _read_plans(run, warehouse, [source], day)
        staging = _find_table(run, warehouse, plan)
        feeds = (
            []
            if staging is None
            else list(_iter_valid_feeds(run, plan, select_latest_session(staging)))
        )
        if not feeds:
            raise Refused(f"Source {source} offers no keys to any hub")
        if warehouse.keyed(plan.table()).sessions():
            raise Refused(
                f"Only an input table can be streamed, but {plan.table()} is filled from extracts"
            )
    return plan.table(), feeds


def load_feeds(
    warehouse: Warehouse,
    staging: DataFrame,
    feeds: Sequence[KeyFeed],
    sessions: Sessions = None,
    *,
    load_ts: datetime | None = None,
) -> Run:
    """Load a staging table using feeds defined in code rather than in metadata."""
    with warehouse.log.run(_JOB, _format_hub_names(feeds)) as run:
        session_ids = _find_sessions(run, staging, sessions)
        register_hub_keys(
            run,
            warehouse.hubs,
            HubLoadBatch().add(staging, session_ids, feeds),
            load_ts,
        )
    return run


def load_hub_by_hub(
    warehouse: Warehouse,
    staging: DataFrame,
    feeds: Sequence[KeyFeed],
    sessions: Sessions = None,
    *,
    load_ts: datetime | None = None,
) -> Iterator[Hub]:
    """Like ``load_feeds``, but write one hub at a time and yield each after it is committed.

    Closing the iterator stops a long load between hubs without losing progress.
    """
    with warehouse.log.run(_JOB, _format_hub_names(feeds)) as run:
        session_ids = _find_sessions(run, staging, sessions)
        for hub in dict.fromkeys(feed.hub for feed in feeds):
            batch = HubLoadBatch().add(
                staging, session_ids, [feed for feed in feeds if feed.hub == hub]
            )
            register_hub_keys(run, warehouse.hubs, batch, load_ts)
            yield hub


def catch_up_source(
    warehouse: Warehouse,
    source_id: int,
    *,
    day: date | None = None,
    load_ts: datetime | None = None,
) -> Run:
    """Like ``load_hubs``, but load every session after the source's watermark; see ``catch_up``."""
    with warehouse.log.run(_CATCH_UP_JOB, str(source_id)) as run:
        batch = HubLoadBatch()
        (plan,) = _read_plans(run, warehouse, [source_id], day)
        session_ids = _add_source_to_batch(
            run,
            warehouse,
            batch,
            plan,
            SessionsAfter(warehouse.control.last_session(source_id)),
        )
        register_hub_keys(run, warehouse.hubs, batch, load_ts)
        _advance_watermark(run, warehouse, source_id, session_ids)
    return run


def catch_up(
    warehouse: Warehouse,
    source_id: int,
    staging: DataFrame,
    feeds: Sequence[KeyFeed],
    *,
    sessions_per_write: int | None = None,
    load_ts: datetime | None = None,
) -> Run:
    """Incrementally load every session after the source's watermark, and advance the watermark.

    The watermark advances only after the keys are committed. By default all sessions are loaded in one
    pass over the hubs, which gives each key the same ``origin`` as loading them sequentially.
    """
    with warehouse.log.run(_CATCH_UP_JOB, str(source_id)) as run:
        session_ids = _find_sessions(
            run, staging, SessionsAfter(warehouse.control.last_session(source_id))
        )
        chunk_size = sessions_per_write or len(session_ids) or 1
        for start in range(0, len(session_ids), chunk_size):
            chunk = session_ids[start : start + chunk_size]
            register_hub_keys(
                run, warehouse.hubs, HubLoadBatch().add(staging, chunk, feeds), load_ts
            )
            _advance_watermark(run, warehouse, source_id, chunk)
    return run


def load_from_documents(
    warehouse: Warehouse,
    documents_df: DataFrame,
    hub: Hub,
    *,
    id_column: str,
    column: str,
    key: str,
    load_ts: datetime | None = None,
) -> Run:
    """Load the values of ``key`` from key/value documents into a hub, with the lowest document id as origin.

    Documents have no surrogate keys, so values are matched on business key alone, and new values get
    a derived surrogate key.
    """
    with warehouse.log.run(_JOB, hub.name) as run:
        pairs_df = kv.extract_pairs_by_key(
            documents_df.select(id_column, column), column, key
        )
        candidates_df = pairs_df.select(
            F.lit(hub.name).alias("hub_nm"),
            F.lit(hub.source_id).cast("bigint").alias("src_stm_id"),
            business_key("jvalue").alias("bk"),
            F.col(id_column).cast("bigint").alias("origin"),
        )
        register_hub_keys(
            run, warehouse.hubs, HubLoadBatch([candidates_df], {hub}), load_ts
        )
    return run


def register_hub_keys(
    run: Run, store: HubStore, batch: HubLoadBatch, load_ts: datetime | None = None
) -> None:
    """Append a batch's new keys in one write, and log candidate and inserted key counts per hub."""
    counts_by_hub = {}
    for attempt in range(1, MAX_ATTEMPTS + 1) if batch.offers else ():
        with run.step("append_keys", attempt=attempt) as step:
            try:
                counts_by_hub = _append_new_keys(store, batch, load_ts or utc_now())
            except ConcurrentWriteError:
                if attempt == MAX_ATTEMPTS:
                    raise
                step.warn(
                    "Another load changed these hubs meanwhile, so the keys are compared again"
                )
            else:
                step.descr = f"{sum(inserted for _, inserted in counts_by_hub.values())} new keys in {len(batch.hubs)} hubs"
                break
    for hub in sorted(batch.hubs | batch.unruled):
        key_qty, ins_qty = counts_by_hub.get(hub, (0, 0))
        step = run.note(
            _HUB_STEP, hub_nm=hub.name, src_stm_id=hub.source_id, key_qty=key_qty
        )
        step.descr, step.ins_qty = (
            f"{ins_qty} of {key_qty} offered keys were new",
            ins_qty,
        )
        if hub not in batch.hubs:
            step.warn(f"{hub.name} is not loaded, since no target of it has a rule")


def build_hub_report(log_df: DataFrame) -> DataFrame:
    """Report candidate and inserted key counts per hub from the run log, plus a null-hub row per error."""
    step_params = F.from_json(
        "step_prm", "hub_nm string, src_stm_id bigint, key_qty bigint"
    )
    steps_df = log_df.where(
        (F.col("step_nm") == _HUB_STEP) | (F.col("log_tp") == ERROR)
    )
    report_df = steps_df.withColumn("_about", step_params).select(
        "_about.*", "ins_qty", "log_tp", F.coalesce("err", "descr").alias("descr")
    )
    return report_df.fillna(0, ["key_qty", "ins_qty"])


def _append_new_keys(
    store: HubStore, batch: HubLoadBatch, load_ts: datetime
) -> dict[Hub, tuple[int, int]]:
    """Append new keys and return each hub's distinct candidate key count and inserted row count."""
    version = store.version()
    new_keys_df, observation = prepare_keys_for_append(
        union_all(*batch.offers), store.read(batch.hubs)
    )
    if "gk" not in new_keys_df.columns:
        new_keys_df = new_keys_df.withColumn("gk", surrogate_key(F.col("bk")))
    store.append(
        new_keys_df.withColumn("upd_dttm", timestamp_ntz_literal(load_ts)),
        version,
        batch.hubs,
    )
    return {
        Hub(row.hub_nm, row.src_stm_id): (row.key_qty, row.ins_qty)
        for row in observation.get["hubs"]
    }


def _read_plans(
    run: Run, warehouse: Warehouse, sources: Sequence[Source], day: date | None
) -> list[SourcePlan]:
    day = day or utc_now().date()
    with run.step("read_metadata", day=day.isoformat()):
        metadata = Metadata(
            as_of(warehouse.history("prm_s2t_rdv").read(), day),
            as_of(warehouse.catalog.table("prm_s2t_rdv_rule"), day),
            warehouse.catalog.table("prm_src_stm"),
        )
        return plan_sources(metadata, sources)


def _add_source_to_batch(
    run: Run,
    warehouse: Warehouse,
    batch: HubLoadBatch,
    plan: SourcePlan,
    sessions: Sessions,
) -> list[int]:
    """Add a source to the batch and return the matching session ids. Adds nothing if validation fails."""
    staging = _find_table(run, warehouse, plan)
    if staging is None:
        return []
    session_ids = _find_sessions(run, staging, sessions, source=plan.source)
    batch.add(
        staging,
        session_ids,
        _iter_valid_feeds(run, plan, select_sessions(staging, session_ids)),
    )
    batch.unruled |= plan.unruled_hubs(staging)
    return session_ids


def _find_table(run: Run, warehouse: Warehouse, plan: SourcePlan) -> DataFrame | None:
    with run.step("find_table", source=plan.source) as step:
        step.descr = table = plan.table()
        if table is None:
            step.warn(f"Source {plan.source} has no reference and no own key to load")
            return None
        if (staging := warehouse.staging(table)) is None:
            raise Refused(f"The staging table {table} does not exist")
        return staging


def _iter_valid_feeds(
    run: Run, plan: SourcePlan, staged_df: DataFrame
) -> Iterator[KeyFeed]:
    """Yield the source's validated feeds, logging a step per metadata chunk and a nested step per feed."""
    for records in plan.chunks(staged_df):
        with run.step("check_metadata", source=plan.source) as step:
            feeds = plan.feeds(staged_df, records)
            step.descr = f"{len(feeds)} feeds into {_format_hub_names(feeds)}"
            step.itemize(map(str, feeds))
        yield from feeds


def _find_sessions(
    run: Run, staging: DataFrame, sessions: Sessions, **step_params: object
) -> list[int]:
    with run.step("find_sessions", **step_params) as step:
        session_ids = find_sessions(staging, sessions)
        step.descr = f"Sessions {session_ids}"
        if not session_ids:
            step.warn("There is no session to load")
    return session_ids


def _advance_watermark(
    run: Run, warehouse: Warehouse, source_id: int, loaded_sessions: Collection[int]
) -> None:
    if loaded_sessions:
        with run.step("advance_control", last_ssn=max(loaded_sessions)):
            warehouse.control.advance(source_id, max(loaded_sessions))


def _format_hub_names(feeds: Collection[KeyFeed]) -> str:
    return ",".join(sorted({feed.hub.name for feed in feeds}))

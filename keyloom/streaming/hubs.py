"""Streaming hub loads from staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyloom.jobs.hub_load import HubLoadBatch, plan_stream, register_hub_keys
from keyloom.operators.chunks import chunks
from keyloom.operators.hubs import KeyFeed, extract_keys
from keyloom.operators.relational import union_all
from keyloom.plans.hub_plan import Source
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.runner import start


def stream_source(
    warehouse: Warehouse,
    source: Source,
    *,
    day: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream a source's staging table into every hub listed in its metadata as of ``day``.

    Metadata is read once at startup. Restart the stream to pick up changes: it resumes from its
    checkpoint, and the new metadata applies only to subsequent rows.
    """
    table, feeds = plan_stream(warehouse, source, day)
    name = f"hubs-{quote(table, safe='')}"
    return stream_into_hubs(
        warehouse, name, warehouse.catalog.stream(table), feeds, every=every
    )


def stream_into_hubs(
    warehouse: Warehouse,
    name: str,
    staging_df: DataFrame,
    feeds: Sequence[KeyFeed],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch into the hubs in the same way as a load session.

    Keys are deduplicated against the hubs, so the query is stateless and a batch replayed after a
    restart inserts only the missing keys.
    """
    hubs = {feed.hub for feed in feeds}

    def load_batch(candidate_keys_df: DataFrame) -> None:
        with warehouse.log.run("hub_stream", name) as run:
            register_hub_keys(
                run, warehouse.hubs, HubLoadBatch([candidate_keys_df], hubs)
            )

    return start(
        warehouse,
        name,
        union_all(*[extract_keys(staging_df, chunk) for chunk in chunks(feeds)]),
        load_batch,
        every,
    )

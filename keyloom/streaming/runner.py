"""Helpers for running streaming queries against a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyloom.sources.warehouse import Warehouse


def with_cached_batch(
    write_batch: Callable[[DataFrame], None],
) -> Callable[[DataFrame], None]:
    """Wrap a writer that reuses its micro-batch so the batch is cached for the duration of the call."""

    def write_cached_batch(batch_df: DataFrame) -> None:
        try:
            write_batch(batch_df.persist())
        finally:
            batch_df.unpersist()

    return write_cached_batch


def start(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch of new or updated rows to ``write_batch``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()

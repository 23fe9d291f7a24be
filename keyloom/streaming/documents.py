"""Tables maintained from a stream of key/value documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType

from keyloom.functions.logic import any_of
from keyloom.operators import kv
from keyloom.operators.relational import latest_per_key, null_safe_join
from keyloom.sources.screened import (
    ACCEPTED,
    QUARANTINED,
    filter_by_verdict,
    with_verdict,
)
from keyloom.sources.versioned import AppendOnlyTable, UpsertTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.runner import with_cached_batch, start


class FlattenedPairs:
    """Key/value pairs of documents, deduplicated by document id no matter how late a duplicate arrives.

    Ids are checked against the target table, so the query is stateless and batch replays are
    idempotent. Unlike with a streaming ``dropDuplicates``, duplicates of a hot key are combined before
    the shuffle. Accepted pairs and quarantined documents are committed atomically.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        documents: DataFrame,
        id_column: str,
        column: str,
    ) -> None:
        self._warehouse, self._name = warehouse, table
        self._documents = documents
        self._id = id_column
        self._column = column
        schema = self._flatten(documents).schema
        self._table = AppendOnlyTable(
            warehouse.spark, warehouse.path(table), schema, partition_by=["verdict"]
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start appending the stream to the table."""
        return start(
            self._warehouse,
            self._name,
            self._documents,
            with_cached_batch(self._append),
            every,
        )

    def pairs(self) -> DataFrame:
        """Return the key/value pairs accepted so far."""
        return filter_by_verdict(self._table.read(), ACCEPTED).drop(
            "problem", "rejected_text"
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed documents seen so far, with their ``problem`` and ``rejected_text``."""
        return filter_by_verdict(self._table.read(), QUARANTINED).drop(
            "pos", "jkey", "jvalue"
        )

    def _append(self, batch_df: DataFrame) -> None:
        new_df = batch_df.dropDuplicates([self._id])
        if self._table.live_versions():
            new_df = null_safe_join(
                new_df, self._stored_ids(batch_df), [self._id], "left_anti"
            )
        self._table.append(self._flatten(new_df))

    def _stored_ids(self, batch_df: DataFrame) -> DataFrame:
        """Return stored ids within the batch's id ranges. Ids mostly increase, so the scan skips older batches.

        Numeric ids get one range per order of magnitude of lag behind the batch's maximum id, so a
        late-arriving id does not widen a single range to cover the whole table.
        """
        id_col, group_cols = F.col(self._id), []
        if isinstance(batch_df.schema[self._id].dataType, NumericType):
            max_id = batch_df.agg(F.max(id_col)).first()[0]
            group_cols = [F.floor(F.log2(F.lit(max_id) - id_col.cast("double") + 1))]
        ranges = (
            batch_df.groupBy(*group_cols)
            .agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"))
            .collect()
        )
        in_range = any_of(id_col.between(bounds.low, bounds.high) for bounds in ranges)
        return (
            self._table.read()
            .where(in_range | id_col.isNull())
            .select(id_col)
            .distinct()
        )

    def _flatten(self, documents: DataFrame) -> DataFrame:
        return with_verdict(
            kv.flatten_with_errors(documents, self._column), F.isnotnull("problem")
        )


class LatestValues:
    """The latest value per entity and key. ``order`` names the document's timestamp and id columns, in that order.

    The table resolves each key to its latest row on read. Batches therefore need no lookup against
    it, and neither a late document nor a replayed batch can overwrite a newer value.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        documents: DataFrame,
        column: str,
        entity_column: str,
        order: Sequence[str],
    ) -> None:
        self._warehouse, self._name = warehouse, table
        entity_docs_df = documents.select(entity_column, *order, column).where(
            F.isnotnull(entity_column)
        )
        self._pairs = kv.flatten(entity_docs_df, column).where("jkey IS NOT NULL")
        self._table = UpsertTable(
            warehouse.spark,
            warehouse.path(table),
            self._pairs.schema,
            [entity_column, "jkey"],
            newest_by=[*order, "pos"],
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start upserting the stream into the table."""
        return start(self._warehouse, self._name, self._pairs, self._upsert, every)

    def read(self) -> DataFrame:
        """Return the latest value for each entity and key."""
        return self._table.read()

    def _upsert(self, pairs_df: DataFrame) -> None:
        self._table.upsert(
            latest_per_key(pairs_df, self._table.keys, self._table.newest_by)
        )

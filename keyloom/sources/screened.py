"""A table that stores accepted rows alongside a quarantine of rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.parquet import observe_metrics
from keyloom.sources.versioned import SessionPartitionedTable, VersionedTable

ACCEPTED, QUARANTINED = "accepted", "quarantined"

_logger = logging.getLogger("keyloom")


class WriteCounts(NamedTuple):
    """Accepted and quarantined row counts for a write."""

    accepted: int
    quarantined: int


def with_verdict(df: DataFrame, is_rejected: Column) -> DataFrame:
    """Add the ``verdict`` partition column, which separates accepted from quarantined rows."""
    return df.withColumn(
        "verdict", F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    )


def filter_by_verdict(df: DataFrame, verdict: str) -> DataFrame:
    """Return the stored rows with the given verdict. The other partition is pruned."""
    return df.where(F.col("verdict") == verdict).drop("verdict")


class ValidatedTable:
    """A table with separate partitions for accepted and quarantined rows.

    Both are written in one pass over the input and committed atomically, so no row is lost between
    them and expensive validation runs only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, by_session: bool = False
    ) -> None:
        self.path = path
        if by_session:
            self._table = SessionPartitionedTable(spark, path, then_by=["verdict"])
        else:
            self._table = VersionedTable(spark, path, partition_by=["verdict"])

    def write(
        self, df: DataFrame, is_rejected: Column, sessions: Iterable[int] | None = None
    ) -> WriteCounts:
        """Replace the whole table or, if it is partitioned by session, only the given sessions."""
        metrics = {
            verdict: F.count_if(F.col("verdict") == verdict)
            for verdict in WriteCounts._fields
        }
        validated_df, observation = observe_metrics(
            with_verdict(df, is_rejected), metrics
        )
        if sessions is None:
            self._table.publish(validated_df)
        else:
            self._table.replace_sessions(validated_df, sessions)
        counts = WriteCounts(**observation.get)
        if counts.quarantined:
            _logger.warning(
                "%d rows are quarantined in %s", counts.quarantined, self.path
            )
        return counts

    def read(self) -> DataFrame:
        """Return all rows, including the ``verdict`` column."""
        return self._table.read()

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return filter_by_verdict(self.read(), ACCEPTED)

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return filter_by_verdict(self.read(), QUARANTINED)

"""Effective-dated history, partitioned so that a merge reads and rewrites only rows that can still change.

A row version is *settled* as of a date if it ended before that date, so merges on or after that date
never modify it. Each write stores newly settled rows in a ``settled_by=<date>`` partition, which later
incremental writes retain. All other rows go to the ``open`` partition, which the next write replaces.
Merge cost therefore scales with the current size of the dimension rather than the length of its history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.dates import day_literal, is_inverted
from keyloom.sources.files import glob_one_of
from keyloom.sources.versioned import VersionedTable

_SETTLED_BY, _OPEN = "settled_by", "open"


class Revision(NamedTuple):
    """A subset of history rows and a callback that overwrites only that subset."""

    rows: DataFrame
    replace: Callable[[DataFrame], None]


class HistoryTable:
    """A history table with ``eff_dt`` and ``end_dt`` columns. Reads return ``initial`` until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self._table = _IncrementalHistoryTable(
            spark, path, partition_by=[_SETTLED_BY], initial=initial
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the full history, unaffected by later writes."""
        return self._table.read()

    def write(self, df: DataFrame, day: date) -> DataFrame:
        """Overwrite the full history as of ``day`` and return the stored result."""
        self._table.publish(_with_partition_column(df, day))
        return self.read()

    def revise(self, day: date, *, whole: bool = False) -> Revision:
        """Return a revision with at least the rows that end on or after ``day`` or have an inverted date range.

        The revision covers the full history if ``whole`` is set, or if ``day`` precedes the latest settled
        partition, since a backdated merge may reopen settled rows.
        Its ``replace`` callback raises ``ConcurrentWriteError`` if another job has written in the meantime.
        """
        base_version = self._table.version()
        is_incremental = (
            bool(base_version) and not whole and self._table.settled_by() <= day
        )

        def replace(df: DataFrame) -> None:
            self._table.publish(
                _with_partition_column(df, day),
                patch=is_incremental,
                based_on=base_version,
            )

        return Revision(
            self._table.read_open() if is_incremental else self.read(), replace
        )

    def live_versions(self) -> list[str]:
        """Return the version directories that make up the history. Compaction reduces them to one."""
        return self._table.live_versions()

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to remove."""
        return self._table.superseded()


class _IncrementalHistoryTable(VersionedTable):
    """A versioned table in which each patch adds a settled partition and replaces the open partition."""

    def read_open(self) -> DataFrame:
        latest_version = self.live_versions()[-1]
        return self._rows(self._parts([latest_version], _OPEN), latest_version)

    def settled_by(self) -> date:
        dates = [
            date.fromisoformat(partition.rpartition("=")[2])
            for partition in self._settled(self.live_versions())
        ]
        return max(dates, default=date.min)

    def superseded(self) -> list[str]:
        stale_partitions = self._parts(self.live_versions()[:-1], _OPEN)
        return super().superseded() + [
            f"{self.folder.path}/{partition}" for partition in stale_partitions
        ]

    def _combine(self, versions: list[str]) -> DataFrame:
        return self._rows(
            self._settled(versions) + self._parts(versions[-1:], _OPEN), versions[-1]
        )

    def _settled(self, versions: list[str]) -> list[str]:
        return self._parts(versions, "????-??-??")

    def _parts(self, versions: list[str], pattern: str) -> list[str]:
        return (
            self.folder.find(f"{glob_one_of(versions)}/{_SETTLED_BY}={pattern}")
            if versions
            else []
        )

    def _rows(self, partitions: list[str], latest_version: str) -> DataFrame:
        return self._read_parts(partitions, latest_version).drop("version", _SETTLED_BY)


def _with_partition_column(df: DataFrame, day: date) -> DataFrame:
    is_settled = (F.col("end_dt") < day_literal(day)) & ~is_inverted()
    return df.withColumn(
        _SETTLED_BY, F.when(is_settled, day.isoformat()).otherwise(_OPEN)
    )

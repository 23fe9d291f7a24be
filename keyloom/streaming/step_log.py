"""Live monitoring of the step log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.step_log import hourly_totals
from keyloom.sources.versioned import UpsertTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.runner import start


class HourlyTotals:
    """A table of step, warning, error and inserted-row counts per clock hour and job.

    The streaming state holds one row per hour and job. Each batch upserts full totals for the
    affected hours rather than increments, so replays do not double-count.
    """

    def __init__(self, warehouse: Warehouse, table: str, log_df: DataFrame) -> None:
        self._warehouse, self._name = warehouse, table
        self._totals = hourly_totals(log_df)
        keys = ["hour_dttm", "job_nm"]
        self._table = UpsertTable(
            warehouse.spark, warehouse.path(table), self._totals.schema, keys
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start upserting hourly totals into the table."""
        return start(
            self._warehouse, self._name, self._totals, self._table.upsert, every
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

"""Access to the input and state tables that jobs read and write."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.operators.relational import union_all
from keyloom.sources.catalog import open_catalog
from keyloom.sources.history_table import HistoryTable
from keyloom.sources.hub_store import HubStore
from keyloom.sources.journal import LoadControl
from keyloom.sources.parquet import create_local_dataframe
from keyloom.sources.run_log import RunLog
from keyloom.sources.screened import ValidatedTable
from keyloom.sources.versioned import SessionPartitionedTable, VersionedTable


class Warehouse:
    """Read-only input tables under ``data_path`` and output tables under ``state_path``.

    ``data_path`` is a directory, or ``catalog:<schema>`` for tables in the Spark session's catalog.
    Mutable tables, such as the hubs or mappings, are initialized from the input table of the same
    name, and their changes are written to the state directory.
    """

    def __init__(self, spark: SparkSession, data_path: str, state_path: str) -> None:
        self.spark = spark
        self.catalog = open_catalog(spark, data_path)
        self.state_path = state_path

    def path(self, name: str) -> str:
        """Return the path of a table or streaming checkpoint in the state directory."""
        return f"{self.state_path}/{name}"

    @cached_property
    def hubs(self) -> HubStore:
        """The hub key store."""
        return HubStore(self.spark, self.path("hub_keys"), self._input("hub_keys"))

    @cached_property
    def log(self) -> RunLog:
        """The log of job runs for this state directory."""
        return RunLog(self.spark, self.path("log_dwh"))

    @cached_property
    def control(self) -> LoadControl:
        """The load control table, which tracks the last processed session per source."""
        return LoadControl(self.spark, self.path("prm_load_cntr"))

    def history(
        self, name: str, schema: str | StructType | None = None
    ) -> HistoryTable:
        """Return an effective-dated history table. With no input table, it starts empty if ``schema`` is given."""
        initial_df = self._input(name)
        if initial_df is None and schema is not None:
            initial_df = create_local_dataframe(self.spark, [], schema)
        return HistoryTable(self.spark, self.path(f"history/{name}"), initial_df)

    def versioned(self, name: str) -> VersionedTable:
        """Return a versioned table that jobs replace in full."""
        return VersionedTable(self.spark, self.path(name), initial=self._input(name))

    def keyed(self, name: str) -> SessionPartitionedTable:
        """Return the table of staging sessions that have been stored with surrogate keys."""
        return SessionPartitionedTable(self.spark, self.path(name.replace(".", "_")))

    def staging(self, name: str) -> DataFrame | None:
        """Read a staging table, if it exists, with ``keyed`` sessions overriding those of the input table."""
        keyed_table = self.keyed(name)
        input_df = self.catalog.as_stored(name) if self.catalog.exists(name) else None
        if not (keyed_sessions := keyed_table.sessions()):
            return input_df
        if input_df is None:
            return keyed_table.read()
        return union_all(
            input_df.where(~F.col("ssn").isin(keyed_sessions)), keyed_table.read()
        )

    def screened(self, name: str, *, by_session: bool = False) -> ValidatedTable:
        """Return a table that quarantines rejected rows."""
        return ValidatedTable(self.spark, self.path(name), by_session=by_session)

    def _input(self, name: str) -> DataFrame | None:
        return self.catalog.table(name) if self.catalog.exists(name) else None

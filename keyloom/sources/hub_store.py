"""Parquet storage for Data Vault hubs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.hubs import (
    HUB_COLUMNS,
    Hub,
    repartition_for_write,
    belongs_to_hub,
    belongs_to_any_hub,
)
from keyloom.sources import schemas
from keyloom.sources.files import glob_one_of
from keyloom.sources.parquet import read_partitions
from keyloom.sources.versioned import VersionedTable


class HubStore:
    """An insert-only Parquet store for all hubs, partitioned by load and source ID.

    ``inherited`` holds keys previously registered outside this store. They are included in reads
    without being copied, until the first ``rewrite``.

    Appends are atomic across hubs. A write that passes a ``version`` as ``based_on`` raises
    ``ConcurrentWriteError`` if another job has written since that version. An append only conflicts
    with writes to the source partitions of its ``hubs``.
    """

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self._table = VersionedTable(spark, path, partition_by=["src_stm_id"])
        self._inherited = inherited

    def read(self, hubs: Collection[Hub] | None = None) -> DataFrame:
        """Read the given hubs, or all hubs by default. Other sources' partitions are pruned before file listing."""
        df = self._files(_source_id_glob(hubs)).drop("origin")
        if self._inherited is not None and not self._table.was_replaced():
            df = df.unionByName(self._inherited.selectExpr(*HUB_COLUMNS))
        return df if hubs is None else df.where(belongs_to_any_hub(hubs))

    def stored(self) -> DataFrame:
        """Return the rows in this store's own files, with the ``origin`` that first supplied each key."""
        return self._files("*")

    def version(self) -> int:
        """Return the current table version, which increases with every write."""
        return self._table.version()

    def written_after(self, version: int, hub: Hub) -> DataFrame:
        """Return the hub's rows written after the given version."""
        return self._files(str(hub.source_id), version).where(belongs_to_hub(hub))

    def append(
        self,
        df: DataFrame,
        based_on: int | None = None,
        hubs: Collection[Hub] | None = None,
    ) -> None:
        """Append hub rows. The caller must ensure that they are new and already partitioned for writing."""
        self._table.append(
            df, based_on=based_on, among=f"src_stm_id={_source_id_glob(hubs)}"
        )

    def rewrite(self, df: DataFrame, based_on: int | None = None) -> DataFrame:
        """Atomically overwrite all hubs and return the stored rows, including any extra columns."""
        typed_df = df.withColumn("src_stm_id", F.col("src_stm_id").cast("bigint"))
        return self._table.write(repartition_for_write(typed_df), based_on=based_on)

    def _files(self, source_glob: str, after_version: int = 0) -> DataFrame:
        folder = self._table.folder
        versions = self._table.live_versions(after_version)
        partitions = (
            folder.find(f"{glob_one_of(versions)}/src_stm_id={source_glob}")
            if versions
            else []
        )
        df = read_partitions(
            self.spark,
            folder.path,
            partitions,
            f"{schemas.HUB_KEYS_SCHEMA}, origin bigint",
        )
        return df.selectExpr(*HUB_COLUMNS, "origin")


def _source_id_glob(hubs: Collection[Hub] | None) -> str:
    return "*" if hubs is None else glob_one_of({hub.source_id for hub in hubs})

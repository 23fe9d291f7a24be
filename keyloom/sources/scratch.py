"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage: it survives executor loss, and Spark plans the next
step from its actual size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from keyloom.sources.files import Folder, glob_escape
from keyloom.sources.parquet import observe_metrics, write_parquet

_PROCESS_SUBDIR = f"keyloom-{uuid4().hex}"
_scratch_dirs: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's subdirectory of the checkpoint directory."""
    _scratch_dirs.add(checkpoint_dir := get_checkpoint_dir(spark))
    return f"{checkpoint_dir}/{_PROCESS_SUBDIR}/{prefix}-{uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete everything this process wrote under ``new_scratch_path``, invalidating DataFrames that read it."""
    while _scratch_dirs:
        Folder(spark, _scratch_dirs.pop()).withdraw(_PROCESS_SUBDIR)


class ScratchTable(Folder):
    """A DataFrame materialized once to its own directory.

    ``rows`` reads the data back. ``metrics`` holds the values of the aggregates passed as keyword
    arguments, computed during the write. As a context manager, the table is deleted on exit.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        spark = df.sparkSession
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        observed_df, observation = (
            observe_metrics(df, metrics) if metrics else (df, None)
        )
        write_parquet(observed_df, self.path)
        self.metrics: dict[str, Any] = observation.get if observation else {}
        self.rows = spark.read.schema(df.schema).parquet(glob_escape(self.path))

    def discard(self) -> None:
        """Delete this table's directory. ``rows`` cannot be used afterwards."""
        self._system.delete(self._to_path(self.path), True)

    def advance(self, df: DataFrame, **metrics: Column) -> ScratchTable:
        """Materialize the next iteration's state, which may read this table, then delete this table."""
        next_table = ScratchTable(df, **metrics)
        self.discard()
        return next_table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def read_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read scratch tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[glob_escape(table.path) for table in tables]
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, so it is computed only once."""
    return ScratchTable(df).rows

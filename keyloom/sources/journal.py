"""Append-only control tables that jobs write to in small batches."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.dates import utc_now
from keyloom.sources import schemas
from keyloom.sources.files import Folder, glob_escape
from keyloom.sources.parquet import create_local_dataframe, create_arrow_table


class Journal:
    """An append-only table, initially empty. Each append creates its own file, so concurrent writes are safe."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later appends."""
        if not self.folder.exists():
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(glob_escape(self.folder.path))

    def add(self, *rows: tuple) -> None:
        """Append a few rows from the driver. No Spark task runs, so this works when executors are busy or lost."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            create_arrow_table(rows, StructType.fromDDL(self.schema)), buffer
        )
        self.folder.publish_file(
            f"{uuid4().hex}.parquet", buffer.getvalue().to_pybytes()
        )


class LoadControl(Journal):
    """A control table that tracks the last loaded session (high-water mark) for each source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.LOAD_CONTROL_SCHEMA)

    def last_session(self, source_id: int) -> int | None:
        """Return the source's last loaded session, or ``None`` if it was never loaded."""
        return (
            self.read()
            .where(F.col("src_stm_id") == source_id)
            .agg(F.max("last_ssn"))
            .first()[0]
        )

    def advance(self, source_id: int, session_id: int) -> None:
        """Record that the source is loaded up to and including the given session."""
        self.add((source_id, session_id, utc_now()))

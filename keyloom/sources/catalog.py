"""Read-only access to input tables in a Parquet directory or the Spark catalog."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.keys import quoted
from keyloom.sources import schemas
from keyloom.sources.files import Folder, glob_escape

# Approximate micro-batch size when processing a backlog. Limits the work lost if a stream is interrupted.
BATCH_BYTES = 256 * 2**30

_CATALOG_PREFIX = "catalog:"


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    """Return a ``SessionCatalog`` for ``catalog:<schema>``, or a ``FolderCatalog`` for a directory path."""
    if location.startswith(_CATALOG_PREFIX):
        return SessionCatalog(spark, location.removeprefix(_CATALOG_PREFIX))
    return FolderCatalog(spark, location)


class Catalog(ABC):
    """Interface for reading input tables by name. Declared schemas come from ``schemas.SCHEMAS_BY_TABLE``."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to its stored schema."""

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, ignoring any declared schema."""

    @abstractmethod
    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving rows."""


class FolderCatalog(Catalog):
    """A directory-backed catalog that maps table ``a.b`` or ``a_b`` to the file or directory ``a_b.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def exists(self, name: str) -> bool:
        return bool(Folder(self.spark, self.path).find(glob_escape(_file_name(name))))

    def table(self, name: str) -> DataFrame:
        if name not in schemas.SCHEMAS_BY_TABLE:
            return self.as_stored(name)
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self._pattern(name)
        )

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._pattern(name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        # The streaming file source only accepts directories and globs. Braces turn a single file name into a glob.
        pattern = f"{glob_escape(self.path)}/{{{glob_escape(_file_name(name))}}}"
        reader = self.spark.readStream.schema(
            schemas.SCHEMAS_BY_TABLE.get(name) or self.as_stored(name).schema
        )
        folder = self._folder(name)
        if folder.find("*=*"):
            # Without basePath, partition columns would be null when reading through a glob.
            reader = reader.option("basePath", folder.path)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{_file_name(name)}")

    def _pattern(self, name: str) -> str:
        return glob_escape(f"{self.path}/{_file_name(name)}")


class SessionCatalog(Catalog):
    """A catalog of tables in any format registered with the SparkSession, such as metastore tables.

    Unqualified names are resolved in ``schema``. Schema-qualified names, which the mappings use for
    staging tables, keep their own schema and are resolved in the same catalog, if ``schema`` specifies one.
    """

    def __init__(self, spark: SparkSession, schema: str) -> None:
        self.spark = spark
        self.schema = schema

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def table(self, name: str) -> DataFrame:
        return _apply_declared_schema(self.as_stored(name), name)

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return _apply_declared_schema(reader.table(self._identifier(name)), name)

    def _identifier(self, name: str) -> str:
        *catalog, schema = self.schema.split(".")
        parts = name.split(".", 1) if "." in name else [schema, name]
        return ".".join(map(quoted, [*catalog, *parts]))


def _apply_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the table's declared schema, if any. Missing columns are filled with null."""
    if name not in schemas.SCHEMAS_BY_TABLE:
        return df
    columns = {column.lower(): F.col(quoted(column)) for column in df.columns}
    schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name])
    return df.select(
        [
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _file_name(name: str) -> str:
    return name.replace(".", "_") + ".parquet"

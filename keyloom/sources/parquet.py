"""Helpers for reading and writing Parquet and creating small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources.files import glob_escape


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Create a small Arrow table from rows of Python values."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read the given partitions without listing the others. Return an empty DataFrame if none are given."""
    if not partitions:
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(
        *[glob_escape(f"{path}/{partition}") for partition in partitions]
    )


def write_parquet(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), claimed: bool = False
) -> None:
    """Write to a new directory, or append to one that the caller has ``claimed``. Never overwrites existing data."""
    df.write.parquet(
        path,
        mode="append" if claimed else "error",
        partitionBy=list(partition_by),
        compression="zstd",
    )


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action. Return the DataFrame and its Observation."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_columns), observation

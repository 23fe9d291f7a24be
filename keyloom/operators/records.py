"""Parse JSON arrays of objects into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from keyloom.functions.json_text import json_objects
from keyloom.functions.text import parse_integer


def explode_json_records(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Explode a column of JSON arrays into one row per object, with ``pos`` and the object's fields.

    ``schema`` declares the fields in DDL. Each is cast independently, so ``7`` and ``"7"`` are equivalent,
    and a missing or invalid value becomes null. Text that is not an array of objects produces a single
    row with a null ``pos`` and the text in ``rejected_text``. Null input produces no rows.
    """
    fields = StructType.fromDDL(schema)
    passthrough = [name for name in df.columns if name != column]
    return (
        df.where(F.isnotnull(column))
        .withColumn("_records", json_objects(column, *fields.names))
        .withColumn("rejected_text", F.when(F.isnull("_records"), F.col(column)))
        .select(
            *passthrough,
            "rejected_text",
            F.posexplode_outer("_records").alias("_i", "_record"),
        )
        .where("_i IS NOT NULL OR rejected_text IS NOT NULL")
        .select(
            *passthrough,
            F.expr("_i + 1 AS pos"),
            *map(_cast_member, fields),
            "rejected_text",
        )
    )


def _cast_member(field: StructField) -> Column:
    raw_value = F.col("_record")[field.name]
    data_type = field.dataType.simpleString()
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_value, data_type).alias(field.name)
    return raw_value.try_cast(data_type).alias(field.name)

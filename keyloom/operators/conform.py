"""Validate rows against a table's schema and constraints, which Parquet itself cannot enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.keys import quoted
from keyloom.functions.logic import all_not_null
from keyloom.functions.text import parse_as
from keyloom.operators.relational import null_safe_join

WHOLE_ROW = "*"


@dataclass(frozen=True)
class FieldSpec:
    """A column definition. ``default`` applies only if the column is missing from the input."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and unique keys. Keys containing a null never count as duplicates."""

    fields: tuple[FieldSpec, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @classmethod
    def from_ddl(cls, ddl: str) -> TableSpec:
        """Build a spec from a DDL string such as ``id bigint NOT NULL, name varchar(50)``."""
        fields = []
        for column in StructType.fromDDL(ddl):
            length = getattr(column.dataType, "length", None)
            data_type = column.dataType.simpleString() if length is None else "string"
            fields.append(
                FieldSpec(column.name, data_type, not column.nullable, length)
            )
        return cls(tuple(fields))

    @property
    def names(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]


def violation(kind: str, column_name: str, value: Column) -> Column:
    """Build a struct for the ``violations`` array."""
    return F.named_struct(
        *map(F.lit, ("violation", kind, "column_name", column_name, "value")),
        value.cast("string"),
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types, apply defaults and add a ``violations`` column.

    ``violations`` is an array of structs with ``violation`` (``not_null``, ``wrong_type``, ``too_long``
    or ``not_unique``), ``column_name`` and the offending ``value``. It is empty for valid rows.
    Undeclared columns pass through. Only uniqueness checks require a shuffle.
    """
    input_types = dict(df.dtypes)
    casts, checks = {}, []
    for field in spec.fields:
        value = (
            F.col(quoted(field.name))
            if field.name in input_types
            else F.lit(field.default)
        )
        conditions = {}
        if field.required:
            conditions["not_null"] = value.isNull()
        if input_types.get(field.name) != field.type:
            casts[field.name] = _cast_value(
                value, field.type, input_types.get(field.name)
            )
            conditions["wrong_type"] = value.isNotNull() & casts[field.name].isNull()
        if field.max_length is not None:
            conditions["too_long"] = F.length(value) > field.max_length
        checks += [
            F.when(is_violated, violation(kind, field.name, value))
            for kind, is_violated in conditions.items()
        ]
    violations = F.array(*checks).cast(
        "array<struct<violation:string,column_name:string,value:string>>"
    )
    validated = df.withColumns({**casts, "violations": F.array_compact(violations)})
    for key_columns in spec.unique:
        validated = _flag_duplicate_keys(validated, key_columns)
    return validated


def _cast_value(value: Column, target_type: str, source_type: str | None) -> Column:
    if (source_type, target_type) == ("string", "date"):
        # A plain cast would also accept a bare year or a date with trailing text.
        return parse_as(value, "date", "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return value.try_cast(target_type)


def _flag_duplicate_keys(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    counts = (
        df.where(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_violation = violation(
        "not_unique", WHOLE_ROW, F.to_json(F.struct(*key_columns))
    )
    violations = F.when(
        F.isnotnull("_copies"), F.array_append("violations", duplicate_violation)
    )
    flagged = null_safe_join(df, counts.where("_copies > 1"), key_columns)
    return flagged.withColumn(
        "violations", violations.otherwise(F.col("violations"))
    ).drop("_copies")

"""Business keys, surrogate keys and change-detection hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Persisted key format: the null placeholder and the composite key delimiter.
UNKNOWN_KEY = "-1"
PART_SEPARATOR = "||"

# Start position and length of the five hex digit groups in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))

# Each value of these types casts to a unique, non-empty string that contains no comma.
_PLAIN_TYPES = (BooleanType, DateType, DecimalType, IntegralType, TimestampNTZType)


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier to prevent SQL injection through metadata."""
    return "`" + name.replace("`", "``") + "`"


def cast_to_string(name: str) -> Column:
    """Cast the named column to string."""
    return F.expr(_text(name))


def business_key(name: str) -> Column:
    """Cast the named column to string, mapping null to the key of the hub's "unknown" member."""
    return F.expr(_string_or_default_sql(name, UNKNOWN_KEY))


def composite_key(columns: Sequence[str], *, keep_order: bool = False) -> Column:
    """Build a business key from one or more columns.

    Unless ``keep_order`` is set, columns are sorted by name so the key is independent of input order.
    Null parts become empty strings. If all parts are null, the result is the unknown key.
    """
    if len(columns) == 1:
        return business_key(columns[0])
    parts_sql = ", ".join(
        _string_or_default_sql(name, "")
        for name in (columns if keep_order else sorted(columns))
    )
    all_null_sql = " AND ".join(f"{quoted(name)} IS NULL" for name in columns)
    return F.expr(
        f"if({all_null_sql}, '{UNKNOWN_KEY}', concat_ws('{PART_SEPARATOR}', {parts_sql}))"
    )


def surrogate_key(key: Column) -> Column:
    """Derive a deterministic UUID from a business key, so it is stable across loads."""
    digest = F.md5(key)
    return F.concat_ws(
        "-", *[digest.substr(start, length) for start, length in _UUID_GROUPS]
    )


def hash_diff(columns: Sequence[str]) -> Column:
    """Compute the change-detection hash of the columns in the given order.

    The format has no delimiter and encodes null as ``-1``, so it cannot detect text shifting between adjacent
    columns or a null changing to ``-1``. ``operators.scd2.find_hash_diff_misses`` detects such changes.
    """
    values_sql = ", ".join(
        _string_or_default_sql(name, UNKNOWN_KEY) for name in columns
    )
    return F.expr(f"md5(concat({values_sql}))")


def row_fingerprint(schema: StructType) -> Column:
    """Build a compact, non-null fingerprint for null-safe comparison of entire rows.

    It contains the SHA-256 of the serialized columns. Unlike ``hash_diff``, the encoding is unambiguous: values
    are delimited, strings are length-prefixed, and only null is empty. Columns whose equality differs from string
    equality, such as floats, timezone-aware timestamps or collated strings, are kept as separate struct fields.
    """
    serialized_columns, unhashed_columns = [], []
    for field in schema:
        column = quoted(field.name)
        if field.dataType == StringType():
            serialized_columns.append(
                F.expr(
                    f"coalesce(concat(CAST(octet_length({column}) AS string), ':', {column}), '')"
                )
            )
        elif isinstance(field.dataType, _PLAIN_TYPES):
            serialized_columns.append(F.expr(_string_or_default_sql(field.name, "")))
        else:
            unhashed_columns.append(column)
    return F.struct(
        F.unhex(F.sha2(F.concat_ws(",", *serialized_columns), 256)), *unhashed_columns
    )


def _text(name: str) -> str:
    return f"CAST({quoted(name)} AS string)"


def _string_or_default_sql(name: str, default: str) -> str:
    return f"coalesce({_text(name)}, '{default}')"

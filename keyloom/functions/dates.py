"""Helpers for validity intervals and TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.keys import quoted

# Sentinel dates stored for versions with an unbounded start or an open end.
MIN_EFFECTIVE_DATE = date(1900, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse storage format."""
    return datetime.now(UTC).replace(tzinfo=None)


def day_literal(day: date) -> Column:
    """Return a DATE literal column."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal column, converting timezone-aware values to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def is_valid_on(day: date | str) -> Column:
    """Check whether ``day``, a date or column name, falls between ``eff_dt`` and ``end_dt`` inclusive.

    A null bound is treated as unbounded.
    """
    day_sql = f"DATE '{day.isoformat()}'" if isinstance(day, date) else quoted(day)
    return F.expr(
        f"(eff_dt IS NULL OR eff_dt <= {day_sql}) AND (end_dt IS NULL OR end_dt >= {day_sql})"
    )


def is_inverted() -> Column:
    """Check whether a version ends before it starts. Never returns null."""
    return F.expr("(eff_dt > end_dt) IS TRUE")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including fractions, between two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(24,6)").cast("double")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour.

    ``date_trunc`` would convert through the session time zone and shift values in a daylight saving gap.
    """
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )

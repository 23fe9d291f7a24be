"""Strict string parsers that return null where a cast would trim, round or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str, pattern: str) -> Column:
    """Cast the string to ``data_type``, or return null if it does not match the pattern or fit the type."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional leading minus as an integer. Returns null if invalid or out of range."""
    return parse_as(text, data_type, "-?[0-9]+")

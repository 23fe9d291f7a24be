"""Select and profile the load sessions (``ssn``) of a staging table."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.keys import row_fingerprint
from keyloom.operators.relational import null_safe_join


@dataclass(frozen=True)
class SessionsAfter:
    """Selects sessions greater than ``session``, or all sessions if it is ``None``."""

    session: int | None


# Session selector: None for the latest, a JSON list such as [{"ssn": 9}], session ids, or a range.
Sessions = str | Iterable[int] | SessionsAfter | None


def parse_session_list(text: str) -> list[int]:
    """Parse a JSON list such as ``[{"ssn": 9}, {"ssn": "17"}]`` into sorted, distinct session ids."""
    try:
        elements = json.loads(text)
    except ValueError as error:
        raise Refused(f"The session list is not JSON: {error}") from error
    if not isinstance(elements, list):
        raise Refused("The session list is not a JSON array")
    sessions = set()
    for element in elements:
        session = str(element.get("ssn")) if isinstance(element, dict) else ""
        if not re.fullmatch("-?[0-9]{1,18}", session):
            raise Refused(
                f"No integer ssn in session list element {json.dumps(element)}"
            )
        sessions.add(int(session))
    return sorted(sessions)


def get_max_session(staging: DataFrame) -> int | None:
    """Return the highest session id, or ``None`` if the table is empty."""
    return staging.agg(F.max("ssn")).first()[0]


def select_latest_session(staging: DataFrame) -> DataFrame:
    """Filter to the latest session. Its id is collected first to allow predicate pushdown."""
    return staging.where(F.col("ssn") == get_max_session(staging))


def select_sessions(staging: DataFrame, sessions: Iterable[int]) -> DataFrame:
    """Filter to the given sessions."""
    return staging.where(F.col("ssn").isin(list(sessions)))


def find_sessions(staging: DataFrame, selector: Sessions) -> list[int]:
    """Return the session ids in the table that match ``selector``, in ascending order."""
    if selector is None:
        return [
            session for session in [get_max_session(staging)] if session is not None
        ]
    if not isinstance(selector, SessionsAfter):
        staging = select_sessions(
            staging,
            parse_session_list(selector) if isinstance(selector, str) else selector,
        )
    elif selector.session is not None:
        staging = staging.where(F.col("ssn") > selector.session)
    return sorted(
        row.ssn for row in staging.select("ssn").dropna().distinct().collect()
    )


def summarize_sessions(
    staging: DataFrame,
    entity_column: str,
    gk_column: str,
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Profile each session.

    Returns ``row_qty``, ``distinct_row_qty``, ``entity_qty`` (distinct values of ``entity_column``),
    ``no_gk_qty``, ``max_<column>`` for each of ``max_columns``, and ``is_latest``. Distinct rows are
    counted by ``row_fingerprint``, so only fingerprints and entity values are shuffled, and no single
    task processes a whole session. The other metrics are aggregated in a separate, column-pruned scan.
    """
    per_session = staging.groupBy("ssn")
    distinct_counts = per_session.agg(
        F.count_distinct(row_fingerprint(staging.schema)).alias("distinct_row_qty"),
        F.count_distinct(entity_column).alias("entity_qty"),
    )
    totals = per_session.agg(
        F.count("*").alias("row_qty"),
        F.count_if(F.isnull(gk_column)).alias("no_gk_qty"),
        *[F.max(name).alias(name) for name in max_columns],
    )
    return (
        null_safe_join(totals, distinct_counts, ["ssn"], "inner")
        .select(
            "ssn",
            "row_qty",
            "distinct_row_qty",
            "no_gk_qty",
            "entity_qty",
            *max_columns,
        )
        .withColumnsRenamed({name: f"max_{name}" for name in max_columns})
        .withColumn("is_latest", F.col("ssn") == get_max_session(staging))
    )


def summarize_snapshot(df: DataFrame, max_columns: Sequence[str]) -> DataFrame:
    """Return one row with the table's ``row_qty`` and ``max_<column>`` for each of ``max_columns``."""
    max_exprs = [F.max(name).alias(f"max_{name}") for name in max_columns]
    return df.agg(F.count("*").alias("row_qty"), *max_exprs)


def check_single_source(df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Return one row with the column's single distinct value, or null and an error message in ``err``.

    Null counts as a value, and an empty table has no source. Extra ``aggregates`` run in the same scan.
    """
    min_value = F.min(column)
    max_value = F.max(column)
    non_null_count = F.count(column)
    has_multiple = (min_value != max_value) | (
        (non_null_count > 0) & (non_null_count < F.count("*"))
    )
    err = F.when(has_multiple, "Too many sources").when(
        non_null_count == 0, "Source is null"
    )
    return df.agg(
        F.when(err.isNull(), min_value).alias(column), err.alias("err"), *aggregates
    )

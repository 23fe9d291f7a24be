"""Compile SQL conditions stored in metadata into validated column expressions.

The SQL can call any user-registered function, so it must come from trusted configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.plans.dialect import Untranslatable, translate

# SQLSTATE classes that indicate an invalid condition: data exceptions (22) and syntax or name errors (42).
_CONDITION_SQLSTATE_CLASSES = ("22", "42")


class CheckedConditions(NamedTuple):
    """Valid expressions (``usable``) and error messages (``faults``), keyed by condition text."""

    usable: dict[str, Column]
    faults: dict[str, str]


def check_conditions(df: DataFrame, conditions: Iterable[str]) -> CheckedConditions:
    """Validate SQL conditions against a DataFrame; see ``dialect`` for the supported syntax.

    Syntax errors, unknown columns and untranslatable expressions are detected without reading data. Only
    conditions that could fail at runtime, such as string-to-number comparisons, run in a shared validation scan.
    """
    translations, errors = {}, {}
    for text in sorted(set(conditions)):
        try:
            translations[text] = translate(text, df)
        except (Untranslatable, PySparkException) as error:
            errors[text] = _first_line(error)
    predicates = {
        text: F.expr(translation.sql) for text, translation in translations.items()
    }

    def build_query(batch: list[str]) -> DataFrame:
        return df.agg(*[F.count_if(predicates[text]) for text in batch])

    errors |= _bisect_errors(list(predicates), build_query)
    runtime_checks = [
        text
        for text in predicates
        if translations[text].may_fail and text not in errors
    ]
    errors |= _bisect_errors(runtime_checks, lambda batch: build_query(batch).first())
    return CheckedConditions(
        {text: expr for text, expr in predicates.items() if text not in errors}, errors
    )


def _first_line(error: Exception) -> str:
    return str(error).strip().splitlines()[0]


def _bisect_errors(
    conditions: list[str], validate: Callable[[list[str]], object]
) -> dict[str, str]:
    """Validate all conditions in one batch, bisecting on failure to isolate the invalid ones."""
    try:
        if conditions:
            validate(conditions)
    except PySparkException as error:
        if not (
            isinstance(error, AnalysisException)
            or (error.getSqlState() or "").startswith(_CONDITION_SQLSTATE_CLASSES)
        ):
            raise
        if len(conditions) == 1:
            return {conditions[0]: _first_line(error)}
        mid = len(conditions) // 2
        return _bisect_errors(conditions[:mid], validate) | _bisect_errors(
            conditions[mid:], validate
        )
    return {}

"""Helpers for composing predicates and sort keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.keys import quoted


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def nulls_last_fields(*columns: str) -> list[Column]:
    """Return struct fields that contain the columns and sort by them with nulls last."""
    return [
        field
        for name in columns
        for field in (F.col(name).isNull().alias(f"{name}_is_null"), F.col(name))
    ]


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Reduce conditions as a balanced tree, since a chain of a few hundred would overflow the optimizer's stack."""
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return combine(
        _reduce_balanced(combine, conditions[:mid]),
        _reduce_balanced(combine, conditions[mid:]),
    )

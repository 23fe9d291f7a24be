"""Row routing rules: stored filter conditions that assign staged rows to vault tables.

``where_json`` is a JSON array of terms. Term ``num`` of group ``grp`` is rendered as its ``predicate``
(and, or), its operand, its ``equal_type`` and its ``val``. Each group is wrapped in parentheses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyloom.functions.json_text import json_objects
from keyloom.functions.logic import any_of
from keyloom.functions.text import matches, parse_integer
from keyloom.operators.chunks import apply_chunks, fetch_chunks
from keyloom.plans.conditions import CheckedConditions, check_conditions
from keyloom.sources.parquet import create_local_dataframe

ALL_ROWS_CONDITION = "1=1"

_MALFORMED = "malformed rule"
_IDENTIFIER_PATTERN = r"[A-Za-z_]\w*"
_TERM_FIELDS = (
    "grp",
    "num",
    "predicate",
    "where_type",
    "fld_nm",
    "func_nm",
    "equal_type",
    "val",
)


class InvalidRule(NamedTuple):
    """A rule that failed validation, with the reason."""

    table_name_rdv: str
    where_json: str
    reason: str


def with_rule_conditions(rules: DataFrame) -> DataFrame:
    """Add each rule's ``outcome`` (``ok``, ``empty``, ``malformed``) and its SQL, ``condition_text``."""
    terms = F.col("_terms")

    def render_term(term: Column, index: Column) -> Column:
        next_term = F.get(terms, index + 1)
        has_next_in_group = next_term["grp"].eqNullSafe(term["grp"])
        has_position = F.isnotnull(term["grp"]) & F.isnotnull(term["num"])
        is_duplicate = has_next_in_group & next_term["num"].eqNullSafe(term["num"])
        prefix = F.when(term["num"] == 1, " (").otherwise(" ")
        suffix = F.when(has_next_in_group, "").otherwise(")")
        term_sql = F.concat(term["predicate"], prefix, term["comparison"], suffix)
        return F.when(has_position & ~is_duplicate, term_sql)

    is_empty = F.expr("where_json IS NULL OR where_json = '' OR array_size(_texts) = 0")
    is_well_formed = F.forall("_texts", lambda term_sql: term_sql.isNotNull())
    outcome = (
        F.when(is_empty, "empty").when(is_well_formed, "ok").otherwise("malformed")
    )
    condition = F.when(
        is_empty | is_well_formed, F.concat_ws(" ", F.lit(ALL_ROWS_CONDITION), "_texts")
    )
    return (
        rules.withColumn(
            "_terms",
            F.sort_array(
                F.transform(json_objects("where_json", *_TERM_FIELDS), _build_term)
            ),
        )
        .withColumn("_texts", F.transform(terms, render_term))
        .withColumns({"outcome": outcome, "condition_text": condition})
        .drop("_terms", "_texts")
    )


def rule_fields() -> Column:
    """Return the column names that a rule's terms compare directly, ignoring those inside expressions."""
    terms = json_objects("where_json", "where_type", "fld_nm")
    column_terms = F.filter(
        terms,
        lambda term: (parse_integer(term["where_type"]) == 1)
        & matches(term["fld_nm"], _IDENTIFIER_PATTERN),
    )
    return F.coalesce(column_terms["fld_nm"], F.array())


def split_by_rules(
    staging: DataFrame, rules: DataFrame
) -> tuple[DataFrame, list[InvalidRule]]:
    """Emit each staged row once per ``table_name_rdv`` with a matching rule, using one scan per chunk of rules.

    ``rules`` must be the rules for this staging table. Invalid rules match no rows and are returned
    alongside the result.
    """
    invalid_rules = []

    def add_targets(df: DataFrame, rule_chunk: list[Row]) -> DataFrame:
        conditions = _check_rule_conditions(staging, rule_chunk)
        filters_by_target = defaultdict(list)
        for target, where_json, condition_text in rule_chunk:
            if condition_text in conditions.usable:
                filters_by_target[target].append(conditions.usable[condition_text])
            else:
                invalid_rules.append(
                    InvalidRule(
                        target,
                        where_json,
                        conditions.faults.get(condition_text, _MALFORMED),
                    )
                )
        matched_targets = F.array(
            *[
                F.when(any_of(filters_by_target[target]), target)
                for target in sorted(filters_by_target)
            ]
        )
        return df.withColumn(
            "_targets", F.array_union("_targets", matched_targets.cast("array<string>"))
        )

    tagged_df = apply_chunks(
        staging.withColumn("_targets", F.array().cast("array<string>")),
        _iter_rule_chunks(rules),
        add_targets,
    )
    exploded_df = tagged_df.select(
        F.explode_outer("_targets").alias("table_name_rdv"), "*"
    ).drop("_targets")
    return exploded_df.where("table_name_rdv IS NOT NULL"), sorted(invalid_rules)


def compute_rule_coverage(staging: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct rule with its matching row count (``row_qty``) or validation error (``problem``)."""
    spark = staging.sparkSession
    rule_schema = "table_name_rdv string, where_json string, condition_text string"

    def add_counts(coverage_df: DataFrame, rule_chunk: list[Row]) -> DataFrame:
        conditions = _check_rule_conditions(staging, rule_chunk)
        matched_conditions = F.array(
            *[F.when(condition, text) for text, condition in conditions.usable.items()]
        ).cast("array<string>")
        counts_df = (
            staging.select(F.explode(matched_conditions).alias("condition_text"))
            .groupBy("condition_text")
            .count()
        )
        errors = {None: _MALFORMED, **conditions.faults}
        rows = [(*rule, errors.get(rule.condition_text)) for rule in rule_chunk]
        validated_df = create_local_dataframe(
            spark, rows, f"{rule_schema}, problem string"
        )
        joined_df = validated_df.join(counts_df, "condition_text", "left")
        return coverage_df.union(
            joined_df.select(*validated_df.columns, F.coalesce("count", F.lit(0)))
        )

    empty_df = create_local_dataframe(
        spark, [], f"{rule_schema}, problem string, row_qty bigint"
    )
    return apply_chunks(empty_df, _iter_rule_chunks(rules), add_counts)


def _iter_rule_chunks(rules: DataFrame) -> Iterator[list[Row]]:
    """Iterate over chunks of distinct (target, rule) pairs with their SQL conditions."""
    distinct_rules = (
        rules.where("table_name_rdv IS NOT NULL")
        .select("table_name_rdv", "where_json")
        .distinct()
    )
    return fetch_chunks(with_rule_conditions(distinct_rules).drop("outcome"))


def _check_rule_conditions(
    staging: DataFrame, rule_chunk: list[Row]
) -> CheckedConditions:
    return check_conditions(
        staging, {rule.condition_text for rule in rule_chunk} - {None}
    )


def _build_term(members: Column) -> Column:
    """Build a struct of a term's position and SQL text. The comparison is null if any part of it is missing."""
    where_type = parse_integer(members["where_type"])
    space = F.lit(" ")
    operand = F.when(where_type == 1, members["fld_nm"]).when(
        where_type == 2, members["func_nm"]
    )
    return F.struct(
        parse_integer(members["grp"]).alias("grp"),
        parse_integer(members["num"]).alias("num"),
        members["predicate"].alias("predicate"),
        F.concat(operand, space, members["equal_type"], space, members["val"]).alias(
            "comparison"
        ),
    )

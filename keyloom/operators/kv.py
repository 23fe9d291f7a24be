"""Key/value documents: JSON text such as ``{"valueList": [{"key": "a", "value": 1}]}``.

The list's elements are the document's *pairs*. Each has a position ``pos`` from 1, and its two
members as text, ``jkey`` and ``jvalue``. Keys may repeat or be null. The value of the key ``message``
is another such list, or a string that holds one.

The operators take the name of the document column and keep all other columns. Unless they say
otherwise, they parse each document once and do not shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.json_text import (
    has_member,
    is_json,
    is_json_array,
    is_too_deep,
    json_elements,
    may_contain,
)
from keyloom.functions.logic import all_not_null
from keyloom.functions.xml_answers import parse_xml_answer
from keyloom.operators.relational import union_all
from keyloom.operators.runs import compute_value_runs
from keyloom.sources.scratch import ScratchTable

# The document format: the member that holds the pairs, and the key of a nested list.
LIST_MEMBER = "valueList"
MESSAGE_KEY = "message"
ANSWER_KEY_PATTERN = "%ANSWER%"

MALFORMED_OUTCOMES = ("not_json", "too_deep", "not_array", "bad_message")

_LEVELS_PER_PASS = 4


def flatten(
    documents: DataFrame, column: str, list_member: str = LIST_MEMBER
) -> DataFrame:
    """Explode documents into one row per pair. Null, empty and malformed documents produce no rows."""
    passthrough = _passthrough_columns(documents, column)
    exploded_df = documents.select(
        *passthrough, F.posexplode(_pairs(column, list_member)).alias("_i", "_pair")
    )
    return exploded_df.select(*passthrough, *_pair_columns("pos", "jkey", "jvalue"))


def flatten_with_errors(documents: DataFrame, column: str) -> DataFrame:
    """Like ``flatten``, plus one row per malformed document, with ``problem`` and ``rejected_text``."""
    passthrough = _passthrough_columns(documents, column)
    missing_reason = F.when(F.isnull("_pairs"), _missing_list_reason(column))
    validated_df = (
        documents.withColumn("_pairs", _pairs(column))
        .withColumn("_fault", missing_reason)
        .withColumn(
            "problem",
            F.when(F.col("_fault").isin(*MALFORMED_OUTCOMES), F.col("_fault")),
        )
        .withColumn("rejected_text", F.when(F.isnotnull("problem"), F.col(column)))
    )
    return _explode_pairs_with_errors(
        validated_df, passthrough, "pos", "jkey", "jvalue"
    )


def flatten_nested(
    documents: DataFrame, column: str, key: str = MESSAGE_KEY
) -> DataFrame:
    """Return one row per pair inside a message: the message's ``pos``, ``msg_pos``, ``msg_key``, ``msg_value``.

    A malformed document or message produces one row with its ``problem`` and ``rejected_text`` instead.
    """
    pairs = flatten_with_errors(documents, column)
    is_malformed = F.isnull("_pairs") & F.isnotnull("jvalue")
    messages = (
        pairs.where((F.col("jkey") == key) | F.isnotnull("problem"))
        .withColumn("_pairs", _parse_nested_pairs())
        .withColumn(
            "problem", F.when(is_malformed, "bad_message").otherwise(F.col("problem"))
        )
        .withColumn(
            "rejected_text",
            F.coalesce(F.when(is_malformed, F.col("jvalue")), "rejected_text"),
        )
    )
    passthrough = [*_passthrough_columns(documents, column), "pos"]
    return _explode_pairs_with_errors(
        messages, passthrough, "msg_pos", "msg_key", "msg_value"
    )


def flatten_recursive(documents: DataFrame, column: str) -> DataFrame:
    """Flatten documents and nested messages to any depth, into ``pos_path``, ``depth``, ``jkey``, ``jvalue``.

    Each pass explodes a few levels and materializes the result. The next reads only rows that are still nested.
    """
    passthrough = _passthrough_columns(documents, column)
    root_columns = [
        F.col("pos").cast("string").alias("pos_path"),
        F.lit(1).alias("depth"),
        "jkey",
        "jvalue",
    ]
    df = flatten(documents, column).select(
        *passthrough, *root_columns, _pairs_if_message().alias("_pairs")
    )
    leaf_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            df = _explode_messages(df, passthrough)
        scratch_table = ScratchTable(df, nested_qty=F.count_if(F.size("_pairs") > 0))
        leaf_dfs.append(scratch_table.rows.where("_pairs IS NULL").drop("_pairs"))
        if not scratch_table.metrics["nested_qty"]:
            return union_all(*leaf_dfs)
        df = scratch_table.rows.where("_pairs IS NOT NULL")


def extract_pairs_by_key(documents: DataFrame, column: str, key: str) -> DataFrame:
    """Return the pairs whose key exactly matches ``key``."""
    return flatten(documents.where(may_contain(column, key)), column).where(
        F.col("jkey") == key
    )


def search(
    documents: DataFrame, column: str, pattern: str = ANSWER_KEY_PATTERN
) -> DataFrame:
    """Return the pairs whose key matches a LIKE pattern, with the ``value_length`` in characters."""
    pairs = flatten(documents.where(may_contain(column, pattern)), column)
    matched_df = pairs.where(F.col("jkey").like(pattern))
    return matched_df.withColumn("value_length", F.length("jvalue"))


def extract_xml_answers(documents: DataFrame, column: str) -> DataFrame:
    """Return ``pos`` and the parsed XML fields of each answer starting with ``<``, deduplicating before parsing."""
    answers = (
        search(documents, column).where(F.col("jvalue").startswith("<")).distinct()
    )
    parsed_df = answers.withColumn("_answer", parse_xml_answer(F.col("jvalue")))
    return parsed_df.select(
        *_passthrough_columns(documents, column), "pos", "_answer.*"
    )


def classify_documents(documents: DataFrame, column: str) -> DataFrame:
    """Add each document's ``pair_qty`` and ``outcome``.

    The outcome is the first match among ``null``, ``not_json``, ``no_list``, ``not_array``, ``empty``,
    ``bad_message`` and ``ok``. A document nested too deeply to parse is ``too_deep``.
    """

    def is_malformed_message(pair: Column) -> Column:
        value = pair["value"]
        return (pair["key"] == MESSAGE_KEY) & value.isNotNull() & ~is_json_array(value)

    outcome = (
        F.when(F.isnull("_pairs"), _missing_list_reason(column))
        .when(F.array_size("_pairs") == 0, "empty")
        .when(F.exists("_pairs", is_malformed_message), "bad_message")
        .otherwise("ok")
    )
    parsed_df = documents.withColumn("_pairs", _pairs(column))
    return parsed_df.withColumns(
        {"outcome": outcome, "pair_qty": F.array_size("_pairs")}
    ).drop("_pairs")


def pivot(
    documents: DataFrame,
    column: str,
    fields: Mapping[str, Callable[[Column], Column] | None],
) -> DataFrame:
    """Pivot each key in ``fields`` into a column holding its last value, applying its converter, if any."""
    raw_columns = {
        key: F.get(_last_pair(F.col("_pairs"), key), 0)["value"] for key in fields
    }
    typed_columns = {
        key: convert(F.col(key)) for key, convert in fields.items() if convert
    }
    parsed_df = documents.withColumn("_pairs", _pairs(column))
    return (
        parsed_df.withColumns(raw_columns)
        .withColumns(typed_columns)
        .drop(column, "_pairs")
    )


def profile_keys(documents: DataFrame, column: str) -> DataFrame:
    """Compute ``pair_qty``, ``document_qty``, ``null_qty``, distinct ``value_qty`` and ``max_length`` per key.

    A key's first occurrence in each document is flagged before exploding, so only distinct keys and
    values are shuffled, without document ids.
    """
    sorted_pairs = F.col("_pairs")

    def flag_first_occurrence(pair: Column, index: Column) -> Column:
        is_first = (index == 0) | ~pair["key"].eqNullSafe(
            F.get(sorted_pairs, index - 1)["key"]
        )
        return F.struct(
            pair["key"].alias("jkey"),
            pair["value"].alias("jvalue"),
            is_first.alias("_first"),
        )

    return (
        documents.select(F.sort_array(_pairs(column)).alias("_pairs"))
        .select(F.inline(F.transform(sorted_pairs, flag_first_occurrence)))
        .groupBy("jkey", "jvalue")
        .agg(F.count("*").alias("pair_qty"), F.count_if("_first").alias("document_qty"))
        .groupBy("jkey")
        .agg(
            F.sum("pair_qty").alias("pair_qty"),
            F.sum("document_qty").alias("document_qty"),
            F.expr("sum(if(jvalue IS NULL, pair_qty, 0)) AS null_qty"),
            F.count("jvalue").alias("value_qty"),
            F.max(F.length("jvalue")).alias("max_length"),
        )
    )


def build_value_history(
    documents: DataFrame,
    column: str,
    key: str,
    entity_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the runs of consecutive equal values of ``key`` per entity; see ``runs.compute_value_runs``.

    ``order_by`` names the document's time column, then its id column. Duplicate documents count once.
    """
    values_df = documents.where(
        all_not_null(entity_column, *order_by) & may_contain(column, key)
    ).select(
        entity_column,
        *order_by,
        F.explode(_last_pair(_pairs(column), key)["value"]).alias("jvalue"),
    )
    return compute_value_runs(values_df.distinct(), entity_column, order_by, "jvalue")


def _pairs(column: str, list_member: str = LIST_MEMBER) -> Column:
    return json_elements(column, "key", "value", inside=list_member)


def _parse_nested_pairs() -> Column:
    return json_elements("jvalue", "key", "value")


def _pairs_if_message() -> Column:
    return F.when(F.col("jkey") == MESSAGE_KEY, _parse_nested_pairs())


def _last_pair(pairs: Column, key: str) -> Column:
    """Return an array holding the last pair with the key, or an empty array if there is none."""
    return F.slice(F.filter(pairs, lambda pair: pair["key"] == key), -1, 1)


def _missing_list_reason(column: str) -> Column:
    return (
        F.when(F.isnull(column), "null")
        .when(
            ~is_json(column),
            F.when(is_too_deep(column), "too_deep").otherwise("not_json"),
        )
        .when(has_member(column, LIST_MEMBER), "not_array")
        .otherwise("no_list")
    )


def _passthrough_columns(documents: DataFrame, column: str) -> list[str]:
    return [name for name in documents.columns if name != column]


def _pair_columns(pos_alias: str, key_alias: str, value_alias: str) -> list[Column]:
    return [
        F.expr(f"_i + 1 AS {pos_alias}"),
        F.col("_pair.key").alias(key_alias),
        F.col("_pair.value").alias(value_alias),
    ]


def _explode_pairs_with_errors(
    df: DataFrame, passthrough: Sequence[str], *aliases: str
) -> DataFrame:
    error_columns = ["problem", "rejected_text"]
    return (
        df.select(
            *passthrough,
            *error_columns,
            F.posexplode_outer("_pairs").alias("_i", "_pair"),
        )
        .where("_i IS NOT NULL OR problem IS NOT NULL")
        .select(*passthrough, *_pair_columns(*aliases), *error_columns)
    )


def _explode_messages(df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """Explode ``_pairs`` by one nesting level, leaving leaf rows unchanged."""
    child_columns = {
        "pos_path": F.expr("concat_ws('.', pos_path, CAST(_i + 1 AS string))"),
        "depth": F.expr("if(_is_leaf, depth, depth + 1)"),
        "jkey": F.expr("if(_is_leaf, jkey, _pair.key)"),
        "jvalue": F.expr("if(_is_leaf, jvalue, _pair.value)"),
    }
    is_leaf = F.isnull("_pairs")
    return (
        df.withColumns(
            {"_is_leaf": is_leaf, "jvalue": F.when(is_leaf, F.col("jvalue"))}
        )
        .select(
            *passthrough,
            *child_columns,
            "_is_leaf",
            F.posexplode_outer("_pairs").alias("_i", "_pair"),
        )
        .where("_is_leaf OR _i IS NOT NULL")
        .withColumns(child_columns)
        .select(
            *passthrough,
            *child_columns,
            F.when(~F.col("_is_leaf"), _pairs_if_message()).alias("_pairs"),
        )
    )

"""Queries that read, key, filter and profile the staging tables."""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions import keys
from keyloom.jobs import staging as jobs
from keyloom.jobs.hub_load import find_staging
from keyloom.operators import relational, sessions, sketches
from keyloom.operators.conform import TableSpec, FieldSpec
from keyloom.plans import routes, rules
from keyloom.plans.mappings import in_scope
from keyloom.queries import shop
from keyloom.queries.shop import (
    ORDER_LINES,
    read_current_versions,
    fresh_warehouse,
    table,
)
from keyloom.sources.parquet import create_local_dataframe

ORDER_LINE_EXTRACT = TableSpec(
    (
        FieldSpec("order_id", "bigint"),
        FieldSpec("line_no", "int"),
        FieldSpec("store_cd"),
        FieldSpec("sku"),
        FieldSpec("qty", "int"),
        FieldSpec("amount", "decimal(14,2)"),
        FieldSpec("order_dt", "date"),
        FieldSpec("note"),
    )
)

_DIALECT_RULES = (
    ("amount::numeric", ">", "1.2"),
    ("qty::int4/2", "=", "1"),
    ("concat(doc_tp,'x')", "=", "'x'"),
    ("sku", "~", "'X-1[0-9]'"),
    ("channel::varchar", "in", "('4','5')"),
    ("amount::int8", "=", "2"),
)
_KEYED_COLUMNS = ("person_id", "sku", "doc_ref", "order_dt", "store_cd")


def scan_staging(spark: SparkSession, data_path: str) -> DataFrame:
    """Read the staging table mapped to the order line source. If there is none, log why and return no rows."""
    with suppress(Refused):
        staging_df = find_staging(
            fresh_warehouse(spark, data_path), shop.ORDER_LINE_SOURCE, shop.LOAD_DAY
        )
        if staging_df is not None:
            return staging_df
    return table(spark, data_path, ORDER_LINES).limit(0)


def apply_dialect_rules(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the matching order lines for each of six rules that depend on PostgreSQL semantics."""
    base_term = {"grp": 1, "num": 1, "predicate": "and", "where_type": 2}
    rule_rows = [
        (
            str(rule_no),
            json.dumps(
                [
                    {
                        **base_term,
                        "func_nm": operand,
                        "equal_type": operator,
                        "val": value,
                    }
                ]
            ),
        )
        for rule_no, (operand, operator, value) in enumerate(_DIALECT_RULES, 1)
    ]
    rules_df = create_local_dataframe(
        spark, rule_rows, "table_name_rdv string, where_json string"
    )
    lines_df = table(spark, data_path, ORDER_LINES)
    matched_df = jobs.assign_targets(
        fresh_warehouse(spark, data_path), shop.ORDER_LINE_SOURCE, lines_df, rules_df
    )
    return matched_df.select(
        F.col("table_name_rdv").cast("int").alias("rule_no"),
        *shop.ORDER_LINE_KEY,
        "ssn",
    )


def latest_session(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the order lines from the latest load session."""
    return sessions.select_latest_session(table(spark, data_path, ORDER_LINES))


def select_sessions(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the order lines from the load sessions given in a JSON list."""
    session_ids = sessions.parse_session_list(shop.MISSED_SESSIONS)
    return sessions.select_sessions(table(spark, data_path, ORDER_LINES), session_ids)


def route_filter(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the order lines that match the invoice route."""
    matched_df = table(spark, data_path, ORDER_LINES).where(
        shop.DOCUMENT_ROUTES[0].picks()
    )
    return matched_df.select("order_id", "line_no", "ssn", "doc_tp", "doc_ref")


def business_key(spark: SparkSession, data_path: str) -> DataFrame:
    """Compute a business key for each foreign key column of the order lines."""
    bk_columns = [
        keys.business_key(name).alias(f"bk_{name}") for name in _KEYED_COLUMNS
    ]
    return table(spark, data_path, ORDER_LINES).select("ssn", *bk_columns)


def composite_key(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each order line's composite business key along with its component columns."""
    bk_column = keys.composite_key(shop.ORDER_LINE_KEY).alias("bk")
    return table(spark, data_path, ORDER_LINES).select(*shop.ORDER_LINE_KEY, bk_column)


def generate_surrogate_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the order lines by session with surrogate keys derived from their business keys."""
    warehouse = fresh_warehouse(spark, data_path)
    lines_df = warehouse.catalog.table(ORDER_LINES)
    keyed_df = jobs.write_keyed_staging(
        warehouse, ORDER_LINES, lines_df, shop.ORDER_LINE_KEY, _KEYED_COLUMNS
    )
    return keyed_df.select(
        "ssn", "bk_pk", "gk_pk", "gk_person_id", "gk_sku", "gk_order_dt"
    )


def rule_filter(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each order line once per vault table whose stored rules it matches."""
    warehouse = fresh_warehouse(spark, data_path)
    lines_df = table(spark, data_path, ORDER_LINES)
    df = jobs.assign_targets(
        warehouse,
        shop.ORDER_LINE_SOURCE,
        lines_df,
        _read_order_line_rules(spark, data_path),
    )
    return df.select("table_name_rdv", *shop.ORDER_LINE_KEY, "ssn", "status", "qty")


def rule_coverage(spark: SparkSession, data_path: str) -> DataFrame:
    """Count the order lines matching each stored rule, to find rules that never match or cannot be applied."""
    return rules.compute_rule_coverage(
        table(spark, data_path, ORDER_LINES), _read_order_line_rules(spark, data_path)
    )


def route_coverage(spark: SparkSession, data_path: str) -> DataFrame:
    """Count the order lines routed to zero, one or multiple hubs, per document type."""
    mappings_df = read_current_versions(spark, data_path, "prm_s2t_rdv").where(
        in_scope(shop.ORDER_LINE_SOURCE)
    )
    return routes.compute_route_coverage(
        table(spark, data_path, ORDER_LINES), mappings_df, "doc_ref", ["doc_tp"]
    )


def session_summary(spark: SparkSession, data_path: str) -> DataFrame:
    """Profile each order line session for review before loading."""
    lines_df = table(spark, data_path, ORDER_LINES)
    summary_df = sessions.summarize_sessions(
        lines_df, "order_id", "gk_pk", ["dml_dttm", "sku"]
    )
    count_exprs = (
        "row_qty",
        "distinct_row_qty",
        "entity_qty AS order_qty",
        "no_gk_qty",
    )
    return summary_df.selectExpr(
        "ssn", *count_exprs, "max_dml_dttm", "max_sku", "is_latest"
    )


def mark_group_end(spark: SparkSession, data_path: str) -> DataFrame:
    """Flag each person's latest order line."""
    order_by = ["ssn", "order_id", "line_no"]
    lines_df = table(spark, data_path, ORDER_LINES).select("person_id", *order_by)
    return relational.flag_last_in_group(lines_df, ["person_id"], order_by)


def concat_ordered(spark: SparkSession, data_path: str) -> DataFrame:
    """Concatenate the SKUs of each staged order, sorted by line number."""
    lines_df = table(spark, data_path, ORDER_LINES).where("order_id IS NOT NULL")
    concatenated_df = relational.concat_ordered(
        lines_df, ["order_id", "ssn"], ["line_no"], "sku", ", "
    )
    return concatenated_df.withColumnsRenamed(
        {"joined": "skus", "value_qty": "sku_qty"}
    )


def filtered_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Count the persons older than 50 in the latest snapshot, grouped by name."""
    persons_df = sessions.select_latest_session(table(spark, data_path, shop.PERSONS))
    return relational.filtered_counts(persons_df, ["name"], F.col("age") > 50)


def union_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Register and call the SQL table function ``person_counts()``, a union of two filtered counts by name."""
    persons_df = sessions.select_latest_session(table(spark, data_path, shop.PERSONS))
    counts_df = relational.union_counts(
        persons_df, ["name"], [F.col("age") > 50, F.col("gender") == 1]
    )
    relational.register_table_function("person_counts", counts_df)
    return spark.sql("SELECT name, rowcount FROM person_counts()")


def approx_distinct_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Estimate per-session and cumulative distinct counts of buyers, products and documents, to size the hubs."""
    lines_df = table(spark, data_path, ORDER_LINES)
    return sketches.estimate_distinct_keys(lines_df, ["person_id", "sku", "doc_ref"])


def approx_hot_keys(spark: SparkSession, data_path: str) -> DataFrame:
    """Find hot keys that appear in at least 1% of the order lines and would cause data skew during loads."""
    lines_df = table(spark, data_path, ORDER_LINES)
    return sketches.find_hot_keys(lines_df, ["person_id", "sku", "doc_ref", "store_cd"])


def _read_order_line_rules(spark: SparkSession, data_path: str) -> DataFrame:
    return read_current_versions(spark, data_path, "prm_s2t_rdv_rule").where(
        in_scope(shop.ORDER_LINE_SOURCE)
    )

"""Source-to-target mappings from staging columns to vault columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.logic import all_not_null
from keyloom.operators.conform import TableSpec, FieldSpec
from keyloom.operators.hubs import PRIMARY_GK_COLUMN
from keyloom.operators.relational import null_safe_join
from keyloom.operators.scd2 import Dimension
from keyloom.plans.registry import TABLE_KEY

COLUMN_KEY = (*TABLE_KEY, "column_name_stg")
TARGET_KEY = ("src_stm_id", "schema_rdv", "table_name_rdv")
DIRECT = "direct"
ROUTED = "routed"
SKIPPED = "skipped"

# SCD2 definition of the mapping table. The order of the tracked columns must match the stored change hash.
MAPPING_DIMENSION = Dimension(
    keys=(*COLUMN_KEY, "table_name_rdv", "column_name_rdv"),
    tracked=(
        "schema_rdv",
        "table_comment_stg",
        "column_comment_stg",
        "datatype_stg",
        "algorithm",
        "column_comment_rdv",
        "datatype_rdv",
        "key_type_src",
        "ref_to_hub",
        "ref_to_stg",
        "datatype_stg_transform",
        "table_comment_rdv",
    ),
    carried=("upd_user",),
    inherited=("src_stm_id",),
    order="row_no",
    flag="apply_f",
    by_hash=True,
)

# Schema of the mapping staging table, with the length limits of the target mapping table.
STAGE_DECLARATION = TableSpec(
    fields=(
        FieldSpec("row_no", "bigint"),
        FieldSpec("schema_stg", required=True, max_length=20),
        FieldSpec("table_name_stg", required=True, max_length=50),
        FieldSpec("table_comment_stg", max_length=255),
        FieldSpec("column_name_stg", required=True, max_length=50),
        FieldSpec("column_comment_stg", max_length=4000),
        FieldSpec("datatype_stg", max_length=50),
        FieldSpec("algorithm", max_length=4000),
        FieldSpec("schema_rdv", max_length=50),
        FieldSpec("table_name_rdv", required=True, max_length=50),
        FieldSpec("column_name_rdv", required=True, max_length=50),
        FieldSpec("column_comment_rdv", max_length=4000),
        FieldSpec("datatype_rdv", max_length=50),
        FieldSpec("key_type_src", max_length=20),
        FieldSpec("ref_to_hub"),
        FieldSpec("ref_to_stg"),
        FieldSpec("datatype_stg_transform"),
        FieldSpec("upd_user"),
        FieldSpec("table_comment_rdv"),
        FieldSpec("apply_f", "int", default=0),
    ),
    unique=(MAPPING_DIMENSION.keys,),
)


def in_scope(scope: str | None) -> Column:
    """Whether a row is of the table ``schema.table``. Without a scope, every row is."""
    if scope is None:
        return F.lit(True)
    schema, separator, table = scope.partition(".")
    if not separator:
        raise Refused(f"The scope {scope!r} is not of the form schema.table")
    return (F.col("schema_stg") == schema) & (F.col("table_name_stg") == table)


def staging_schema() -> Column:
    """Return the keyed staging schema (``sdv``) that corresponds to a mapping's ``schema_stg``."""
    return F.regexp_replace("schema_stg", "^stg", "sdv")


def staging_table() -> Column:
    """Return the qualified name of a mapping's keyed staging table."""
    return F.concat(staging_schema(), F.lit("."), "table_name_stg")


def reference_type() -> Column:
    """Classify ``ref_to_stg`` as direct (source name), routed (route list) or skipped (comment); null if blank."""
    reference = F.trim("ref_to_stg")
    return (
        F.when(reference.startswith("stg"), DIRECT)
        .when(reference.startswith("["), ROUTED)
        .when(reference != "", SKIPPED)
    )


def reference_columns(
    mappings: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Return each table's distinct referencing columns, with their hub, reference and ``ref_tp``."""
    columns = [
        *table_key,
        "column_name_stg",
        "ref_to_hub",
        "ref_to_stg",
        reference_type().alias("ref_tp"),
    ]
    return mappings.where("trim(ref_to_stg) <> ''").select(*columns).distinct()


def tables_with_column(
    mappings: DataFrame, catalog: DataFrame, column_name: str
) -> DataFrame:
    """Filter to mappings whose staging table has ``column_name`` in the column catalog."""
    return (
        _flag_column_exists(mappings, catalog, column_name)
        .where("has_column")
        .drop("has_column")
    )


def get_staging_tables(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each source's staging tables, flagging those with a reference or their own key to load."""
    tables = (
        mappings.where(all_not_null("src_stm_id", *TABLE_KEY))
        .groupBy("src_stm_id", *TABLE_KEY)
        .agg(F.bool_or(reference_type().isNotNull()).alias("has_reference"))
    )
    return (
        _flag_column_exists(tables, catalog, PRIMARY_GK_COLUMN)
        .groupBy("src_stm_id", staging_table().alias("tbl_nm_sdv"))
        .agg(
            F.bool_or("has_reference").alias("has_reference"),
            F.bool_or("has_column").alias("has_gk_pk"),
        )
        .withColumn("qualifies", F.col("has_reference") | F.col("has_gk_pk"))
    )


def get_key_mappings(mappings: DataFrame) -> DataFrame:
    """Return the primary key column mappings, excluding link tables because they have no hub."""
    is_link = F.trim("table_name_rdv").startswith("l_")
    is_key = F.col("key_type_src").contains("PK")
    return mappings.where(
        all_not_null(*TARGET_KEY, "column_name_stg") & is_key & ~is_link
    )


def get_key_targets(mappings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each own-key target with its ``hub_nm``, sorted ``key_columns`` and any extra aggregates."""
    hub_name = F.concat(F.lit("rdv.h_"), F.trim("table_name_rdv").substr(3, 2))
    key_columns = F.sort_array(F.collect_set("column_name_stg")).alias("key_columns")
    targets = (
        get_key_mappings(mappings).groupBy(*TARGET_KEY).agg(key_columns, *aggregates)
    )
    return targets.withColumn("hub_nm", hub_name)


def join_target_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join targets to their distinct ``where_json`` rules. Unmatched targets have ``has_rule`` false."""
    distinct_rules = (
        rules.where(all_not_null(*TARGET_KEY))
        .select(*TARGET_KEY, "where_json")
        .distinct()
    )
    joined = null_safe_join(
        targets, distinct_rules.withColumn("has_rule", F.lit(True)), TARGET_KEY
    )
    return joined.fillna({"has_rule": False})


def own_key_targets(
    mappings: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the targets whose staging table has ``gk_pk``, with their hub, key columns and ``rule_qty``."""
    key_mappings = _flag_column_exists(
        get_key_mappings(mappings), catalog, PRIMARY_GK_COLUMN
    )
    targets = get_key_targets(
        key_mappings, F.bool_or("has_column").alias("has_gk_pk")
    ).where("has_gk_pk")
    distinct_rules = rules.select(*TARGET_KEY, "where_json").distinct()
    rule_counts = distinct_rules.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("rule_qty")
    )
    return (
        targets.join(rule_counts, list(TARGET_KEY), "left")
        .fillna({"rule_qty": 0})
        .drop("has_gk_pk")
    )


def detect_schema_drift(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare mapped columns with the column catalog and return one row per column and ``finding``."""
    table_key = ["table_schema", "table_name"]
    column_key = ["table_schema", "table_name", "column_name_stg"]
    needs_gk = reference_type().isin(DIRECT, ROUTED).alias("needs_gk")
    mapped = (
        mappings.where(all_not_null(*COLUMN_KEY))
        .select(*COLUMN_KEY, "datatype_stg", needs_gk)
        .distinct()
    )
    tables = catalog.selectExpr(*table_key, "true AS has_table").distinct()
    column_types = catalog.selectExpr(
        *table_key, "column_name AS column_name_stg", "data_type"
    )
    gk_columns = catalog.where(F.col("column_name").startswith("gk_")).selectExpr(
        *table_key, "substr(column_name, 4) AS column_name_stg", "true AS has_gk"
    )
    column_findings = F.array(
        F.when(F.isnull("data_type"), "no_column"),
        F.when(F.col("datatype_stg") != F.col("data_type"), "type_differs"),
        F.when(F.col("needs_gk") & F.isnull("has_gk"), "no_gk_column"),
    )
    findings = F.when(F.col("has_table"), F.array_compact(column_findings)).otherwise(
        F.lit(["no_table"])
    )
    joined = null_safe_join(_with_catalog_names(mapped), tables, table_key)
    joined = null_safe_join(
        null_safe_join(joined, column_types, column_key), gk_columns, column_key
    )
    return joined.select(*COLUMN_KEY, F.explode(findings).alias("finding")).distinct()


def _with_catalog_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"table_schema": staging_schema(), "table_name": F.col("table_name_stg")}
    )


def _flag_column_exists(
    df: DataFrame, catalog: DataFrame, column_name: str
) -> DataFrame:
    table_key = ["table_schema", "table_name"]
    matching_tables = catalog.where(F.col("column_name") == column_name).selectExpr(
        *table_key, "true AS has_column"
    )
    joined = null_safe_join(_with_catalog_names(df), matching_tables, table_key)
    return joined.drop(*table_key).fillna({"has_column": False})

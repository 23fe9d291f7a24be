"""Queries that merge staged mappings and validate load metadata."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions import keys
from keyloom.jobs import mapping_sync, staging
from keyloom.jobs.documents import write_flattened
from keyloom.jobs.mapping_sync import MAPPINGS, STAGE
from keyloom.operators import records, scd2, sessions
from keyloom.plans import hub_plan, lineage, mappings, registry, routes, rules
from keyloom.plans.mappings import COLUMN_KEY, MAPPING_DIMENSION, TARGET_KEY
from keyloom.queries import shop
from keyloom.queries.shop import (
    read_current_versions,
    fresh_warehouse,
    table,
    with_text_dates,
)
from keyloom.sources.warehouse import Warehouse

_RULES = "prm_s2t_rdv_rule"
_REGISTRY = "prm_src_stm"
_COLUMNS = "column_catalog"
_RULE_TERM = """grp int, num int, predicate string, where_type int, fld_nm string, func_nm string,
    equal_type string, val string"""


def sync_mappings(spark: SparkSession, data_path: str) -> DataFrame:
    """Merge the staged mappings into their SCD2 history and return the stored history."""
    return with_text_dates(_run_mapping_sync(spark, data_path).history(MAPPINGS).read())


def sync_mappings_one_table(spark: SparkSession, data_path: str) -> DataFrame:
    """Merge only the staged order line mappings and return the full stored history."""
    return with_text_dates(
        _run_mapping_sync(spark, data_path, shop.ORDER_LINE_SOURCE)
        .history(MAPPINGS)
        .read()
    )


def sync_mappings_run_log(spark: SparkSession, data_path: str) -> DataFrame:
    """Merge the staged mappings and return the logged row counts or rejection reason."""
    return mapping_sync.build_sync_report(
        _run_mapping_sync(spark, data_path).log.read()
    )


def classify_changes(spark: SparkSession, data_path: str) -> DataFrame:
    """Classify each pending mapping as new, changed or unchanged by its hash diff."""
    pending_df = scd2.filter_by_change_type(
        _classify_mapping_changes(spark, data_path),
        scd2.NEW,
        scd2.CHANGED,
        scd2.UNCHANGED,
    )
    return pending_df.select(*MAPPING_DIMENSION.keys, "change_tp")


def mark_applied(spark: SparkSession, data_path: str) -> DataFrame:
    """Rewrite the staging table, flagging the rows a merge applies so that a restart skips them."""
    staging_table = fresh_warehouse(spark, data_path).versioned(STAGE)
    flagged_df = scd2.mark_applied(
        staging_table.read(),
        _classify_mapping_changes(spark, data_path),
        MAPPING_DIMENSION,
    )
    return staging_table.write(flagged_df).select("row_no", "apply_f")


def conform_table(spark: SparkSession, data_path: str) -> DataFrame:
    """Enforce the staging table's length, not-null and unique key constraints and return the violations."""
    warehouse = fresh_warehouse(spark, data_path)
    staging_df = table(spark, data_path, STAGE)
    rejected_df = staging.write_conformed_table(
        warehouse, STAGE, staging_df, mappings.STAGE_DECLARATION
    ).quarantined()
    return rejected_df.select("row_no", F.inline("violations")).drop("value")


def single_source(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the staged snapshot's source schema, or an error message if there is not exactly one."""
    return sessions.check_single_source(table(spark, data_path, STAGE), "schema_stg")


def snapshot_summary(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the staging table's row count and maximum ``row_no`` and ``upd_user``."""
    return sessions.summarize_snapshot(
        table(spark, data_path, STAGE), ["row_no", "upd_user"]
    )


def scope_filter(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the pending staged mappings for the order line table."""
    return (
        table(spark, data_path, STAGE)
        .where(mappings.in_scope(shop.ORDER_LINE_SOURCE))
        .where("apply_f = 0")
    )


def hash_diff(spark: SparkSession, data_path: str) -> DataFrame:
    """Compute the hash diff of each staged row."""
    change_hash = keys.hash_diff(MAPPING_DIMENSION.tracked).alias("hash_diff")
    return table(spark, data_path, STAGE).select("row_no", change_hash)


def hash_diff_misses(spark: SparkSession, data_path: str) -> DataFrame:
    """Find staged changes that the hash diff does not detect and a merge would therefore lose."""
    mappings_df = read_current_versions(spark, data_path, MAPPINGS)
    staging_df = table(spark, data_path, STAGE)
    return scd2.find_hash_diff_misses(
        mappings_df, staging_df, MAPPING_DIMENSION
    ).select("row_no", "changed_columns")


def as_of(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the mappings that are valid on the load date."""
    return with_text_dates(read_current_versions(spark, data_path, MAPPINGS))


def current_version_counts(spark: SparkSession, data_path: str) -> DataFrame:
    """Count current versions by mapping key, source and hash diff. Each key should have one in total."""
    return scd2.count_versions(
        read_current_versions(spark, data_path, MAPPINGS), MAPPING_DIMENSION
    )


def find_staging_tables(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each source's staging table and whether it qualifies for a hub load."""
    return mappings.get_staging_tables(
        read_current_versions(spark, data_path, MAPPINGS),
        table(spark, data_path, _COLUMNS),
    )


def tables_with_column(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the mappings whose staging table has the surrogate primary key column ``gk_pk``."""
    mappings_df = read_current_versions(spark, data_path, MAPPINGS)
    columns_df = table(spark, data_path, _COLUMNS)
    return mappings.tables_with_column(mappings_df, columns_df, "gk_pk").select(
        "src_stm_id", *MAPPING_DIMENSION.keys
    )


def mapping_drift(spark: SparkSession, data_path: str) -> DataFrame:
    """Detect schema drift between the mappings and the staging tables before it breaks a load."""
    return mappings.detect_schema_drift(
        read_current_versions(spark, data_path, MAPPINGS),
        table(spark, data_path, _COLUMNS),
    )


def reference_columns(spark: SparkSession, data_path: str) -> DataFrame:
    """Return all foreign key columns, classified as direct, routed or skipped."""
    return mappings.reference_columns(read_current_versions(spark, data_path, MAPPINGS))


def route_records(spark: SparkSession, data_path: str) -> DataFrame:
    """Flatten all route lists and write one row per route, quarantining malformed lists."""
    references_df = (
        read_current_versions(spark, data_path, MAPPINGS)
        .select(*COLUMN_KEY, "ref_to_stg")
        .distinct()
    )
    return write_flattened(
        fresh_warehouse(spark, data_path), "routes", routes.parse_routes(references_df)
    )


def resolve_source(spark: SparkSession, data_path: str) -> DataFrame:
    """Resolve each source name referenced by the mappings to its ID. An unresolved name would fail a load."""
    mappings_df = read_current_versions(spark, data_path, MAPPINGS)
    registry_df = table(spark, data_path, _REGISTRY)
    resolved_df = lineage.resolve_referenced_sources(mappings_df, registry_df)
    return resolved_df.selectExpr(
        "source_nm", "match_qty", "registry_id AS src_stm_id", "mapping_qty"
    )


def attach_source_id(spark: SparkSession, data_path: str) -> DataFrame:
    """Compare the source ID in each table's mappings with its ID in the registry."""
    mappings_df = read_current_versions(spark, data_path, MAPPINGS)
    registry_df = table(spark, data_path, _REGISTRY)
    return registry.check_source_ids(mappings_df, registry_df)


def own_key_targets(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the hub, ordered key columns and rule count for each primary key target."""
    targets_df = mappings.own_key_targets(
        read_current_versions(spark, data_path, MAPPINGS),
        read_current_versions(spark, data_path, _RULES),
        table(spark, data_path, _COLUMNS),
    )
    return _with_key_text(targets_df).select(
        *TARGET_KEY, "hub_nm", "key_columns", "rule_qty"
    )


def ordered_key_columns(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each target's key columns in the order used to build its business key."""
    targets_df = mappings.get_key_targets(
        read_current_versions(spark, data_path, MAPPINGS)
    )
    return _with_key_text(targets_df).select(*TARGET_KEY, "key_columns")


def targets_with_rules(spark: SparkSession, data_path: str) -> DataFrame:
    """Join each primary key target to its distinct filter rules."""
    targets_df = mappings.get_key_targets(
        read_current_versions(spark, data_path, MAPPINGS)
    )
    target_rules_df = mappings.join_target_rules(
        targets_df, read_current_versions(spark, data_path, _RULES)
    ).where("has_rule")
    return target_rules_df.select(*TARGET_KEY, "hub_nm", "where_json")


def rule_conditions(spark: SparkSession, data_path: str) -> DataFrame:
    """Validate each stored rule and render it as a SQL condition."""
    rules_df = table(spark, data_path, _RULES).select(
        "src_stm_id", "table_name_rdv", "where_json"
    )
    return rules.with_rule_conditions(rules_df.distinct())


def json_records(spark: SparkSession, data_path: str) -> DataFrame:
    """Explode each stored rule's terms into typed rows. A malformed rule yields one row with its raw text."""
    rules_df = table(spark, data_path, _RULES).select(
        "src_stm_id", "table_name_rdv", "where_json"
    )
    return records.explode_json_records(
        rules_df.where("where_json <> ''"), "where_json", _RULE_TERM
    )


def hub_load_preflight(spark: SparkSession, data_path: str) -> DataFrame:
    """Report each source's planned hub feeds and any metadata or column catalog errors that would block them."""
    metadata = hub_plan.Metadata(
        read_current_versions(spark, data_path, MAPPINGS),
        read_current_versions(spark, data_path, _RULES),
        table(spark, data_path, _REGISTRY),
    )
    return _with_key_text(
        hub_plan.run_preflight_checks(metadata, table(spark, data_path, _COLUMNS))
    )


def _run_mapping_sync(
    spark: SparkSession, data_path: str, scope: str | None = None
) -> Warehouse:
    """Merge the staged mappings and return the warehouse. A rejected merge only logs the reason."""
    warehouse = fresh_warehouse(spark, data_path)
    with suppress(Refused):
        mapping_sync.sync_mappings(warehouse, scope, day=shop.LOAD_DAY)
    return warehouse


def _classify_mapping_changes(spark: SparkSession, data_path: str) -> DataFrame:
    mappings_df = read_current_versions(spark, data_path, MAPPINGS)
    staging_df = table(spark, data_path, STAGE)
    return scd2.classify_changes(mappings_df, staging_df, MAPPING_DIMENSION)


def _with_key_text(targets: DataFrame) -> DataFrame:
    return targets.withColumn("key_columns", F.array_join("key_columns", ","))

"""Build the key feeds for a hub load from source metadata.

``build_feed_records`` derives the source-to-hub feed records in Spark for any number of sources. Only the
records of the sources being loaded are then fetched to the driver in chunks, validated against the staging
table and converted to feeds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.logic import any_of
from keyloom.operators.chunks import fetch_chunks
from keyloom.operators.hubs import (
    PRIMARY_GK_COLUMN,
    Hub,
    KeyFeed,
    find_key_column_errors,
)
from keyloom.operators.relational import null_safe_join, union_all
from keyloom.plans.conditions import check_conditions
from keyloom.plans.mappings import (
    DIRECT,
    ROUTED,
    get_key_targets,
    reference_columns,
    reference_type,
    staging_table,
    join_target_rules,
)
from keyloom.plans.registry import get_registered_tables, resolve_names
from keyloom.plans.routes import route_condition, parse_routes
from keyloom.plans.rules import ALL_ROWS_CONDITION, with_rule_conditions, rule_fields
from keyloom.sources.scratch import ScratchTable

OWN, UNRULED = "own", "unruled"

Source = int | str


class Metadata(NamedTuple):
    """Mappings and rules as of a single date, plus the source registry."""

    mappings: DataFrame
    rules: DataFrame
    registry: DataFrame


def build_feed_records(metadata: Metadata) -> DataFrame:
    """Build the distinct records that describe how each source feeds keys to a hub.

    ``kind`` is ``direct``, ``routed``, ``own``, or ``unruled`` for an own-key target that has no rule
    and so loads nothing. Keys from ``key_columns`` and ``gk_column`` in table ``tbl_nm_sdv`` are loaded into
    ``hub_nm`` under ``owner_id`` for rows matching ``condition_text``, which references the columns in
    ``fields``. ``problem`` describes any blocking error that can be detected from metadata alone.
    """
    mappings = metadata.mappings.where("src_stm_id IS NOT NULL")
    mappings = mappings.withColumn("tbl_nm_sdv", staging_table())
    references = _build_reference_records(mappings, metadata.registry)
    return union_all(
        references, _build_own_key_records(mappings, metadata.rules)
    ).distinct()


def run_preflight_checks(metadata: Metadata, catalog: DataFrame) -> DataFrame:
    """Return the applicable feed records, adding errors found in the column catalog to ``problem``.

    Detects missing staging tables and missing key, surrogate key and condition columns. Invalid SQL in
    a rule and data-dependent condition failures are only detected at load time.
    """
    column_names = F.collect_set("column_name").alias("_columns")
    tables = catalog.groupBy(
        F.concat("table_schema", F.lit("."), "table_name").alias("tbl_nm_sdv")
    ).agg(column_names)
    records = null_safe_join(
        build_feed_records(metadata),
        tables.where("tbl_nm_sdv IS NOT NULL"),
        ["tbl_nm_sdv"],
    )
    is_applicable = (
        F.col("kind").isin(DIRECT, ROUTED)
        | F.isnull("_columns")
        | F.array_contains("_columns", PRIMARY_GK_COLUMN)
    )
    missing_columns = F.concat(
        F.array_except(F.array_append("key_columns", F.col("gk_column")), "_columns"),
        F.array_except(
            F.transform("fields", F.lower), F.transform("_columns", F.lower)
        ),
    )
    missing_names = F.when(
        F.col("kind") != UNRULED,
        F.nullif(F.array_join(missing_columns, ", "), F.lit("")),
    )
    table_error = F.when(
        F.isnull("_columns"), F.concat_ws(" ", F.lit("no staging table"), "tbl_nm_sdv")
    )
    error = F.coalesce(
        table_error, "problem", F.concat(F.lit("unknown column "), missing_names)
    )
    return (
        records.where(is_applicable)
        .withColumn("problem", error)
        .drop("_columns", "fields")
    )


@dataclass(frozen=True)
class SourcePlan:
    """The hub load plan for one source.

    ``registered`` holds its registered tables and ``records`` its feed records. ``outline`` lists the
    records' distinct staging tables (``tbl_nm_sdv``) and the hubs of targets without a rule (``unruled_hub``).
    """

    source: Source
    registered: list[Row]
    outline: list[Row]
    records: DataFrame

    def table(self) -> str | None:
        """Return the mapped staging table name, or ``None`` if there are no feed records.

        If stale source ids cause the mappings to name several tables, the registry resolves the ambiguity.
        """
        if isinstance(self.source, str) and len(self.registered) != 1:
            raise Refused(f"The source {self.source} does not resolve to one id")
        if not self.outline:
            return None
        candidates = {row.tbl_nm_sdv for row in self.outline} - {None}
        if len(candidates) != 1:
            candidates = {
                row.tbl_nm_sdv
                for row in self.registered
                if not candidates or row.tbl_nm_sdv in candidates
            }
        if not candidates:
            raise Refused(
                f"The mappings of source {self.source} do not name one staging table"
            )
        return candidates.pop()

    def chunks(self, staging: DataFrame) -> Iterator[list[Row]]:
        """Fetch loadable feed records in chunks. A table without its own surrogate key loads only references."""
        kinds = (
            [DIRECT, ROUTED, OWN]
            if PRIMARY_GK_COLUMN in staging.columns
            else [DIRECT, ROUTED]
        )
        return fetch_chunks(self.records.where(F.col("kind").isin(kinds)))

    def feeds(self, staging: DataFrame, records: Sequence[Row]) -> list[KeyFeed]:
        """Validate records against ``staging`` and build their key feeds, or raise ``Refused`` listing all errors."""
        condition_texts = {record.condition_text for record in records} - {
            None,
            ALL_ROWS_CONDITION,
        }
        conditions = check_conditions(staging, condition_texts)
        errors = {record.problem for record in records} - {None}
        errors |= {
            f"unusable condition {text}: {reason}"
            for text, reason in conditions.faults.items()
        }
        required_columns = {
            name
            for record in records
            for name in (*record.key_columns, record.gk_column)
        }
        errors |= find_key_column_errors(staging, required_columns - {None})
        if errors:
            raise Refused(f"Source {self.source}: " + "; ".join(sorted(errors)))
        conditions_by_feed = defaultdict(set)
        for record in sorted(records, key=repr):
            hub = Hub(record.hub_nm, record.owner_id)
            conditions_by_feed[hub, tuple(record.key_columns), record.gk_column].add(
                record.condition_text
            )

        def build_filter_args(texts: list[str]) -> tuple:
            return (
                ()
                if ALL_ROWS_CONDITION in texts
                else (any_of(map(conditions.usable.get, texts)), " or ".join(texts))
            )

        return [
            KeyFeed(*feed_key, *build_filter_args(sorted(texts)))
            for feed_key, texts in conditions_by_feed.items()
        ]

    def unruled_hubs(self, staging: DataFrame) -> set[Hub]:
        """Return the hubs of own-key targets that have no rule."""
        targets_without_rules = [
            row
            for row in self.outline
            if row.unruled_hub and PRIMARY_GK_COLUMN in staging.columns
        ]
        return {Hub(row.unruled_hub, row.src_stm_id) for row in targets_without_rules}


def plan_sources(metadata: Metadata, sources: Sequence[Source]) -> list[SourcePlan]:
    """Build a plan for each source id or name. Feed records are materialized once and are not collected."""
    names = [source for source in sources if isinstance(source, str)]
    ids = [source for source in sources if not isinstance(source, str)]
    registered = (
        get_registered_tables(metadata.registry)
        .where(F.col("source_nm").isin(names) | F.col("src_stm_id").isin(ids))
        .select("src_stm_id", "source_nm", staging_table().alias("tbl_nm_sdv"))
        .collect()
    )
    is_selected = F.col("src_stm_id").isin(ids + [row.src_stm_id for row in registered])
    source_metadata = Metadata(
        metadata.mappings.where(is_selected),
        metadata.rules.where(is_selected),
        metadata.registry,
    )
    unruled_hub = F.when(F.col("kind") == UNRULED, F.col("hub_nm")).alias("unruled_hub")
    summary_expr = F.collect_set(F.struct("src_stm_id", "tbl_nm_sdv", unruled_hub))
    records = ScratchTable(build_feed_records(source_metadata), outline=summary_expr)

    def build_plan(source: Source) -> SourcePlan:
        registry_rows = [
            row for row in registered if source in (row.src_stm_id, row.source_nm)
        ]
        resolved_id = registry_rows[0].src_stm_id if len(registry_rows) == 1 else None
        source_id = source if source in ids else resolved_id
        summary = [
            row for row in records.metrics["outline"] if row.src_stm_id == source_id
        ]
        return SourcePlan(
            source,
            registry_rows,
            summary,
            records.rows.where(F.col("src_stm_id") == source_id),
        )

    return [build_plan(source) for source in sources]


def _build_reference_records(mappings: DataFrame, registry: DataFrame) -> DataFrame:
    column_key = ["src_stm_id", "tbl_nm_sdv", "column_name_stg"]
    direct = mappings.where(reference_type() == DIRECT).selectExpr(
        *column_key,
        f"'{DIRECT}' AS kind",
        "ref_to_hub",
        "ref_to_stg AS source_nm",
        f"'{ALL_ROWS_CONDITION}' AS condition_text",
    )
    route_lists = reference_columns(mappings, ["src_stm_id", "tbl_nm_sdv"]).where(
        F.col("ref_tp") == ROUTED
    )
    routes = parse_routes(
        route_lists.selectExpr(*column_key, "ref_tp AS kind", "ref_to_stg")
    )
    routed = routes.withColumns(
        {"source_nm": F.col("tbl_nm"), "condition_text": route_condition()}
    )
    return resolve_names(union_all(direct, routed), registry).selectExpr(
        "src_stm_id",
        "tbl_nm_sdv",
        "kind",
        "ref_to_hub AS hub_nm",
        "registry_id AS owner_id",
        "array(column_name_stg) AS key_columns",
        "concat('gk_', column_name_stg) AS gk_column",
        "condition_text",
        "array_compact(array(fld_nm)) AS fields",
        """CASE
            WHEN column_name_stg IS NULL THEN 'a reference names no column'
            WHEN condition_text IS NULL OR source_nm IS NULL
                THEN concat('malformed route of ', column_name_stg)
            WHEN registry_id IS NULL THEN concat('unresolved source ', source_nm)
            WHEN ref_to_hub IS NULL THEN concat('no hub for ', column_name_stg)
        END AS problem""",
    )


def _build_own_key_records(mappings: DataFrame, rules: DataFrame) -> DataFrame:
    targets = get_key_targets(mappings, F.min("tbl_nm_sdv").alias("tbl_nm_sdv"))
    return (
        with_rule_conditions(join_target_rules(targets, rules))
        .withColumn("fields", rule_fields())
        .selectExpr(
            "src_stm_id",
            "tbl_nm_sdv",
            f"if(has_rule, '{OWN}', '{UNRULED}') AS kind",
            "hub_nm",
            "src_stm_id AS owner_id",
            "key_columns",
            f"'{PRIMARY_GK_COLUMN}' AS gk_column",
            "if(has_rule, condition_text, NULL) AS condition_text",
            "fields",
            "if(outcome = 'malformed', concat('malformed rule of ', table_name_rdv), NULL) AS problem",
        )
    )

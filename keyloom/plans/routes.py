"""Route lists: ``ref_to_stg`` values that route a column's keys to multiple hubs.

A route list is a JSON array. Each route specifies a source (``tbl_nm``) and a hub (``ref_to_hub``), and
matches rows where the column named by ``fld_nm`` equals one of the SQL literals in ``val``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyloom.functions.json_text import json_objects
from keyloom.functions.text import matches
from keyloom.operators.chunks import apply_chunks, fetch_chunks
from keyloom.operators.records import explode_json_records
from keyloom.plans.conditions import check_conditions
from keyloom.plans.mappings import ROUTED, reference_type

_ROUTE_SCHEMA = "tbl_nm string, fld_nm string, val string, ref_to_hub string"
_LITERAL_PATTERN = (
    r"\s*+(?:'(?:[^']|'')*+'|[-+]?\d++(?:\.\d++)?|(?i:true|false|null))\s*+"
)


def parse_routes(df: DataFrame) -> DataFrame:
    """Explode ``ref_to_stg`` into routes: ``pos``, ``tbl_nm``, ``fld_nm``, ``val_list``, ``ref_to_hub``.

    A malformed list produces one row with ``rejected_text``. References that are not lists are dropped.
    """
    routes = explode_json_records(
        df.where(F.col("ref_to_stg").contains("[")), "ref_to_stg", _ROUTE_SCHEMA
    )
    # Referencing ``pos`` prevents predicate pushdown, which would parse the JSON again in the filter.
    return (
        routes.where("pos IS NOT NULL OR startswith(trim(rejected_text), '[')")
        .withColumn("val", F.translate("val", "[]", ""))
        .withColumnRenamed("val", "val_list")
    )


def routed_sources() -> Column:
    """Return the distinct source names in a mapping's route list; null if the list is missing or malformed."""
    return F.array_distinct(
        F.array_compact(json_objects("ref_to_stg", "tbl_nm")["tbl_nm"])
    )


def route_condition() -> Column:
    """Build a route's SQL ``IN`` predicate; null unless it has a column name and only literal values."""
    quoted_column = F.concat(
        F.lit("`"), F.replace("fld_nm", F.lit("`"), F.lit("``")), F.lit("`")
    )
    is_literal_list = matches(
        F.col("val_list"), f"{_LITERAL_PATTERN}(?:,{_LITERAL_PATTERN})*+"
    )
    return F.when(
        is_literal_list, F.concat(quoted_column, F.lit(" IN ("), "val_list", F.lit(")"))
    )


def compute_route_coverage(
    staging: DataFrame, mappings: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Count rows and distinct references, grouped by how many of the column's routes they match.

    ``mappings`` must already be filtered to this table. Invalid routes match no rows.
    """

    def add_match_counts(df: DataFrame, records: list[Row]) -> DataFrame:
        predicates = check_conditions(staging, (text for (text,) in records)).usable
        match_flags = F.array(
            *[predicates[text] for (text,) in records if text in predicates]
        ).cast("array<boolean>")
        return df.withColumn(
            "route_qty",
            F.col("route_qty") + F.size(F.filter(match_flags, lambda matched: matched)),
        )

    is_routed = (F.col("column_name_stg") == column) & (reference_type() == ROUTED)
    routes = (
        parse_routes(mappings.where(is_routed).select("ref_to_stg").distinct())
        .drop("pos")
        .distinct()
    )
    conditions = fetch_chunks(routes.select(route_condition().alias("text")).dropna())
    groups = apply_chunks(
        staging.withColumn("route_qty", F.lit(0)), conditions, add_match_counts
    ).groupBy(*group_by, "route_qty")
    return groups.agg(
        F.count("*").alias("row_qty"), F.count_distinct(column).alias("ref_qty")
    )

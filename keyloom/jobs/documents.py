"""Jobs that flatten JSON documents into tables. Malformed records are quarantined, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.operators import kv
from keyloom.sources.run_log import Run
from keyloom.sources.screened import ValidatedTable
from keyloom.sources.warehouse import Warehouse


def flatten_documents(
    warehouse: Warehouse,
    source: str,
    column: str,
    table: str,
    nested_key: str | None = None,
) -> Run:
    """Overwrite ``table`` with the source documents' key/value pairs, or with those under ``nested_key``."""
    with warehouse.log.run("flatten_documents", source) as run, run.step(
        "write_pairs", table=table
    ) as step:
        documents_df = warehouse.catalog.table(source)
        if dict(documents_df.dtypes).get(column) != "string":
            raise Refused(f"The table {source} has no text column {column}")
        pairs_df = (
            kv.flatten_nested(documents_df, column, nested_key)
            if nested_key
            else kv.flatten_with_errors(documents_df, column)
        )
        step.ins_qty, step.rej_qty = warehouse.screened(table).write(
            pairs_df, F.isnotnull("rejected_text")
        )
        if step.rej_qty:
            step.warn(
                f"{step.rej_qty} malformed documents or messages are in the quarantine of {table}"
            )
    return run


def write_flattened(
    warehouse: Warehouse, table: str, flattened_df: DataFrame
) -> DataFrame:
    """Write flattened rows, quarantine those with a non-null ``rejected_text``, and return the valid rows.

    Accepts the output of ``kv.flatten_with_errors``, ``kv.flatten_nested`` or anything using ``explode_json_records``.
    """
    target = warehouse.screened(table)
    target.write(flattened_df, F.isnotnull("rejected_text"))
    return target.accepted().drop("problem", "rejected_text")


def validate_documents(
    warehouse: Warehouse, table: str, documents_df: DataFrame, column: str
) -> ValidatedTable:
    """Write each distinct document with its ``row_qty`` and ``outcome``, quarantining malformed ones."""
    distinct_df = documents_df.groupBy(*documents_df.columns).agg(
        F.count("*").alias("row_qty")
    )
    target = warehouse.screened(table)
    target.write(
        kv.classify_documents(distinct_df, column),
        F.col("outcome").isin(*kv.MALFORMED_OUTCOMES),
    )
    return target

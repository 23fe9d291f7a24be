"""Queries on the key/value documents in the request history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.text import parse_as
from keyloom.jobs.documents import write_flattened, validate_documents
from keyloom.operators import kv
from keyloom.operators.relational import deduplicate_by_key
from keyloom.queries.shop import fresh_warehouse, table

_TABLE = "request_history"
_ID = "request_history_gid"
_OBJECT = "object_ref_id"
_TIME = "req_dttm"
_DOCUMENT = "properties"

_REQUEST_FIELDS = {
    "status": None,
    "channel": None,
    "person_id": partial(parse_as, data_type="bigint", pattern="-?[0-9]{1,18}"),
    "amount": partial(
        parse_as, data_type="decimal(14,2)", pattern=r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
    ),
    "urgent": partial(parse_as, data_type="boolean", pattern="true|false"),
}


def flatten_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Write each request's key/value pairs as rows, quarantining malformed documents."""
    pairs = kv.flatten_with_errors(_read_requests(spark, data_path, _OBJECT), _DOCUMENT)
    return write_flattened(fresh_warehouse(spark, data_path), "request_pairs", pairs)


def flatten_nested_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the key/value pairs nested in each request's messages, quarantining malformed records."""
    pairs = kv.flatten_nested(_read_requests(spark, data_path, _OBJECT), _DOCUMENT)
    return write_flattened(fresh_warehouse(spark, data_path), "message_pairs", pairs)


def flatten_deep_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each request's key/value pairs, recursively flattening nested messages."""
    return kv.flatten_recursive(_read_distinct_requests(spark, data_path), _DOCUMENT)


def search_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the answer entries in the requests, with their value lengths."""
    return kv.search(_read_requests(spark, data_path, _OBJECT), _DOCUMENT).drop("pos")


def parse_xml_answers(spark: SparkSession, data_path: str) -> DataFrame:
    """Extract the status, score and checks from each XML answer in the requests."""
    return kv.extract_xml_answers(_read_requests(spark, data_path), _DOCUMENT)


def validate_kv(spark: SparkSession, data_path: str) -> DataFrame:
    """Validate each request's document and write valid and invalid records separately."""
    warehouse = fresh_warehouse(spark, data_path)
    requests = table(spark, data_path, _TABLE)
    output_table = validate_documents(warehouse, "requests", requests, _DOCUMENT)
    return output_table.read().select(_ID, "outcome", "pair_qty", "row_qty")


def kv_key_profile(spark: SparkSession, data_path: str) -> DataFrame:
    """Profile the frequency and value cardinality of each key in the requests."""
    profile = kv.profile_keys(_read_distinct_requests(spark, data_path), _DOCUMENT)
    return profile.withColumnRenamed("document_qty", "request_qty")


def kv_pivot(spark: SparkSession, data_path: str) -> DataFrame:
    """Pivot the common request keys into typed columns and write the result."""
    pivoted_df = kv.pivot(
        _read_requests(spark, data_path, _OBJECT), _DOCUMENT, _REQUEST_FIELDS
    ).distinct()
    return (
        fresh_warehouse(spark, data_path).versioned("typed_requests").write(pivoted_df)
    )


def kv_value_history(spark: SparkSession, data_path: str) -> DataFrame:
    """Build each object's status history as time intervals from its requests."""
    requests = _read_requests(spark, data_path, _OBJECT, _TIME)
    return kv.build_value_history(
        requests, _DOCUMENT, "status", _OBJECT, [_TIME, _ID]
    ).selectExpr(
        _OBJECT,
        "run_no AS version_no",
        "jvalue AS status",
        "run_start AS from_dttm",
        "run_end AS to_dttm",
        "event_qty AS request_qty",
    )


def _read_requests(spark: SparkSession, data_path: str, *columns: str) -> DataFrame:
    return table(spark, data_path, _TABLE).select(_ID, *columns, _DOCUMENT)


def _read_distinct_requests(spark: SparkSession, data_path: str) -> DataFrame:
    """Read requests deduplicated by ID, since rows with the same ID are exact duplicates."""
    return deduplicate_by_key(_read_requests(spark, data_path), _ID)

"""Helpers for building document keys, filtering documents and materializing intermediate results."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.sources.scratch import ScratchTable

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null composite key that sorts by id and identifies documents despite null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and the UTF-8 encoded text as ``text``."""
    return docs.select(
        document_key(docs).alias("doc"),
        text_or_empty(docs).cast("binary").alias("text"),
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name for i in count() if (name := f"_{base_name}_{i}") not in existing_names
    )


def stored(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize ``df`` as a scratch table in the shared folder and immediately free its shuffle files.

    Besides truncating lineage, this lets Spark plan a downstream join from the table's actual size and split
    skewed join keys, which it cannot do while one side is an aggregation on the join key.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return ScratchTable(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the ``doc`` column of ``rejected_df``."""
    keys_df = stored(rejected_df.select("doc").distinct()).rows
    return docs.join(keys_df, document_key(docs) == keys_df["doc"], "left_anti")


def apply_dedup_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop documents rejected by ``decisions_df`` (``doc``, ``kept``) and keep one copy of duplicate rows."""
    summary_df = decisions_df.groupBy("doc").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = stored(
        summary_df.where("NOT kept OR rows > 1"), repeated=F.count_if("kept")
    )
    keys_df = affected.rows
    join_condition = document_key(docs) == affected.rows["doc"]
    unaffected_df = docs.join(keys_df, join_condition, "left_anti")
    if not affected.metrics["repeated"]:
        return unaffected_df
    key_col = unused_column_name(docs, "key")
    duplicates_df = docs.join(
        keys_df.where("kept"), join_condition, "left_semi"
    ).withColumn(key_col, document_key(docs))
    return unaffected_df.union(duplicates_df.dropDuplicates([key_col]).drop(key_col))

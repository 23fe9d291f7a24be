"""Predefined reports on a corpus folder. Each applies one operator to a full table and summarises the output."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.bpe import BytePairEncoding
from keyloom.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate
from keyloom.llm.corpus import text_or_empty
from keyloom.llm.decontamination import Decontaminator
from keyloom.llm.exact_dedup import ExactDedup
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.sharding import assign_shards
from keyloom.llm.simhash import SimHash
from keyloom.llm.substring_dedup import SubstringDedup
from keyloom.llm.suffix_dedup import SuffixDedup
from keyloom.llm.toxicity import ToxicityModel, fit_toxicity
from keyloom.sources.catalog import FolderCatalog

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
EXACT_DEDUP = ExactDedup(ignore_ascii_case=True, keep_last=True)
NEAR_DEDUP = SimHash(shingle_words=4, radius=4)
DECONTAMINATION = Decontaminator(window_words=10)
TOXIC_FROM = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Load a table from the corpus folder."""
    return FolderCatalog(spark, sf_dir).as_stored(name)


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in the corpus folder, excluding the holdout split."""
    return fit_toxicity(
        docs, table(docs.sparkSession, sf_dir, "labels").where(~held_out())
    )


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> BytePairEncoding:
    """Load the word-level BPE tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairEncoding(
        spark, Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, and return each one's size, checksum, shard and slot."""
    docs = table(spark, sf_dir, "documents")
    size = F.octet_length(text_or_empty(docs)).cast("long") + RECORD_OVERHEAD_BYTES
    records = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_or_empty(docs)).alias("text_crc32")
    )
    return assign_shards(records, SHARDS, order_by=records.columns).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    components = NEAR_DEDUP.components(table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating 100-byte substrings, keeping the first occurrence."""
    deduped = SuffixDedup(min_bytes=100).remove_repeats(
        table(spark, sf_dir, "documents")
    )
    return deduped.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    docs = table(spark, sf_dir, "documents")
    return EXACT_DEDUP.groups(
        docs, carry={"text_sha256": EXACT_DEDUP.digest(text_or_empty(docs))}
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing all occurrences of repeated 35-word sequences."""
    deduped = SubstringDedup(min_words=35).remove_repeats(
        table(spark, sf_dir, "documents")
    )
    return deduped.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = table(spark, sf_dir, "documents")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return (
        train_toxicity_model(docs, sf_dir)
        .score(docs)
        .select("doc_id", held_out().alias("held_out"), "score", predicted)
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their byte offsets."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlaps = DECONTAMINATION.overlaps(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, and SHA-256 digests of its token ids and decoded text."""
    return (
        load_tokenizer(spark)
        .encode(table(spark, sf_dir, "documents"), round_trip=True)
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations, then hash the turns and the text selected by the loss mask, as parsed from the output."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed = template.format(turns).withColumns(
        {
            "turns": template.read_turns(F.col("formatted")),
            "loss_text": template.unescape(F.array_join(loss_segments["text"], "")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )

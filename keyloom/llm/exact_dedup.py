"""Exact deduplication in stages: compare text lengths, then prefix hashes, then full digests.

Most texts are unique by length and prefix. Only the remaining duplicate candidates are normalised
and hashed in full, and finding them never shuffles the text column.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import (
    document_key,
    apply_dedup_decisions,
    stored,
    text_or_empty,
)
from keyloom.sources.scratch import ScratchTable


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates rows by exact text match. Null text equals empty text; ``ignore_ascii_case`` folds A-Z to a-z.

    Keeps the row with the smallest ``doc_id``, or the largest with ``keep_last``; null ids sort first.
    Fully identical rows count as duplicates, and only one is kept. Texts are compared in full regardless of
    length, other columns are ignored, and empty input produces empty output.

    Candidate groups are broadcast as a bitmap filter of ``2**filter_bits`` bits, which bounds the broadcast size.
    A false positive only costs an unnecessary hash; allow about ten bits per candidate group.
    """

    ignore_ascii_case: bool = False
    keep_last: bool = False
    prefix_chars: int = 64
    filter_bits: int = 26

    def groups(
        self, docs: DataFrame, carry: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions for each row."""
        carry_cols = [F.col("carried")[name].alias(name) for name in carry or {}]
        return self._verdicts(docs, carry or {}).select(
            "doc_id", "keep_id", "group_size", "kept", *carry_cols
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the documents with duplicates removed."""
        return apply_dedup_decisions(
            docs, self._verdicts(docs, {}).where("group_size > 1")
        )

    def digest(self, text: Column) -> Column:
        """Return the hex SHA-256 digest of the normalised text."""
        return F.sha2(self._normalised(text), 256)

    def _verdicts(self, docs: DataFrame, carry: Mapping[str, Column]) -> DataFrame:
        hashed = self._hash_survivors(docs, carry)
        keep_agg = F.max if self.keep_last else F.min
        unique_rows = hashed.where("digest IS NULL")
        candidates = hashed.where("digest IS NOT NULL")
        groups = candidates.groupBy("digest").agg(
            keep_agg("row").alias("keeper"), F.count("*").alias("group_size")
        )
        joined = candidates.join(
            stored(groups.where("group_size > 1")).rows, "digest", "left"
        )
        kept_row = F.coalesce("keeper", "row")
        return joined.unionByName(unique_rows, allowMissingColumns=True).withColumns(
            {
                "doc_id": F.col("row.doc_id"),
                "keep_id": kept_row["doc_id"],
                "group_size": F.coalesce("group_size", F.lit(1)),
                "kept": kept_row == F.col("row"),
            }
        )

    def _hash_survivors(
        self, docs: DataFrame, carry: Mapping[str, Column]
    ) -> DataFrame:
        """Tag each row with a unique id, and compute ``digest`` and the ``doc`` key for duplicate candidates only."""
        text = text_or_empty(docs)
        word_index, bit_mask = self._bit_of(
            F.octet_length(text), self._prefix_hash(text)
        )
        carry_cols = (
            [
                F.struct(*[expr.alias(name) for name, expr in carry.items()]).alias(
                    "carried"
                )
            ]
            if carry
            else []
        )
        with self._surviving_groups(docs) as bitmap_table:
            bitmap = bitmap_table.rows
            is_candidate = bitmap["bits"].bitwiseAND(bit_mask) != 0
            hashed = docs.join(
                F.broadcast(bitmap), word_index == bitmap["word"], "left"
            ).select(
                F.struct(
                    docs["doc_id"].alias("doc_id"),
                    F.monotonically_increasing_id().alias("tag"),
                ).alias("row"),
                F.when(is_candidate, F.unhex(self.digest(text))).alias("digest"),
                F.when(is_candidate, document_key(docs)).alias("doc"),
                *carry_cols,
            )
            return stored(hashed).rows

    def _surviving_groups(self, docs: DataFrame) -> ScratchTable:
        """Build the bitmap of (length, prefix) groups with more than one row, storing only its non-zero words."""
        length = F.octet_length(text_or_empty(docs))
        prefix_hash = self._prefix_hash(text_or_empty(docs))
        with stored(
            docs.select(length.alias("length"), prefix_hash.alias("prefix"))
        ) as blocking_keys:
            repeated_lengths = (
                blocking_keys.rows.groupBy("length").count().where("count > 1")
            )
            # Safe to broadcast: n distinct lengths need n * n / 2 bytes of text, so 100 TB has under 15 million.
            same_length = blocking_keys.rows.join(
                F.broadcast(repeated_lengths), "length", "left_semi"
            )
            same_prefix = (
                same_length.groupBy("length", "prefix").count().where("count > 1")
            )
            word_index, bit_mask = self._bit_of(F.col("length"), F.col("prefix"))
            return stored(
                same_prefix.groupBy(word_index.alias("word")).agg(
                    F.bit_or(bit_mask).alias("bits")
                )
            )

    def _bit_of(self, length: Column, prefix_hash: Column) -> tuple[Column, Column]:
        pos = F.pmod(F.xxhash64(length, prefix_hash), 2**self.filter_bits)
        return F.shiftright(pos, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (pos % 64).cast("int")
        )

    def _prefix_hash(self, text: Column) -> Column:
        return F.xxhash64(self._normalised(F.substring(text, 1, self.prefix_chars)))

    def _normalised(self, text: Column) -> Column:
        return (
            F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
            if self.ignore_ascii_case
            else text
        )

"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): two fingerprints
within the Hamming radius match on all bits of at least one mask, so no near-duplicate pair is missed.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    repeat_indices,
    group_start_mask,
    map_group_batches,
    map_text_batches,
)
from keyloom.llm.components import connected_components, merge_labels
from keyloom.llm.corpus import select_keyed_texts, apply_dedup_decisions, stored
from keyloom.llm.texts import TextBatch
from keyloom.sources.parquet import create_local_dataframe
from keyloom.sources.scratch import ScratchTable

FINGERPRINT_BITS = 64

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build ``2**(radius + 1) - 1`` signed masks, each adding about half of the free bits to ``base_mask``.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and is set in mask ``v`` if its dot
    product with ``v`` is odd. Any ``radius`` vectors have a common orthogonal ``v``, whose mask excludes their bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Sort unit vectors first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    labels = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    bit_labels = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    masks = {
        base_mask
        | sum(1 << bit for bit, label in bit_labels if (label & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    )


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Null texts and texts without words have fingerprint zero and are matched like any other.
    Long texts are not truncated: each bit is a majority vote over all shingles, and ties give zero. Duplicate rows
    share a component, null IDs sort first, other columns are ignored, and empty input gives empty output.

    Buckets with more than ``bucket_rows`` fingerprints are split with further covering masks until they
    fit. This bounds the work per task and does not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    bucket_rows: int = 4096

    def __post_init__(self) -> None:
        if self.bucket_rows < 2**self.radius:
            raise ValueError("Masks cannot split a bucket below 2**radius fingerprints")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc`` key and ``fingerprint``, whose bits are those set in over half the shingle hashes."""
        return map_text_batches(
            select_keyed_texts(docs), self._fingerprint, "fingerprint long"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its component)."""
        grouped = self._grouped(docs)
        return grouped.select(
            "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component: the one with the smallest ID."""
        return apply_dedup_decisions(
            docs, self._grouped(docs).withColumn("kept", F.col("doc") == F.col("first"))
        )

    def link(self, fingerprints: DataFrame) -> ScratchTable:
        """Cluster distinct ``fingerprint`` values, mapping each non-root ``node`` to the minimum of its component."""
        # Repartition first, because a small file of fingerprints explodes into many rows.
        partitioned = fingerprints.repartition(
            int(fingerprints.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)),
            "fingerprint",
        )
        members = _assign_buckets(partitioned, F.lit(build_covering_masks(self.radius)))
        bounded_buckets = []
        with ExitStack() as stack:
            while True:
                sizes = (
                    members.groupBy("mask", "key")
                    .count()
                    .where(F.col("count") > self.bucket_rows)
                )
                oversized = stack.enter_context(
                    stored(sizes, masks=F.collect_set("mask"))
                )
                bounded_buckets.append(
                    members.join(oversized.rows, ["mask", "key"], "left_anti")
                )
                if not (masks := oversized.metrics["masks"]):
                    break
                members = self._refine(
                    members.join(oversized.rows, ["mask", "key"], "left_semi"), masks
                )
            buckets = reduce(DataFrame.unionByName, bounded_buckets)
            schema = "node long, parent long"
            edges = map_group_batches(
                buckets, ["key", "mask"], self._spanning_links, schema, slice_rows=2**17
            )
            return connected_components(edges)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc``, ``fingerprint`` and ``first`` (the smallest key in its component)."""
        fingerprints = stored(self.fingerprints(docs)).rows
        with stored(
            fingerprints.select("fingerprint").distinct()
        ) as distinct, self.link(distinct.rows) as forest:
            joined = fingerprints.join(
                forest.rows, F.col("fingerprint") == F.col("node"), "left"
            )
            doc_roots = stored(
                joined.select(
                    "doc",
                    "fingerprint",
                    F.coalesce("parent", "fingerprint").alias("root"),
                )
            ).rows
        clusters = (
            doc_roots.groupBy("root")
            .agg(F.min("doc").alias("first"), F.count("*").alias("size"))
            .where("size > 1")
        )
        return doc_roots.join(stored(clusters).rows, "root", "left").withColumn(
            "first", F.coalesce("first", "doc")
        )

    def _refine(self, members: DataFrame, masks: list[int]) -> DataFrame:
        """Split buckets using finer masks. The size of the broadcast mask table is bounded by the radius alone."""
        refinements = [
            (mask, build_covering_masks(self.radius, mask)) for mask in masks
        ]
        mask_lookup = create_local_dataframe(
            members.sparkSession, refinements, "mask long, finer array<long>"
        )
        return _assign_buckets(
            members.join(F.broadcast(mask_lookup), "mask"), F.col("finer")
        )

    def _fingerprint(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = TextBatch.of(batch["text"]).lower().words()
        widths = np.minimum(words.counts, self.shingle_words)
        shingle_counts = np.where(widths, words.counts - widths + 1, 0)
        row_idx, shingle_idx = repeat_indices(shingle_counts)
        starts = words.bounds[row_idx] + shingle_idx
        shingles = words.phrases(starts, starts + widths[row_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)),
            "<u8",
            len(shingles),
        )
        # Deriving bit counts from a 256-bin histogram of each byte is cheaper than unpacking every hash.
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        bit_counts = [
            np.bincount(
                row_idx * 256 + byte, minlength=len(shingle_counts) * 256
            ).reshape(-1, 256)
            @ bit_table
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return {
            "fingerprint": np.packbits(majority, axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        }

    def _spanning_links(self, buckets: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return a forest connecting the near-duplicate pairs in these buckets, with at most one edge per fingerprint."""
        fingerprints = buckets["fingerprint"].to_numpy()
        is_bucket_start = np.append(
            group_start_mask(buckets["key"].to_numpy(), buckets["mask"].to_numpy()),
            True,
        )
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(nodes))
        rows = np.arange(len(fingerprints))
        for offset in count(1):
            rows = rows[~is_bucket_start[rows + offset]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= self.radius
            ]
            labels = merge_labels(labels, node_idx[matches], node_idx[matches + offset])
        has_parent = nodes[labels] != nodes
        return {"node": nodes[has_parent], "parent": nodes[labels][has_parent]}


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one row per ``mask``, with the masked bits as its bucket ``key``."""
    exploded = fingerprints.select(
        "fingerprint", F.explode(masks.cast("array<long>")).alias("mask")
    )
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

"""Byte-level substring deduplication using the interval trees of enhanced suffix arrays.

Spark co-locates the excerpts that may share a substring (see ``excerpts``), and a stack scan of their
sorted suffixes finds each maximal repeat with all its occurrences (see ``interval_tree``).
This determines which bytes to remove. To report repeats in full, they are extended beyond their excerpts
(see ``repeat_growth``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom.llm.corpus import select_keyed_texts, stored
from keyloom.llm.excerpts import BYTES, Excerpts, AnchorPartitioner, merge_spans
from keyloom.llm.interval_tree import find_maximal_repeats
from keyloom.llm.repeat_growth import grow_repeats
from keyloom.llm.texts import PolynomialHasher, TextBatch, find_text_indices


@dataclass(frozen=True)
class SuffixDedup:
    """Finds and removes repeats of at least ``min_bytes`` UTF-8 bytes. Repeats never span document boundaries.

    ``anchor_bytes`` (by default a third of ``min_bytes``) and ``bucket_rows`` configure the ``AnchorPartitioner``.
    """

    min_bytes: int = 100
    anchor_bytes: int | None = None
    bucket_rows: int = 2048

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed spans) and ``kept`` bytes.

        All occurrences of a repeat are removed except the first, by ID and then position. They are detected in the
        original input and may overlap. Removal can split a multi-byte character, so ``kept`` is binary.
        Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as one document and
        each get the same result. Null IDs sort first, other columns are ignored, and empty input gives empty output.
        """
        with self._partitioning.excerpts(docs) as levels:
            find_duplicates = partial(self._later_occurrences, PolynomialHasher())
            spans = [
                level.search(find_duplicates, "start int, length int").unionByName(
                    level.later_copies()
                )
                for level in levels
            ]
            deduplicated = self._partitioning.remove(
                docs, reduce(DataFrame.union, spans)
            )
        return deduplicated.withColumnRenamed("n_units", "n_bytes")

    def repeat_groups(self, docs: DataFrame, branch_leaves: int = 2048) -> DataFrame:
        """Return ``repeat_id``, ``occurrences``, ``length``, ``doc_id`` and ``start`` per occurrence of a maximal repeat.

        A repeat is maximal if extending it by one byte on either side would reduce its occurrence count. Nested and
        overlapping repeats are all included, so a text with ``n`` identical periods yields about ``n * n / 2`` rows.
        Duplicate rows count as one document. Null texts and texts shorter than ``min_bytes`` yield no rows.
        ``branch_leaves`` limits the distinct continuations of a repeat that one task scans; it does not affect the result.
        """
        with self._partitioning.excerpts(docs) as levels:
            candidates = []
            for level in reversed(levels):
                candidates = [
                    _propagate_to_duplicates(
                        reduce(
                            DataFrame.unionByName, candidates, self._beginnings(level)
                        ),
                        level,
                    )
                ]
            starts = stored(candidates[0].select("doc", "start").distinct())
        with starts:
            return grow_repeats(
                select_keyed_texts(docs), starts.rows, self.min_bytes, branch_leaves
            )

    @property
    def _partitioning(self) -> AnchorPartitioner:
        return AnchorPartitioner(
            BYTES,
            self.min_bytes,
            self.anchor_bytes or -(-self.min_bytes // 3),
            self.bucket_rows,
        )

    def _later_occurrences(
        self, hasher: PolynomialHasher, excerpts: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        """Return the merged spans covered by all but the first occurrence of each repeat."""
        texts = TextBatch.of(excerpts["text"])
        repeats = find_maximal_repeats(texts, self.min_bytes, hasher)
        is_duplicate = repeats.positions > repeats.earliest()[repeats.group]
        row_idx = find_text_indices(texts.bounds, repeats.positions[is_duplicate])
        starts = repeats.positions[is_duplicate] - texts.bounds[row_idx]
        row_idx, starts, ends = merge_spans(
            row_idx, starts, starts + repeats.lengths[repeats.group[is_duplicate]]
        )
        return {
            "row": row_idx,
            "start": excerpts["start"].to_numpy()[row_idx] + starts,
            "length": ends - starts,
        }

    def _beginnings(self, level: Excerpts) -> DataFrame:
        """Return candidate repeat starts (``doc``, ``start``) in distinct excerpts, with the excerpt offset as ``origin``."""
        starts = level.search(
            partial(self._repeat_starts, PolynomialHasher()), "origin int, start int"
        )
        return starts.unionByName(
            level.distinct.where("copied").selectExpr("doc", "start AS origin", "start")
        )

    def _repeat_starts(
        self, hasher: PolynomialHasher, excerpts: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        texts = TextBatch.of(excerpts["text"])
        positions = np.unique(
            find_maximal_repeats(texts, self.min_bytes, hasher).positions
        )
        row_idx = find_text_indices(texts.bounds, positions)
        origin = excerpts["start"].to_numpy()[row_idx]
        return {
            "row": row_idx,
            "origin": origin,
            "start": origin + positions - texts.bounds[row_idx],
        }


def _propagate_to_duplicates(starts: DataFrame, level: Excerpts) -> DataFrame:
    """Propagate repeat starts from each distinct excerpt to all excerpts with the same text."""
    distinct_excerpts = level.distinct.selectExpr("doc", "start AS origin", "text")
    offsets = starts.join(distinct_excerpts, ["doc", "origin"]).selectExpr(
        "text", "start - origin AS offset"
    )
    return level.found.join(offsets, "text").selectExpr(
        "doc", "origin", "start + offset AS start"
    )

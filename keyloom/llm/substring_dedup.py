"""Word-level substring deduplication using fixed-block anchors.

When a text is split into non-overlapping blocks of ``b`` words, any run of ``2 * b - 1`` words contains a full
block, so only those blocks are indexed. Every rolling window of ``b`` words probes the index, and each hit is
extended word by word in both directions. Spark first co-locates the excerpts that may share a run
(see ``excerpts``), which keeps each index small and every probe local.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom.llm.batches import repeat_indices
from keyloom.llm.excerpts import WORDS, Excerpts, AnchorPartitioner, merge_spans
from keyloom.llm.texts import PolynomialHasher, TextBatch, find_text_indices


def find_repeated_runs(
    texts: TextBatch, min_words: int, hasher: PolynomialHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal word span covered by exact repeats of at least ``min_words``."""
    words = texts.words()
    block_size = (min_words + 1) // 2
    word_ids = words.values().dictionary_encode().indices.to_numpy().astype(np.uint32)
    hits = _probe_block_index(
        hasher.windows(word_ids, block_size), words.bounds, block_size
    )
    row_idx = find_text_indices(words.bounds, hits)
    text_starts = words.bounds[row_idx]
    text_ends = words.bounds[row_idx + 1]
    max_extension = min_words - block_size
    left_extension = _MatchExtension(
        word_ids, hits[:, None] - np.arange(1, max_extension + 1), hits - text_starts
    )
    right_extension = _MatchExtension(
        word_ids, hits[:, None] + np.arange(min_words), text_ends - hits
    )
    starts = []
    for left_words in range(max_extension + 1):
        match_keys = left_extension.classes(left_words) * len(
            hits
        ) + right_extension.classes(min_words - left_words)
        _, group_idx, group_sizes = np.unique(
            match_keys, return_inverse=True, return_counts=True
        )
        starts.append(hits[group_sizes[group_idx] > 1] - left_words)
    starts = np.concatenate(starts)
    row_idx = find_text_indices(words.bounds, starts)
    return merge_spans(
        row_idx,
        starts - words.bounds[row_idx],
        starts - words.bounds[row_idx] + min_words,
    )


@dataclass(frozen=True)
class SubstringDedup:
    """Removes runs of at least ``min_words`` words that occur more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. ``anchor_words`` and ``bucket_rows``
    configure the ``AnchorPartitioner``; the anchor length defaults to a third of ``min_words``.
    """

    min_words: int = 35
    anchor_words: int | None = None
    bucket_rows: int = 2048

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (remaining words joined by single spaces).

        All occurrences are removed, including the first. They are detected in the original input and may overlap.
        Null and empty texts have no words, and long texts are not truncated. Duplicate rows count as one document,
        not as repeats of each other. IDs may be null, other columns are ignored, and empty input gives empty output.
        """
        anchor_words = self.anchor_words or -(-self.min_words // 3)
        partitioner = AnchorPartitioner(
            WORDS, self.min_words, anchor_words, self.bucket_rows
        )
        with partitioner.excerpts(docs) as levels:
            deduplicated = partitioner.remove(
                docs, reduce(DataFrame.unionByName, map(self._spans, levels))
            )
        return deduplicated.selectExpr(
            "doc_id", "n_units AS n_words", "n_removed", "CAST(kept AS string) AS kept"
        )

    def _spans(self, level: Excerpts) -> DataFrame:
        first_copies = level.distinct.where("copied").select("doc", "start", "length")
        repeated_spans = level.search(
            partial(self._shared_runs, PolynomialHasher()), "start int, length int"
        )
        return repeated_spans.unionByName(first_copies).unionByName(
            level.later_copies()
        )

    def _shared_runs(
        self, hasher: PolynomialHasher, excerpts: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        row_idx, starts, ends = find_repeated_runs(
            TextBatch.of(excerpts["text"]), self.min_words, hasher
        )
        return {
            "row": row_idx,
            "start": excerpts["start"].to_numpy()[row_idx] + starts,
            "length": ends - starts,
        }


def _probe_block_index(
    hashes: np.ndarray, bounds: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the start of each rolling window that matches the same indexed block hash as another window."""
    row_idx, offset = repeat_indices(np.maximum(np.diff(bounds) - block_size + 1, 0))
    window_starts = bounds[row_idx] + offset
    index = np.unique(hashes[window_starts[offset % block_size == 0]])
    entry = np.minimum(np.searchsorted(index, hashes[window_starts]), len(index) - 1)
    is_hit = index[entry] == hashes[window_starts]
    return window_starts[is_hit][np.bincount(entry[is_hit])[entry[is_hit]] > 1]


class _MatchExtension:
    """Computes match lengths in one direction for all hits at once, avoiding pairwise comparison.

    Row ``i`` of ``positions`` lists the word positions to compare for hit ``i``; the first ``max_lengths[i]`` are
    within its text. After sorting by those words, hits that share the first ``n`` words are adjacent.
    """

    def __init__(
        self, word_ids: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> None:
        num_hits, width = positions.shape
        contexts = np.zeros((num_hits, width + 1), np.uint32)
        contexts[:, :width] = (word_ids.take(positions, mode="clip") + 1) * (
            np.arange(width) < max_lengths[:, None]
        )
        self._order = np.argsort(
            contexts.view(f"S{contexts.itemsize * (width + 1)}").ravel()
        )
        contexts = contexts[self._order]
        self._agreement = np.zeros(num_hits, np.int64)
        self._agreement[1:] = (
            (contexts[1:] != contexts[:-1]) | (contexts[1:] == 0)
        ).argmax(axis=1)

    def classes(self, num_words: int) -> np.ndarray:
        """Return an equivalence class ID per hit. Hits share an ID exactly when their first ``num_words`` words match."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._agreement < num_words)
        return class_ids

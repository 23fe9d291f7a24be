"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. Any document
span that matches the window must contain one of its first few shingles, called the prefix. Only prefixes
are joined; length and position filters prune the candidates, and the rest are verified word by word.
Neither the benchmark nor the corpus has to fit on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import counts_to_offsets, repeat_indices, map_text_batches
from keyloom.llm.corpus import (
    select_keyed_texts,
    stored,
    text_or_empty,
    exclude_documents,
)
from keyloom.llm.texts import PolynomialHasher, TextBatch, WordSpans, find_text_indices
from keyloom.sources.scratch import ScratchTable

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BITS_PER_TOKEN = 1024


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for windows of ``window_words`` consecutive words from benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. A shorter item
    forms a single window, and an item without words has none. A match allows up to ``mismatches`` word
    substitutions, or fewer if the window is too short to guarantee one intact shingle.

    Full texts are never shuffled: the scan selects candidate shingles with a bitmap of at most ``2**filter_bits``
    bits. An undersized bitmap sends more false positives to the join but does not change the result.
    """

    window_words: int = 10
    shingle_words: int = 3
    mismatches: int = 0
    filter_bits: int = 28

    def overlaps(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, sorted match positions ``hit_words`` and sorted ``item_ids`` per row.

        ``items`` has columns ``item_id`` and ``text``. Duplicate items count once. Items with a null id contribute
        to ``hit_words`` but not ``item_ids``. Null texts have no words, and long texts are never truncated.
        Duplicate rows and rows with a null id each produce an output row, and other columns are ignored.
        Empty ``items`` yields no matches, and empty ``docs`` yields no rows.
        """
        scanned_df, hits_df = self._search(docs, items)
        hit_cols = [
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ]
        return scanned_df.join(hits_df, "doc", "left").select(
            "doc.doc_id", "n_words", *hit_cols
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop documents that match any benchmark window."""
        return exclude_documents(docs, self._search(docs, items)[1])

    def _search(self, docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the word count of every row and the matches for each contaminated document."""
        texts = select_keyed_texts(docs)
        benchmark_df = items.select(
            "item_id", text_or_empty(items).cast("binary").alias("text")
        )
        windows_df = map_text_batches(
            benchmark_df,
            self._windows,
            "window binary, size int, tokens array<long>",
            keep=["item_id"],
        )
        widths = F.collect_set(F.least("size", F.lit(self.shingle_words)))
        with stored(windows_df, widths=widths) as windows, self._prefixes(
            windows, texts
        ) as prefixes:
            prefix_filter = _ShingleFilter(
                prefixes.rows, windows.metrics["widths"], self.filter_bits
            )
            schema = "n_words long, probes array<struct<token long, position long, lead long, context binary>>"
            scanned_df = stored(
                map_text_batches(texts, partial(self._probes, prefix_filter), schema)
            ).rows
            matches_df = self._verify(
                scanned_df.select("doc", "n_words", F.inline("probes")), prefixes.rows
            )
            matched_spans = F.collect_set(
                F.sequence("start", F.col("start") + F.col("size") - 1)
            )
            hits_df = (
                matches_df.join(windows.rows.select("window", "item_id"), "window")
                .groupBy("doc")
                .agg(
                    F.array_sort(F.array_distinct(F.flatten(matched_spans))).alias(
                        "hit_words"
                    ),
                    F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                )
            )
            return scanned_df, stored(hits_df).rows

    def _prefixes(self, windows: ScratchTable, texts: DataFrame) -> ScratchTable:
        """Select each distinct window's rarest shingles: one more than its allowed mismatches can invalidate."""
        unique_windows_df = windows.rows.drop("item_id").distinct()
        shingles_df = unique_windows_df.select(
            "window", "size", F.posexplode("tokens").alias("offset", "token")
        )
        benchmark_filter = _ShingleFilter(
            shingles_df, windows.metrics["widths"], self.filter_bits
        )
        counts_df = map_text_batches(
            texts, benchmark_filter.count, "token long, uses long", keep=[]
        )
        frequencies_df = shingles_df.join(
            counts_df.groupBy("token").agg(F.sum("uses").alias("uses")), "token", "left"
        )
        rank = F.row_number().over(
            Window.partitionBy("window").orderBy(
                F.asc_nulls_first("uses"), "token", "offset"
            )
        )
        max_mismatches = F.least(
            F.lit(self.mismatches),
            F.greatest(F.floor(F.col("size") / self.shingle_words) - 1, F.lit(0)),
        )
        ranked_df = frequencies_df.withColumns(
            {"rank": rank, "allowed": max_mismatches}
        )
        return stored(
            ranked_df.where(
                F.col("rank") <= F.col("allowed") * self.shingle_words + 1
            ).drop("rank", "uses")
        )

    @staticmethod
    def _verify(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
        """Verify candidates word by word and return each matching ``window`` with its document and ``start``."""
        candidates_df = probes_df.join(prefixes_df, "token").withColumn(
            "start", F.col("position") - F.col("offset")
        )
        in_bounds_df = candidates_df.where(
            "size <= n_words AND start BETWEEN 0 AND n_words - size"
        )
        window, context = (
            F.split(F.col(name).cast("string"), " ") for name in ("window", "context")
        )
        span = F.slice(
            context,
            F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1,
            F.col("size"),
        )
        match_count = F.size(
            F.array_remove(
                F.zip_with(window, span, lambda a, b: a.eqNullSafe(b)), False
            )
        )
        return in_bounds_df.where(
            match_count >= F.col("size") - F.col("allowed")
        ).select("doc", "window", "start", "size")

    def _windows(self, batch: pa.RecordBatch) -> dict[str, object]:
        words = _tokenize(batch)
        hasher = PolynomialHasher()
        size_by_row = np.minimum(words.counts, self.window_words)
        word_hashes = hasher.words(words)
        row_indices, window_offsets = repeat_indices(
            np.where(size_by_row, words.counts - size_by_row + 1, 0)
        )
        starts = words.bounds[row_indices] + window_offsets
        sizes = size_by_row[row_indices]
        widths = np.minimum(sizes, self.shingle_words)
        window_indices, shingle_offsets = repeat_indices(sizes - widths + 1)
        hashes = np.empty(len(window_indices), np.int64)
        for width in np.unique(widths):
            mask = widths[window_indices] == width
            hashes[mask] = hasher.windows(word_hashes, width)[
                (starts[window_indices] + shingle_offsets)[mask]
            ]
        hashes_by_window = pa.ListArray.from_arrays(
            counts_to_offsets(sizes - widths + 1), hashes
        )
        return {
            "row": row_indices,
            "window": words.phrases(starts, starts + sizes),
            "size": sizes,
            "tokens": hashes_by_window,
        }

    def _probes(
        self, prefix_filter: _ShingleFilter, batch: pa.RecordBatch
    ) -> dict[str, object]:
        """Return each document's word count and candidate shingles, with enough context to verify any window."""
        words = _tokenize(batch)
        positions, hashes = prefix_filter.find(words)
        row_indices = find_text_indices(words.bounds, positions)
        context_starts = np.maximum(
            positions - self.window_words + 1, words.bounds[row_indices]
        )
        context_ends = np.minimum(
            positions + self.window_words, words.bounds[row_indices + 1]
        )
        spans = (
            words.texts.data[start:end]
            for start, end in zip(
                words.starts[context_starts], words.ends[context_ends - 1]
            )
        )
        separators_to_spaces = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
        contexts = pa.array(
            [b" ".join(span.translate(separators_to_spaces).split()) for span in spans],
            pa.binary(),
        )
        fields = [
            hashes,
            positions - words.bounds[row_indices],
            positions - context_starts,
            contexts,
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["token", "position", "lead", "context"]
        )
        probes_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(positions, words.bounds), probes
        )
        return {"n_words": words.counts, "probes": probes_by_doc}


class _ShingleFilter:
    """Single-hash Bloom filter over the ``token`` column, with no false negatives and few false positives."""

    def __init__(
        self, shingles_df: DataFrame, widths: list[int], max_bits: int
    ) -> None:
        n_hashes = shingles_df.select("token").distinct().count()
        index_bits = min((_BITS_PER_TOKEN * (n_hashes + 1)).bit_length(), max_bits)
        self._widths = widths
        self._shift = 64 - index_bits
        self._hasher = PolynomialHasher()
        bit_idx = F.shiftrightunsigned("token", self._shift)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
        )
        bitmap_words = (
            shingles_df.groupBy(F.shiftright(bit_idx, 6).alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        self._bitmap = np.zeros(-(-(2**index_bits) // 64), np.int64)
        self._bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def find(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and hash of each shingle that passes the filter, sorted by position."""
        word_hashes = self._hasher.words(words)
        matches = [np.empty((2, 0), np.int64)]
        for width in self._widths:
            hashes = self._hasher.windows(word_hashes, width)
            bit_indices = (hashes.view(np.uint64) >> np.uint64(self._shift)).view(
                np.int64
            )
            positions = np.flatnonzero(
                self._bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            positions = positions[
                positions + width
                <= words.bounds[find_text_indices(words.bounds, positions) + 1]
            ]
            matches.append([positions, hashes[positions]])
        positions, hashes = np.hstack(matches)
        order = np.argsort(positions, kind="stable")
        return positions[order], hashes[order]

    def count(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Count occurrences in the batch of each shingle that passes the filter."""
        hashes, counts = np.unique(self.find(_tokenize(batch))[1], return_counts=True)
        return {"token": hashes, "uses": counts}


def _tokenize(batch: pa.RecordBatch) -> WordSpans:
    return TextBatch.of(batch["text"]).lower().words(_SEPARATORS)

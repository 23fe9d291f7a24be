"""Partition a corpus so that identical text windows are co-located in one task with minimal shuffling.

A window's *anchor* is its minimizer: the minimum hash of the n-grams it contains, so identical windows
share an anchor. Consecutive windows with the same anchor form an *excerpt*. Excerpts whose anchor occurs
only once cannot contain a repeat and are never extracted. Identical excerpts are deduplicated to their
first occurrence. The rest are grouped into small buckets, which an exact matcher searches independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    BatchFunction,
    counts_to_offsets,
    repeat_indices,
    group_start_mask,
    map_group_batches,
    map_text_batches,
)
from keyloom.llm.corpus import select_keyed_texts, stored
from keyloom.llm.texts import PolynomialHasher, TextBatch, find_text_indices

_EXCERPT_SCHEMA = "start int, length int, anchor long"
_NUM_SALTS = 2**16


@dataclass(frozen=True)
class TextUnit:
    """The unit of positions and lengths. ``codes`` returns an integer per unit in a batch, plus text offsets."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    codes: Callable[[TextBatch, PolynomialHasher], tuple[np.ndarray, np.ndarray]]


def _byte_codes(texts: TextBatch, _: PolynomialHasher) -> tuple[np.ndarray, np.ndarray]:
    return texts.codes, texts.bounds


def _word_codes(
    texts: TextBatch, hasher: PolynomialHasher
) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return hasher.words(words), words.bounds


BYTES = TextUnit(bytes, bytes, b"", _byte_codes)
WORDS = TextUnit(bytes.split, b" ".join, b" ", _word_codes)


@dataclass(frozen=True)
class Excerpts:
    """Excerpts that may contain a repeat, with columns ``doc``, ``start``, ``length``, ``anchor`` and ``text``.

    ``found`` holds every excerpt, with the offset of its source segment in ``origin``. ``distinct`` holds the
    first occurrence of each text, with ``copied`` set if it has duplicates. ``buckets`` holds the distinct
    excerpts to search.
    """

    found: DataFrame
    distinct: DataFrame
    buckets: DataFrame

    def later_copies(self) -> DataFrame:
        """Return the spans (``doc``, ``start``, ``length``) of excerpts that duplicate an earlier excerpt."""
        return self.found.join(self.distinct, ["start", "doc"], "left_anti").select(
            "doc", "start", "length"
        )

    def search(self, matcher: BatchFunction, schema: str) -> DataFrame:
        """Apply a matcher to batches of complete buckets. Rows within a bucket are in corpus order."""
        sort_by = ["doc", "start"]
        return map_group_batches(
            self.buckets,
            ["anchor"],
            matcher,
            schema,
            order=sort_by,
            keep=["doc"],
            slice_rows=2048,
        )


@dataclass(frozen=True)
class AnchorPartitioner:
    """Partitions text by anchor to co-locate identical windows of ``window`` units.

    Anchors are hashed over ``anchor`` units: shorter anchors produce fewer excerpts but more chance
    matches. A bucket with more than ``bucket_rows`` distinct excerpts is repartitioned by individual window.
    Neither setting changes which repeats are found.
    """

    unit: TextUnit
    window: int
    anchor: int
    bucket_rows: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "An anchor needs at least one unit, and at most those of a window"
            )

    @contextmanager
    def excerpts(self, docs: DataFrame) -> Iterator[list[Excerpts]]:
        """Yield the documents' excerpts, plus single-window excerpts for any skewed buckets."""
        with ExitStack() as stack:
            excerpts, distinct = self._cut(
                select_keyed_texts(docs).withColumn("start", F.lit(0)),
                self.anchor,
                stack,
            )
            skewed_counts = (
                distinct.groupBy("anchor")
                .count()
                .where(F.col("count") > self.bucket_rows)
            )
            hot_anchors = stack.enter_context(
                stored(skewed_counts, anchors=F.count("*"))
            )
            if not hot_anchors.metrics["anchors"]:
                yield [Excerpts(excerpts, distinct, distinct)]
                return
            unskewed, skewed = (
                distinct.join(hot_anchors.rows, "anchor", how)
                for how in ("left_anti", "left_semi")
            )
            windows, distinct_windows = self._cut(
                skewed.select("doc", "text", "start"), self.window, stack
            )
            yield [
                Excerpts(excerpts, distinct, unskewed),
                Excerpts(windows, distinct_windows, distinct_windows),
            ]

    def remove(self, docs: DataFrame, spans: DataFrame) -> DataFrame:
        """Remove the given spans from each document.

        Returns ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` (after merging) and the ``kept`` bytes per row.
        """
        doc_spans = stored(_collect_spans(spans, "doc")).rows
        schema = "n_units long, n_removed long, n_spans long, kept binary"
        cleaned = map_text_batches(
            select_keyed_texts(docs).join(doc_spans, "doc", "left"),
            self._remove_spans,
            schema,
        )
        return cleaned.select("doc.doc_id", "n_units", "n_removed", "n_spans", "kept")

    def _cut(
        self, segments: DataFrame, anchor_size: int, stack: ExitStack
    ) -> tuple[DataFrame, DataFrame]:
        """Extract excerpts with a repeated anchor from ``segments`` (``doc``, ``start``, ``text``).

        Returns the excerpts before and after deduplication.
        """
        segments = segments.withColumnRenamed("start", "origin")
        keys = ["doc", "origin"]
        locate = partial(self._locate, anchor_size, PolynomialHasher())
        # Salts depend on batch contents, so sort to make a retried task assign the same salts.
        ordered = segments.sortWithinPartitions(*keys)
        located = map_text_batches(
            ordered,
            locate,
            f"{_EXCERPT_SCHEMA}, salt long",
            keep=keys,
            slice_bytes=2**18,
        )
        anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
        candidates = located.withColumn("company", anchor_count).where(
            "company > 1 OR salt != 0"
        )
        with stored(_collect_spans(candidates, *keys, extra=["anchor"])) as spans:
            extracted = map_text_batches(
                segments.join(spans.rows, keys),
                self._cut_spans,
                f"{_EXCERPT_SCHEMA}, text binary",
                keep=keys,
            )
            excerpts = stack.enter_context(stored(extracted)).rows
        pos = F.struct("doc", "start")
        grouped = excerpts.groupBy("anchor", "length", "text").agg(
            F.min(pos).alias("first"), F.max(pos).alias("last")
        )
        has_duplicates = (F.col("first") != F.col("last")).alias("copied")
        return (
            excerpts,
            stack.enter_context(
                stored(
                    grouped.select(
                        "first.*", "length", "anchor", "text", has_duplicates
                    )
                )
            ).rows,
        )

    def _locate(
        self, anchor_size: int, hasher: PolynomialHasher, batch: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        """Locate the excerpts in a batch and assign each the ``salt`` used when counting anchor occurrences.

        An anchor already seen in this batch is known to repeat, so it is salted to avoid skew from hot keys.
        An unsalted excerpt is emitted twice if its anchor repeats later in the batch or within the excerpt.
        """
        excerpts = self._excerpts_of(
            *self.unit.codes(TextBatch.of(batch["text"]), hasher), anchor_size, hasher
        )
        row_idx = excerpts["row"]
        anchors = excerpts["anchor"]
        is_periodic = excerpts.pop("periodic")
        excerpts["start"] += batch["origin"].to_numpy()[row_idx]
        salt = (
            batch["doc"].field("text_hash").to_numpy()[row_idx] + excerpts["start"]
        ) % _NUM_SALTS + 1
        salt[np.unique(anchors, return_index=True)[1]] = 0
        emit_twice = (salt == 0) & (is_periodic | np.isin(anchors, anchors[salt != 0]))
        return {
            name: np.repeat(values, 1 + emit_twice)
            for name, values in {**excerpts, "salt": salt}.items()
        }

    def _excerpts_of(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        anchor_size: int,
        hasher: PolynomialHasher,
    ) -> dict[str, np.ndarray]:
        """Compute each excerpt's span, its anchor, and whether the anchor repeats within the excerpt."""
        ngrams_per_window = self.window - anchor_size + 1
        hashes = hasher.windows(codes, anchor_size)
        minimizers = _sliding_minimum(hashes, ngrams_per_window)
        is_boundary = np.append(group_start_mask(minimizers), True)
        has_window = np.diff(offsets) >= self.window
        is_boundary[offsets[:-1][has_window]] = is_boundary[
            offsets[1:][has_window] - self.window + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        # Periodic text can keep the same anchor indefinitely, so split long runs to bound excerpt length.
        run_idx, chunk_idx = repeat_indices(
            -(-np.diff(boundaries) // ngrams_per_window)
        )
        starts = boundaries[run_idx] + chunk_idx * ngrams_per_window
        n_windows = np.minimum(boundaries[run_idx + 1] - starts, ngrams_per_window)
        row_idx = find_text_indices(offsets, starts)
        in_bounds = starts + self.window <= offsets[row_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        row_idx = row_idx[in_bounds]
        anchor_pos = np.flatnonzero(hashes[: len(minimizers)] == minimizers)
        return {
            "row": row_idx,
            "start": starts - offsets[row_idx],
            "length": n_windows + self.window - 1,
            "anchor": minimizers[starts],
            "periodic": np.searchsorted(anchor_pos, starts)
            < np.searchsorted(anchor_pos, starts + n_windows - 1),
        }

    def _cut_spans(self, batch: pa.RecordBatch) -> dict[str, object]:
        row_idx, offsets, spans = _flatten_spans(batch)
        starts = spans["start"] - batch["origin"].to_numpy()[row_idx]
        ranges = list(zip(starts.tolist(), (starts + spans["length"]).tolist()))
        texts = []
        for text, low, high in zip(batch["text"].to_pylist(), offsets, offsets[1:]):
            units = self.unit.split(text)
            texts += [
                self.unit.join(units[start:end]) for start, end in ranges[low:high]
            ]
        return {"row": row_idx, "text": texts, **spans}

    def _remove_spans(self, batch: pa.RecordBatch) -> dict[str, object]:
        texts = [self.unit.split(text) for text in batch["text"].to_pylist()]
        row_idx, _, spans = _flatten_spans(batch)
        row_idx, starts, ends = merge_spans(
            row_idx, spans["start"], spans["start"] + spans["length"]
        )
        n_spans = np.bincount(row_idx, minlength=len(texts))
        offsets = counts_to_offsets(n_spans)
        cleaned_texts = []
        for units, low, high in zip(texts, offsets, offsets[1:]):
            gaps = zip([0, *ends[low:high]], [*starts[low:high], len(units)])
            cleaned_texts.append(
                self.unit.separator.join(
                    self.unit.join(units[a:b]) for a, b in gaps if a < b
                )
            )
        n_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
        return {
            "n_units": list(map(len, texts)),
            "n_removed": n_removed,
            "n_spans": n_spans,
            "kept": cleaned_texts,
        }


def merge_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return them sorted by row and start."""
    row_offsets = row_idx.astype(np.int64) << 32
    starts = np.sort(starts + row_offsets)
    ends = np.sort(ends + row_offsets)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _collect_spans(
    spans: DataFrame, *keys: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Collect each text's distinct spans into an array, whose size is bounded by the text length."""
    return spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "length", *extra)).alias("spans")
    )


def _flatten_spans(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Flatten the ``spans`` column into per-span row indices, per-row offsets and one array per field."""
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    spans = batch["spans"].flatten()
    fields = {field.name: spans.field(field.name).to_numpy() for field in spans.type}
    return repeat_indices(counts)[0], counts_to_offsets(counts), fields


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

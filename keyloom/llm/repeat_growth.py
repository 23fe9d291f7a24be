"""Extend repeats to their full length by descending the corpus's interval tree one chunk of bytes at a time.

Suffixes that share their first ``depth`` bytes form a *branch*, identified by a digest. Each iteration reads the
next ``width`` bytes of every suffix. Suffixes that still match are aggregated into a single *leaf*, and a stack
scan of a branch's sorted leaves finds the repeats that end within this chunk. A leaf becomes a branch in the next
iteration only if it is left-diverse (its suffixes are preceded by different bytes), since other leaves have no
maximal repeats below them. The width doubles each iteration, but shrinks for branches too large for one task.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import counts_to_offsets, repeat_indices, map_group_batches
from keyloom.llm.corpus import stored
from keyloom.llm.interval_tree import LEFT_DIVERSE, iter_left_diverse_intervals
from keyloom.operators.relational import null_safe_join
from keyloom.sources.scratch import read_tables

_DIGEST_BYTES = 32
_MAX_WIDTH = 2**16


def grow_repeats(
    texts: DataFrame, starts: DataFrame, min_length: int, branch_leaves: int
) -> DataFrame:
    """Return all occurrences of the maximal repeats that begin at ``starts`` (``doc``, ``start``) in keyed ``texts``.

    If ``starts`` contains one occurrence of a ``min_length``-byte string, it must contain all of them. A scanned
    branch has at most ``branch_leaves`` leaves, or one leaf per byte value; this limit does not affect the result.
    """
    with stored(
        texts.join(starts.select("doc").distinct(), "doc", "left_semi").dropDuplicates(
            ["doc"]
        )
    ) as docs:
        suffixes, results = (
            stored(
                _extend_suffixes(
                    _init_branches(_join_texts(starts, docs.rows), min_length)
                )
            ),
            [],
        )
        while True:
            with suffixes, stored(
                _aggregate_leaves(suffixes.rows, branch_leaves), open=F.count_if("open")
            ) as leaves:
                results.append(
                    stored(
                        _find_occurrences(
                            suffixes.rows, leaves.rows.where("NOT crowded")
                        )
                    )
                )
                if not leaves.metrics["open"]:
                    return read_tables(results)
                next_suffixes = stored(
                    _extend_suffixes(
                        _join_texts(
                            _advance_branches(suffixes.rows, leaves.rows), docs.rows
                        )
                    )
                )
            suffixes = next_suffixes


def _join_texts(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` to each suffix, grouping by document first so that each text is joined only once."""
    grouped = suffixes.groupBy("doc").agg(
        F.collect_list(F.struct(*suffixes.drop("doc").columns)).alias("suffixes")
    )
    return texts.join(grouped, "doc").select("doc", "text", F.inline("suffixes"))


def _init_branches(starts: DataFrame, min_length: int) -> DataFrame:
    prev_byte = F.conv(F.hex(F.substring("text", "start", 1)), 16, 10).cast("int")
    return starts.withColumns(
        {
            "before": F.when(F.col("start") > 0, prev_byte).otherwise(LEFT_DIVERSE),
            "branch": _digest(F.substring("text", F.col("start") + 1, min_length)),
            "depth": F.lit(min_length),
            "width": F.lit(min_length),
        }
    )


def _extend_suffixes(suffixes: DataFrame) -> DataFrame:
    """Compute each suffix's ``leaf`` key: its branch digest followed by its next ``width`` bytes."""
    chunk = F.substring("text", F.col("start") + F.col("depth") + 1, "width")
    return suffixes.select(
        "doc",
        "start",
        "before",
        "depth",
        "width",
        F.concat("branch", chunk).alias("leaf"),
    )


def _aggregate_leaves(suffixes: DataFrame, branch_leaves: int) -> DataFrame:
    """Return distinct leaves, flagged ``crowded`` if their branch is oversized and ``open`` if they need another pass."""
    prev_byte = F.when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        LEFT_DIVERSE
    )
    leaf_counts = suffixes.groupBy("leaf", "depth", "width").agg(
        prev_byte.alias("before"), F.count("*").alias("size")
    )
    at_end = F.length("leaf") < F.col("width") + _DIGEST_BYTES
    leaves = leaf_counts.withColumns(
        {"branch": F.substring("leaf", 1, _DIGEST_BYTES), "ended": at_end}
    )
    oversized = (
        leaves.where("width > 1")
        .groupBy("branch")
        .count()
        .where(F.col("count") > branch_leaves)
    )
    is_oversized = F.isnotnull("count")
    can_extend = (
        (F.col("size") > 1) & (F.col("before") == LEFT_DIVERSE) & ~F.col("ended")
    )
    return null_safe_join(leaves, oversized, ["branch"]).withColumns(
        {"crowded": is_oversized, "open": is_oversized | can_extend}
    )


def _advance_branches(suffixes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Advance the suffixes of open leaves by one chunk; oversized branches retry at the same depth with a smaller width."""
    is_oversized = F.col("crowded")
    depth = F.col("depth")
    width = F.col("width")
    reduced_width = F.greatest(F.shiftright(width, 2), F.lit(1))
    doubled_width = F.least(2 * width, F.lit(_MAX_WIDTH))
    return suffixes.join(
        leaves.where("open").select("leaf", "branch", "crowded"), "leaf"
    ).select(
        "doc",
        "start",
        "before",
        F.when(is_oversized, F.col("branch"))
        .otherwise(_digest(F.col("leaf")))
        .alias("branch"),
        F.when(is_oversized, depth).otherwise(depth + width).alias("depth"),
        F.when(is_oversized, reduced_width).otherwise(doubled_width).alias("width"),
    )


def _find_occurrences(suffixes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row per suffix for each repeat whose interval contains the suffix's leaf."""
    buckets = leaves.withColumn("bucket", F.xxhash64("branch"))
    schema = "shared int, occurrences long"
    repeats = map_group_batches(
        buckets,
        ["bucket"],
        _scan_intervals,
        schema,
        order=["leaf"],
        keep=["leaf"],
        slice_rows=512,
    )
    return suffixes.join(repeats, "leaf").select(
        F.sha2(F.substring("leaf", 1, "shared"), 256).alias("repeat_id"),
        "occurrences",
        (F.col("depth") + F.col("shared") - _DIGEST_BYTES).alias("length"),
        "doc.doc_id",
        "start",
    )


def _scan_intervals(leaves: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the leaves of each left-diverse interval, with its common prefix length and suffix count."""
    sizes = leaves["size"].to_numpy()
    # Suffixes that match to the end of their texts form their own interval, so their leaf is included twice.
    row_idx, _ = repeat_indices(1 + ((sizes > 1) & np.asarray(leaves["ended"])))
    lcp = [
        _common_prefix_length(*pair)
        for pair in pairwise([*leaves["leaf"].take(row_idx).to_pylist(), b""])
    ]
    intervals = iter_left_diverse_intervals(
        lcp, leaves["before"].take(row_idx).to_pylist(), _DIGEST_BYTES
    )
    lengths, first, stop = np.array(list(intervals), np.int64).reshape(-1, 3).T
    first = row_idx[first]
    stop = row_idx[stop - 1] + 1
    cumulative_sizes = counts_to_offsets(sizes)
    interval_idx, offset = repeat_indices(stop - first)
    occurrences = cumulative_sizes[stop] - cumulative_sizes[first]
    return {
        "row": first[interval_idx] + offset,
        "shared": lengths[interval_idx],
        "occurrences": occurrences[interval_idx],
    }


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(
        np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
    )
    return int(mismatches[0]) if len(mismatches) else size


def _digest(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))

"""Find maximal repeats in one task's texts using the LCP interval tree of their enhanced suffix array.

The suffixes are sorted, then a single stack-based scan visits every longest common prefix (LCP) interval,
following Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). If an
interval is left-diverse (its suffixes are preceded by different bytes), its common prefix is a maximal repeat
and the interval lists all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keyloom.llm.batches import repeat_indices, group_start_mask
from keyloom.llm.texts import PolynomialHasher, TextBatch, find_text_indices

# Sentinel for the preceding byte when it differs between suffixes, or when a suffix starts its text.
LEFT_DIVERSE = -1


@dataclass(frozen=True)
class Repeats:
    """Repeat ``i`` is ``lengths[i]`` bytes long and occurs at ``positions[group == i]``. Groups are contiguous."""

    lengths: np.ndarray
    group: np.ndarray
    positions: np.ndarray

    def earliest(self) -> np.ndarray:
        """Return the position of each repeat's first occurrence."""
        return np.minimum.reduceat(
            self.positions, np.flatnonzero(group_start_mask(self.group))
        )


def find_maximal_repeats(
    texts: TextBatch, min_length: int, hasher: PolynomialHasher
) -> Repeats:
    """Find repeated substrings of short texts that cannot be extended either way without losing an occurrence."""
    suffixes, prev_bytes = _find_candidate_suffixes(texts, min_length, hasher)
    order, lcp = _sort_suffixes(texts, suffixes)
    intervals = list(
        iter_left_diverse_intervals(
            lcp.tolist(), prev_bytes[order].tolist(), min_length
        )
    )
    lengths, starts, ends = np.array(intervals, np.int64).reshape(-1, 3).T
    group_ids, member_idx = repeat_indices(ends - starts)
    return Repeats(lengths, group_ids, suffixes[order][starts[group_ids] + member_idx])


def _find_candidate_suffixes(
    texts: TextBatch, min_length: int, hasher: PolynomialHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that could start a maximal repeat, and the byte preceding each.

    A maximal repeat must start with a repeated window that is not always preceded by the same byte.
    """
    row_idx, offsets = repeat_indices(
        np.maximum(np.diff(texts.bounds) - min_length + 1, 0)
    )
    suffixes = texts.bounds[row_idx] + offsets
    prev_bytes = np.where(offsets, texts.codes[suffixes - 1], np.int16(LEFT_DIVERSE))
    window_hashes = hasher.windows(texts.codes, min_length)[suffixes]
    order = np.argsort(window_hashes)
    suffixes = suffixes[order]
    prev_bytes = prev_bytes[order]
    is_group_start = group_start_mask(window_hashes[order])
    group_ids = np.cumsum(is_group_start)
    is_left_diverse = np.zeros(len(group_ids) + 1, bool)
    is_left_diverse[
        group_ids[
            ~is_group_start
            & (group_start_mask(prev_bytes) | (prev_bytes == LEFT_DIVERSE))
        ]
    ] = True
    return suffixes[is_left_diverse[group_ids]], prev_bytes[is_left_diverse[group_ids]]


def _sort_suffixes(
    texts: TextBatch, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of the suffixes, and each sorted suffix's LCP length with the next."""
    lengths = texts.bounds[find_text_indices(texts.bounds, suffixes) + 1] - suffixes
    width = lengths.max(initial=0) + 1
    padded = sliding_window_view(
        np.append(texts.codes, np.zeros(width, np.uint8)), width
    )[suffixes]
    padded *= np.arange(width) < lengths[:, None]
    # Padding compares equal to real zero bytes, so break ties by putting the shorter suffix first.
    order = np.lexsort((lengths, padded.view(f"S{width}").ravel()))
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[:-1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def iter_left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start, exclusive end) for each LCP interval whose prefix cannot be extended left."""
    stack = [[0, 0, LEFT_DIVERSE]]
    for index, (lcp_length, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        depth = lcp_length if lcp_length >= min_length else 0
        start = index
        while depth < stack[-1][0]:
            length, start, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield length, start, index + 1
        if depth > stack[-1][0]:
            stack.append([depth, start, prev_byte])
        elif prev_byte != stack[-1][2]:
            stack[-1][2] = LEFT_DIVERSE

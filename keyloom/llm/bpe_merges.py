"""Apply BPE merges to symbol sequences of any length using tree concatenation.

A long sequence is split into short leaves, which are merged independently in one vectorized batch. Adjacent
results are then concatenated up a binary tree. Each concatenation re-encodes a window around the boundary
and widens it until its outermost tokens are unchanged. The result is then identical to merging the whole
sequence; see Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from keyloom.llm.batches import counts_to_offsets, repeat_indices, group_start_mask

LEAF_SYMBOLS = 24


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` over token ids, applied in rank order, leftmost match first."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._halves = {merged: (left, right) for left, right, merged in rules}
        self._merged = np.array([merged for _, _, merged in rules], np.int64)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._rank_of_pair = np.array([*self._ranks.values(), len(rules)])

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray, leaf_size: int = LEAF_SYMBOLS
    ) -> list[bytes]:
        """Encode consecutive symbol sequences of the given ``lengths`` as packed 32-bit token ids."""
        leaf_offsets = counts_to_offsets(-(-lengths // leaf_size))
        seq_indices, positions = repeat_indices(lengths)
        tokens, counts = self._merge_leaves(
            symbols, leaf_offsets[seq_indices] + positions // leaf_size
        )
        token_offsets = counts_to_offsets(counts)
        packed_ids = tokens.astype(np.int32).tobytes()
        encoded = [
            packed_ids[start:end]
            for start, end in pairwise((4 * token_offsets[leaf_offsets]).tolist())
        ]
        for i in np.flatnonzero(lengths > leaf_size):
            parts = [
                tokens[a:b].tolist()
                for a, b in pairwise(
                    token_offsets[leaf_offsets[i] : leaf_offsets[i + 1] + 1]
                )
            ]
            encoded[i] = np.array(self.concatenate(parts), np.int32).tobytes()
        return encoded

    def concatenate(self, parts: Sequence[list[int]]) -> list[int]:
        """Concatenate the tokens of consecutive non-empty parts, re-encoding around each boundary."""
        if len(parts) == 1:
            return parts[0]
        split_idx = 1 << (len(parts) - 1).bit_length() - 1
        left = self.concatenate(parts[:split_idx])
        right = self.concatenate(parts[split_idx:])
        n_left = n_right = 1
        while True:
            window = self.merge(self._symbols(left[-n_left:] + right[:n_right]))
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Tokenize a single sequence by applying merges one at a time from a priority queue."""
        tokens = [*symbols, -1]
        size = len(symbols)
        heap = []
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size + 1))

        def get_pair_rank(position: int) -> int | None:
            return self._ranks.get(tokens[position] << 32 | tokens[next_pos[position]])

        changed = range(size)
        while True:
            for position in changed:
                if position >= 0 and (rank := get_pair_rank(position)) is not None:
                    heapq.heappush(heap, (rank, position))
            if not heap:
                return [token for token in tokens if token >= 0]
            (rank, position), changed = heapq.heappop(heap), ()
            if get_pair_rank(position) == rank:
                right_pos = next_pos[position]
                tokens[position], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[position], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    position,
                )
                changed = (prev_pos[position], position)

    def _merge_leaves(
        self, symbols: np.ndarray, leaf_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all leaves' tokens and the token count per leaf. Each pass applies one merge per active leaf."""
        symbols = symbols.astype(np.int64)
        finished = [np.empty((2, 0), np.int64)]
        while len(symbols):
            leaf_starts = np.flatnonzero(group_start_mask(leaf_ids))
            pair_indices = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pair_indices[leaf_starts - 1] = -1
            best_merges = np.minimum.reduceat(
                self._rank_of_pair[pair_indices] << 32 | np.arange(len(symbols)),
                leaf_starts,
            )
            has_merge = best_merges >> 32 < len(self._merged)
            positions = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[best_merges[has_merge] >> 32]
            is_active = np.repeat(has_merge, np.diff(leaf_starts, append=len(symbols)))
            finished.append([leaf_ids[~is_active], symbols[~is_active]])
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            leaf_ids = leaf_ids[is_active]
        leaf_ids, tokens = np.hstack(finished)
        return tokens[np.argsort(leaf_ids, kind="stable")], np.bincount(leaf_ids)

    def _symbols(self, tokens: list[int]) -> list[int]:
        symbols, stack = [], tokens[::-1]
        while stack:
            token = stack.pop()
            if token in self._halves:
                stack += reversed(self._halves[token])
            else:
                symbols.append(token)
        return symbols

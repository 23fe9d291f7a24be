"""Text batches backed by a single byte buffer, with word tokenization and rolling hashes over bytes or words."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from keyloom.llm.batches import counts_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

# An odd base is invertible modulo 2**64, so the hash of any range can be computed from prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from a string or binary column, which must not contain nulls."""
        binary = column.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased and all other bytes unchanged."""
        return TextBatch(self.data.lower(), self.bounds)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = np.zeros(256, bool)
        table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(table.tobytes()), bool)

    def cut(self, bounds: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the buffer between consecutive ``bounds``."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def words(self, separators: bytes = WHITESPACE) -> WordSpans:
        """Split the texts into words on any of the ``separators`` bytes."""
        return self.runs(~self.among(separators))

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Return the runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
        is_boundary = np.ones(len(mask) + 1, bool)
        np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Word ``j`` is ``texts.data[starts[j]:ends[j]]``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.texts.data)
        )
        return self.texts.cut(offsets).take(np.arange(0, len(offsets) - 1, 2))

    def phrases(self, start_idx: np.ndarray, stop_idx: np.ndarray) -> list[bytes]:
        """Join the words in each non-empty range of word indices with single spaces."""
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer[is_word_byte] = TextBatch.of(self.values()).codes
        data = buffer.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                offsets[start_idx].tolist(), (offsets[stop_idx] - 1).tolist()
            )
        ]


class PolynomialHasher:
    """Computes polynomial hashes over ranges of a sequence. Used only to select candidates, never to test equality."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def windows(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Return the rolling hash of every window of ``width`` codes, indexed by start position."""
        sums = self._prefix_sums(codes)
        hashes = sums[width:] - sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        return hashes.view(np.int64)

    def words(self, words: WordSpans) -> np.ndarray:
        """Return a hash of each word, with its bits mixed so that it can be hashed again."""
        sums = self._prefix_sums(words.texts.codes)
        hashes = (sums[words.ends] - sums[words.starts]) * self._inverses[words.starts]
        hashes += (words.ends - words.starts).view(np.uint64)
        return hashes ^ (hashes >> np.uint64(29))

    def _prefix_sums(self, codes: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(codes):
            capacity = len(codes) * 5 // 4
            self._powers = np.cumprod(
                np.full(capacity, _HASH_BASE, np.uint64)
            ) * np.uint64(_HASH_BASE)
            self._inverses = np.cumprod(
                np.full(capacity, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.multiply(codes, self._powers[: len(codes)], out=sums[1:])
        return np.cumsum(sums, out=sums)


def find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1

"""Batch encoding and decoding with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Text is split before whitespace into *chunks*, which are encoded independently and cached. The file's
normalizer and pre-tokenizer convert each chunk into *pieces* over the byte alphabet, and
``MergeRules`` turns each piece into tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyloom.llm.batches import counts_to_offsets
from keyloom.llm.bpe_merges import MergeRules
from keyloom.llm.texts import WHITESPACE, TextBatch

MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 48

# Printable bytes map to their own code points. The remaining bytes map, in order, to code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {code: code for code in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
)
_FIRST_SPECIAL_CODEPOINT = max(_CODEPOINT_TO_BYTE) + 1

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Vocabulary:
    """Encodes and decodes using a tokenizer definition, ignoring its truncation, padding and post-processing."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules]
        )
        # Within a piece, each added token is represented by one placeholder character outside the alphabet.
        alphabet = [chr(code) for code in range(_FIRST_SPECIAL_CODEPOINT)]
        self._inner = np.array(
            [vocab.get(char, -1) for char in alphabet] + list(added_tokens.values())
        )
        self._final = np.array(
            [vocab.get(char + suffix, -1) for char in alphabet]
            + list(added_tokens.values())
        )
        self._added = {
            content: chr(code)
            for code, content in enumerate(added_tokens, _FIRST_SPECIAL_CODEPOINT)
        }
        self._find_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._to_bytes = spec.get("decoder") is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._spellings = pa.array(
            [
                self._printed(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._remembered: dict[bytes, bytes] = {}
        self._require_independent_chunks()

    def encode(self, texts: TextBatch) -> TextBatch:
        """Encode each text as packed 32-bit token ids."""
        offsets = find_chunk_offsets(texts)
        chunks = texts.cut(offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_pylist()
        encoded = list(map(self._remembered.get, unique_chunks))
        cache_misses = [i for i, tokens in enumerate(encoded) if tokens is None]
        if len(self._remembered) > MAX_CACHED_CHUNKS:
            self._remembered.clear()
        chunk_pieces = [self.pieces(unique_chunks[i]) for i in cache_misses]
        tokens = self.encode_pieces(list(chain.from_iterable(chunk_pieces)))
        for i, (start, end) in zip(
            cache_misses,
            pairwise(counts_to_offsets(list(map(len, chunk_pieces))).tolist()),
        ):
            encoded[i] = b"".join(tokens[start:end])
            if len(unique_chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                self._remembered[unique_chunks[i]] = encoded[i]
        ordered_tokens = TextBatch.of(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return TextBatch(
            ordered_tokens.data,
            ordered_tokens.bounds[np.searchsorted(offsets, texts.bounds)],
        )

    def pieces(self, chunk: bytes) -> list[str]:
        """Normalize and pre-tokenize a chunk into pieces over the byte alphabet. Tokens never span pieces."""
        pieces = []
        for part in self._find_added.split(chunk.decode(errors="replace")):
            if part in self._added:
                pieces.append(self._added[part])
            else:
                pieces += [
                    piece for piece, _ in self._pre_tokenise(self._normalise(part))
                ]
        return pieces

    def encode_pieces(
        self, pieces: Sequence[str], is_partial: bool = False
    ) -> list[bytes]:
        """Encode each piece as packed token ids. Partial pieces continue elsewhere, so get no end-of-word suffix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codepoints = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self._inner[codepoints]
        last_indices = np.cumsum(lengths) - 1
        if not is_partial:
            symbols[last_indices] = self._final[codepoints[last_indices]]
        return self.merges.encode(symbols, lengths)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to space-separated tokens if the tokenizer has no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                counts_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b"" if self._to_bytes else b" "
        )

    def _require_independent_chunks(self) -> None:
        boundary_cases = product("a1.'", (" ", "  ", "\t", "\n", "\r\n", " \n "), "s2!")
        sample = TextBatch.of(pa.array(["".join(chain.from_iterable(boundary_cases))]))
        chunks = sample.cut(find_chunk_offsets(sample)).to_pylist()
        if list(chain.from_iterable(map(self.pieces, chunks))) != self.pieces(
            sample.data
        ):
            raise ValueError(
                "Unsupported in a tokenizer: pieces that take in the white space after them"
            )

    def _printed(self, token: str | None) -> bytes | None:
        if (
            token is not None
            and self._to_bytes
            and all(ord(char) in _CODEPOINT_TO_BYTE for char in token)
        ):
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        return token and token.encode()


def find_chunk_offsets(texts: TextBatch) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows known non-whitespace."""
    is_space = texts.among(WHITESPACE)
    is_boundary = np.zeros(len(is_space) + 1, bool)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1])
    is_boundary[
        word_ends[~np.isin(texts.codes[word_ends - 1], _UNICODE_SPACE_BYTES)] + 1
    ] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    byte_steps = [
        step
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if step.get("type") == "ByteLevel"
    ]
    if (
        model.get("type") != "BPE"
        or not byte_steps
        or (spec.get("decoder") or byte_steps[0])["type"] != "ByteLevel"
    ):
        raise ValueError("The tokenizer is not a byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [name for name in ("add_prefix_space",) if byte_steps[0].get(name)]
    for token in spec["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token.get(name)
        ]
        unsupported += [repr(token["content"])] * any(
            char.isspace() for char in token["content"]
        )
    if unsupported:
        raise ValueError(
            f"Unsupported in a tokenizer: {', '.join(sorted(set(unsupported)))}"
        )

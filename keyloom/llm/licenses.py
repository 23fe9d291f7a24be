"""Detect licence texts and notices by comparing word bigrams against templates using the Dice coefficient.

For multisets ``a`` and ``b``, the coefficient is ``2 |a & b| / (|a| + |b|)``. It can only reach a threshold ``t``
if each multiset is at least ``t / (2 - t)`` times the size of the other, so a size filter prunes most templates.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import map_text_batches
from keyloom.llm.corpus import text_or_empty
from keyloom.llm.license_templates import TEMPLATES

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# UTF-8 sequences for typographic quotes, dashes and spaces, and Latin-1 symbols such as the copyright sign.
_UNICODE_PUNCTUATION_PATTERNS = (
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
    re.compile(rb"\xc2[\xa0-\xbf]"),
)
_VARIANTS = {b"licenc": b"licens", b"https ": b"http ", b" the ": b" ", b" a ": b" "}
_SENTENCE_END = re.compile(rb"[.!?]\s+|\n\s*")
_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """A passage that matches a licence template, spanning the byte range ``[start, end)``."""

    license: str
    similarity: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and its ``similarity``, and all ``licenses`` and ``matches`` per row.

    ``templates`` are (licence name, template text) pairs. A passage is any sequence of consecutive whole lines
    or sentences, up to the full text. When matches overlap, the most similar is kept; ties are broken by the
    longer passage, then by licence name. Texts with no match, including null or empty ones, get a null licence
    and empty arrays. Each row is scanned independently and in full, with no shuffle, so duplicate rows and rows
    with a null id each get a result. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty(docs).cast("binary").alias("text"))
    schema = (
        "matches array<struct<license string, similarity double, start long, end long>>"
    )
    scanned = map_text_batches(
        texts, TemplateIndex(templates, threshold).scan, schema, keep=["doc_id"]
    )
    best_match = F.get("matches", 0)
    names = F.array_sort(F.array_distinct("matches.license"))
    summary_cols = {
        "license": best_match["license"],
        "similarity": best_match["similarity"],
        "licenses": names,
    }
    return scanned.withColumns(summary_cols).select("doc_id", *summary_cols, "matches")


def normalise_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words, normalising spelling and dropping punctuation, comment markers and articles."""
    for pattern in _UNICODE_PUNCTUATION_PATTERNS:
        text = pattern.sub(b" ", text)
    text = (
        b" " + text.lower().translate(_SEPARATORS_TO_SPACES).replace(b" ", b"  ") + b" "
    )
    for variant, replacement in _VARIANTS.items():
        text = text.replace(variant, replacement)
    return text.split()


class TemplateIndex:
    """Bigram counts for each template, with an inverted index from bigrams to templates."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) - _EPSILON
        self._templates = [
            (name, Counter(pairwise(normalise_words(text.encode()))))
            for name, text in templates
        ]
        self._holders = defaultdict(list)
        for template_idx, (_, bigrams) in enumerate(self._templates):
            for bigram in bigrams.elements():
                self._holders[bigram].append(template_idx)
        self._known = frozenset(self._holders)
        self._needed = [
            self._least_share * bigrams.total() for _, bigrams in self._templates
        ]

    def scan(self, batch: pa.RecordBatch) -> dict[str, list]:
        """Return the licence matches for each text in a batch."""
        return {"matches": [self.matches(text) for text in batch["text"].to_pylist()]}

    def matches(self, text: bytes) -> list[LicenseMatch]:
        """Greedily select non-overlapping matches in a text, in descending order of similarity."""
        shared_bigrams = self._known.intersection(pairwise(normalise_words(text)))
        max_overlaps = Counter(
            chain.from_iterable(self._holders[bigram] for bigram in shared_bigrams)
        )
        candidates = [
            self._templates[idx]
            for idx, overlap in max_overlaps.items()
            if overlap >= self._needed[idx]
        ]
        if not candidates:
            return []
        covered_mask, selected = bytearray(len(text)), []
        for match in sorted(
            self._passages(text, candidates),
            key=lambda m: (-m.similarity, m.start - m.end, m),
        ):
            if covered_mask.find(1, match.start, match.end) < 0:
                covered_mask[match.start : match.end] = b"\1" * (
                    match.end - match.start
                )
                selected.append(match)
        return selected

    def _passages(
        self, text: bytes, templates: list[tuple[str, Counter]]
    ) -> Iterator[LicenseMatch]:
        """Yield each span of sentences that passes a template's size filter and meets the similarity threshold."""
        boundaries = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        sentences = [
            (span, words)
            for span in pairwise(boundaries)
            if (words := normalise_words(text[slice(*span)]))
        ]
        word_offsets = [0, *accumulate(len(words) for _, words in sentences)]
        bigrams = list(pairwise(chain.from_iterable(words for _, words in sentences)))
        for name, template in templates:
            size = template.total()
            cumulative_hits = [0, *accumulate(map(template.__contains__, bigrams))]
            for start_idx, first_word in enumerate(word_offsets[:-1]):
                min_end = bisect_left(
                    word_offsets, first_word + 1 + size * self._least_share
                )
                for end_idx in range(
                    min_end,
                    bisect_right(
                        word_offsets, first_word + 1 + size / self._least_share
                    ),
                ):
                    last_word = word_offsets[end_idx] - 1
                    total_size = last_word - first_word + size
                    if (
                        2
                        * (cumulative_hits[last_word] - cumulative_hits[first_word])
                        / total_size
                        < self._threshold
                    ):
                        continue
                    similarity = (
                        2
                        * (Counter(bigrams[first_word:last_word]) & template).total()
                        / total_size
                    )
                    if similarity >= self._threshold:
                        yield LicenseMatch(
                            name,
                            similarity,
                            sentences[start_idx][0][0],
                            sentences[end_idx - 1][0][1],
                        )

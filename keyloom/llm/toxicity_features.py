"""Dense feature extraction for toxicity classification."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm.texts import TextBatch, find_text_indices

# Common insults and swear words in English, German, French and Spanish. The learned lexicon supplements this list.
ABUSIVE_WORDS = """
    asshole bastard bitch dumb fuck fucking idiot idiots jerk loser moron scum shit stupid
    abschaum arschloch dummkopf mistkerl scheiße trottel
    abruti connard crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi ton vous votre tú usted ustedes".split()

# Lexicons also store word prefixes of these lengths to match inflections and compounds.
STEM_LENGTHS = (4, 5, 6)
PROXIMITY_WINDOW_WORDS = 5

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_WORD_BYTES = (string.ascii_letters + string.digits + "@$*!").encode() + bytes(
    range(128, 256)
)
_STRIP_CHARS = "*!¡¿«»“”„‘’…–—"


class Tokens:
    """A tokenized batch of texts, dictionary-encoded so each distinct token is analysed only once."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = TextBatch.of(column)
        words = self.texts.runs(self.texts.among(_WORD_BYTES))
        encoded = words.values().dictionary_encode()
        self.counts = words.counts
        self.spelling = encoded.indices.to_numpy()
        self.row = np.repeat(np.arange(len(column)), words.counts)
        vocabulary = pc.utf8_trim(
            encoded.dictionary.cast(pa.large_string()), _STRIP_CHARS
        )
        lower = pc.utf8_lower(vocabulary)
        self.shouted = pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 2)
        )
        self.obfuscated = pc.and_not(pc.utf8_is_lower(lower), pc.utf8_is_alpha(lower))
        batch = TextBatch.of(lower)
        deobfuscated = TextBatch(
            batch.data.translate(_LEETSPEAK_TABLE), batch.bounds
        ).cut(batch.bounds)
        self.plain = pc.if_else(
            self.obfuscated, deobfuscated.cast(lower.type), lower
        ).cast(pa.string())

    def terms(self) -> list[pa.Array]:
        """Return each distinct token's normalized form and hyphen-suffixed stems (null if the token is too short)."""
        lengths = pc.utf8_length(self.plain)
        stems = [
            pc.utf8_replace_slice(self.plain, length, 2**31, "-")
            for length in STEM_LENGTHS
        ]
        return [
            self.plain,
            *[
                pc.if_else(pc.greater(lengths, n), stem, None)
                for n, stem in zip(STEM_LENGTHS, stems)
            ],
        ]

    def where(self, vocabulary_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens selected by a boolean mask over the vocabulary."""
        return np.flatnonzero(np.asarray(vocabulary_mask)[self.spelling])

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected tokens per text, or sum their weights if given."""
        return np.bincount(self.row[positions], weights, len(self.counts))


@dataclass(frozen=True)
class Lexicon:
    """Learned terms. ``weights[i, v]`` is the toxicity weight of term ``i`` in lexicon version ``v``."""

    terms: pa.Array
    weights: np.ndarray

    def hits(
        self, tokens: Tokens, forms: list[pa.Array], version: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of tokens matching in any form, and each one's maximum weight in its text's version."""
        term_ids = np.array(
            [pc.index_in(form, self.terms).fill_null(-1).to_numpy() for form in forms]
        )
        positions = tokens.where((term_ids >= 0).any(axis=0))
        term_ids = term_ids[:, tokens.spelling[positions]]
        return positions, (
            self.weights[term_ids, version[tokens.row[positions]]] * (term_ids >= 0)
        ).max(axis=0)


def dense_features(tokens: Tokens, lexicon: Lexicon, version: np.ndarray) -> np.ndarray:
    """Compute per-text lexicon density, second-person proximity, casing, punctuation and obfuscation features."""
    word_counts = np.maximum(tokens.counts, 1)
    byte_counts = np.maximum(np.diff(tokens.texts.bounds), 1)
    words, *stems = tokens.terms()
    abusive = tokens.where(pc.is_in(words, pa.array(ABUSIVE_WORDS)))
    pronouns = tokens.where(pc.is_in(words, pa.array(SECOND_PERSON)))
    near_pronoun = _proximity_mask(tokens, pronouns)
    obfuscated = np.asarray(tokens.obfuscated)[tokens.spelling]
    features = []
    matches = (abusive, np.ones(len(abusive))), *[
        lexicon.hits(tokens, forms, version) for forms in ([words], stems)
    ]
    for positions, weights in matches:
        max_weights = np.zeros(len(word_counts))
        np.maximum.at(max_weights, tokens.row[positions], weights)
        # A higher power lets a few high-confidence terms outweigh many low-confidence ones.
        totals = [tokens.total(positions, weights**power) for power in (1, 4)]
        features += [max_weights, *totals, *[total / word_counts for total in totals]]
        features += [
            tokens.total(positions, weights * mask[positions])
            for mask in (near_pronoun, obfuscated)
        ]
    features += [
        tokens.total(subset) / word_counts
        for subset in (pronouns, tokens.where(tokens.shouted), obfuscated)
    ]
    for chars in (string.ascii_uppercase, "!?", string.punctuation):
        text_indices = find_text_indices(
            tokens.texts.bounds, np.flatnonzero(tokens.texts.among(chars.encode()))
        )
        features.append(
            np.bincount(text_indices, minlength=len(byte_counts)) / byte_counts
        )
    return np.column_stack([*features, tokens.counts]).astype(np.float64)


def _proximity_mask(tokens: Tokens, positions: np.ndarray) -> np.ndarray:
    """Return a mask of tokens within ``PROXIMITY_WINDOW_WORDS`` of any of ``positions`` in the same text."""
    windows = np.clip(
        positions[:, None]
        + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(tokens.row) - 1,
    )
    mask = np.zeros(len(tokens.row), bool)
    mask[windows[tokens.row[windows] == tokens.row[positions, None]]] = True
    return mask

"""Dense features for abuse detection, and the lexicon terms that most of them are based on.

A *term* is either the hash of a whole word or a *stem*: a short byte prefix that matches any
longer word starting with it.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchtide.llm.kernels.arrays import (
    find_sorted_indices,
    sliding_uint64,
    count_row_values,
)
from searchtide.llm.kernels.texts import BYTE_MASKS, PackedTexts, Words, byte_class

STEM_BYTES = np.arange(4, 9)

# An insult within this many words of a second-person pronoun counts as targeting the reader.
NEAR_WORDS = 5

# Minimum number of toxic examples and minimum log-likelihood gain for a learned term.
MIN_TERM_EXAMPLES = 3
MIN_TERM_GAIN = 7.0

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú ti usted vosotros
""".split()

# Maps the digits and symbols in obfuscated words back to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_DIGIT = byte_class(rb"[0-9]")
_OBFUSCATION_SYMBOL = byte_class(rb"[@$!*]")
_UPPERCASE = byte_class(rb"[A-Z]")
_EMPHASIS_MARK = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")


class NormalizedWords:
    """Lowercased, deobfuscated words of a text column, with the terms of each distinct word."""

    def __init__(self, column: pa.Array):
        texts = PackedTexts(pc.utf8_lower(column))
        is_letter = texts.marked(_LETTER) & ~_is_multibyte_punctuation(texts.data)
        next_is_letter = np.roll(is_letter, -1)
        is_substitute = texts.marked(_DIGIT) | (
            texts.marked(_OBFUSCATION_SYMBOL) & next_is_letter
        )
        is_word_byte = is_letter | is_substitute
        self.words = Words(
            texts.translated(_LEETSPEAK_TABLE), is_word_byte, texts.offsets
        )
        self.is_disguised = np.zeros(len(self.words.starts), dtype=bool)
        obfuscated_positions = np.flatnonzero(is_substitute & next_is_letter)
        self.is_disguised[self.words.stops.searchsorted(obfuscated_positions)] = True

        encoded = pa.array(self.words.hashes()).dictionary_encode()
        self.spelling_of = encoded.indices.to_numpy()
        representative_indices = np.empty(len(encoded.dictionary), dtype="int64")
        representative_indices[self.spelling_of] = np.arange(len(self.spelling_of))
        prefixes = sliding_uint64(self.words.data)[
            self.words.starts[representative_indices], None
        ]
        word_hashes = encoded.dictionary.to_numpy()[:, None]
        has_stem = self.words.lengths[representative_indices, None] > STEM_BYTES
        stems = np.where(has_stem, prefixes & BYTE_MASKS[STEM_BYTES], word_hashes)
        self.terms = np.hstack([word_hashes, stems]).view("int64")

    def matches(self, lexicon: np.ndarray) -> np.ndarray:
        """Return the indices of the words that match a term in the sorted ``lexicon``."""
        return np.flatnonzero(
            (find_sorted_indices(lexicon, self.terms) >= 0).any(axis=1)[
                self.spelling_of
            ]
        )

    def terms_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct terms and the distinct (text index, term index) pairs."""
        terms, term_indices = np.unique(self.terms, return_inverse=True)
        row_indices, vocab_indices, _ = count_row_values(
            self.words.owners, self.spelling_of
        )
        term_indices = term_indices.reshape(self.terms.shape)[vocab_indices]
        return (
            terms,
            *count_row_values(
                np.repeat(row_indices, self.terms.shape[1]), term_indices.ravel()
            )[:2],
        )


def _is_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of U+0080 to U+00BF and U+2000 to U+203F (quotes, dashes, spaces, etc.)."""
    mask = np.zeros(len(data), dtype=bool)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = True
    mask[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = True
    return mask


def build_exact_match_terms(words: Iterable[str]) -> np.ndarray:
    """Return the sorted terms that match only the given words."""
    return np.unique(NormalizedWords(pa.array([" ".join(words)])).terms[:, 0])


def extract_abuse_features(
    column: pa.Array, listed_terms: np.ndarray, learned_terms: np.ndarray
) -> dict:
    """Return named feature arrays with one value per text, using the listed and learned lexicons."""
    texts = PackedTexts(column)
    normalized = NormalizedWords(column)
    words = normalized.words
    listed_hits = normalized.matches(listed_terms)
    learned_hits = normalized.matches(learned_terms)
    hits = np.union1d(listed_hits, learned_hits)
    pronoun_hits = normalized.matches(_SECOND_PERSON_TERMS)

    def count_per_text(word_indices: np.ndarray) -> np.ndarray:
        return np.diff(word_indices.searchsorted(words.offsets))

    def word_density(word_indices: np.ndarray) -> np.ndarray:
        return count_per_text(word_indices) / np.maximum(words.counts, 1)

    def byte_rate(char_class: bytes) -> np.ndarray:
        return texts.count(char_class) / np.maximum(texts.lengths, 1)

    row_indices = words.owners[hits]
    window_starts = np.maximum(hits - NEAR_WORDS, words.offsets[row_indices])
    window_stops = np.minimum(hits + NEAR_WORDS + 1, words.offsets[row_indices + 1])
    is_near_pronoun = pronoun_hits.searchsorted(
        window_starts
    ) < pronoun_hits.searchsorted(window_stops)
    return {
        "words": words.counts,
        "hits": count_per_text(hits),
        "hit_density": word_density(hits),
        "listed_hits": count_per_text(listed_hits),
        "listed_density": word_density(listed_hits),
        "learned_hits": count_per_text(learned_hits),
        "learned_density": word_density(learned_hits),
        "second_person_density": word_density(pronoun_hits),
        "hits_near_second_person": count_per_text(hits[is_near_pronoun]),
        "capital_rate": byte_rate(_UPPERCASE),
        "outburst_rate": byte_rate(_EMPHASIS_MARK),
        "punctuation_rate": byte_rate(_PUNCTUATION),
        "disguise_density": word_density(np.flatnonzero(normalized.is_disguised)),
        "disguised_hits": count_per_text(hits[normalized.is_disguised[hits]]),
    }


def select_toxic_terms(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    labels: np.ndarray,
    is_uncovered: np.ndarray,
) -> np.ndarray:
    """Greedily select the terms that best predict toxicity among the uncovered examples.

    ``row_indices`` and ``term_indices`` pair each example with its terms. Selecting a term marks
    its examples as covered, so words that merely co-occur with an insult get no credit for it.
    """
    is_uncovered, selected = is_uncovered.copy(), []
    while (is_remaining := is_uncovered[row_indices]).any():
        row_indices = row_indices[is_remaining]
        term_indices = term_indices[is_remaining]
        n_toxic = np.bincount(term_indices, labels[row_indices])
        n_total = np.bincount(term_indices)
        base_rate = (labels[is_uncovered].sum() + 1) / (is_uncovered.sum() + 2)
        term_rates = (n_toxic + 0.5) / (n_total + 1)
        gains = n_toxic * np.log(term_rates / base_rate) + (n_total - n_toxic) * np.log(
            (1 - term_rates) / (1 - base_rate)
        )
        gains[(n_toxic < MIN_TERM_EXAMPLES) | (term_rates <= max(base_rate, 0.5))] = 0
        if gains.max() < MIN_TERM_GAIN:
            break
        selected.append(gains.argmax())
        is_uncovered[row_indices[term_indices == selected[-1]]] = False
    return np.sort(np.array(selected, dtype="int64"))


_SECOND_PERSON_TERMS = build_exact_match_terms(SECOND_PERSON)

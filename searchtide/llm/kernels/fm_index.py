"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search."""

import numpy as np

from searchtide.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from searchtide.llm.kernels.suffixes import build_suffix_array_by_doubling

# Suffix array sampling interval, in text positions.
SAMPLE_STEP = 8


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype("uint64") & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_bit_masks = (np.uint64(1) << (positions & 63).astype("uint64")) - np.uint64(
            1
        )
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bit_masks
        )


class WaveletTree:
    """A balanced wavelet tree over symbols below ``2**n_bits``, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.smaller = counts_to_offsets(np.bincount(symbols, minlength=2**n_bits))
        self._levels = []
        positions = np.arange(len(symbols))
        for bit in reversed(range(n_bits)):
            node_order = np.sort(symbols >> (bit + 1) << 32 | positions) & 0xFFFFFFFF
            self._levels.append(
                (bit, BitVector((symbols >> bit & 1).astype(bool)[node_order]))
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(positions, symbols)[1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        return self._descend(positions, None)

    def _descend(
        self, positions: np.ndarray, symbols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        # A node's id is its smallest symbol, and its start offset is the count of smaller symbols.
        nodes = np.zeros_like(positions)
        for bit, level in self._levels:
            starts = self.smaller[nodes]
            go_right = (
                level.get(starts + positions) if symbols is None else symbols >> bit & 1
            )
            n_ones = level.rank(starts + positions) - level.rank(starts)
            positions = np.where(go_right, n_ones, positions - n_ones)
            nodes += go_right * 2**bit
        return nodes, positions


class FMIndex:
    """An FM-index over a sequence of symbols from 1 to ``alphabet - 1``."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(symbols.astype("int64"), 0)
        n_bits = alphabet.bit_length()
        suffix_array = build_suffix_array_by_doubling(text, n_bits)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], n_bits)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Each row of ``phrases`` is one phrase, right-padded with zeros.
        """
        phrase_indices, lows, highs = self._search_backwards(phrases)
        return phrase_indices[counts_to_row_indices(highs - lows)], self._locate(
            concat_ranges(lows, highs - lows)
        )

    def _search_backwards(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        phrase_indices = np.arange(len(phrases))
        lows = np.zeros_like(phrase_indices)
        highs = np.full_like(phrase_indices, self._size)
        for column in phrases.T[::-1]:
            active_indices = np.flatnonzero(column[phrase_indices])
            symbols = column[phrase_indices[active_indices]]
            for bounds in (lows, highs):
                ranks = self._preceding.rank(symbols, bounds[active_indices])
                bounds[active_indices] = self._preceding.smaller[symbols] + ranks
            has_match = lows < highs
            phrase_indices = phrase_indices[has_match]
            lows = lows[has_match]
            highs = highs[has_match]
        return phrase_indices, lows, highs

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._preceding.smaller[symbols] + ranks
        return positions

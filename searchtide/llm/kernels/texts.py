"""Pack a block of texts into one UTF-8 byte array and tokenize it into word spans."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchtide.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    runs,
)

ASCII_LOWER = bytes(range(256)).lower()

# BYTE_MASKS[n] selects the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype="uint64")


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes that match ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class PackedTexts:
    """Texts in a contiguous buffer, each followed by ``separator``. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, separator: bytes = b"\n"):
        empty, delimiter = (
            pa.scalar(value, pa.large_binary()) for value in (b"", separator)
        )
        filled = column.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            filled, empty, delimiter
        ).buffers()
        self.offsets = np.frombuffer(offsets, dtype="int64", count=len(column) + 1)
        self.lengths = np.diff(self.offsets) - len(separator)
        self._bytes = data[: self.offsets[-1]].to_pybytes()
        self.data = np.frombuffer(self._bytes, dtype="uint8")

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self._bytes.translate(table), dtype="uint8")

    def marked(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return self.translated(class_table).view(bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a :func:`byte_class`."""
        return np.diff(
            np.flatnonzero(self.marked(class_table)).searchsorted(self.offsets)
        )


class Words:
    """Word spans, defined as maximal runs in ``word_mask``. The mask must exclude separators."""

    def __init__(
        self, data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ):
        self.data, self._inside = data, word_mask
        self.starts, self.stops = runs(word_mask)
        self.lengths = self.stops - self.starts
        self.offsets = self.starts.searchsorted(text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = counts_to_row_indices(self.counts)

    @classmethod
    def lower_cased(cls, texts: PackedTexts, class_table: bytes) -> "Words":
        """Tokenize ``texts`` into runs of a :func:`byte_class`, lowercasing ASCII letters."""
        return cls(
            texts.translated(ASCII_LOWER), texts.marked(class_table), texts.offsets
        )

    def spellings(self) -> pa.Array:
        return to_binary_array(self.data[self._inside], counts_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        first_blocks = blocks[self.starts] & BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(first_blocks) + self.lengths.astype("uint64") * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        masks = BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        tail_hashes = mix64(blocks[self.starts[word_indices] + byte_offsets] & masks)
        np.add.at(
            hashes, word_indices, mix64(tail_hashes + byte_offsets.astype("uint64"))
        )
        return mix64(hashes)


def hash_ngrams(
    words: Words, word_hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text.

    Also returns the number of words remaining in the text, including the current word.
    """
    remaining_words = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(word_hashes)
    )
    # Zero-pad each text so that n-grams do not cross text boundaries.
    positions = np.arange(len(word_hashes)) + words.owners * size
    padded = np.zeros(len(word_hashes) + (len(words.counts) + 1) * size, dtype="uint64")
    padded[positions] = word_hashes
    ngram_hashes = padded[:-size].copy()
    for step in range(1, size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded[step : step - size]
    return mix64(ngram_hashes[positions]), remaining_words

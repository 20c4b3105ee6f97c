"""Word shingling and exact pairwise set similarity within a block."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from searchtide.llm.kernels.arrays import is_run_start, counts_to_row_indices
from searchtide.llm.kernels.texts import NOT_SPACE, PackedTexts, Words, hash_ngrams

# Maximum number of cells in one dense chunk of the set-element incidence matrix.
MAX_CHUNK_CELLS = 1 << 21


def build_shingle_sets(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of each text's distinct word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields a
    single shingle containing all of them.
    """
    words = Words.lower_cased(PackedTexts(column), NOT_SPACE)
    hashes, remaining_words = hash_ngrams(words, words.hashes(), shingle_size)
    is_shingle = (remaining_words >= shingle_size) | is_run_start(words.owners)
    row_indices = words.owners[is_shingle]
    hashes = hashes[is_shingle]
    offsets = row_indices.searchsorted(np.arange(len(column) + 1))
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_first_occurrence = is_run_start(hashes) | is_run_start(row_indices)
    return row_indices[is_first_occurrence], hashes[is_first_occurrence]


def compute_overlap_matrix(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes in one pass over the block's inverted index.

    Posting lists are stored as binary columns, so the counts reduce to a matrix product.
    """
    elements = sets.flatten().to_numpy()
    set_ids = counts_to_row_indices(sets.value_lengths().to_numpy())
    sort_order = np.argsort(elements)
    is_list_start = is_run_start(elements[sort_order])
    is_shared = ~(is_list_start & np.roll(is_list_start, -1))
    postings = set_ids[sort_order[is_shared]]
    list_ids = np.cumsum(is_list_start[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), dtype="int64")
    chunk_width = max(MAX_CHUNK_CELLS // len(sets), 1)
    starts = np.flatnonzero(is_run_start(list_ids // chunk_width))
    for start, stop in zip(starts, [*starts[1:], None]):
        columns = list_ids[start:stop] % chunk_width
        chunk = np.zeros((len(sets), columns[-1] + 1), dtype="float32")
        chunk[postings[start:stop], columns] = 1
        overlaps += (chunk @ chunk.T).astype("int64")
    return overlaps


def compute_jaccard_adjacency(
    sets: pa.ListArray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return an adjacency matrix linking different sets with Jaccard similarity >= ``threshold``.

    ``sizes`` holds the full set sizes, so elements unique to one set may be omitted from ``sets``.
    """
    overlaps = compute_overlap_matrix(sets)
    np.fill_diagonal(overlaps, 0)
    union_sizes = sizes[:, None] + sizes - overlaps
    return overlaps * threshold.denominator >= union_sizes * threshold.numerator


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each set's connected component, which may be its own.

    ``adjacency`` is a matrix from :func:`compute_jaccard_adjacency`.
    """
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]

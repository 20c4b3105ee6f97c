"""Duplicate substring detection: partition windows by minimizer, then find exact matches."""

from typing import NamedTuple

import numpy as np

from searchtide.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
    runs,
)
from searchtide.llm.kernels.suffixes import (
    build_lcp_array,
    build_suffix_array_two_stage,
)
from searchtide.llm.kernels.texts import PackedTexts

MAX_EXCERPT_WINDOWS = 1024


class Excerpts(NamedTuple):
    """Text spans, each covering consecutive windows with the same anchor (minimizer)."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    may_repeat_within: np.ndarray


def split_into_anchored_excerpts(
    texts: PackedTexts, window: int, ngrams_per_window: int
) -> Excerpts:
    """Assign each sliding window of ``texts`` to exactly one excerpt.

    A window's anchor is the minimum hash of its ``ngrams_per_window`` overlapping n-grams.
    Identical windows share an anchor, as do about ``ngrams_per_window / 2`` consecutive windows
    on average. Every text must be at least one window long.
    """
    ngram_hashes = _rolling_hashes(texts.data, window - ngrams_per_window + 1)
    anchors = _sliding_minima(ngram_hashes, ngrams_per_window)
    window_counts = texts.lengths - window + 1
    is_boundary = is_run_start(anchors)
    is_boundary[texts.offsets[:-1]] = is_boundary[
        texts.offsets[:-1] + window_counts
    ] = True
    boundaries = np.flatnonzero(is_boundary)

    # If the anchor is unchanged after its n-gram leaves the window, that hash must occur again.
    repeat_positions = np.flatnonzero(
        (ngram_hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_boundary[1:]
    )
    has_repeated_anchor = np.zeros(len(boundaries), dtype=bool)
    has_repeated_anchor[boundaries.searchsorted(repeat_positions, side="right") - 1] = (
        True
    )

    row_indices = texts.offsets.searchsorted(boundaries, side="right") - 1
    starts = boundaries - texts.offsets[row_indices]
    windows_per_run = np.diff(boundaries, append=len(anchors)) * (
        starts < window_counts[row_indices]
    )
    excerpt_counts = -(-windows_per_run // MAX_EXCERPT_WINDOWS)
    run_ids = counts_to_row_indices(excerpt_counts)
    shifts = concat_ranges(0, excerpt_counts) * MAX_EXCERPT_WINDOWS
    return Excerpts(
        row_indices[run_ids],
        starts[run_ids] + shifts,
        np.minimum(windows_per_run[run_ids] - shifts, MAX_EXCERPT_WINDOWS) + window - 1,
        anchors[boundaries[run_ids]].view("int64"),
        has_repeated_anchor[run_ids],
    )


def find_repeated_spans(
    texts: PackedTexts, occurrences: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each run of windows that occur more than once.

    ``occurrences`` gives the number of times each text occurs. Identical windows are adjacent in
    the suffix array. Windows that extend past the end of their text are ignored.
    """
    window_counts = texts.lengths - window + 1
    weights = np.zeros(len(texts.data), dtype="int8")
    weights[concat_ranges(texts.offsets[:-1], window_counts)] = np.repeat(
        occurrences.clip(0, 2), window_counts
    )
    suffix_array = build_suffix_array_two_stage(texts.data)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffix_array) < window)
    is_repeated = np.empty(len(texts.data), dtype=bool)
    is_repeated[suffix_array] = (np.bincount(group_ids, weights[suffix_array]) > 1)[
        group_ids
    ]
    starts, stops = runs(is_repeated & (weights > 0))
    row_indices = texts.offsets.searchsorted(starts, side="right") - 1
    return (
        row_indices,
        starts - texts.offsets[row_indices],
        stops - texts.offsets[row_indices] + window - 1,
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each ``size``-byte window using prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, dtype="uint64")
    np.cumsum(
        np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(data))) * data, out=prefix_sums[1:]
    )
    hashes = prefix_sums[size:] - prefix_sums[:-size]
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    hashes[1:] *= np.cumprod(np.broadcast_to(inverse, len(hashes) - 1))
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

"""The numeric steps that run inside tasks, each on one small block of numbers."""

import statistics
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions themselves, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A scoring service's window may be this many days shorter or longer than the calendar's. That
# matters only if one of those days is this many times higher than the rest of the window.
WINDOW_SLACK_DAYS = 2
HIGH_EDGE_RATIO = 1.2

# Correlations this close count as a tie.
TIE_BREAK = 1e-9

# About this many correlations are held at a time.
MAX_PAIRS_PER_CHUNK = 1 << 19


def factorize_keys(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows of ``keys`` from 0; also give one row position for each number."""
    numbers = np.zeros(len(keys), dtype="int64")
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        numbers, _ = pd.factorize(
            numbers * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    positions = np.empty(numbers.max() + 1, dtype="int64")
    positions[numbers] = np.arange(len(numbers))
    return numbers, positions


def fit_two_way_effects(
    values: np.ndarray, days: np.ndarray, fetches: np.ndarray, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``value = level[day] + offset[fetch]``; return each day's value count and level."""
    per_day = np.bincount(days)
    per_fetch = np.bincount(fetches)
    offsets = np.zeros(len(per_fetch))
    for _ in range(sweeps):
        levels = np.bincount(days, values - offsets[fetches]) / per_day
        offsets = np.bincount(fetches, values - levels[days]) / per_fetch
    return per_day, levels


def top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """The positions of each row's ``count`` largest values, in no particular order."""
    count = min(count, values.shape[1])
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def best_matches(
    queries: pa.Table, members: pa.Table, count: int, is_final: bool
) -> pa.Table:
    """For each query vector, the ``count`` closest member vectors.

    Final matches are of other watchlists. On the way there, ties are broken differently for each
    query, which spreads equal vectors over equal pivots.
    """
    key = "watchlist_id" if is_final else "node"
    own = queries[key].to_numpy()[:, None]
    others = members[key].to_numpy()
    query_matrix = _to_unit_matrix(queries)
    member_matrix = _to_unit_matrix(members).T
    step = MAX_PAIRS_PER_CHUNK // len(members) + 1
    positions = []
    values = []
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        correlations = query_matrix[part] @ member_matrix
        if is_final:
            correlations[own[part] == others] = -np.inf
        else:
            correlations += (own[part] | 1) * (others | 1) * (TIE_BREAK / 2**63)
        positions.append(top_k_indices(correlations, count))
        values.append(np.take_along_axis(correlations, positions[-1], axis=1))
    best = np.concatenate(positions)
    rows = np.repeat(np.arange(len(queries)), best.shape[1])
    columns = best.ravel()
    matches = {
        "watchlist_id": queries["watchlist_id"].take(rows),
        "slot": queries["slot"].take(rows),
        "other_watchlist_id": members["watchlist_id"].take(columns),
        "other_slot": members["slot"].take(columns),
        "correlation": np.concatenate(values).ravel(),
    }
    table = pa.table(matches)
    return table.filter(np.isfinite(matches["correlation"])) if is_final else table


def _to_unit_matrix(series: pa.Table) -> np.ndarray:
    """One unit vector per row, given as ``vector`` or as ``scores``, ``mean`` and ``length``."""
    if "vector" in series.column_names:
        return _to_matrix(series["vector"])
    centred = _to_matrix(series["scores"]) - series["mean"].to_numpy()[:, None]
    centred[np.isnan(centred)] = 0
    return centred / series["length"].to_numpy()[:, None]


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def undo_window_scaling(
    scores: np.ndarray, days: np.ndarray, window_ends: np.ndarray, top_score: int
) -> np.ndarray:
    """Put scores, one row per day and one column per series, on the scale of their last window.

    A day was last written by the run whose window starts on it, so it is stored relative to the
    peak of the days up to its window's end. Going back in time, that peak is already known. Two
    cases are settled by what best continues into the next two weeks: whether a high day at the
    very edge was inside the window, and how high a day was that was the peak itself.

    ``days`` ascend and may have gaps.
    """
    levels = scores.copy()
    peak = np.full(scores.shape[1], float(top_score))
    earliest_ends = window_ends - WINDOW_SLACK_DAYS
    latest_ends = window_ends + WINDOW_SLACK_DAYS
    short_stops, long_stops = days.searchsorted(
        [earliest_ends, latest_ends], side="right"
    )
    week_starts, fortnight_stops = days.searchsorted([days - 7, days + 15])
    for row in np.flatnonzero(earliest_ends < days[-1])[::-1]:
        before = scores[week_starts[row] : row]
        after = levels[row + 1 : fortnight_stops[row]]
        later_peak = np.fmax.reduce(levels[row + 1 : short_stops[row]], initial=0)
        edge_peak = np.fmax.reduce(
            levels[short_stops[row] : long_stops[row]], initial=0
        )
        for column in (edge_peak > HIGH_EDGE_RATIO * later_peak).nonzero()[0]:
            midway = np.sqrt(later_peak[column] * edge_peak[column])
            if scores[row, column] * midway / top_score < _median(after[:, column]):
                later_peak[column] = edge_peak[column]
        np.minimum(peak, later_peak, out=peak, where=later_peak > 0)
        for column in (scores[row] >= top_score).nonzero()[0]:
            if usual := _median(before[:, column]):
                peak[column] = max(
                    peak[column], top_score * _median(after[:, column]) / usual
                )
        levels[row] *= peak / top_score
    return levels


def compute_roughness(levels: np.ndarray, days: np.ndarray) -> float:
    """The total relative change of all series from each day to the same weekday a week later."""
    logs = np.log(np.where(levels > 0, levels, np.nan))
    _, earlier, later = np.intersect1d(
        days + 7, days, assume_unique=True, return_indices=True
    )
    return float(np.nansum(np.abs(logs[later] - logs[earlier])))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype="int32")
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _median(values: np.ndarray) -> float:
    """The median of the values that are not missing, or 0 if all are."""
    return statistics.median(values[~np.isnan(values)].tolist() or [0.0])

"""Suffix array and longest common prefix (LCP) array construction."""

import numpy as np

from searchtide.llm.kernels.arrays import is_run_start, sliding_uint64, concat_ranges


class _SortState:
    """State of an incremental sort. An item's ``rank`` is the start position of its tie group."""

    def __init__(self, keys: np.ndarray):
        self.order = np.arange(len(keys))
        self.rank = np.full(len(keys) + 1, -1)
        self.tied = self._arrange(self.order.copy(), keys)

    def refine(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort complete tie groups by secondary 32-bit ``keys`` and return positions still tied."""
        return self._arrange(positions, self.rank[self.order[positions]] << 32 | keys)

    def finish_by_doubling(self, step: int) -> np.ndarray:
        """Resolve the remaining ties by prefix doubling and return the sort order.

        Tied items must compare the same way as the items ``step`` positions after them.
        """
        while len(self.tied):
            successors = np.minimum(self.order[self.tied] + step, len(self.order))
            self.tied = self.refine(self.tied, self.rank[successors] + 1)
            step *= 2
        return self.order

    def _arrange(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        key_order = np.argsort(keys)
        self.order[positions] = items = self.order[positions][key_order]
        is_group_start = is_run_start(keys[key_order])
        self.rank[items] = np.maximum.accumulate(positions * is_group_start)
        return positions[~(is_group_start & np.roll(is_group_start, -1))]


def build_suffix_array_by_doubling(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    ``symbols`` must contain integers below ``2**bits`` and end with a unique 0 sentinel.
    """
    step = 63 // bits
    padded = np.concatenate([symbols, np.zeros(step, dtype="int64")])
    keys = np.zeros(len(symbols), dtype="int64")
    for shift in range(step):
        keys = keys << bits | padded[shift : shift + len(symbols)]
    return _SortState(keys).finish_by_doubling(step)


def build_suffix_array_two_stage(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a non-empty byte array by two-stage induced sorting.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison.
    Based on Itoh and Tanaka (1999) and Ko and Aluru (2003).
    """
    run_starts = np.flatnonzero(is_run_start(data))
    run_stops = np.append(run_starts[1:], len(data))
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    is_s_type = np.repeat(is_s_run, run_stops - run_starts)
    s_run_stops = np.repeat(run_stops[is_s_run], (run_stops - run_starts)[is_s_run])
    s_suffixes = _sort_s_type_suffixes(data, np.flatnonzero(is_s_type), s_run_stops)
    return _induce_l_type_suffixes(data, s_suffixes, ~is_s_type)


def _sort_s_type_suffixes(
    data: np.ndarray, s_suffixes: np.ndarray, run_stops: np.ndarray
) -> np.ndarray:
    """Sort S-type suffixes by their leading bytes, then by prefix doubling.

    Doubling starts once tied suffixes are the same distance from their next S-type suffix.
    """
    blocks = sliding_uint64(data)

    def build_prefix_keys(starts: np.ndarray, num_bytes: int) -> np.ndarray:
        # The key's last byte sorts a suffix that ends before one that continues with zero bytes.
        starts = np.minimum(starts, len(data))
        remaining_bytes = np.minimum(len(data) - starts, num_bytes + 1).astype("uint64")
        return blocks[starts].byteswap() >> (64 - 8 * num_bytes) << 8 | remaining_bytes

    next_run_stops = np.append(run_stops, len(data))[1:]
    required_depths = np.where(
        next_run_stops == run_stops, 2, next_run_stops + 1 - s_suffixes
    )
    state = _SortState(build_prefix_keys(s_suffixes, 7))
    depth = 7
    positions = state.tied
    while len(positions := positions[required_depths[state.order[positions]] > depth]):
        keys = build_prefix_keys(s_suffixes[state.order[positions]] + depth, 3)
        positions = state.refine(positions, keys.astype("int64"))
        depth = depth + 3
    return s_suffixes[state.finish_by_doubling(1)]


def _induce_l_type_suffixes(
    data: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, inserting each suffix's L-type predecessor."""
    sizes = np.bincount(data, minlength=256)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    stops = np.cumsum(sizes)
    heads = stops - sizes
    suffix_array = np.empty(len(data), dtype="int64")
    suffix_array[concat_ranges(stops - s_counts, s_counts)] = s_suffixes
    has_l_predecessor = np.append(False, is_l_type)

    def insert_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[has_l_predecessor[suffixes]] - 1
        buckets = data[l_suffixes]
        insert_counts = np.bincount(buckets, minlength=256)
        suffix_array[concat_ranges(heads, insert_counts)] = l_suffixes[
            np.argsort(buckets, kind="stable")
        ]
        heads[:] += insert_counts

    insert_predecessors(np.array([len(data)]))
    for bucket in np.flatnonzero(sizes):
        scan_start = stops[bucket] - sizes[bucket]
        # Repeated bytes insert into the current bucket, so its L-type region grows during the scan.
        while scan_start < (scan_stop := heads[bucket]):
            insert_predecessors(suffix_array[scan_start:scan_stop])
            scan_start = scan_stop
        insert_predecessors(suffix_array[scan_start : stops[bucket]])
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and the previous one in sorted order.

    If adjacent suffixes are preceded by the same byte, their LCP is one less than that of their
    predecessors in the text. Only the remaining (irreducible) pairs are compared directly
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    preceding_bytes = np.append(np.int16(-1), data)[suffix_array]
    irreducible = np.flatnonzero(is_run_start(preceding_bytes))[1:]
    match_stops = np.arange(len(data))
    starts = suffix_array[irreducible]
    match_stops[starts] += _count_matching_bytes(
        data, starts, suffix_array[irreducible - 1]
    )
    return np.maximum.accumulate(match_stops)[suffix_array] - suffix_array


def _count_matching_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    match_lengths = np.zeros(len(left), dtype="int64")
    active = np.arange(len(left))
    depth = 0
    while len(active):
        differences = blocks[left[active] + depth] ^ blocks[right[active] + depth]
        match_lengths[active] += (
            np.bitwise_count(~differences & (differences - np.uint64(1))) // 8
        )
        depth += 8
        active = active[(differences == 0) & (max_lengths[active] > depth)]
    return np.minimum(match_lengths, max_lengths)

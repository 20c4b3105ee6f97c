"""Suffix automata and vectorized greedy longest-match parsing of texts."""

import numpy as np

from searchtide.llm.kernels.arrays import counts_to_row_indices, concat_ranges

# Texts are parsed in parallel lanes of this many bytes. Each lane starts a new phrase.
LANE_BYTES = 512

# Pads the last lane of a text. This byte never occurs in the text itself.
PADDING = 0


class Lanes:
    """Texts split into lanes. ``steps`` has one column per lane; ``owners`` maps lanes to texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lane_counts = -(-np.diff(offsets) // LANE_BYTES)
        self.owners = counts_to_row_indices(lane_counts)
        self.texts = len(lane_counts)
        starts = offsets[self.owners] + concat_ranges(0, lane_counts) * LANE_BYTES
        padded = np.append(data, np.zeros(LANE_BYTES, dtype="uint8"))
        lanes = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
        lanes[np.arange(LANE_BYTES) >= (offsets[self.owners + 1] - starts)[:, None]] = (
            PADDING
        )
        self.steps = np.ascontiguousarray(lanes.T)


class SuffixAutomaton:
    """The minimal automaton for all substrings of ``reference`` (Blumer et al., 1985)."""

    def __init__(self, reference: bytes):
        transitions = _build_transitions(reference)
        self.reference_bytes = len(reference)
        self._degrees = np.array([len(edges) for edges in transitions], dtype="int16")
        self._labels = np.array(
            [label for edges in transitions for label in edges], dtype="uint8"
        )
        self._targets = np.array(
            [target for edges in transitions for target in edges.values()],
            dtype="int32",
        )

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text. A phrase is a longest match or a single unknown byte."""
        byte_to_column, table, start_code = self._transitions()
        codes = np.full(len(lanes.owners), start_code, dtype="int32")
        phrase_counts = np.zeros_like(codes)
        for symbols in lanes.steps:
            codes = table[(codes >> 1) + byte_to_column[symbols]]
            phrase_counts += codes & 1
        return np.bincount(lanes.owners, phrase_counts, lanes.texts)

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column map, the dense transition table, and the no-match state's code.

        A code is twice the offset of the next state's row, plus one if a new phrase begins.
        """
        alphabet = self._labels[: self._degrees[0]]
        byte_to_column = np.ones(256, dtype="int32")
        byte_to_column[PADDING], byte_to_column[alphabet] = 0, 2 + np.arange(
            len(alphabet)
        )
        n_states = len(self._degrees)
        width = len(alphabet) + 2
        no_match_code = 2 * width * n_states
        codes = 2 * width * self._targets
        restart_row = np.full(width, no_match_code + 1, dtype="int32")
        restart_row[0], restart_row[2:] = no_match_code, codes[: len(alphabet)] + 1
        table = np.tile(restart_row, n_states + 1)
        table[
            counts_to_row_indices(self._degrees) * width + byte_to_column[self._labels]
        ] = codes
        return byte_to_column, table, no_match_code


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return transitions

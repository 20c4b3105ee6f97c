"""Vectorized subword segmentation using the Viterbi algorithm.

Words of equal length are processed as a batch, one byte per step. Unigram models select the path
with the highest total score. BPE output is determined by merge order and cannot be expressed as a
sum of scores. However, it is the only path where BPE encodes each adjacent pair of pieces, taken in
isolation, as that same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The same search therefore handles BPE by disallowing all other transitions.
"""

from collections.abc import Mapping

import numpy as np

from searchtide.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    find_sorted_indices,
    mix64,
    counts_to_offsets,
)

NO_PIECE = -1

# Maximum total size, in bytes, of a batch of equal-length words.
BATCH_BYTES = 1 << 16

_CACHE_BITS = 20


class PieceTable:
    """Substring lookup table backed by the sorted hashes of all vocabulary piece prefixes."""

    def __init__(self, vocab: Mapping[bytes, int]):
        prefixes = sorted(
            {piece[: end + 1] for piece in vocab for end in range(len(piece))}
        )
        lengths = np.array([len(prefix) for prefix in prefixes])
        data = np.frombuffer(b"".join(prefixes), dtype="uint8")
        starts = counts_to_offsets(lengths)
        keys, parents = np.zeros((2, len(prefixes)), dtype="uint64")
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            parents[active] = keys[active]
            keys[active] = _extend_hashes(keys[active], data[starts[active] + depth])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._parents = parents[order]
        self._ids = np.array([vocab.get(prefix, NO_PIECE) for prefix in prefixes])[
            order
        ]

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of piece IDs found in each row of ``words``.

        The axes are end position, piece length (longest first) and word.
        """
        num_words, word_length = words.shape
        data, layers = words.T.ravel(), []
        ends = np.arange(words.size)
        hashes = np.zeros(words.size, dtype="uint64")
        while len(ends):
            next_hashes = _extend_hashes(hashes, data[ends])
            indices = find_sorted_indices(self._keys, next_hashes)
            # Each hash step is injective, so checking the parent hash rules out collisions.
            is_prefix = (indices >= 0) & (self._parents[indices] == hashes)
            layer = np.full(words.size, NO_PIECE, dtype="int32")
            layer[ends[is_prefix]] = self._ids[indices[is_prefix]]
            layers.append(layer.reshape(word_length, num_words))
            can_extend = is_prefix & (ends + num_words < words.size)
            ends = ends[can_extend] + num_words
            hashes = next_hashes[can_extend]
        return np.stack(layers[::-1], axis=1)


def _extend_hashes(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return mix64(hashes + next_bytes + GOLDEN_GAMMA)


class BpeMerges:
    """BPE merge history per piece: each merge's score and the first and last symbols before it."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        shape = self._size, max(map(len, vocab))
        self._next_score = np.full(shape, -np.inf, dtype="float32")
        self._first, self._last = np.indices(shape, dtype="int32")[[0, 0]]
        piece_scores = dict(zip(vocab, scores[list(vocab.values())].tolist()))
        self.reachable = {
            piece for piece in vocab if self._replay(piece, vocab, piece_scores)
        }
        merges = sorted(
            (
                vocab[piece[:split]] * self._size + vocab[piece[split:]],
                piece_scores[piece],
            )
            for piece in vocab
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._join_keys = np.array([key for key, _ in merges], dtype="int64")
        self._join_scores = np.array(
            [score for _, score in merges] + [-np.inf], dtype="float32"
        )
        self._cache = None

    def _replay(
        self, piece: str, vocab: Mapping[str, int], piece_scores: Mapping[str, float]
    ) -> bool:
        """Record the BPE merges of a piece's characters and return whether they produce it."""
        symbols, piece_id = list(piece), vocab[piece]
        if not all(symbol in vocab for symbol in symbols):
            return False
        for step in range(len(piece) - 1):
            merge_scores = [
                piece_scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                return False
            self._next_score[piece_id, step] = best_score
            self._first[piece_id, step], self._last[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return True

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        pair_keys = left.astype("int64") * self._size + right
        slots = (pair_keys.view("uint64") * GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view(
            "int64"
        )
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._race(*np.divmod(new_keys, self._size))
            )[inverse]
            self._cache[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _race(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return True where no cross-boundary merge takes priority.

        Merges are applied highest score first, with ties resolved left to right.
        """
        is_compatible = np.zeros(len(left), dtype=bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), dtype="int64")
        while len(active):
            left_state = (left[active], left_step[active])
            right_state = (right[active], right_step[active])
            boundary_keys = (
                self._last[left_state].astype("int64") * self._size
                + self._first[right_state]
            )
            boundary_score = self._join_scores[
                find_sorted_indices(self._join_keys, boundary_keys)
            ]
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_finished = np.maximum(left_score, right_score) == -np.inf
            is_compatible[active] = ~is_merged
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[~is_merged & ~is_finished]
        return is_compatible


class Segmenter:
    """Viterbi segmenter for a unigram or BPE vocabulary.

    ``byte_ids`` are the byte-fallback IDs for out-of-vocabulary characters. ``scores`` must
    include entries for them.
    """

    def __init__(
        self,
        vocab: Mapping[str, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        is_bpe: bool,
    ):
        self._merges = BpeMerges(vocab, scores) if is_bpe else None
        reachable = self._merges.reachable if is_bpe else vocab
        encoded_vocab = {piece.encode(): vocab[piece] for piece in reachable}
        self._table = PieceTable(encoded_vocab)
        self._byte_ids = byte_ids
        self._scores = np.append(scores.astype("float64"), -np.inf)
        self._lengths = np.ones(len(scores), dtype="int64")
        self._lengths[list(encoded_vocab.values())] = [
            len(piece) for piece in encoded_vocab
        ]
        self._is_gap = np.ones(1 << 16, dtype=bool)
        self._is_gap[
            [a | b << 8 for piece in encoded_vocab for a, b in zip(piece, piece[1:])]
        ] = False
        self._is_gap[0x8000:0xC000] = False

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a word.

        A word starts at a character whose first byte never follows the previous byte in any piece.
        """
        byte_pairs = data.astype("uint16") << 8
        byte_pairs[1:] |= data[:-1]
        return self._is_gap[byte_pairs]

    def segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece IDs for the words delimited by ``offsets``, and word offsets into the IDs."""
        piece_ids = np.full(len(data), NO_PIECE, dtype="int32")
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        for group in np.split(
            length_order, np.flatnonzero(is_run_start(lengths[length_order]))
        )[1:]:
            word_length = lengths[group[0]]
            batch_size = max(BATCH_BYTES // word_length, 1)
            for start in range(0, len(group), batch_size):
                positions = offsets[
                    group[start : start + batch_size], None
                ] + np.arange(word_length)
                piece_ids[positions] = self._best_paths(data[positions])
        ends = np.flatnonzero(piece_ids != NO_PIECE)
        return piece_ids[ends], ends.searchsorted(offsets)

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi on equal-length words, returning each chosen piece's ID at its last byte."""
        lattice = self._table.lattice(words)
        self._add_unknown_characters(lattice, words)
        word_length, lookback, num_words = lattice.shape
        word_indices = np.arange(num_words)
        # Row ``lookback + end`` holds the best path to byte ``end``; its piece is the backpointer.
        best_scores = np.zeros((lookback + word_length, num_words))
        last_ids = np.full((lookback + word_length, num_words), NO_PIECE, dtype="int32")
        for end, piece_ids in enumerate(lattice):
            path_scores = best_scores[end : end + lookback] + self._scores[piece_ids]
            if self._merges:
                previous_ids = last_ids[end : end + lookback]
                transitions = np.nonzero(
                    (path_scores > -np.inf) & (previous_ids != NO_PIECE)
                )
                path_scores[transitions] += np.where(
                    self._merges.stay_apart(
                        previous_ids[transitions], piece_ids[transitions]
                    ),
                    0,
                    -np.inf,
                )
            best = path_scores.argmax(axis=0), word_indices
            best_scores[lookback + end], last_ids[lookback + end] = (
                path_scores[best],
                piece_ids[best],
            )

        paths = np.full(words.shape, NO_PIECE, dtype="int32")
        ends = np.full(num_words, word_length - 1)
        while len(word_indices):
            paths[word_indices, ends] = piece_ids = last_ids[
                lookback + ends, word_indices
            ]
            ends = ends - self._lengths[piece_ids]
            word_indices = word_indices[ends >= 0]
            ends = ends[ends >= 0]
        return paths

    def _add_unknown_characters(self, lattice: np.ndarray, words: np.ndarray) -> None:
        """Add byte-fallback edges to ``lattice`` for out-of-vocabulary characters."""
        char_starts = np.flatnonzero(words.ravel() & 0xC0 != 0x80)
        char_lengths = np.diff(char_starts, append=words.size)
        word_indices, ends = np.divmod(char_starts + char_lengths - 1, words.shape[1])
        layers = lattice.shape[1] - char_lengths
        is_unknown = (layers < 0) | (
            lattice[ends, np.maximum(layers, 0), word_indices] == NO_PIECE
        )
        fallback_mask = np.repeat(is_unknown, char_lengths).reshape(words.shape)
        lattice[:, -1].T[fallback_mask] = self._byte_ids[words[fallback_mask]]

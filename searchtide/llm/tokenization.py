"""Encode texts as SentencePiece ids, and decode them, without a shuffle.

Each task splits a block of texts into words, segments every distinct word once with a batched
Viterbi search, and gathers the results. The ids match those of the ``sentencepiece`` library for
the same model; that library is only used to read the model and apply any normalization rules.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from searchtide.llm.batches import with_kernel_columns
from searchtide.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    counts_to_row_indices,
)
from searchtide.llm.kernels.texts import PackedTexts
from searchtide.llm.kernels.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10

# Larger blocks have more duplicate words, and each distinct word is segmented only once.
ENCODING_BLOCK_BYTES = 4 << 20


class Tokenizer:
    """A SentencePiece model that works on Arrow columns. See :func:`load_tokenizer`."""

    def __init__(self, model):
        spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        piece_type = model.SentencePiece
        self.size = len(model.pieces)
        self._unknown_id = spec.unk_id
        # Without byte fallback, unknown bytes get out-of-vocabulary ids until they are collapsed.
        byte_ids = self.size + np.arange(256)
        piece_to_id = {}
        surfaces = [b""] * self.size
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_type.NORMAL:
                piece_to_id[text := entry.piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces[piece_id] = text.encode()
            elif entry.type == piece_type.BYTE:
                surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
        surfaces[self._unknown_id] = spec.unk_surface.encode()

        scores = np.array(
            [entry.score for entry in model.pieces] + [0] * 256, dtype="float32"
        )
        is_leading_byte = np.arange(256) & 0xC0 != 0x80
        min_score = scores[list(piece_to_id.values())].min()
        scores[byte_ids] = is_leading_byte * (min_score - UNKNOWN_PENALTY)
        self._segmenter = Segmenter(
            piece_to_id, scores, byte_ids, spec.model_type == spec.BPE
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._has_bytes = spec.byte_fallback
        self._adds_space = normalizer_spec.add_dummy_prefix
        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normaliser = model.SerializeToString() if needs_normalizer else None

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        texts = PackedTexts(self._normalised(column), separator=b"")
        is_word_start = np.append(self._segmenter.word_starts(texts.data), True)
        is_word_start[texts.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(texts.data, word_offsets).dictionary_encode()
        distinct_words = PackedTexts(words.dictionary, separator=b"")
        ids, offsets = self._segmenter.segment(
            distinct_words.data, distinct_words.offsets
        )
        ids_by_word = pa.ListArray.from_arrays(offsets, ids).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets.searchsorted(texts.offsets)),
            ids_by_word.values,
        )
        if not self._has_bytes:
            ids_by_text = self._with_unknowns_folded(ids_by_text)
        return pa.ListArray.from_arrays(
            ids_by_text.offsets, ids_by_text.values, mask=column.is_null()
        )

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = column.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        offsets = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        pieces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=column.is_null()
        )
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        texts = (
            (
                None
                if data is None
                else data.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for data in joined
        )
        return pa.array(texts, pa.string())

    def _normalised(self, column: pa.Array) -> pa.Array:
        texts = column.fill_null("")
        if self._normaliser:
            processor = SentencePieceProcessor(model_proto=self._normaliser)
            texts = pa.array(processor.normalize(texts.to_pylist()), pa.string())
        elif self._adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _with_unknowns_folded(self, column: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown bytes into a single unknown piece."""
        ids = column.values.to_numpy()
        row_indices = counts_to_row_indices(column.value_lengths().to_numpy())
        is_unknown = ids >= self.size
        keep = np.ones(len(ids), dtype=bool)
        keep[1:] = ~(
            is_unknown[1:] & is_unknown[:-1] & (row_indices[1:] == row_indices[:-1])
        )
        return to_list_array(
            np.where(is_unknown, self._unknown_id, ids)[keep],
            row_indices[keep],
            len(column),
        )


def load_tokenizer(path: str | os.PathLike | None = None) -> Tokenizer:
    """Load a unigram or BPE model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file; tasks receive the lookup tables built from it.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(path.read_bytes())
    piece_type = ModelProto.SentencePiece
    spec = model.trainer_spec
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if any(
        entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    if spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
        raise ValueError(f"{path} does not mark spaces at the start of pieces")
    return Tokenizer(model)


def encode(
    documents: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Add each text's ``token_ids`` and ``n_tokens``. A null text has null ids and zero tokens.

    With ``verify``, also add ``round_trip``: whether the ids decode to exactly the original text.
    This holds unless the model normalizes the text or lacks one of its characters, or the text
    contains "▁", which decodes to a space. Invalid UTF-8 bytes are encoded as U+FFFD.
    """

    def encode_block(column: pa.Array) -> list:
        ids = tokenizer.encode(column)
        results = [ids, ids.value_lengths().fill_null(0)]
        if verify:
            results.append(pc.equal(tokenizer.decode(ids), column).fill_null(True))
        return results

    schema = "token_ids array<int>, n_tokens bigint" + ", round_trip boolean" * verify
    text = make_valid_utf8("text")
    return with_kernel_columns(
        documents, encode_block, schema, text, block_bytes=ENCODING_BLOCK_BYTES
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null if ``token_ids`` is null.

    Control pieces are skipped, null or out-of-range ids are treated as the unknown piece, and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    return with_kernel_columns(
        encoded, lambda ids: [tokenizer.decode(ids)], "text string", "token_ids"
    )

"""Language identification using Ziv-Merhav cross-parsing (1993).

Each language has a reference text indexed by a suffix automaton. Input text is greedily parsed into
the longest phrases found in the reference. The matching language yields fewer, longer phrases, so
the phrase count, weighted by the bits needed to encode an offset into the reference, estimates the
cross-entropy. Prediction runs in a single pass with no shuffle.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from searchtide.llm.batches import with_kernel_columns
from searchtide.llm.frames import checkpoint_and_free_shuffles
from searchtide.llm.kernels.automaton import Lanes, SuffixAutomaton
from searchtide.llm.kernels.texts import PackedTexts

UNDETERMINED = "und"
LETTER = r"\p{L}"

MAX_PASSAGES = 256
PASSAGE_CHARS = 256
MAX_LANGUAGES = 200

# Bits per phrase on top of its reference offset, to encode its length or an unmatched byte.
PHRASE_BITS = 8

# Automaton tables are rebuilt for every block, so use large blocks to amortize the cost.
PARSING_BLOCK_BYTES = 8 << 20

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    value if value >= 0x80 or chr(value).isalpha() else _SPACE for value in range(256)
)


class LanguageModel:
    """Language classifier with one suffix automaton per language, built from its reference text."""

    def __init__(self, references: Mapping[str, str]):
        self.languages = sorted(references)
        normalized = (
            _normalize_letters(pa.array([references[lang]]))[0]
            for lang in self.languages
        )
        self._automata = [
            SuffixAutomaton(reference.tobytes()) for reference in normalized
        ]

    def predict(self, column: pa.Array) -> list:
        """Return each text's predicted language, confidence and cross-entropy in bits per byte."""
        if not self.languages:
            num_rows = len(column)
            return [
                pa.repeat(UNDETERMINED, num_rows),
                np.zeros(num_rows),
                pa.nulls(num_rows, pa.float64()),
            ]
        data, offsets = _normalize_letters(column)
        lanes = Lanes(data, offsets)
        phrase_costs = np.array(
            [
                math.log2(automaton.reference_bytes) + PHRASE_BITS
                for automaton in self._automata
            ]
        )
        bits = (
            np.stack(
                [automaton.count_phrases(lanes) for automaton in self._automata], axis=1
            )
            * phrase_costs
        )
        min_bits = bits.min(axis=1)
        confidence = 1 / np.exp((min_bits[:, None] - bits) / phrase_costs.max()).sum(
            axis=1
        )

        has_letter = np.asarray(
            pc.match_substring_regex(column, LETTER).fill_null(False)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return [
            labels.take(np.where(has_letter, bits.argmin(axis=1), len(self.languages))),
            confidence * has_letter,
            pa.array(min_bits / np.diff(offsets), mask=~has_letter),
        ]


def _normalize_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of non-letter ASCII characters to a single space."""
    texts = PackedTexts(pc.utf8_lower(column))
    data = texts.translated(_LETTERS_ONLY)
    is_space = data == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[texts.offsets[:-1]] = False
    return data[~is_extra_space], texts.offsets - np.flatnonzero(
        is_extra_space
    ).searchsorted(texts.offsets)


def fit_language_model(
    labelled_docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language's reference contains up to ``max_passages`` passages of ``PASSAGE_CHARS``
    characters, sampled by hash from anywhere in up to ``max_passages`` distinct texts. To bound
    the size of the model sent to tasks, more than ``max_languages`` languages raises ``ValueError``.
    """
    valid_docs = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(LETTER)
    ).select("lang", "text", xxhash64("text").alias("text_hash"))
    hash_buckets = valid_docs.groupBy(
        "lang", pmod("text_hash", max_passages).alias("lot")
    )
    sampled_keys = checkpoint_and_free_shuffles(
        hash_buckets.agg(F.min("text_hash").alias("text_hash"))
    )
    if (
        num_languages := sampled_keys.select("lang").distinct().count()
    ) > max_languages:
        raise ValueError(
            f"there are {num_languages} languages, but max_languages is {max_languages}"
        )

    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = (
        valid_docs.join(broadcast(sampled_keys), ["lang", "text_hash"], "left_semi")
        .select("lang", explode(chunks).alias("passage"))
        .filter(col("passage").rlike(LETTER))
    )
    references = (
        passages.groupBy("lang", pmod(xxhash64("passage"), max_passages))
        .agg(min_by("passage", xxhash64("passage")).alias("passage"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("passage")), " "))
    )
    return LanguageModel(dict(map(tuple, references.collect())))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` (0 to 1) and its ``cross_entropy``.

    Reads only ``text``. If the text is null or has no letters, or the model has no languages, the
    result is ``und`` with a score of 0 and null entropy. Ties are broken by language name order.
    """
    schema = "lang_pred string, score double, cross_entropy double"
    text = make_valid_utf8("text")
    return with_kernel_columns(
        documents, model.predict, schema, text, block_bytes=PARSING_BLOCK_BYTES
    )

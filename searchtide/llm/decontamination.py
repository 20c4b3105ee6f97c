"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds an FM-index of a shard's
words and runs a backward search for all benchmark phrases at once. The corpus is never shuffled,
so a passage shared by many documents does not cause skew. Words are compared by their bytes,
without hashing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from searchtide.llm.batches import ROW_BYTES, with_kernel_columns
from searchtide.llm.frames import checkpoint_and_free_shuffles
from searchtide.llm.kernels.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    runs,
    count_row_values,
)
from searchtide.llm.kernels.fm_index import FMIndex
from searchtide.llm.kernels.texts import PackedTexts, Words, byte_class
from searchtide.llm.spans import extract_outside_spans

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
MAX_BENCHMARK_BYTES = 4 << 20

WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Separator symbol for the end of a document or a run of words outside the benchmark vocabulary.
_BREAK = 1

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every n-gram of ``window`` words that occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item is matched as one phrase, and an item
    without words is ignored. A word is a run of ASCII letters, digits and non-ASCII characters, and
    matching ignores ASCII case. Adds ``n_words``, ``n_hit`` (the words removed), their merged byte
    ``spans`` in the input, and the distinct ``item_ids`` matched, as sorted strings. An item with a
    null id is removed but not listed. A null text stays null and has no words.

    The benchmark is sent to tasks in blocks of about ``max_benchmark_bytes``, with one pass over
    the documents for each block. The result does not depend on the block size.
    """
    empty_findings = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated = documents.withColumns(empty_findings)
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, max_benchmark_bytes)
    ):
        annotated = with_kernel_columns(
            checkpoint_and_free_shuffles(annotated) if block_index else annotated,
            _BenchmarkPhrases(items, window).search,
            _FINDINGS_SCHEMA,
            "text",
            *empty_findings,
            block_bytes=SHARD_BYTES,
        )
    clean_text = array_join(
        extract_outside_spans(col("text"), col("spans")).cast("array<string>"), ""
    )
    return annotated.withColumn(
        "text", when(col("n_hit") > 0, clean_text).otherwise(col("text"))
    )


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct items to the driver, one block of about ``max_bytes`` at a time."""
    items = checkpoint_and_free_shuffles(
        benchmark.select(col("item_id").cast("string"), "text").distinct()
    )
    items = items.filter(col("text").isNotNull())
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / max_bytes)
    for block_index in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_index
        ).toArrow()


class _BenchmarkPhrases:
    """The distinct phrases in a block of benchmark items, encoded as rows of word symbols."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.lower_cased(
            PackedTexts(items["text"].combine_chunks()), WORD_BYTES
        )
        encoded = words.spellings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _BREAK + 1
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        item_indices = counts_to_row_indices(ngram_counts)
        positions = concat_ranges(words.offsets[:-1], ngram_counts)[
            :, None
        ] + np.arange(window)
        in_bounds = positions < words.offsets[item_indices + 1, None]
        ngrams = symbols[positions * in_bounds] * in_bounds

        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._rows, inverse_indices = np.unique(ngrams, axis=0, return_inverse=True)
        self._lengths = np.count_nonzero(self._rows, axis=1)
        phrase_ids, self._items, _ = count_row_values(
            inverse_indices.ravel(), item_indices
        )
        self._item_counts = np.bincount(phrase_ids)
        self._item_offsets = counts_to_offsets(self._item_counts)

    def search(
        self, column: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> list:
        """Search one shard and merge its matches into the existing ``spans`` and ``item_ids``."""
        texts = PackedTexts(column)
        words = Words.lower_cased(texts, WORD_BYTES)
        phrase_ids, starts = self._occurrences(words)
        previous_starts, previous_stops = _spans_to_word_ranges(texts, words, spans)
        hit_counts, spans = _merge_word_ranges(
            texts,
            words,
            np.concatenate([starts, previous_starts]),
            np.concatenate([starts + self._lengths[phrase_ids], previous_stops]),
        )
        matched_ids = self._with_items(item_ids, words.owners[starts], phrase_ids)
        return [words.counts, hit_counts, spans, matched_ids]

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase id and starting word index of every match."""
        vocab_ids = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.arange(len(vocab_ids)) + words.owners
        symbols = np.full(len(vocab_ids) + len(words.counts), _BREAK)
        symbols[positions] = vocab_ids + _BREAK + 1
        indexed_positions = np.flatnonzero(
            (symbols != _BREAK) | (np.roll(symbols, 1) != _BREAK)
        )
        index = FMIndex(symbols[indexed_positions], len(self._vocabulary) + _BREAK + 1)
        phrase_ids, starts = index.occurrences(self._rows)
        return phrase_ids, positions.searchsorted(indexed_positions[starts])

    def _with_items(
        self,
        previous_ids: pa.ListArray,
        row_indices: np.ndarray,
        phrase_ids: np.ndarray,
    ) -> pa.ListArray:
        row_indices, phrase_ids, _ = count_row_values(row_indices, phrase_ids)
        counts = self._item_counts[phrase_ids]
        item_indices = self._items[
            concat_ranges(self._item_offsets[phrase_ids], counts)
        ]
        row_indices, item_indices, _ = count_row_values(
            np.repeat(row_indices, counts), item_indices
        )
        ids = [
            self._item_ids.take(item_indices).cast(previous_ids.type.value_type),
            previous_ids.flatten(),
        ]
        row_indices = np.concatenate(
            [
                row_indices,
                counts_to_row_indices(previous_ids.value_lengths().to_numpy()),
            ]
        )
        pairs = pa.table(
            {"owner": row_indices, "id": pa.concat_arrays(ids)}
        ).drop_null()
        distinct_pairs = pairs.group_by(["owner", "id"], use_threads=False).aggregate(
            []
        )
        sorted_pairs = distinct_pairs.sort_by(
            [("owner", "ascending"), ("id", "ascending")]
        )
        return to_list_array(
            sorted_pairs["id"].combine_chunks(),
            sorted_pairs["owner"].to_numpy(),
            len(previous_ids),
        )


def _spans_to_word_ranges(
    texts: PackedTexts, words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte spans to half-open ranges of word indices."""
    text_offsets = np.repeat(texts.offsets[:-1], spans.value_lengths().to_numpy())
    starts, stops = (
        bounds.to_numpy() + text_offsets for bounds in spans.flatten().flatten()
    )
    return words.starts.searchsorted(starts), words.starts.searchsorted(stops)


def _merge_word_ranges(
    texts: PackedTexts, words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent ranges; return covered word counts and byte spans per text."""
    num_rows = len(words.counts)
    # One padding position after each text keeps ranges from merging across documents.
    size = len(words.starts) + num_rows
    padding = words.owners[starts]
    start_counts, stop_counts = (
        np.bincount(bounds + padding, minlength=size) for bounds in (starts, stops)
    )
    starts, stops = runs(np.cumsum(start_counts - stop_counts) > 0)
    row_indices = (words.offsets + np.arange(num_rows + 1)).searchsorted(
        starts, side="right"
    ) - 1
    bounds = words.starts[starts - row_indices], words.stops[stops - row_indices - 1]
    spans = pa.StructArray.from_arrays(
        [bound - texts.offsets[row_indices] for bound in bounds], ["start", "stop"]
    )
    return np.bincount(row_indices, stops - starts, num_rows).astype(
        "int64"
    ), to_list_array(spans, row_indices, num_rows)

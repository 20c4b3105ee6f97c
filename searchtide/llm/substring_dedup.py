"""Exact substring deduplication: remove long repeated passages using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A suffix array of the whole corpus would not fit
on one machine, so windows are grouped by an *anchor*, a hash that depends only on their content,
and a separate suffix array is built for each block of groups:

1. Consecutive windows with the same anchor form an *excerpt*. Initially only anchors are shuffled,
   and excerpts with a unique anchor, which are the majority, need no further processing.
2. A skewed anchor, one with too many excerpts, is split. Its excerpts are deduplicated, and the
   distinct ones get new anchors from longer n-grams of their windows, up to the whole window.
3. Each block's suffixes are sorted, and a window shared by adjacent suffixes is marked as repeated.

Hashes only select candidates for comparison; a passage is removed only on an exact byte match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from searchtide.llm.batches import map_blocks, map_groups
from searchtide.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    checkpoint_and_free_shuffles,
    with_findings,
)
from searchtide.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from searchtide.llm.kernels.repeats import (
    split_into_anchored_excerpts,
    find_repeated_spans,
)
from searchtide.llm.kernels.texts import PackedTexts
from searchtide.llm.spans import merge_spans, extract_outside_spans
from searchtide.operators.skew import join_lookup, join_summary

MIN_BYTES = 400
MAX_GROUP_EXCERPTS = 1_000

# Each split divides the number of candidate anchor n-grams per window by this factor.
SPLIT_FACTOR = 4

# Sized so that the working arrays fit in one core's cache. Longer texts are hashed in chunks.
CHUNK_BYTES = 1 << 17

_KEY_FIELDS = "doc_id bigint, text_hash bigint"
_EXCERPT_COLUMNS = ["body", *DOCUMENT_KEY, "start", "anchor"]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_excerpts: int = MAX_GROUP_EXCERPTS,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that has a duplicate.

    All occurrences are removed, within or across documents, even if they overlap; a match never
    crosses a document boundary. Duplicate rows count as copies of each other. Adds the input size
    ``n_bytes``, the merged removed ``spans``, ``n_removed`` and the exact ``kept_bytes``. Partial
    characters left at span boundaries are dropped from ``text``. A null text stays null and has
    zero bytes.

    ``max_group_excerpts`` bounds a task's memory and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    initial_gram_count, *split_gram_counts = _iter_anchor_gram_counts(min_bytes)
    texts = select_keyed_texts(documents).filter(octet_length("text") >= min_bytes)
    excerpts = checkpoint_and_free_shuffles(
        _find_shared_anchor_excerpts(texts, min_bytes, initial_gram_count)
    )
    unskewed_dfs, span_dfs = [], []
    for gram_count in split_gram_counts:
        group_sizes = excerpts.groupBy("anchor").count()
        skewed_anchors = checkpoint_and_free_shuffles(
            group_sizes.filter(col("count") > max_group_excerpts)
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(
            join_lookup(excerpts, skewed_anchors, ["anchor"], "left_anti")
        )
        distinct, duplicate_spans = _deduplicate_excerpts(
            join_lookup(excerpts, skewed_anchors, ["anchor"], "left_semi")
        )
        span_dfs.append(duplicate_spans)
        excerpts = checkpoint_and_free_shuffles(
            _split_excerpts(distinct, min_bytes, gram_count)
        )

    block_spans = map_groups(
        reduce(DataFrame.unionByName, unskewed_dfs, excerpts),
        "anchor",
        partial(_find_block_repeats, window=min_bytes),
        f"{_KEY_FIELDS}, start int, stop int",
        CHUNK_BYTES,
    )
    repeated_spans = reduce(DataFrame.unionByName, span_dfs, block_spans)
    return with_findings(
        documents, repeated_spans, struct("start", "stop"), _remove_spans
    )


def _iter_anchor_gram_counts(window: int) -> Iterator[int]:
    """Yield the n-gram count per window at each level. N-grams start at about 1/6 of the window."""
    gram_count = window - window // 6
    yield gram_count
    while gram_count > 1:
        gram_count = max(gram_count // SPLIT_FACTOR, 1)
        yield gram_count


def _find_shared_anchor_excerpts(
    texts: DataFrame, window: int, gram_count: int
) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once, with their bytes in ``body``."""

    def locate_excerpts(
        bodies: pa.Array, doc_ids: pa.Array, hashes: pa.Array, starts: pa.Array
    ) -> list:
        excerpts = split_into_anchored_excerpts(PackedTexts(bodies), window, gram_count)
        keys = doc_ids.take(excerpts.owners), hashes.take(excerpts.owners)
        start = starts.to_numpy()[excerpts.owners] + excerpts.starts
        return [
            *keys,
            start,
            excerpts.lengths,
            excerpts.anchors,
            1 + excerpts.may_repeat_within,
        ]

    bodies = texts.select(*DOCUMENT_KEY, col("text").cast("binary").alias("body"))
    chunk_starts = sequence(lit(0), F.length("body") - window, lit(CHUNK_BYTES))
    chunks = bodies.withColumn("start", explode(chunk_starts)).select(
        _slice_body(lit(CHUNK_BYTES + window - 1)), *DOCUMENT_KEY, "start"
    )
    schema = f"{_KEY_FIELDS}, start int, length int, anchor bigint, occurrences int"
    locations = checkpoint_and_free_shuffles(
        map_blocks(chunks, locate_excerpts, schema, CHUNK_BYTES)
    )
    anchor_counts = locations.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    candidates = (
        join_lookup(
            locations,
            anchor_counts.filter("total > 1").select("anchor"),
            ["anchor"],
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(struct("start", "length", "anchor"))).alias("wanted")
        )
    )
    return (
        join_summary(bodies, candidates, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "body", inline("wanted"))
        .withColumn("body", _slice_body(col("length")))
        .select(*_EXCERPT_COLUMNS)
    )


def _slice_body(length: Column) -> Column:
    return substring("body", col("start") + 1, length).alias("body")


def _deduplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct excerpts and the spans of every occurrence of a duplicated excerpt."""
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
    distinct = checkpoint_and_free_shuffles(
        excerpts.groupBy("body").agg(first_occurrence, count("*").alias("copies"))
    )
    duplicates = join_lookup(
        excerpts, distinct.filter("copies > 1").select("body"), ["body"]
    )
    stop = col("start") + F.length("body")
    return (
        distinct.select("body", "first.*"),
        duplicates.select(*DOCUMENT_KEY, "start", stop.alias("stop")),
    )


def _split_excerpts(excerpts: DataFrame, window: int, gram_count: int) -> DataFrame:
    """Regroup the windows of ``excerpts`` into smaller excerpts with more selective anchors."""

    def split_block(
        bodies: pa.Array, doc_ids: pa.Array, hashes: pa.Array, starts: pa.Array
    ) -> list:
        texts = PackedTexts(bodies)
        splits = split_into_anchored_excerpts(texts, window, gram_count)
        data = texts.data[
            concat_ranges(texts.offsets[splits.owners] + splits.starts, splits.lengths)
        ]
        keys = doc_ids.take(splits.owners), hashes.take(splits.owners)
        start = starts.to_numpy()[splits.owners] + splits.starts
        return [
            to_binary_array(data, counts_to_offsets(splits.lengths)),
            *keys,
            start,
            splits.anchors,
        ]

    schema = f"body binary, {_KEY_FIELDS}, start int, anchor bigint"
    return map_blocks(excerpts, split_block, schema, CHUNK_BYTES)


def _find_block_repeats(
    bodies: pa.Array,
    doc_ids: pa.Array,
    hashes: pa.Array,
    starts: pa.Array,
    _anchors: pa.Array,
    window: int,
) -> list:
    """Find the repeated spans in a block, building the suffix array from its distinct excerpts."""
    encoded = bodies.dictionary_encode()
    body_indices = encoded.indices.to_numpy()
    # 0xFF never occurs in UTF-8, so a match cannot extend into the next excerpt.
    texts = PackedTexts(encoded.dictionary, separator=b"\xff")
    span_body_indices, span_starts, span_stops = find_repeated_spans(
        texts, np.bincount(body_indices), window
    )
    span_offsets = span_body_indices.searchsorted(np.arange(len(texts.lengths) + 1))
    counts = np.diff(span_offsets)[body_indices]
    row_indices = counts_to_row_indices(counts)
    span_indices = concat_ranges(span_offsets[body_indices], counts)
    excerpt_starts = starts.to_numpy()[row_indices]
    keys = doc_ids.take(row_indices), hashes.take(row_indices)
    return [
        *keys,
        span_starts[span_indices] + excerpt_starts,
        span_stops[span_indices] + excerpt_starts,
    ]


def _remove_spans(found: Column) -> Column:
    text = coalesce("text", lit(""))

    def build_result(spans: Column, kept_parts: Column) -> Column:
        valid_parts = transform(
            kept_parts, lambda part: btrim(make_valid_utf8(part), lit("�"))
        )
        cleaned_text = when(size(spans) > 0, array_join(valid_parts, "")).otherwise(
            col("text")
        )
        kept_bytes = array_join(kept_parts, "").cast("binary")
        n_bytes = octet_length(text)
        return struct(
            cleaned_text.alias("text"),
            n_bytes.cast("bigint").alias("n_bytes"),
            spans.alias("spans"),
            (n_bytes - F.length(kept_bytes)).cast("bigint").alias("n_removed"),
            kept_bytes.alias("kept_bytes"),
        )

    return let(
        merge_spans(found),
        lambda spans: let(
            extract_outside_spans(text, spans).cast("array<string>"),
            partial(build_result, spans),
        ),
    )

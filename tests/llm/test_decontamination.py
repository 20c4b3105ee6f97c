"""Tests for the FM-index (against a linear scan) and benchmark decontamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm.decontamination import decontaminate
from searchtide.llm.kernels.fm_index import FMIndex
from tests.llm.support import benchmark, collect_by_id, documents, generate_text

symbols = st.integers(1, 4)


@settings(max_examples=200)
@given(
    st.lists(symbols),
    st.integers(1, 30),
    st.lists(st.lists(symbols, min_size=1, max_size=5)),
)
def test_fm_index_matches_linear_scan(unit, repeats, patterns):
    text = unit * repeats
    padded = np.array(
        [pattern + [0] * (5 - len(pattern)) for pattern in patterns], dtype="int64"
    )
    matches = FMIndex(np.array(text), alphabet=5).occurrences(padded.reshape(-1, 5))
    assert sorted(zip(*matches)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 200])
def test_merges_and_removes_matching_ngrams(spark, max_benchmark_bytes):
    items = [
        (9, "one two three four"),
        (10, "Three, four, five!"),
        (11, "Él"),
        (None, "x y"),
    ]
    items += [(9, "nine again"), (12, "?!"), (13, None)]
    texts = [
        "é ONE-two\nthree four five. End",
        "one two",
        "three x y",
        "one two and three; él",
        "Él nine again b Él",
        None,
    ]
    result = decontaminate(
        documents(spark, texts), benchmark(spark, items), 3, max_benchmark_bytes
    )
    assert collect_by_id(result, "text", "n_words", "n_hit", "spans", "item_ids") == {
        0: ("é . End", 7, 5, [(3, 26)], ["10", "9"]),
        1: ("one two", 2, 0, [], []),
        2: ("three ", 3, 2, [(6, 9)], []),
        3: ("one two and three; él", 5, 0, [], []),
        4: (" b ", 5, 4, [(0, 14), (17, 20)], ["11", "9"]),
        5: (None, 0, 0, [], []),
    }


def test_detects_overlap_at_end_of_long_text_and_ignores_nine_word_overlaps(spark):
    item = generate_text("item", 30).split()
    filler = generate_text("filler", 400_000)
    texts = [
        f"{filler} {' '.join(item[5:15])}",
        " ".join(item[:9]),
        " ".join(item[9:18]),
    ]
    result = decontaminate(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_by_id(result, "n_hit") == {0: 10, 1: 0, 2: 0}

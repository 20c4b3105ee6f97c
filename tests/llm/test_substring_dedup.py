"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sha2, size

from searchtide.llm.kernels.suffixes import (
    build_lcp_array,
    build_suffix_array_two_stage,
)
from searchtide.llm.queries import repeated_passages
from searchtide.llm.substring_dedup import remove_repeats
from searchtide.llm.tables import read_corpus_table
from tests.llm.support import (
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import collect_row_multiset, session_settings


def brute_force_dedup(rows, window):
    """Return a multiset of (id, byte count, removed byte count, span count, remainder digest)."""
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        body[pos : pos + window]
        for _, body in encoded_docs
        for pos in range(len(body) - window + 1)
    )
    results = Counter()
    for doc_id, body in encoded_docs:
        removal_mask = bytearray(len(body))
        for start in range(len(body) - window + 1):
            if window_counts[body[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        digest = hashlib.sha256(
            bytes(
                value for value, is_removed in zip(body, removal_mask) if not is_removed
            )
        )
        results[
            doc_id,
            len(body),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            digest.hexdigest(),
        ] += 1
    return results


def collect_digests(df):
    return collect_row_multiset(
        df, "doc_id", "n_bytes", "n_removed", size("spans"), sha2("kept_bytes", 256)
    )


byte_runs = st.tuples(
    st.sampled_from([0, 1, 2, 255]), st.sampled_from([1, 1, 1, 2, 9, 20])
)


@settings(max_examples=300)
@given(st.lists(byte_runs, min_size=1), st.integers(1, 4), st.binary(max_size=3))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, repeats, tail):
    text = b"".join(bytes([value]) * count for value, count in runs) * repeats + tail
    data = np.frombuffer(text, dtype="uint8")
    suffixes = build_suffix_array_two_stage(data)
    assert list(suffixes) == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert list(build_lcp_array(data, suffixes)) == [0, *expected_lcp]


def test_removes_duplicate_substrings_of_at_least_400_bytes_at_any_offset(spark):
    passage, short_text, split_text = (generate_text(seed, 100) for seed in range(3))
    texts = [
        f"<{passage[:400]}>",
        f"{generate_text(3, 25_000)}[{passage[:400]}",
        short_text[:399],
        short_text[:399],
    ]
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        "ab" * 200,
        "cd" * 201,
        "e" * 400,
        "f" * 401,
    ]
    texts += [
        f"{generate_text(4, 70)}|{generate_text(5, 300)}|{generate_text(4, 70)}",
        "word " * 2_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert collect_digests(remove_repeats(documents(spark, rows))) == brute_force_dedup(
        rows, 400
    )


@pytest.mark.parametrize(
    "max_group_excerpts, options", [(1_000, {}), (2, NO_BROADCAST)]
)
def test_splitting_skewed_anchor_groups_preserves_result(
    spark, max_group_excerpts, options
):
    rng = random.Random(0)
    shared_text = generate_text("common", 3)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randrange(25)))

    rows = [
        (n, generate_noise() + shared_text[: rng.randint(10, 20)] + generate_noise())
        for n in range(400)
    ]
    rows += rows[:3] * 4
    with session_settings(spark, options):
        cleaned_df = remove_repeats(documents(spark, rows), 24, max_group_excerpts)
        assert collect_digests(cleaned_df) == brute_force_dedup(rows, 24)


def test_text_remains_valid_utf8_when_span_splits_multibyte_character(spark):
    cleaned_df = remove_repeats(
        documents(spark, ["1 sharedé 2", "3 sharedè 4", None]), min_bytes=6
    )
    assert collect_by_id(cleaned_df, "text", "kept_bytes", "spans") == {
        0: ("1 2", b"1\xa9 2", [(1, 9)]),
        1: ("3 4", b"3\xa8 4", [(1, 9)]),
        2: (None, b"", []),
    }


def test_sample_corpus_matches_brute_force(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = read_corpus_table(spark, data_dir, "documents").collect()
    assert collect_row_multiset(
        repeated_passages(spark, data_dir)
    ) == brute_force_dedup(rows, 400)

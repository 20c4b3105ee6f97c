"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from searchtide.llm import jaccard_join
from searchtide.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    similarity_classes,
)
from searchtide.llm.queries import near_duplicate_groups
from searchtide.llm.tables import read_corpus_table
from tests.llm.support import (
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import collect_row_multiset, make_dataframe, session_settings

SMALL_BLOCK_LOAD = 8 * jaccard_join.SET_LOAD


def find_similar_pairs(rows, threshold_pct=75, shingle_size=5):
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold."""
    shingle_sets, pairs = [], []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            pairs.append((a, b))
    return shingle_sets, pairs


def brute_force_components(rows, *args):
    (shingle_sets, pairs), groups = find_similar_pairs(rows, *args), list(
        range(len(rows))
    )
    for a, b in pairs:
        groups = [groups[a] if group == groups[b] else group for group in groups]
    doc_groups = sorted(
        (row[0], group) for row, group in zip(rows, groups) if row[0] is not None
    )
    min_doc_ids = {group: doc_id for doc_id, group in reversed(doc_groups)}
    return Counter(
        (row[0], len(shingles), min_doc_ids.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


def generate_near_duplicates(seed):
    """Generate texts of varied lengths, chaining small edits so that matches link transitively."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 8, 12, 20, 36, 70, 130):
        variants = [generate_text(length, length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.choice([0, length, rng.randrange(length)])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(1_000), len(texts)), texts))


def collect_components(df):
    return collect_row_multiset(df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("boundary", [0, 16, 1_000])
def test_components_match_brute_force_for_any_size_boundary(spark, boundary):
    rows = generate_near_duplicates(boundary) + EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[5:]
    result = similarity_classes(documents(spark, rows), boundary=boundary)
    assert collect_components(result) == brute_force_components(rows)


def test_components_match_brute_force_with_small_blocks_and_low_threshold(spark):
    rows = generate_near_duplicates(1)
    with session_settings(spark, NO_BROADCAST):
        result = similarity_classes(documents(spark, rows), 0.5, 6, 4, SMALL_BLOCK_LOAD)
        assert collect_components(result) == brute_force_components(rows, 50, 6)


def test_counts_each_link_once_across_cells_and_blocks(spark):
    rows = generate_near_duplicates(2) + EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[5:]
    degrees = Counter(i for pair in find_similar_pairs(rows)[1] for i in pair)
    link_counts = jaccard_join.count_links(
        documents(spark, rows), block_load=SMALL_BLOCK_LOAD
    )
    expected = Counter((row[0], degrees[i]) for i, row in enumerate(rows))
    assert collect_row_multiset(link_counts, "doc_id", "n_links") == expected


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    texts = [
        generate_text(0, 8),
        generate_text(0, 7),
        generate_text(1, 8),
        generate_text(1, 6),
    ]
    texts += ["A\x0bb", " a b", "É", "é", "", " ", None]
    component_ids = collect_by_id(
        similarity_classes(documents(spark, texts)), "component_id"
    )
    assert [component_ids[i] for i in range(len(texts))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_block_join(spark, monkeypatch):
    original_links = jaccard_join._links
    tile_counts = []

    def spy_links(members, *args):
        tile_counts.append(members.selectExpr("sum(size(tiles))").first()[0])
        return original_links(members, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    docs_df = documents(
        spark, [f"{generate_text(0, 200)} page {i}" for i in range(2_000)]
    )
    result = similarity_classes(
        docs_df, block_load=SMALL_BLOCK_LOAD * jaccard_join.PIVOT_BLOCKS
    )
    assert collect_row_multiset(result, "component_id") == {(0,): 2_000}
    # Each set is assigned to two blocks and the pivot to all of them; no second pass is needed.
    assert len(tile_counts) == 1 and tile_counts[0] < 2 * 2_000 + 300


def test_size_boundary_is_cost_crossover_between_enumeration_and_scan(spark):
    schema = "size bigint, prefix int, scan_cost double"
    dense = [(6, 2, 1_000.0), (20, 6, 3_000.0)]
    sparse = [(40, 11, 50.0), (900, 226, 1e5)]
    assert choose_size_boundary(make_dataframe(spark, schema, dense + sparse)) == 32
    assert choose_size_boundary(make_dataframe(spark, schema, sparse)) == 0


def test_keeps_exactly_one_row_per_component(spark):
    text_a = generate_text(0, 60)
    text_b = generate_text(1, 60)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (3, f"{text_a} more"),
        (3, text_a),
        (None, text_a),
    ]
    rows += [
        (None, text_b),
        (None, text_b),
        (8, ""),
        (9, ""),
        (10, None),
        (11, "alone"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_row_multiset(deduped_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (3, None, 8, 9, 10, 11)
    }


def test_sample_corpus_matches_brute_force(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = read_corpus_table(spark, data_dir, "documents").collect()
    assert collect_row_multiset(
        near_duplicate_groups(spark, data_dir)
    ) == brute_force_components(rows)

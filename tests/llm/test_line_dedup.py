"""Tests for removing boilerplate lines based on their distinct site count."""

import pytest

from searchtide.llm.line_dedup import remove_boilerplate
from tests.llm.support import NO_BROADCAST, collect_by_id, documents
from tests.support import collect_row_multiset, session_settings

PAGES = [
    (1, "Share this\nfirst\n\nHome", "en", "a"),
    (2, "second\n  Share this\r\n\nShare this", "en", "b"),
    (3, "Share this", "en", "c"),
    (4, "Home\nshare this\n", "en", "b"),
    (5, "Home\nShare this", "en", None),
    (6, "Home", "en", "a"),
    (7, None, "en", "c"),
    (8, "\n", "en", "c"),
]


def test_removes_only_lines_that_reach_min_distinct_sites(spark):
    cleaned_df = remove_boilerplate(documents(spark, PAGES), min_sites=3)
    assert collect_by_id(cleaned_df, "text", "n_lines", "n_removed_lines") == {
        1: ("first\n\nHome", 4, 1),
        2: ("second\n", 4, 2),
        3: ("", 1, 1),
        4: ("Home\nshare this\n", 3, 0),
        5: ("Home", 2, 1),
        6: ("Home", 1, 0),
        7: (None, 0, 0),
        8: ("\n", 2, 0),
    }


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        documents(spark, PAGES), min_sites=3, keep_first=True
    )
    assert collect_by_id(
        cleaned_df.filter("n_removed_lines > 0"), "n_removed_lines"
    ) == {2: 2, 3: 1, 5: 1}


def test_rows_with_duplicate_or_null_ids_are_cleaned_independently(spark):
    rows = [
        (1, "ad\nx", None, "a"),
        (1, "y\nad", None, "b"),
        *[(None, "z\nad", None, "a")] * 2,
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=2)
    assert collect_row_multiset(cleaned_df, "doc_id", "text") == {
        (1, "x"): 1,
        (1, "y"): 1,
        (None, "z"): 2,
    }


@pytest.mark.parametrize("sketch_bits, settings", [(4, {}), (10, NO_BROADCAST)])
def test_threshold_is_exact_despite_sketch_error(spark, sketch_bits, settings):
    def make_page(site, site_counts):
        return "\n".join(
            f"on {site_count} sites" for site_count in site_counts if site < site_count
        )

    site_counts = [5, *range(490, 510), 900]
    rows = [
        (site, make_page(site, site_counts), None, str(site)) for site in range(900)
    ]
    with session_settings(spark, settings):
        cleaned_df = remove_boilerplate(
            documents(spark, rows), min_sites=500, sketch_bits=sketch_bits
        )
        assert collect_by_id(cleaned_df, "text") == {
            site: make_page(site, site_counts[:11]) for site in range(900)
        }

"""Tests that sketch and sampling estimates stay within their error bounds of the exact results."""

import math

import pytest

from searchtide import read_table
from searchtide.analytics.estimates import sample_searches
from searchtide.plans.insight import search_log
from tests.support import collect_row_multiset, run_sql

TRACKED_KEYWORD_FILTER = "keyword IN (SELECT unnest(keywords[:10]) FROM watchlists)"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    """Run a query and return its last column as a dict keyed by the remaining columns."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_approx_reach_is_within_five_percent(spark, data_dir):
    expected = exact(
        data_dir,
        f"""
        SELECT keyword, as_of, count(DISTINCT searcher_id)
        FROM (SELECT *, DATE '2023-08-01' + unnest(range(36))::INT AS as_of FROM searches)
        WHERE {TRACKED_KEYWORD_FILTER} AND searcher_id IS NOT NULL
            AND ts::DATE BETWEEN as_of - INTERVAL 1 MONTH AND as_of
        GROUP BY ALL
        """,
    )
    rows = search_log.approx_searcher_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(
        abs(row.searchers - expected[row[:2]]) <= max(2, 0.05 * expected[row[:2]])
        for row in rows
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    expected = exact(
        data_dir,
        """
        SELECT geo, date_trunc('week', ts)::DATE,
            list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6))
        FROM (SELECT DISTINCT * FROM searches WHERE ts IS NOT NULL)
        GROUP BY ALL
        """,
    )
    rows = search_log.approx_arrival_delay(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for geo, week, count, *estimates in rows:
        delays = expected[geo, week]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_sampled_volume_is_within_sampling_error(spark, data_dir):
    expected = exact(
        data_dir,
        f"""
        SELECT keyword, date_trunc('week', ts)::DATE, count(DISTINCT search_id)
        FROM searches WHERE {TRACKED_KEYWORD_FILTER} AND ts IS NOT NULL GROUP BY ALL
        """,
    )
    rows = search_log.sampled_weekly_volume(spark, data_dir).collect()
    assert all(
        row.search_estimate == 10 * row.sampled_count <= 10 * expected[row[:2]]
        for row in rows
    )
    estimates = {row[:2]: row.search_estimate for row in rows}
    within_tolerance = [
        abs(estimates.get(key, 0) - n) <= 12 * math.sqrt(n) + 10
        for key, n in expected.items()
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_sample_has_expected_fraction_and_ignores_order_and_duplicates(
    spark, sample_dir
):
    searches_df = read_table(spark, sample_dir, "searches").select("search_id")
    sample = collect_row_multiset(sample_searches(searches_df, 10))
    assert len(sample) == pytest.approx(searches_df.distinct().count() / 10, rel=0.05)
    assert (
        collect_row_multiset(
            sample_searches(searches_df.union(searches_df).repartition(5), 10)
        )
        == sample
    )

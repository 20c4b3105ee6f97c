"""Test daily and regional scoring from the search log, and backfills of missed runs."""

from datetime import date, timedelta

import pytest

from searchtide import BY_DATE, KeywordList
from searchtide.loading.keyword_history import KeywordHistory
from searchtide.operators.daily import daily_interest, replay_daily_runs
from searchtide.operators.regional import regional_interest
from searchtide.plans.etl.loads import date_backfill, region_backfill
from tests.support import (
    assert_matches_reference_sql,
    august,
    collect_row_multiset,
    make_dataframe,
    search,
)

PLACES = [
    ("AR-X", "Córdoba", None, "AR"),
    ("AR-A", "Salta", None, "AR"),
    ("AR-Y", "Jujuy", None, "AR"),
    ("UY-M", "Montevideo", None, "UY"),
]


def test_daily_scores_are_shares_scaled_to_per_keyword_peak(spark):
    queries_by_day = {
        1: ["a b", "c", "c", None, *"zzzz"],
        2: ["a b"] * 4,
        3: ["a b", "c", "c", "z"],
    }
    rows = [
        search(query, august(day), geo="AR")
        for day, queries in queries_by_day.items()
        for query in queries
    ]
    searches = make_dataframe(
        spark, "searches", [*rows, rows[0], search("c", august(4), geo="UY")]
    )

    scores = KeywordList(["a b", "c", "un.seen"], geo="AR").daily_interest(
        searches, august(4)
    )

    assert scores.columns == ["date", "a_b", "c", "un.seen"]
    daily_rows = sorted(collect_row_multiset(scores))
    assert daily_rows[0] == ("2023-07-04", 0, 0, 0)
    assert daily_rows[-4:] == [
        ("2023-08-01", 13, 50, 0),
        ("2023-08-02", 100, 0, 0),
        ("2023-08-03", 25, 100, 0),
        ("2023-08-04", 0, 0, 0),
    ]


def test_regional_scores_include_zero_volume_regions_and_ignore_foreign_geocodes(spark):
    queries = {"AR-X": "az", "AR-A": "abzz", "UY-M": "a", None: "a"}
    searches = make_dataframe(
        spark,
        "searches",
        [
            search(query, august(1), geo="AR", geocode=code)
            for code in queries
            for query in queries[code]
        ],
    )
    places = make_dataframe(spark, "places", PLACES)
    keyword_list = KeywordList(["a", "b"], geo="AR")

    assert sorted(
        collect_row_multiset(
            keyword_list.regional_interest(searches, places, date(2023, 9, 1))
        )
    ) == [
        ("Córdoba", "AR-X", 100, 0, "Sep"),
        ("Jujuy", "AR-Y", 0, 0, "Sep"),
        ("Salta", "AR-A", 50, 100, "Sep"),
    ]
    filtered_scores = regional_interest(
        searches,
        keyword_list.as_watchlist(spark),
        places,
        [august(1)],
        include_low_volume=False,
    )
    assert set(collect_row_multiset(filtered_scores, "geocode")) == {
        ("AR-X",),
        ("AR-A",),
    }


@pytest.mark.parametrize("keywords", [[], "one"])
def test_keyword_list_rejects_empty_list_and_bare_string(keywords):
    with pytest.raises(ValueError, match="one or more"):
        KeywordList(keywords)


def test_scoring_supports_twenty_five_keywords(spark):
    keyword_list = KeywordList([f"k {slot}" for slot in range(1, 26)], geo="AR")
    queries_by_day_and_region = {
        (1, "AR-X"): ["k 25", "k 1"],
        (2, "AR-A"): ["k 25", "k 1", "k 1", "k 11"],
    }
    rows = [
        search(query, august(day), geo="AR", geocode=code)
        for (day, code), queries in queries_by_day_and_region.items()
        for query in queries
    ]
    searches = make_dataframe(spark, "searches", rows)
    score_columns = ["k_1", "k_11", "k_24", "k_25"]

    daily_scores = keyword_list.daily_interest(searches, august(2))
    regional_scores = keyword_list.regional_interest(
        searches, make_dataframe(spark, "places", PLACES), august(2)
    )

    assert daily_scores.columns == ["date", *(f"k_{slot}" for slot in range(1, 26))]
    assert sorted(collect_row_multiset(daily_scores, "date", *score_columns))[-2:] == [
        ("2023-08-01", 100, 0, 0, 100),
        ("2023-08-02", 100, 100, 0, 50),
    ]
    assert sorted(collect_row_multiset(regional_scores, "geocode", "k_25")) == [
        ("AR-A", 50),
        ("AR-X", 100),
        ("AR-Y", 0),
    ]


def test_keyword_history_upsert_matches_null_keys_and_retains_older_days(
    spark, namespace
):
    history = KeywordHistory(namespace)
    places = make_dataframe(spark, "places", PLACES[:1])
    watchlists = make_dataframe(
        spark, "watchlists", [(1, [None] * 24 + ["a"]), (2, ["a"])]
    )
    for as_of in (august(1), august(2)):
        searches = make_dataframe(
            spark, "searches", [search("a", as_of, geocode="AR-X")]
        )
        history.run(searches, watchlists, places, as_of)

    stored = history.table.read()
    assert collect_row_multiset(stored, "dataset") == {("date",): 33, ("region",): 1}
    assert set(collect_row_multiset(stored.filter("score > 0"), "period_label")) == {
        ("2023-08-02",),
        ("Aug",),
    }
    assert collect_row_multiset(history.log.read(), "status", "row_count") == {
        ("success", 32): 2,
        ("success", 1): 2,
    }


def test_batch_replay_matches_sequential_runs(spark):
    days = [date(2023, 2, 25) + timedelta(offset) for offset in range(37)]
    rows = [
        search(query, day)
        for day in days
        for query in "a" * (day.toordinal() % 11) + "zzz"
    ]
    searches = make_dataframe(spark, "searches", rows)
    watchlist = KeywordList(["a"]).as_watchlist(spark)
    # The first two windows both start on the last day of February.
    run_dates = [date(2023, 3, 30), date(2023, 3, 31), date(2023, 4, 1)]

    expected_by_date = {}
    for as_of in run_dates:
        expected_by_date |= {
            row.score_date: row
            for row in daily_interest(searches, watchlist, as_of).collect()
        }

    replayed = replay_daily_runs(searches, watchlist, run_dates[0], run_dates[-1])
    assert replayed.orderBy(*BY_DATE.keys).collect() == sorted(
        expected_by_date.values()
    )


@pytest.mark.parametrize("job", [date_backfill, region_backfill])
def test_backfill_in_two_batches_matches_reference_sql(spark, odd_dir, namespace, job):
    job(spark, odd_dir, first_run=august(1), last_run=august(17), namespace=namespace)
    remaining_range = {"first_run": august(18), "last_run": date(2023, 9, 5)}
    table = job(spark, odd_dir, **remaining_range, namespace=namespace)
    assert_matches_reference_sql(table.toArrow(), job, odd_dir)

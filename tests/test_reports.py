"""Test reports on small inputs with hand-calculated expected results."""

import re
from datetime import date, datetime, timedelta

import pytest

from searchtide.analytics import (
    discovery,
    history,
    leaders,
    patterns,
    revisions,
    volume,
)
from searchtide.loading import tasks
from searchtide.operators import daily, regional
from tests.support import (
    august,
    collect_row_multiset,
    make_dataframe,
    make_history_rows,
    search,
    session_settings,
)

PLACES = [("AR-A", "Salta", "Norte", "AR"), ("AR-Y", "Jujuy", "Norte", "AR")]


def log(spark, queries_by_time, **fields):
    """Build a search log from the queries at each time, with every row duplicated."""
    rows = [
        search(query, ts, geo="AR", **fields)
        for ts in queries_by_time
        for query in queries_by_time[ts]
    ]
    return make_dataframe(spark, "searches", rows * 2)


def make_watchlist_df(spark, *keywords):
    return make_dataframe(spark, "watchlists", [(1, list(keywords))])


def stored(spark, *series, first_day=august(1)):
    return make_dataframe(
        spark, "date_history", make_history_rows(1, first_day, *series)
    )


def rows(df, *columns):
    return sorted(collect_row_multiset(df, *columns).elements(), key=repr)


def test_rising_keywords_break_ties_by_volume_and_then_by_text(spark):
    queries = {date(2023, 6, 30): "b", date(2023, 7, 1): "cd", august(31): "abcccd"}
    rising_keywords = discovery.get_rising_keywords(
        log(spark, queries | {date(2023, 9, 1): "d"}), august(15), 5
    )
    assert rows(rising_keywords.drop("geo")) == [
        (1, "c", 3, 1, 2),
        (2, "a", 1, 0, 2),
        (3, "b", 1, 0, 2),
    ]


def test_broad_matches_ignore_order_case_and_accents_but_require_whole_words(spark):
    queries = ["José Paz", "paz, JOSE!", "el josé de la paz", "josé pazos", "josé"]
    matches = discovery.count_broad_matches(
        log(spark, {august(1): queries}), make_watchlist_df(spark, "José Paz")
    )
    assert rows(matches) == [("José Paz", august(1), 3, 1)]


def test_long_query_is_not_shuffled_once_per_token(spark, capsys):
    # The 2,000-word query is synthetic test data.
    queries = [" ".join(f"word{index}" for index in range(2_000)), "other", "Other"]
    watchlists = make_watchlist_df(spark, "word9 word7", "word1 other")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = discovery.count_broad_matches(
            log(spark, {august(1): queries}), watchlists
        )
        assert rows(matches) == [("word9 word7", august(1), 1, 0)]
    matches.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_spelling_variants_are_within_one_code_point_edit_ignoring_case(spark):
    queries = ["ñandú", "ÑANDÚ", "nandú", "ñandú🌊", "ñand", "nandu", "ñnadú"]
    variants = discovery.find_untracked_spelling_variants(
        log(spark, {august(1): queries}), make_watchlist_df(spark, "ñandú")
    )
    edit_distances = dict(rows(variants, "spelling", "edits"))
    assert edit_distances == {"ÑANDÚ": 0, "nandú": 1, "ñandú🌊": 1, "ñand": 1}


def test_leaders_break_ties_by_list_order_and_periods_span_days_without_searches(spark):
    searches = log(
        spark, {august(1): "ab", august(3): "b", august(4): "aab"}, geocode="AR-A"
    )
    watchlists = make_watchlist_df(spark, "b", "a", "b")
    places = make_dataframe(spark, "places", PLACES)
    assert rows(leaders.get_leader_periods(searches, watchlists)) == [
        (1, august(1), august(3), "b", 2, None),
        (1, august(4), august(4), "a", 1, "b"),
    ]
    region_leaders = leaders.get_region_leaders(searches, watchlists, places, august(4))
    assert rows(region_leaders) == [(1, "AR-A", "b", 3, "a", 3, 6)]


def test_three_month_lookback_clamps_to_end_of_february(spark):
    date_history = stored(
        spark, [1, 2], [0, 0], [3, 4], [5, 6], first_day=date(2023, 2, 27)
    )
    groups = history.build_comparison_groups(
        date_history, make_watchlist_df(spark, "a", None, "c", "d"), date(2023, 5, 31)
    )
    assert rows(groups) == [(1, 1, date(2023, 2, 28), "a", "c", "d", 2, 4, 6)]


def test_gaps_ignore_invalid_dates_and_are_refetched_by_month(spark):
    date_strings = [
        "2023-07-29",
        "2023-8-1",
        "2023-08-03",
        "2023-08-03",
        "2023-08-09",
        None,
    ]
    date_history = make_dataframe(
        spark, "date_history", [(1, date_string) for date_string in date_strings]
    )
    assert rows(history.find_history_gaps(date_history, august(5))) == [
        (1, date(2023, 7, 30), august(2), 4, False),
        (1, august(4), august(5), 2, True),
    ]
    assert rows(
        history.build_refetch_plan(
            date_history, make_watchlist_df(spark, "a"), august(5)
        )
    ) == [
        (1, date(2023, 7, 31), "2023-06-30 2023-07-31", 2),
        (1, august(5), "2023-07-05 2023-08-05", 4),
    ]


def test_monthly_changes_cross_year_boundary_but_do_not_wrap_around_window(spark):
    scores = {
        "A": {"Dec": 10, "Jan": 30},
        "B": {"Dec": 50, "Jan": 30},
        "C": {"Aug": 0, "Sep": 99},
    }
    records = [
        {"watchlist_id": 1, "geocode": code, "mes": month, "score_1": score}
        for code in scores
        for month, score in scores[code].items()
    ]
    top_changes = history.get_top_monthly_region_changes(
        make_dataframe(spark, "region_history", records), august(20), 3
    )
    assert rows(top_changes) == [
        (1, 1, "Jan", 1, "A", 30, 10, 20),
        (1, 1, "Jan", 2, "B", 30, 50, -20),
    ]


def test_rolling_week_window_spans_calendar_days(spark):
    smoothed = patterns.compute_rolling_interest(
        stored(spark, [10, 20, *[None] * 5, 60])
    )
    assert rows(smoothed, "score", "week_mean", "week_days", "week_change") == [
        (10, 10, 1, None),
        (20, 15, 2, None),
        (60, 40, 2, 50),
    ]


def test_spike_requires_fourteen_prior_values_and_both_thresholds(spark):
    series = (
        [10] * 14 + [30],
        [None] + [10] * 13 + [30],
        [10] * 14 + [29],
        [9] * 14 + [28],
    )
    assert rows(patterns.detect_interest_spikes(stored(spark, *series))) == [
        (1, 1, august(15), 30, 10)
    ]


def test_lagged_correlation_is_reported_with_exactly_fourteen_overlapping_days(spark):
    scores = [day * day % 17 for day in range(14)]
    correlations = patterns.compute_lagged_correlations(
        stored(spark, [*scores, None, None], [None, None, *scores])
    )
    assert rows(correlations) == [(1, 1, 2, 2, 14, pytest.approx(1))]


def test_weekday_seasonality_requires_full_centred_week(spark):
    seasonality = patterns.compute_weekday_seasonality(
        stored(spark, [10, 10, 10, 80, 10, 10, 10], [0] * 7)
    )
    assert rows(seasonality) == [(1, 1, august(4).isoweekday(), 1, 4)]


def make_series_extracts_df(spark, runs):
    points = [
        (run, 1, august(run), "a", datetime(2023, 8, day), score, False)
        for run, scores in runs.items()
        for day, score in scores.items()
    ]
    return make_dataframe(spark, "series_extracts", points)


def test_stitching_carries_scale_forward_when_overlap_sums_to_zero(spark):
    runs = {11: {1: 10, 2: 40}, 12: {2: 20, 3: 0}, 13: {3: 0, 4: 100}}
    stitched = revisions.stitch_series(make_series_extracts_df(spark, runs)).orderBy(
        "series_ts"
    )
    assert [row.stitched for row in stitched.collect()] == pytest.approx(
        [5, 20, 0, 100]
    )


def test_revisions_compare_valid_scores_with_previous_run_only(spark):
    runs = {11: {1: 10, 2: 20, 3: 30}, 12: {1: 10, 2: 26, 3: 101}, 14: {3: 50}}
    assert rows(
        revisions.compute_score_revisions(make_series_extracts_df(spark, runs))
    ) == [
        (1, "a", august(12), august(11), 2, 1, 3, 6),
        (1, "a", august(14), august(12), 0, 0, None, None),
    ]


def test_late_search_is_missed_outside_clamped_one_month_lookback(spark):
    arrival_times = [
        datetime(2023, 2, 28, 23),
        datetime(2023, 3, 31),
        datetime(2023, 4, 1),
    ]
    records = [
        {**search("a", date(2023, 2, 28)), "received_at": received_at}
        for received_at in arrival_times
    ]
    impact = volume.compute_late_search_impact(
        make_dataframe(spark, "searches", records * 2)
    )
    assert rows(impact) == [(date(2023, 2, 28), None, 3, 1, 1, 1)]


def test_rollup_separates_null_city_from_subtotals_and_counts_distinct_searchers(spark):
    events = [("a", "Cafayate", 7), ("z", None, 7), ("a", None, None)]
    records = [
        search(query, august(1), city=city, searcher_id=searcher_id)
        for query, city, searcher_id in events
    ]
    rollup = volume.compute_volume_rollup(
        make_dataframe(spark, "searches", records), make_watchlist_df(spark, "a")
    )
    assert rows(
        rollup, "geo_level", "city", "search_count", "tracked_count", "searchers"
    ) == [
        ("city", "Cafayate", 1, 1, 1),
        ("city", None, 2, 1, 1),
        *((level, None, 3, 2, 1) for level in ("country", "region", "world")),
    ]


def test_shares_count_untracked_and_null_keywords_at_every_grain(spark):
    searches = log(spark, {august(6): ["a"], august(7): ["a", "z", None]})
    assert rows(
        volume.compute_all_keyword_interest(searches), "keyword", "score_day", "score"
    ) == [
        ("a", august(6), 100),
        ("a", august(7), 33),
        ("z", august(7), 100),
    ]
    weekly_scores = volume.compute_interest_by_period(
        searches, make_watchlist_df(spark, "a")
    ).filter("grain = 'week'")
    assert rows(weekly_scores, "period_start", "score") == [
        (datetime(2023, 7, 31), 100),
        (datetime(2023, 8, 7), 33),
    ]


def test_each_resolution_is_scaled_to_its_own_peak(spark):
    salta_searches = log(spark, {august(1): "az"}, geocode="AR-A", city="Centro")
    searches = salta_searches.union(log(spark, {august(1): "azzz"}, geocode="AR-Y"))
    places = make_dataframe(spark, "places", PLACES)
    scored = regional.interest_by_resolution(
        searches, make_watchlist_df(spark, "a"), places
    )
    expected = {"AR-A/Centro": 100, "AR-A": 100, "AR-Y": 50, "Norte": 100}
    assert dict(rows(scored, "place", "score")) == expected


def test_timezone_offsets_apply_up_to_24_hours_and_fall_back_to_utc_beyond(spark):
    day_by_offset = {
        -1441: 10,
        -1440: 11,
        -720: 11,
        -719: 10,
        720: 10,
        721: 9,
        1440: 9,
        1441: 10,
    }
    watchlists = make_dataframe(
        spark, "watchlists", [(tz, ["a"], None, None, None, tz) for tz in day_by_offset]
    )
    scored = daily.local_day_interest(
        log(spark, {august(10): "a"}), watchlists, august(20)
    )
    assert dict(rows(scored.filter("score > 0"), "watchlist_id", "score_day")) == {
        offset: august(day) for offset, day in day_by_offset.items()
    }


def test_common_scale_compares_volumes_and_counts_duplicate_keyword_once(spark):
    searches = log(spark, {august(1): "aaabz"})
    watchlists = make_watchlist_df(spark, "a", "b", "a")
    scored = daily.common_scale_interest(searches, watchlists, august(1)).dropna()
    by_slot = rows(scored, "slot", "score", "attention")
    assert by_slot == [(1, 100, 0.75), (2, 33, 0.25), (3, 100, 0.75)]


def test_sixth_task_failure_exhausts_retries_and_run_is_reported_as_missed(spark):
    start = datetime(2023, 8, 3)
    end = datetime(2023, 8, 3, 0, 1)
    outcomes = [
        (1, "extract_region", try_number, "failed") for try_number in range(1, 7)
    ]
    outcomes += [
        (2, "extract_region", 1, "failed"),
        (2, "extract_region", 2, "success"),
    ]
    outcomes += [(2, "extract_date", 1, "failed")]
    records = [
        (attempt_id, 1, august(day), task, try_number, start, end, status, "timeout")
        for attempt_id, (day, task, try_number, status) in enumerate(outcomes)
    ]
    attempts = make_dataframe(spark, "task_attempts", records)

    assert rows(tasks.build_task_notifications(attempts), "message") == [
        ("Task extract_region of watchlist 1 for 2023-08-01 failed on try 6: timeout",),
        ("Task extract_region of watchlist 1 for 2023-08-02 succeeded on try 2",),
    ]
    assert rows(
        tasks.find_missed_runs(
            make_watchlist_df(spark, "a"), attempts, august(1), august(3)
        )
    ) == [
        (1, august(1), "extract_region", 6, "exhausted", None),
        (1, august(2), "extract_date", 1, "retry", end + timedelta(minutes=3)),
        (1, august(3), "extract_region", 0, "not_started", None),
    ]
    assert rows(tasks.task_reliability(attempts).drop("week_start")) == [
        ("extract_date", 0, 0, 1, 1, 60),
        ("extract_region", 0, 1, 1, 8, 420),
    ]

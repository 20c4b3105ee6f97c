"""Test models against holdout values, brute-force results and synthetic ground truth."""

from collections import Counter
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, left, lit, substring_index

from searchtide import read_table
from searchtide.models import (
    blocs,
    categories,
    kernels,
    levels,
    nowcast,
    similarity,
    smoothing,
)
from searchtide.plans.insight import fetched, search_log, stored
from tests.support import (
    august,
    collect_row_multiset,
    make_dataframe,
    make_history_rows,
    run_sql,
    search,
)

START = date(2023, 1, 2)
WEEK = [40, 50, 60, 50, 40, 20, 20]
VECTOR_SCHEMA = "watchlist_id bigint, slot int, vector array<double>"


def to_pandas(df):
    return df.toArrow().to_pandas()


def mean_absolute_error(estimates, actual):
    return (estimates - actual).abs().mean()


def load_stored_series(data_dir):
    """Load the stored series into pandas, with one row per day and one column per series."""
    rows = run_sql(data_dir, "SELECT * FROM date_history").to_pandas()
    rows["day"] = pd.to_datetime(rows["score_date"], format="%Y-%m-%d", errors="coerce")
    is_iso_date = rows["day"].dt.strftime("%Y-%m-%d") == rows["score_date"]
    rows = rows[is_iso_date].drop(columns="score_date")
    by_day = rows.groupby(["watchlist_id", "day"]).max().set_axis(range(1, 11), axis=1)
    return by_day.unstack(0).swaplevel(axis=1).asfreq("D").dropna(axis=1, how="all")


def test_forecast_beats_last_known_value_baseline(spark, sample_dir):
    rows = to_pandas(stored.interest_forecast(spark, sample_dir))
    assert mean_absolute_error(
        rows.forecast, rows.actual
    ) <= 0.75 * mean_absolute_error(rows.last_known, rows.actual)


def test_every_series_with_enough_history_gets_forecast_in_range(spark, odd_dir):
    training_series = load_stored_series(odd_dir).loc[:"2023-08-06"]
    last_known = training_series.loc[:, training_series.count() >= 28].ffill().iloc[-1]
    rows = to_pandas(stored.interest_forecast(spark, odd_dir))
    assert Counter(zip(rows.watchlist_id, rows.slot, rows.last_known)) == {
        (*key, value): 14 for key, value in last_known.items()
    }
    assert rows.forecast.between(0, 100).all()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    rows = make_history_rows(
        1, START, WEEK * 21, WEEK * 20 + [100] * 7, [0] * 147, [-5, 300, None] * 49
    )
    cutoff = START + timedelta(139)
    result = smoothing.forecast_interest(
        make_dataframe(spark, "date_history", rows), cutoff, horizon_days=7
    )
    forecasts = to_pandas(result).pivot(
        index="score_day", columns="slot", values="forecast"
    )
    assert list(forecasts[1]) == list(forecasts[2]) == pytest.approx(WEEK, abs=5)
    assert list(forecasts[3]) == [0] * 7 and forecasts[4].between(0, 100).all()


def test_gap_fill_beats_series_mean_on_holdout_days(spark, sample_dir):
    values = load_stored_series(sample_dir)
    means = values[~values.index.day.isin(stored.HOLDOUT_DAYS)].mean()
    rows = to_pandas(stored.history_gap_fill(spark, sample_dir))
    baseline = means[list(zip(rows.watchlist_id, rows.slot))].to_numpy()
    assert mean_absolute_error(rows.estimate, rows.actual) <= 0.5 * mean_absolute_error(
        baseline, rows.actual
    )


def test_gap_fill_covers_exactly_the_interior_missing_and_holdout_days(spark, odd_dir):
    expected = Counter()
    for key, values in load_stored_series(odd_dir).items():
        observed = values.mask(values.index.day.isin(stored.HOLDOUT_DAYS))
        is_interior_gap = (
            observed.isna() & observed.ffill().notna() & observed.bfill().notna()
        )
        for day, actual in (
            values[is_interior_gap].loc["2022-09-01":"2023-08-20"].items()
        ):
            expected[(*key, day.date(), None if np.isnan(actual) else actual)] += 1
    filled = stored.history_gap_fill(spark, odd_dir).where("estimate between 0 and 100")
    assert collect_row_multiset(filled.drop("estimate")) == expected


def test_holdout_values_do_not_affect_estimates(spark):
    rows = make_history_rows(1, august(5), [30, 40, 0, 60], [30, 40, 99, 60])
    filled = smoothing.fill_gaps(
        make_dataframe(spark, "date_history", rows), august(1), august(31), [7]
    )
    first, second = filled.orderBy("slot").collect()
    assert (first.actual, second.actual) == (0, 99)
    assert 40 < first.estimate == second.estimate < 60


def test_nowcast_beats_partial_score_baseline(spark, sample_dir):
    rows = to_pandas(fetched.partial_day_nowcast(spark, sample_dir))
    baseline_error = mean_absolute_error(rows.partial_score, rows.final_score)
    assert mean_absolute_error(rows.predicted, rows.final_score) <= 0.5 * baseline_error


def test_nowcast_predicts_every_partial_point_without_data_leakage(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        """
        WITH kept AS (
            SELECT DISTINCT * FROM series_extracts
            QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY watchlist_id, keyword, as_of)
                AND score BETWEEN 0 AND 100
        )
        SELECT watchlist_id, keyword, as_of, series_ts, a.score, b.score AS final_score
        FROM kept a
        LEFT JOIN (SELECT * REPLACE (as_of - 1 AS as_of) FROM kept WHERE NOT is_partial) b
            USING (watchlist_id, keyword, as_of, series_ts)
        WHERE a.is_partial
        """,
    )
    extracts = read_table(spark, odd_dir, "series_extracts")
    all_predictions = collect_row_multiset(
        nowcast.nowcast_partial_days(extracts, august(1))
    )
    expected_rows = Counter(tuple(row.values()) for row in expected.to_pylist())
    assert Counter(row[:-1] for row in all_predictions) == expected_rows
    assert all(0 <= row[-1] <= 100 for row in all_predictions)

    august_runs = extracts.where(col("as_of") <= august(31))
    august_predictions = collect_row_multiset(
        nowcast.nowcast_partial_days(august_runs, august(1))
    )
    assert {(row[:4], row[-1]) for row in august_predictions} < {
        (row[:4], row[-1]) for row in all_predictions
    }


def test_nowcast_learns_from_months_old_revisions(spark):
    def make_extract_row(as_of, day, score):
        return (
            as_of.toordinal(),
            1,
            as_of,
            "a",
            datetime.combine(day, time()),
            score,
            as_of == day,
        )

    test_rows = [make_extract_row(august(1), august(1), 30)]
    training_rows = [
        make_extract_row(START, START, 40),
        make_extract_row(START + timedelta(1), START, 80),
    ]
    untrained, trained = (
        nowcast.nowcast_partial_days(
            make_dataframe(spark, "series_extracts", rows), august(1)
        ).first()
        for rows in (test_rows, test_rows + training_rows)
    )
    assert untrained.predicted == 30 and trained.predicted > 45


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    rows = to_pandas(search_log.search_category_model(spark, sample_dir))
    assert rows.search_id.is_unique and rows.predicted_category.notna().all()
    labelled = rows.dropna()
    baseline = labelled.category.value_counts(normalize=True).max()
    assert (labelled.category == labelled.predicted_category).mean() >= baseline + 0.3


def test_unseen_text_falls_back_to_tokens_then_country(spark):
    examples = (
        [("río alto", "AR", 1)] * 3 + [("monte", "AR", 2)] * 6 + [("mar", "UY", 3)] * 3
    )
    training_rows = [
        search(text, START, geo=geo, category=category)
        for text, geo, category in examples
    ]
    cases = {("RIO seco", "AR"): 1, ("nuevo", "AR"): 2, ("", "UY"): 3, (None, None): 2}
    test_rows = [search(text, august(1), geo=geo, category=9) for text, geo in cases]

    searches = make_dataframe(spark, "searches", training_rows + test_rows * 2)
    assert sorted(
        collect_row_multiset(
            categories.predict_categories(searches, august(1))
        ).elements()
    ) == [
        (row["search_id"], 9, category)
        for row, category in zip(test_rows, cases.values())
    ]
    untrained = categories.predict_categories(
        make_dataframe(spark, "searches", test_rows), august(1)
    )
    assert collect_row_multiset(untrained, "predicted_category") == {(None,): 4}


def test_region_clusters_explain_most_variance_regardless_of_row_order(
    spark, sample_dir
):
    history = read_table(spark, sample_dir, "region_history")
    keys = ["watchlist_id", "geocode"]
    profiles = to_pandas(history.drop("geoname", "mes")).groupby(keys).mean().fillna(0)
    clusters = to_pandas(blocs.cluster_regions(history, 3)).set_index(keys).sort_index()

    def compute_inertia(groups):
        return (
            ((profiles - profiles.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert clusters.index.equals(profiles.index) and set(clusters.cluster_no) == {
        1,
        2,
        3,
    }
    assert compute_inertia(
        ["watchlist_id", clusters.cluster_no]
    ) <= 0.5 * compute_inertia("watchlist_id")
    reordered = blocs.cluster_regions(history.repartition(7), 3)
    assert to_pandas(reordered).set_index(keys).sort_index().equals(clusters)


def test_clustering_recovers_synthetic_clusters(spark):
    cluster_rows = [
        (1, None, f"{base}/{n}", base + n % 3)
        for base in (10, 50, 90)
        for n in range(20)
    ]
    edge_case_rows = [
        (2, None, "a", None),
        (2, None, "b", 0),
        (2, None, "b", 0),
        (2, None, None, 7),
    ]
    history = make_dataframe(spark, "region_history", cluster_rows + edge_case_rows)
    result = blocs.cluster_regions(history, 3)
    base = left("geocode", lit(2))
    assert collect_row_multiset(
        result, "watchlist_id", base, "stored_rows", "cluster_no"
    ) == {
        (1, "10", 1, 1): 20,
        (1, "50", 1, 2): 20,
        (1, "90", 1, 3): 20,
        (2, "a", 1, 1): 1,
        (2, "b", 2, 1): 1,
    }


def test_clustering_is_consistent_across_watchlist_sizes(spark):
    profiles = np.random.default_rng(0).integers(0, 100, (60, 3)).tolist()
    rows = [
        (num_copies, None, f"{profile_index}/{copy_index}", *profile)
        for profile_index, profile in enumerate(profiles)
        for num_copies in (1, 400)
        for copy_index in range(num_copies)
    ]
    result = blocs.cluster_regions(make_dataframe(spark, "region_history", rows), 3)
    assert len(
        collect_row_multiset(result, substring_index("geocode", "/", 1), "cluster_no")
    ) == len(profiles)


def test_scored_pairs_scale_near_linearly_with_series_count(spark, monkeypatch):
    pair_count = spark.sparkContext.accumulator(0)
    best_matches = kernels.best_matches

    def best_matches_spy(queries, candidates, *args):
        pair_count.add(len(queries) * len(candidates))
        return best_matches(queries, candidates, *args)

    def count_scored_pairs(num_series):
        points = np.random.default_rng(0).normal(size=(num_series, 5))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        pair_count.value, rows = 0, [
            (n, 1, point) for n, point in enumerate(points.tolist())
        ]
        similarity.find_nearest_series(make_dataframe(spark, VECTOR_SCHEMA, rows), 5)
        return pair_count.value

    monkeypatch.setattr(kernels, "best_matches", best_matches_spy)
    assert count_scored_pairs(20_000) < 16 * count_scored_pairs(2_000)


def measure_recall_on_random_vectors(spark, num_series, dimensions):
    points = np.random.default_rng(0).normal(size=(num_series, dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    exact_correlations = points @ points.T
    np.fill_diagonal(exact_correlations, -1)
    rows = [(n, 1, point) for n, point in enumerate(points.tolist())]
    neighbours = to_pandas(
        similarity.find_nearest_series(make_dataframe(spark, VECTOR_SCHEMA, rows), 5)
    )
    correlations = neighbours.pivot(index="watchlist_id", columns="rank_no")[
        "correlation"
    ]
    return np.isclose(correlations, -np.sort(-exact_correlations)[:, :5]).mean()


def test_shuffle_volume_is_bounded_for_high_dimensional_vectors(spark, monkeypatch):
    shuffled_row_count = spark.sparkContext.accumulator(0)
    best_matches = kernels.best_matches

    def best_matches_spy(queries, candidates, *args):
        if "cell" in queries.column_names:
            shuffled_row_count.add(len(queries) + len(candidates))
        return best_matches(queries, candidates, *args)

    monkeypatch.setattr(kernels, "best_matches", best_matches_spy)
    assert measure_recall_on_random_vectors(spark, 4_000, 40) >= 0.95
    assert 0 < shuffled_row_count.value < 40 * 4_000


def test_neighbour_search_maintains_recall_with_multiple_pivot_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TOP_LEVEL_SERIES", 32)
    monkeypatch.setattr(similarity, "BRANCHING", 2)
    # Remove CELL_GROWTH so low recall fails the test instead of falling back to larger cells.
    monkeypatch.delattr(similarity, "CELL_GROWTH")
    assert measure_recall_on_random_vectors(spark, 4_000, 5) >= 0.95


def test_similar_series_are_close_to_brute_force(spark, sample_dir):
    values = load_stored_series(sample_dir).loc["2023-06-01":"2023-08-20"]
    values = values.loc[:, (values.count() >= 60) & (values.nunique() > 1)]
    exact_correlations = values.fillna(values.mean()).corr()

    rows = stored.similar_series(spark, sample_dir).collect()

    expected_ranks = [
        (*key, rank) for key in exact_correlations for rank in range(1, 6)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_ranks)
    num_within_tolerance = 0
    for row in rows:
        candidates = exact_correlations[row.watchlist_id, row.slot].drop(
            row.watchlist_id, level=0
        )
        expected_correlation = candidates[row.other_watchlist_id, row.other_slot]
        assert row.correlation == pytest.approx(expected_correlation, abs=1e-9)
        num_within_tolerance += (
            row.correlation >= candidates.nlargest(5).iloc[row.rank_no - 1] - 0.05
        )
    assert num_within_tolerance >= 0.95 * len(rows)


def test_neighbour_search_matches_brute_force_with_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(90, 4))
    points[:30] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_dataframe(
        spark, VECTOR_SCHEMA, [(n, 1, list(point)) for n, point in enumerate(points)]
    )
    exact_correlations = points @ points.T
    np.fill_diagonal(exact_correlations, -1)

    neighbours = similarity.find_nearest_series(vectors, 3, recall=1.0, block_rows=16)

    correlations = to_pandas(neighbours).pivot(index="watchlist_id", columns="rank_no")[
        "correlation"
    ]
    assert correlations.to_numpy() == pytest.approx(
        -np.sort(-exact_correlations)[:, :3]
    )


def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, slot, [1.0, 0.0]) for slot in range(1, 8)]
    rows += [(2, 1, [-1.0, 0.0]), (2, 2, [0.0, 1.0])]
    neighbours = similarity.find_nearest_series(
        make_dataframe(spark, VECTOR_SCHEMA, rows), 5
    )
    assert collect_row_multiset(neighbours, "watchlist_id", "other_watchlist_id") == {
        (1, 2): 7 * 2,
        (2, 1): 2 * 5,
    }


def make_series_with_anomalies():
    """Build noisy series with weekly seasonality: one flat, one with two spikes, one that triples on day 150."""
    days = pd.date_range(START, periods=280)
    noise = np.random.default_rng(0).uniform(0.95, 1.05, (280, 3))
    ground_truth = pd.DataFrame(
        noise * np.resize([9, 10, 11, 10, 9, 8, 8], 280)[:, None], days, [1, 2, 3]
    )
    ground_truth.iloc[[140, 210], 1] *= 5
    ground_truth.iloc[150:, 2] *= 3
    return ground_truth


def simulate_daily_run_history(ground_truth, months=0, days=0):
    history = ground_truth.copy()
    for as_of in ground_truth.index:
        window = ground_truth.loc[
            as_of - pd.DateOffset(months=months, days=days) : as_of
        ]
        history.loc[window.index] = 100 * window / window.max()
    return history


def make_history_df(spark, tables):
    rows = []
    for watchlist_id, table in tables.items():
        rows += make_history_rows(
            watchlist_id, START, *(table + 0.5).astype(int).T.to_numpy().tolist()
        )
    rows_with_gaps = [row for index, row in enumerate(rows) if index % 47 != 5]
    return make_dataframe(spark, "date_history", rows_with_gaps)


def test_rescaling_recovers_series_distorted_by_daily_runs(spark):
    ground_truth = make_series_with_anomalies()
    scaled = 100 * ground_truth / ground_truth.max()
    tables = {
        0: scaled,
        1: simulate_daily_run_history(ground_truth, 1),
        3: simulate_daily_run_history(ground_truth, 3),
    }

    result = to_pandas(levels.rescale_history(make_history_df(spark, tables)))

    assert (result.window_months.fillna(0) == result.watchlist_id).all()
    days = pd.to_datetime(result.score_day)
    result["truth"] = [scaled.at[day, slot] for day, slot in zip(days, result.slot)]
    for (months, slot), rows in result.groupby(["watchlist_id", "slot"]):
        assert mean_absolute_error(rows.rescaled, rows.truth) < 4
        assert (
            months == 0 or slot == 1 or mean_absolute_error(rows.score, rows.truth) > 10
        )


def test_thirty_day_window_causes_no_false_change_point_before_spike(spark):
    history = make_history_df(
        spark, {1: simulate_daily_run_history(make_series_with_anomalies(), days=30)}
    )
    changes = levels.detect_change_points(levels.rescale_history(history))
    assert collect_row_multiset(changes, "slot", "change_day") == {
        (3, START + timedelta(150)): 1
    }


def test_rescaling_preserves_value_count_and_scales_peak_to_100(spark, odd_dir):
    values = load_stored_series(odd_dir)
    result = to_pandas(stored.history_rescale(spark, odd_dir))
    assert len(result) == values.count().sum() and result.rescaled.between(0, 100).all()
    peaks = result.groupby(["watchlist_id", "slot"])[["score", "rescaled"]].max()
    assert (peaks.rescaled == np.where(peaks.score > 0, 100, 0)).all()


def test_change_point_detection_finds_level_shifts_and_ignores_spikes(spark):
    ground_truth = make_series_with_anomalies()
    reversed_series = (100 * ground_truth / ground_truth.max()).iloc[::-1]
    history = make_history_df(
        spark, {0: reversed_series, 1: simulate_daily_run_history(ground_truth, 1)}
    )

    changes = levels.detect_change_points(levels.rescale_history(history))

    assert sorted(
        collect_row_multiset(changes, "watchlist_id", "slot", "change_day", "direction")
    ) == [
        (0, 3, START + timedelta(130), "down"),
        (1, 3, START + timedelta(150), "up"),
    ]

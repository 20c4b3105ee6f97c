"""Reports and models over the stored history tables.

Jobs read the history loaded into ``namespace`` if one is given, otherwise the data folder's.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import history, patterns
from searchtide.layouts import BY_REGION
from searchtide.models import blocs, levels, similarity, smoothing
from searchtide.plans.defaults import HISTORY_END, HISTORY_START, resolve_history
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table

# Days of each month that are held out to measure gap-filling error.
HOLDOUT_DAYS = (7, 17, 27)


def comparison_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Build the comparison chart data: groups of three keywords over three months."""
    tables = resolve_history(namespace, spark, data_dir), read_table(
        spark, data_dir, "watchlists"
    )
    return history.build_comparison_groups(*tables, history_end)


def rolling_interest(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Compute each stored series' 7-day rolling average and week-over-week change."""
    return patterns.compute_rolling_interest(
        resolve_history(namespace, spark, data_dir)
    )


def interest_spikes(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Detect the days on which a stored series spikes far above its baseline."""
    return patterns.detect_interest_spikes(resolve_history(namespace, spark, data_dir))


def weekday_seasonality(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Compute each stored series' detrended day-of-week seasonality."""
    return patterns.compute_weekday_seasonality(
        resolve_history(namespace, spark, data_dir)
    )


def keyword_lead_lag(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Compute same-day and lagged correlations between each watchlist's keywords."""
    return patterns.compute_lagged_correlations(
        resolve_history(namespace, spark, data_dir)
    )


def region_month_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    count: int = 3,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Find the regions with the largest month-over-month score change for each keyword."""
    region_history = resolve_history(namespace, spark, data_dir, BY_REGION)
    return history.get_top_monthly_region_changes(region_history, history_end, count)


def region_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Cluster each watchlist's regions by their keyword interest profiles."""
    return blocs.cluster_regions(
        resolve_history(namespace, spark, data_dir, BY_REGION), count
    )


def similar_series(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2023, 6, 1),
    last_day: date = HISTORY_END,
    min_values: int = 60,
    count: int = 5,
    tolerance: float = 0.03,
    namespace: Namespace | None = None,
) -> DataFrame:
    """For each stored series, find the most correlated series in other watchlists.

    The search is approximate: a true nearest neighbour may be replaced by one whose correlation
    is up to ``tolerance`` lower.
    """
    date_history = resolve_history(namespace, spark, data_dir)
    vectors = similarity.build_unit_vectors(
        date_history, first_day, last_day, min_values
    )
    return similarity.find_nearest_series(vectors, count, tolerance=tolerance)


def interest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HISTORY_END - timedelta(weeks=2),
    namespace: Namespace | None = None,
) -> DataFrame:
    """Forecast each stored series two weeks past ``cutoff``, alongside the actual scores."""
    return smoothing.forecast_interest(
        resolve_history(namespace, spark, data_dir), cutoff
    )


def history_gap_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Impute missing scores within each stored series and evaluate on holdout days."""
    date_history = resolve_history(namespace, spark, data_dir)
    return smoothing.fill_gaps(date_history, first_day, last_day, HOLDOUT_DAYS)


def history_rescale(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Rescale daily scores, normalised to different window peaks, to one scale per series."""
    return levels.rescale_history(resolve_history(namespace, spark, data_dir))


def trend_change_points(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Detect sustained level shifts in interest, as opposed to transient spikes.

    History is rescaled first; otherwise every spike would look like a drop and a recovery. In
    history written by daily runs, only upward shifts are reliable: each day is scaled to the peak
    of the following days, which hides sustained drops. Use ``stitched_series`` to see those.
    """
    return levels.detect_change_points(
        history_rescale(spark, data_dir, namespace=namespace)
    )

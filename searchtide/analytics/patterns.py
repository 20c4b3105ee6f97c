"""Patterns in stored daily series. Windows span calendar days, and missing days are skipped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    inline,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    weekday,
)

from searchtide.functions.scores import SCORE_COLUMNS, median_of_sorted
from searchtide.operators import series
from searchtide.operators.columns import evaluate_once
from searchtide.operators.series import SERIES_KEYS, day_range_window, get_series_values
from searchtide.operators.skew import repartition_by_keys


def compute_rolling_interest(history: DataFrame) -> DataFrame:
    """Return each score with its trailing 7-day mean and week-over-week change."""
    week_window = day_range_window(-6, 0)
    previous_week_score = F.max("score").over(day_range_window(-7, -7))
    return get_series_values(history).withColumns(
        {
            "week_mean": avg("score").over(week_window),
            "week_days": count("score").over(week_window).cast("int"),
            "week_change": col("score").cast("int") - previous_week_score,
        }
    )


def detect_interest_spikes(
    history: DataFrame,
    baseline_days: int = 28,
    min_ratio: float = 3,
    min_increase: float = 20,
) -> DataFrame:
    """Find spikes above the trailing median. At least half of the baseline days must have data."""
    score = col("score")
    baseline = col("baseline")
    baseline_scores = collect_list("score").over(day_range_window(-baseline_days, -1))
    values = get_series_values(history).withColumn("earlier", baseline_scores)
    return (
        evaluate_once(values, ordered=sort_array("earlier"))
        .filter(size("ordered") * 2 >= baseline_days)
        .withColumn("baseline", median_of_sorted(col("ordered")))
        .filter((score >= baseline * min_ratio) & (score >= baseline + min_increase))
        .drop("earlier", "ordered")
    )


def compute_weekday_seasonality(history: DataFrame) -> DataFrame:
    """Average the ratio of score to centered 7-day mean per series and weekday (full windows only)."""
    week_window = day_range_window(-3, 3)
    return (
        get_series_values(history)
        .withColumns(
            {
                "trend": avg("score").over(week_window),
                "days": count("score").over(week_window),
            }
        )
        .filter((col("days") == 7) & (col("trend") > 0))
        .groupBy(*SERIES_KEYS, (weekday("score_day") + 1).alias("weekday_no"))
        .agg(
            count("*").alias("day_count"),
            avg(col("score") / col("trend")).alias("seasonal_index"),
        )
    )


def compute_lagged_correlations(
    history: DataFrame, max_lag: int = 3, min_points: int = 14
) -> DataFrame:
    """Cross-correlate each pair of slots in a watchlist at lags of up to ``max_lag`` days.

    Each row has ten slots, so the number of pairs is fixed. Pairs are generated and aggregated
    within the watchlist's partition and are never shuffled.
    """
    watchlist_window = Window.partitionBy("watchlist_id").orderBy(series.day_number())
    lag_window = watchlist_window.rangeBetween(-max_lag, max_lag)
    scores = array(*SCORE_COLUMNS)
    day_scores = struct(col("score_day").alias("day_b"), scores.alias("scores_b"))
    lagged = (
        repartition_by_keys(series.get_daily_rows(history), "watchlist_id")
        .withColumn("nearby", collect_list(day_scores).over(lag_window))
        .select("watchlist_id", "score_day", *SCORE_COLUMNS, inline("nearby"))
    )
    pairs = (
        series.unpivot_scores(lagged)
        .select("*", posexplode("scores_b").alias("position", "score_b"))
        .filter((col("position") >= col("slot")) & col("score_b").isNotNull())
    )
    return (
        pairs.groupBy(
            "watchlist_id",
            col("slot").alias("slot_a"),
            (col("position") + 1).alias("slot_b"),
            datediff("day_b", "score_day").alias("lag_days"),
        )
        .agg(
            count("*").alias("points"),
            _integer_pearson_correlation(col("score"), col("score_b")).alias(
                "correlation"
            ),
        )
        .filter(col("points") >= min_points)
    )


def _integer_pearson_correlation(left: Column, right: Column) -> Column:
    """Compute Pearson correlation from exact integer sums (cheaper per row than running moments)."""

    def co_moment(x: Column, y: Column) -> Column:
        scaled_product_sum = F.sum(x.cast("int") * y).cast("decimal(19,0)") * count("*")
        return (scaled_product_sum - F.sum(x).cast("decimal(19,0)") * F.sum(y)).cast(
            "double"
        )

    variance_product = co_moment(left, left) * co_moment(right, right)
    return try_divide(co_moment(left, right), sqrt(variance_product))

"""Forecasting and gap filling for stored time series.

Both models multiply a local level by the series' weekday seasonality. Each holds out some known
days and returns their values as ``actual``, so that its error can be measured from its output.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    day,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from searchtide.functions import dates
from searchtide.functions.scores import clamp_score
from searchtide.operators import series
from searchtide.operators.series import SERIES_KEYS

LEVEL_HALF_LIFE_DAYS = 4

# Prior variance of the weekday factors around 1, and the lower bound for a factor.
WEEKDAY_PRIOR_VARIANCE = 0.02
MIN_WEEKDAY_FACTOR = 0.05

# The weights of the nearest values on either side of a gap.
NEIGHBOUR_WEIGHTS = (1.0, 0.3, 0.1)


def forecast_interest(
    history: DataFrame, cutoff: date, horizon_days: int = 14, min_observations: int = 28
) -> DataFrame:
    """Forecast the days after ``cutoff`` from the exponentially weighted level up to that date.

    ``last_known`` is the naive baseline forecast to compare the model against.
    """
    start = cutoff + timedelta(1)
    end = cutoff + timedelta(horizon_days)
    age_days = datediff(
        F.max("score_day").over(Window.partitionBy(*SERIES_KEYS)), "score_day"
    )
    weight = col("weight")
    models = (
        _with_weekday_pattern(
            series.get_series_values(series.filter_history_until(history, cutoff))
        )
        .withColumn("weight", F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("values"),
            (F.sum(weight * col("score")) / F.sum(weight * _weekday_factor())).alias(
                "level"
            ),
            any_value("pattern").alias("pattern"),
            max_by("score", "score_day").alias("last_known"),
        )
        .filter(col("values") >= min_observations)
    )
    forecasts = models.withColumn(
        "score_day", dates.explode_days(start, end)
    ).withColumn("forecast", clamp_score(col("level") * _weekday_factor()))
    return _with_actual(
        forecasts, series.filter_history_between(history, start, end)
    ).select(*SERIES_KEYS, "score_day", "forecast", "actual", "last_known")


def fill_gaps(
    history: DataFrame, start: date, end: date, holdout_days: Sequence[int] = ()
) -> DataFrame:
    """Estimate the missing days from ``start`` to ``end`` that lie between two values of a series.

    The level is linearly interpolated between the values before and after a gap. Values on
    the ``holdout_days`` of each month are treated as missing, to evaluate the estimates.
    """
    is_holdout = day("score_day").isin(list(holdout_days))
    valid_history = series.filter_valid_dates(history)
    window_spec = series.series_window()
    gaps = (
        _with_weekday_pattern(
            series.get_series_values(valid_history.filter(~is_holdout))
        )
        .withColumn("level", col("score") / _weekday_factor())
        .select(
            *SERIES_KEYS,
            "pattern",
            col("score_day").alias("day_before"),
            lead("score_day").over(window_spec).alias("day_after"),
            _weighted_neighbour_level(range(0, -len(NEIGHBOUR_WEIGHTS), -1)).alias(
                "level_before"
            ),
            _weighted_neighbour_level(range(1, len(NEIGHBOUR_WEIGHTS) + 1)).alias(
                "level_after"
            ),
        )
        .filter(datediff("day_after", "day_before") > 1)
    )
    missing_days = dates.explode_days(
        greatest(date_add("day_before", 1), lit(start)),
        least(date_sub("day_after", 1), lit(end)),
    )
    gap_fraction = datediff("score_day", "day_before") / datediff(
        "day_after", "day_before"
    )
    level = col("level_before") * (1 - gap_fraction) + col("level_after") * gap_fraction
    estimates = gaps.withColumn("score_day", missing_days).select(
        *SERIES_KEYS,
        "score_day",
        clamp_score(level * _weekday_factor()).alias("estimate"),
    )
    return _with_actual(estimates, valid_history.filter(is_holdout))


def _with_weekday_pattern(observations: DataFrame) -> DataFrame:
    """Add ``pattern``: for Monday to Sunday, the mean ratio of a value to its centred 7-day mean.

    Factors are shrunk towards 1, more strongly for noisier series and fewer observations.
    """
    full_window = Window.partitionBy(*SERIES_KEYS)
    ratio = col("ratio")
    score = greatest("score", lit(0))
    weekday_ratios = [
        when(F.weekday("score_day") == weekday, ratio) for weekday in range(7)
    ]
    ratio_stats = observations.withColumn(
        "ratio", try_divide(score, avg(score).over(series.day_range_window(-3, 3)))
    ).select(
        *observations.columns,
        array(*(F.sum(column).over(full_window) for column in weekday_ratios)).alias(
            "sums"
        ),
        array(*(count(column).over(full_window) for column in weekday_ratios)).alias(
            "counts"
        ),
        F.sum(ratio * ratio).over(full_window).alias("squares"),
    )
    weekday_stats = [
        (col("sums")[weekday], col("counts")[weekday]) for weekday in range(7)
    ]
    explained = sum(
        zeroifnull(try_divide(total * total, n)) for total, n in weekday_stats
    )
    residual_variance = try_divide(
        col("squares") - explained, sum(n for _, n in weekday_stats)
    )
    prior_days = col("prior_days")
    factors = [
        coalesce(try_divide(total + prior_days, n + prior_days), lit(1.0))
        for total, n in weekday_stats
    ]
    pattern = array(*(greatest(factor, lit(MIN_WEEKDAY_FACTOR)) for factor in factors))
    return ratio_stats.withColumn(
        "prior_days", residual_variance / WEEKDAY_PRIOR_VARIANCE
    ).select(*observations.columns, pattern.alias("pattern"))


def _weekday_factor() -> Column:
    return get("pattern", F.weekday("score_day"))


def _weighted_neighbour_level(offsets: Sequence[int]) -> Column:
    """Return the weighted mean of the levels at the given row offsets, ordered nearest first."""
    levels = [lead("level", offset).over(series.series_window()) for offset in offsets]
    pairs = list(zip(levels, NEIGHBOUR_WEIGHTS))
    weighted_sum = sum(coalesce(level * weight, lit(0.0)) for level, weight in pairs)
    total_weight = sum(
        level.isNotNull().cast("int") * weight for level, weight in pairs
    )
    return try_divide(weighted_sum, total_weight)


def _with_actual(estimates: DataFrame, holdout: DataFrame) -> DataFrame:
    actual = series.unpivot_scores(series.get_daily_rows(holdout)).withColumnRenamed(
        "score", "actual"
    )
    return estimates.join(actual, [*SERIES_KEYS, "score_day"], "left")

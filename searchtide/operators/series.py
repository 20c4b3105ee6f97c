"""Read stored history as time series.

A *series* is one slot of one watchlist. Its daily value is the maximum score stored for that
day; rows with an invalid date are ignored. After this aggregation a watchlist has at most one
row per calendar day, however many were stored, so its window partition is always small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, lit, posexplode, unix_date

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS, max_score_aggregates
from searchtide.operators.skew import repartition_by_keys

SERIES_KEYS = ["watchlist_id", "slot"]


def filter_valid_dates(history: DataFrame) -> DataFrame:
    """Parse ``score_date`` into ``score_day`` and drop the rows without a valid date."""
    parsed = history.withColumn("score_day", dates.parse_iso_date(col("score_date")))
    return parsed.filter(col("score_day").isNotNull())


def filter_history_until(history: DataFrame, end: dates.Day) -> DataFrame:
    """Keep history through ``end``. ISO dates sort as strings, which allows predicate pushdown."""
    return history.filter(col("score_date") <= dates.format_iso_date(lit(end)))


def filter_history_between(
    history: DataFrame, start: dates.Day, end: dates.Day
) -> DataFrame:
    """Keep history from ``start`` to ``end``, inclusive."""
    return filter_history_until(history, end).filter(
        col("score_date") >= dates.format_iso_date(lit(start))
    )


def get_daily_rows(history: DataFrame) -> DataFrame:
    """Return one wide row of maximum scores per watchlist and ``score_day``."""
    return (
        filter_valid_dates(history)
        .groupBy("watchlist_id", "score_day")
        .agg(*max_score_aggregates())
    )


def unpivot_scores(wide_scores: DataFrame) -> DataFrame:
    """Unpivot the score columns into rows of ``slot`` and ``score``, dropping null scores."""
    id_cols = [name for name in wide_scores.columns if name not in SCORE_COLUMNS]
    return (
        wide_scores.select(
            *id_cols, posexplode(array(*SCORE_COLUMNS)).alias("slot", "score")
        )
        .withColumn("slot", col("slot") + 1)
        .filter(col("score").isNotNull())
    )


def get_series_values(history: DataFrame) -> DataFrame:
    """Return one row per series and scored day, partitioned so series windows need no shuffle."""
    wide_scores = repartition_by_keys(get_daily_rows(history), "watchlist_id")
    return unpivot_scores(wide_scores).select(*SERIES_KEYS, "score_day", "score")


def day_number() -> Column:
    """Return ``score_day`` as days since the Unix epoch."""
    return unix_date("score_day")


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(day_number())


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a series window bounded by offsets in calendar days from the current row."""
    return series_window().rangeBetween(start_offset, end_offset)

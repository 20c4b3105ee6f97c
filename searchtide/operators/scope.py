"""Scope filters, deduplication and counts for the search log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    lit,
    struct,
    when,
)

from searchtide.functions import dates
from searchtide.operators.skew import join_lookup


def filter_keywords(df: DataFrame, keywords: Sequence[str] | DataFrame) -> DataFrame:
    """Keep the rows with an exact keyword match in a list or a DataFrame's ``keyword`` column."""
    if isinstance(keywords, DataFrame):
        return join_lookup(df, keywords, ["keyword"], "left_semi")
    return df.filter(col("keyword").isin(list(keywords)))


def filter_scope(
    df: DataFrame, geo: str | None = None, category: int | None = None
) -> DataFrame:
    """Filter by country and category; ``None`` matches any value."""
    if geo is not None:
        df = df.filter(col("geo") == geo)
    if category is not None:
        df = df.filter(col("category") == category)
    return df


def filter_range(searches: DataFrame, start: dates.Day, end: dates.Day) -> DataFrame:
    """Keep the searches made from ``start`` to ``end``, inclusive.

    The predicates compare ``ts`` directly so that they are pushed down to the scan. A landed log,
    which is partitioned by ``search_day``, also gets partition pruning.
    """
    if isinstance(start, date) and isinstance(end, date):
        dates.validate_date_range(start, end)
    if "search_day" in searches.columns:
        searches = searches.filter(col("search_day").between(start, end))
    end_exclusive = date_add(lit(end), 1)
    ts = col("ts")
    return searches.filter(
        (ts >= dates.day_start(start)) & (ts < dates.day_start(end_exclusive))
    )


def filter_trailing(searches: DataFrame, timeframe: str, as_of: date) -> DataFrame:
    """Keep the searches in a relative timeframe, such as ``today 3-m``, that ends on ``as_of``."""
    if timeframe not in (dates.ONE_MONTH, dates.THREE_MONTHS):
        raise ValueError(f"unknown timeframe {timeframe!r}")
    months = dates.timeframe_months(lit(timeframe))
    return filter_range(searches, *dates.trailing_window_bounds(as_of, months))


def search_day() -> Column:
    """Return the date on which a search was made."""
    return dates.to_day("ts").alias("search_day")


def is_past_refresh_window() -> Column:
    """Return whether a search arrived too late for the one-month refresh window."""
    return dates.to_day("ts") < dates.subtract_months(dates.to_day("received_at"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def deduplicate_searches(searches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per search, with ``search_id`` and the given columns.

    Duplicates of a search are identical, so ``distinct`` over the projected columns removes them,
    and does so map-side for heavily duplicated searches. A landed log is already deduplicated
    and is not shuffled.
    """
    projected = searches.select("search_id", *columns)
    return projected if "copies_dropped" in searches.columns else projected.distinct()


def count_searches(searches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the distinct searches per group as ``search_count``."""
    deduplicated = deduplicate_searches(searches, *group_cols).drop("search_id")
    return deduplicated.groupBy(*deduplicated.columns).agg(
        count("*").alias("search_count")
    )


def sum_counts(
    counts: DataFrame, *group_cols: Column | str, alias: str = "search_count"
) -> DataFrame:
    """Sum ``search_count`` to the coarser grain of ``group_cols``."""
    return counts.groupBy(*group_cols).agg(F.sum("search_count").alias(alias))


def explode_with_wildcard(column: str) -> Column:
    """Explode ``column`` into its matching scope values: its own value and the null wildcard."""
    value = col(column)
    return explode(
        when(value.isNull(), array(value)).otherwise(array(value, lit(None)))
    )


def expand_to_scopes(counts: DataFrame) -> DataFrame:
    """Repeat each row for every scope that matches its geo and category (at most four).

    This turns an "equal or wildcard" condition into an equi-join on the ``scope`` struct,
    whose null fields compare as equal.
    """
    return (
        counts.withColumn("geo", explode_with_wildcard("geo"))
        .withColumn("category", explode_with_wildcard("category"))
        .withColumn("scope", struct("geo", "category"))
        .drop("geo", "category")
    )

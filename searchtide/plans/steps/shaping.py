"""Standalone filter, join, scoring and reshaping steps that write no output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics.history import CHART_GROUPS
from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMN_BY_SLOT
from searchtide.layouts import BY_DATE, BY_REGION
from searchtide.operators import (
    alignment,
    columns,
    conformance,
    regional,
    scope,
    scoring,
    upsert,
)
from searchtide.operators.watchlists import get_tracked_keywords
from searchtide.plans.defaults import CATEGORY, FIRST_RUN, GEO, LAST_RUN, RUN_DATE
from searchtide.session import checkpoint_frame
from searchtide.sources.inputs import read_table, read_tables


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the search log to keywords that appear on any watchlist."""
    searches, watchlists = read_tables(spark, data_dir, "searches", "watchlists")
    return scope.filter_keywords(searches, get_tracked_keywords(watchlists))


def filter_scope(
    spark: SparkSession,
    data_dir: str,
    *,
    geo: str | None = GEO,
    category: int | None = CATEGORY,
) -> DataFrame:
    """Filter the search log by country and category."""
    return scope.filter_scope(read_table(spark, data_dir, "searches"), geo, category)


def filter_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_RUN,
    last_day: date = LAST_RUN,
) -> DataFrame:
    """Filter the search log to an absolute date range."""
    return scope.filter_range(
        read_table(spark, data_dir, "searches"), first_day, last_day
    )


def filter_trailing(
    spark: SparkSession,
    data_dir: str,
    *,
    timeframe: str = dates.THREE_MONTHS,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Filter the search log to a trailing window that ends on the run date."""
    return scope.filter_trailing(
        read_table(spark, data_dir, "searches"), timeframe, as_of
    )


def scale_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each category's daily share of all searches to that category's peak."""
    searches = scope.filter_not_null(read_table(spark, data_dir, "searches"), "ts")
    counts = checkpoint_frame(
        scope.count_searches(searches, scope.search_day(), "category")
    )
    return scoring.scale_to_peak(
        scoring.with_share(counts, ["search_day"]), ["category"]
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the partial-day flag from the fetched series, keeping the partial rows."""
    return columns.drop_columns(
        read_table(spark, data_dir, "series_extracts"), "is_partial"
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three series of the first comparison chart from the by-date history."""
    series = [SCORE_COLUMN_BY_SLOT[slot] for slot in CHART_GROUPS[0]]
    return columns.select_series(
        read_table(spark, data_dir, "date_history"), BY_DATE.keys, series
    )


def stamp_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run month to the fetched regional breakdowns."""
    return columns.stamp_period(read_table(spark, data_dir, "region_extracts"))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the by-region batch columns to match the hand-off CSV header."""
    mapping = {name: BY_REGION.csv_names.get(name, name) for name in BY_REGION.columns}
    return columns.map_columns(read_table(spark, data_dir, "region_batches"), mapping)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the by-date batches to their storage types, flagging invalid rows with a reason."""
    return conformance.conform_types(
        read_table(spark, data_dir, "date_batches"), BY_DATE
    )


def align_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's fetched series on date."""
    return alignment.align_by_date(
        *read_tables(spark, data_dir, "series_extracts", "watchlists")
    )


def align_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's fetched breakdowns on region name."""
    return alignment.align_by_region(
        *read_tables(spark, data_dir, "region_extracts", "watchlists")
    )


def complete_regions(
    spark: SparkSession, data_dir: str, *, include_low_volume: bool = False
) -> DataFrame:
    """Add official codes to the fetched breakdowns, optionally including low-volume regions."""
    tables = read_tables(spark, data_dir, "region_extracts", "watchlists", "places")
    return regional.complete_regions(*tables, include_low_volume)


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-date history rows whose key is not in any incoming batch."""
    history, batches = read_tables(spark, data_dir, "date_history", "date_batches")
    return upsert.delete_matching(history, batches, BY_DATE.keys)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid batch rows to the by-date history without replacing existing rows."""
    history, batches = read_tables(spark, data_dir, "date_history", "date_batches")
    return upsert.append_rows(history, conformance.select_valid_rows(batches, BY_DATE))

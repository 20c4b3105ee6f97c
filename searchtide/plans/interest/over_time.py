"""Interest over time, scored from the raw log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import leaders, volume
from searchtide.operators import daily
from searchtide.operators.scope import filter_scope
from searchtide.plans.defaults import CATEGORY, GEO, RUN_DATE
from searchtide.sources.inputs import read_table, read_tables


def daily_interest(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score each watchlist's keywords in wide format for every day of its timeframe."""
    return daily.daily_interest(
        *read_tables(spark, data_dir, "searches", "watchlists"), as_of
    )


def interest_over_time(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, months: int = 3
) -> DataFrame:
    """Score each keyword by day in long format, zero-filled, with the partial day flagged."""
    tables = read_tables(spark, data_dir, "searches", "watchlists")
    return daily.interest_over_time(*tables, as_of, months)


def common_scale_interest(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score a watchlist's keywords on a common scale, with each one's share of total interest."""
    tables = read_tables(spark, data_dir, "searches", "watchlists")
    return daily.common_scale_interest(*tables, as_of)


def local_day_interest(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score each keyword by day, using the watchlist's time zone for day boundaries."""
    return daily.local_day_interest(
        *read_tables(spark, data_dir, "searches", "watchlists"), as_of
    )


def interest_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    geo: str | None = GEO,
    category: int | None = CATEGORY
) -> DataFrame:
    """Score tracked keywords by hour, week and month."""
    searches, watchlists = read_tables(spark, data_dir, "searches", "watchlists")
    return volume.compute_interest_by_period(
        filter_scope(searches, geo, category), watchlists
    )


def all_keyword_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every keyword in the log, tracked or not, per country and day."""
    return volume.compute_all_keyword_interest(read_table(spark, data_dir, "searches"))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each watchlist's timeline into periods in which one keyword was the most searched."""
    return leaders.get_leader_periods(
        *read_tables(spark, data_dir, "searches", "watchlists")
    )

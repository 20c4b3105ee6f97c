"""Interest by location, scored from the raw log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import leaders
from searchtide.functions import dates
from searchtide.operators import regional
from searchtide.operators.scope import filter_scope, filter_trailing
from searchtide.plans.defaults import CATEGORY, GEO, RUN_DATE
from searchtide.sources.inputs import read_tables

_INPUT_TABLES = ("searches", "watchlists", "places")


def regional_interest(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score each watchlist's keywords by region in wide format, including low-volume regions."""
    return regional.regional_interest(
        *read_tables(spark, data_dir, *_INPUT_TABLES), [as_of]
    )


def interest_by_region(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Score each keyword in long format for the regions in which it was searched."""
    return regional.interest_by_region(
        *read_tables(spark, data_dir, *_INPUT_TABLES), [as_of]
    )


def interest_by_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    geo: str | None = GEO,
    category: int | None = CATEGORY,
) -> DataFrame:
    """Score tracked keywords by city, region and area over the trailing month."""
    searches, watchlists, places = read_tables(spark, data_dir, *_INPUT_TABLES)
    month_searches = filter_trailing(
        filter_scope(searches, geo, category), dates.ONE_MONTH, as_of
    )
    return regional.interest_by_resolution(month_searches, watchlists, places)


def region_week_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly regional interest in tracked keywords, relative to the whole country."""
    return regional.region_week_interest(*read_tables(spark, data_dir, *_INPUT_TABLES))


def region_leaders(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each watchlist's most searched keyword and runner-up in each region."""
    return leaders.get_region_leaders(
        *read_tables(spark, data_dir, *_INPUT_TABLES), as_of
    )

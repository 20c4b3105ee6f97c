"""Jobs that derive windows, requests, column names and in-scope searches from watchlists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions import dates
from searchtide.operators import scope, watchlists
from searchtide.plans.defaults import CATEGORY, GEO, LAST_RUN, LOG_START, RUN_DATE
from searchtide.sources.inputs import read_table


def request_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date = LOG_START,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Compute each run's window bounds, timeframe label and month label."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return watchlists.request_windows(watchlists_df, first_run, last_run)


def shared_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-keyword requests for a daily run, deduplicated across watchlists."""
    return watchlists.shared_requests(read_table(spark, data_dir, "watchlists"))


def stored_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert keywords to stored column names and detect name collisions within a watchlist."""
    return watchlists.stored_column_names(read_table(spark, data_dir, "watchlists"))


def scoped_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    geo: str | None = GEO,
    category: int | None = CATEGORY,
) -> DataFrame:
    """Filter the log to tracked keywords in one country and category over the trailing month."""
    in_scope = scope.filter_scope(
        read_table(spark, data_dir, "searches"), geo, category
    )
    month_searches = scope.filter_trailing(in_scope, dates.ONE_MONTH, as_of)
    tracked_keywords = watchlists.get_tracked_keywords(
        read_table(spark, data_dir, "watchlists")
    )
    tracked_searches = scope.filter_keywords(month_searches, tracked_keywords)
    return scope.deduplicate_searches(tracked_searches, "ts", "keyword", "geocode")

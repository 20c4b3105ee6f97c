"""Reports and models over the raw search log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import discovery, estimates, switching, volume
from searchtide.models import categories
from searchtide.plans.defaults import FIRST_RUN, LAST_RUN, RUN_DATE
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table, read_tables


def search_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly search and searcher counts from city to region, country and world."""
    return volume.compute_volume_rollup(
        *read_tables(spark, data_dir, "searches", "watchlists")
    )


def late_search_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches that a one-month refresh captures on time, captures late or misses."""
    return volume.compute_late_search_impact(read_table(spark, data_dir, "searches"))


def rising_searches(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, count: int = 25
) -> DataFrame:
    """Find each country's fastest-rising keywords of the month, as candidates for a watchlist."""
    return discovery.get_rising_keywords(
        read_table(spark, data_dir, "searches"), as_of, count
    )


def broad_match_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches containing a tracked keyword's tokens, ignoring order, case and accents."""
    return discovery.count_broad_matches(
        *read_tables(spark, data_dir, "searches", "watchlists")
    )


def missed_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants of tracked keywords that exact matching misses."""
    return discovery.find_untracked_spelling_variants(
        *read_tables(spark, data_dir, "searches", "watchlists")
    )


def related_searches(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the most frequent searches that immediately follow each tracked keyword."""
    tables = read_tables(spark, data_dir, "searches", "watchlists")
    return switching.get_related_searches(*tables, count)


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracked keywords into topics based on how searchers switch between them."""
    return switching.cluster_keywords_into_topics(
        *read_tables(spark, data_dir, "searches", "watchlists")
    )


def approx_searcher_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN
) -> DataFrame:
    """Estimate distinct searchers per tracked keyword over each run's trailing month."""
    tables = read_tables(spark, data_dir, "searches", "watchlists")
    return estimates.estimate_searcher_reach(*tables, first_run, last_run)


def approx_top_keywords(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find each country's frequent keywords, using ``min_share`` as the search share threshold."""
    return estimates.get_top_keywords(
        read_table(spark, data_dir, "searches"), min_share
    )


def sampled_weekly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    namespace: Namespace | None = None
) -> DataFrame:
    """Store a reusable sample of the log and estimate tracked keywords' weekly volume from it."""
    searches, watchlists = read_tables(spark, data_dir, "searches", "watchlists")
    namespace = namespace or Namespace.scratch(spark)
    sample = namespace.save(
        "search_sample", estimates.sample_searches(searches, one_in)
    )
    return estimates.estimate_weekly_volume(sample, watchlists, one_in)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate search arrival delay quantiles, to determine when a day's scores are reliable."""
    return estimates.estimate_arrival_delay_quantiles(
        read_table(spark, data_dir, "searches")
    )


def search_category_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = FIRST_RUN
) -> DataFrame:
    """Train a category classifier on earlier searches, to bring uncategorised ones into scope."""
    return categories.predict_categories(
        read_table(spark, data_dir, "searches"), cutoff
    )

"""Reports on each watchlist's most searched keyword. Ties are broken by slot order."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lag,
    lead,
    max_by,
    nullif,
    row_number,
)

from searchtide.functions import dates
from searchtide.functions.scores import SLOTS
from searchtide.operators import scope
from searchtide.operators.regional import filter_scope_regions
from searchtide.operators.scoring import fan_out_to_slots, compute_request_counts
from searchtide.operators.watchlists import nullify_untracked_keywords, get_used_slots


def get_region_leaders(
    searches: DataFrame, watchlists: DataFrame, places: DataFrame, as_of: date
) -> DataFrame:
    """Return each watchlist's leader and runner-up per region for the month up to ``as_of``."""
    recent_searches = scope.filter_not_null(
        scope.filter_trailing(searches, dates.ONE_MONTH, as_of), "geocode"
    )
    region_counts = _count_searches_per_request(
        recent_searches, watchlists, col("geocode"), "geocode"
    )
    slot_counts = fan_out_to_slots(
        filter_scope_regions(region_counts, places), _get_deduplicated_slots(watchlists)
    )
    region_window = Window.partitionBy("watchlist_id", "geocode")
    rank_window = region_window.orderBy(desc("search_count"), "slot")
    return (
        slot_counts.select(
            "watchlist_id",
            "geocode",
            col("keyword").alias("leader"),
            col("search_count").alias("leader_count"),
            lead("keyword").over(rank_window).alias("runner_up"),
            lead("search_count", default=0).over(rank_window).alias("runner_up_count"),
            F.sum("search_count").over(region_window).alias("listed_count"),
            row_number().over(rank_window).alias("rank_no"),
        )
        .filter(col("rank_no") == 1)
        .drop("rank_no")
    )


def get_leader_periods(searches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the periods in which one keyword led a watchlist, ignoring days without searches."""
    daily_counts = _count_searches_per_request(
        scope.filter_not_null(searches, "ts"), watchlists, dates.to_day("ts"), "day"
    )
    # Encode the count and the slot tie-breaker in one key to find the leader without a sort.
    rank_key = col("search_count") * len(SLOTS) - col("slot")
    watchlist_window = Window.partitionBy("watchlist_id").orderBy("day")
    previous_leader = lag("keyword").over(watchlist_window)
    return (
        fan_out_to_slots(daily_counts, _get_deduplicated_slots(watchlists))
        .groupBy("watchlist_id", "day")
        .agg(max_by("slot", rank_key).alias("slot"))
        .join(watchlists, "watchlist_id")
        .withColumn("keyword", get("keywords", col("slot") - 1))
        .withColumn("ousted", nullif(previous_leader, col("keyword")))
        .withColumn("spell", count("ousted").over(watchlist_window))
        .groupBy("watchlist_id", "spell", col("keyword").alias("leader"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("led_days"),
            F.max("ousted").alias("previous_leader"),
        )
        .select(
            "watchlist_id",
            "first_day",
            "last_day",
            "leader",
            "led_days",
            "previous_leader",
        )
    )


def _count_searches_per_request(
    searches: DataFrame, watchlists: DataFrame, bucket: Column, bucket_name: str
) -> DataFrame:
    """Count in-scope searches per request and bucket."""
    candidates = scope.filter_not_null(
        nullify_untracked_keywords(searches, watchlists), "keyword"
    )
    counts = scope.count_searches(
        candidates, "geo", "category", "keyword", bucket.alias(bucket_name)
    )
    return compute_request_counts(counts, get_used_slots(watchlists), [bucket_name])


def _get_deduplicated_slots(watchlists: DataFrame) -> DataFrame:
    return get_used_slots(watchlists).filter(~col("is_repeat"))

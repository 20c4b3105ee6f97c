"""Search volume by geography and time period across the whole log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    grouping,
    lit,
    when,
)

from searchtide.functions import dates
from searchtide.operators import scope
from searchtide.operators.scoring import scale_to_peak, with_share
from searchtide.operators.skew import join_lookup
from searchtide.operators.watchlists import (
    nullify_untracked_keywords,
    filter_tracked_keywords,
    get_tracked_keywords,
)
from searchtide.session import checkpoint_frame


def compute_all_keyword_interest(searches: DataFrame) -> DataFrame:
    """Compute every keyword's daily count and score per country, omitting days without searches."""
    day = dates.to_day("ts").alias("score_day")
    valid_searches = scope.filter_not_null(searches, "ts", "geo")
    counts = checkpoint_frame(
        scope.count_searches(valid_searches, "geo", "keyword", day)
    )
    shares = scope.filter_not_null(with_share(counts, ["geo", "score_day"]), "keyword")
    return scale_to_peak(shares, ["geo", "keyword"]).select(
        "geo", "keyword", "score_day", "search_count", "score"
    )


def compute_interest_by_period(searches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Score tracked keywords by hour, week and month from a single hourly aggregation."""
    hour = dates.hour_start("ts").alias("hour")
    grains = create_map(
        *(lit("hour"), col("hour")),
        *(lit("week"), dates.day_start(dates.week_start("hour"))),
        *(lit("month"), dates.day_start(dates.month_start("hour"))),
    )
    valid_searches = nullify_untracked_keywords(
        scope.filter_not_null(searches, "ts"), watchlists
    )
    periods = scope.count_searches(valid_searches, "keyword", hour).select(
        "keyword", "search_count", explode(grains).alias("grain", "period_start")
    )
    counts = checkpoint_frame(
        scope.sum_counts(periods, "grain", "period_start", "keyword")
    )
    shares = with_share(counts, ["grain", "period_start"])
    tracked_shares = filter_tracked_keywords(shares, watchlists)
    return scale_to_peak(tracked_shares, ["grain", "keyword"]).select(
        "grain", "period_start", "keyword", "search_count", "score"
    )


def compute_volume_rollup(searches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Roll up monthly searches, tracked searches and exact distinct searchers from city to world.

    The log is pre-aggregated by month, city and searcher before the grouping sets are expanded.
    """
    month = dates.month_start("ts").alias("month_start")
    levels = ["month_start", "geo", "geocode", "city"]
    projected = scope.filter_not_null(searches, "ts").select(
        "search_id", month, *levels[1:], "searcher_id", "keyword"
    )
    tracked = get_tracked_keywords(watchlists).withColumn("is_tracked", lit(True))
    flagged = join_lookup(projected, tracked, ["keyword"], "left")
    searcher_counts = (
        scope.deduplicate_searches(flagged, *levels, "searcher_id", "is_tracked")
        .groupBy(*levels, "searcher_id")
        .agg(count("*").alias("searches"), count_if("is_tracked").alias("tracked"))
    )
    geo_level = (
        when(grouping("geo") == 1, "world")
        .when(grouping("geocode") == 1, "country")
        .when(grouping("city") == 1, "region")
        .otherwise("city")
    )
    return (
        searcher_counts.groupingSets([levels[:depth] for depth in range(1, 5)], *levels)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("searches").alias("search_count"),
            F.sum("tracked").alias("tracked_count"),
            count_distinct("searcher_id").alias("searchers"),
        )
        .select(
            "month_start",
            "geo_level",
            *levels[1:],
            "search_count",
            "tracked_count",
            "searchers",
        )
    )


def compute_late_search_impact(searches: DataFrame) -> DataFrame:
    """Count searches that arrive on time, late or past the refresh window, per day and country."""
    arrival_status = (
        when(dates.to_day("received_at") <= dates.to_day("ts"), "on_time")
        .when(scope.is_past_refresh_window(), "missed")
        .otherwise("corrected")
    )
    valid_searches = scope.filter_not_null(searches, "ts")
    return (
        scope.deduplicate_searches(
            valid_searches, scope.search_day(), "geo", arrival_status.alias("timing")
        )
        .groupBy("search_day", "geo")
        .agg(
            count("*").alias("search_count"),
            *(
                count_if(col("timing") == status).alias(status)
                for status in ("on_time", "corrected", "missed")
            ),
        )
    )

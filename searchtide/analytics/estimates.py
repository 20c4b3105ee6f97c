"""Approximate search log metrics based on sketches and sampling."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from searchtide.functions import dates
from searchtide.operators import scope
from searchtide.operators.skew import join_lookup
from searchtide.operators.watchlists import get_tracked_keywords
from searchtide.session import checkpoint_frame

# 2**13 registers give a HyperLogLog sketch a standard error of 1.2%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_searcher_reach(
    searches: DataFrame, watchlists: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Estimate distinct searchers per tracked keyword over each run's trailing month.

    One HyperLogLog sketch is built per keyword and day, then the sketches are merged per window.
    Duplicates do not affect a sketch, so no deduplication shuffle is needed.
    """
    dates.validate_date_range(first_run, last_run)
    in_range = scope.filter_range(searches, dates.subtract_months(first_run), last_run)
    tracked = get_tracked_keywords(watchlists)
    tracked_searches = scope.filter_keywords(
        scope.filter_not_null(in_range, "searcher_id"), tracked
    )
    day = col("search_day")
    candidate_run_dates = dates.explode_days(
        greatest(day, lit(first_run)), least(date_add(day, 31), lit(last_run))
    )
    return (
        tracked_searches.groupBy("keyword", scope.search_day())
        .agg(hll_sketch_agg("searcher_id", SKETCH_BITS).alias("sketch"))
        .withColumn("as_of", candidate_run_dates)
        .filter(day >= dates.subtract_months(col("as_of")))
        .groupBy("keyword", "as_of")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("searchers"))
    )


def get_top_keywords(searches: DataFrame, min_share: float) -> DataFrame:
    """Return the keywords with at least ``min_share`` of their country's searches.

    ``search_estimate`` is exact: deduplication already shuffles the log, so an exact count adds
    little cost.
    """
    counts = checkpoint_frame(
        scope.count_searches(
            scope.filter_not_null(searches, "geo", "keyword"), "geo", "keyword"
        )
    )
    return (
        join_lookup(counts, scope.sum_counts(counts, "geo", alias="geo_total"), ["geo"])
        .filter(col("search_count") / col("geo_total") >= min_share)
        .select(
            "geo", "keyword", col("search_count").alias("search_estimate"), "geo_total"
        )
    )


def sample_searches(searches: DataFrame, one_in: int) -> DataFrame:
    """Return a deduplicated sample of searches at a rate of ``1 / one_in``.

    Sampling on a hash of the id is deterministic across runs and task retries, and only the
    sampled rows are shuffled.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    hash_threshold = -(2**63) + 2**64 // one_in - 1
    return searches.filter(xxhash64("search_id") <= hash_threshold).distinct()


def estimate_weekly_volume(
    sample: DataFrame, watchlists: DataFrame, one_in: int
) -> DataFrame:
    """Estimate weekly search volume per tracked keyword by scaling up the sample counts."""
    return (
        scope.filter_keywords(
            scope.filter_not_null(sample, "ts"), get_tracked_keywords(watchlists)
        )
        .groupBy("keyword", dates.week_start("ts").alias("week_start"))
        .agg(
            count("*").alias("sampled_count"),
            (count("*") * one_in).alias("search_estimate"),
        )
    )


def estimate_arrival_delay_quantiles(searches: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles, in seconds, per country and week."""
    week = dates.week_start("ts").alias("week_start")
    delay = dates.seconds_between(col("ts"), col("received_at")).alias("delay")
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        scope.deduplicate_searches(
            scope.filter_not_null(searches, "ts"), "geo", week, delay
        )
        .groupBy("geo", "week_start")
        .agg(
            count("*").alias("search_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )

"""Compare fetched series with the previous run and with the raw log.

After deduplicating each run to its latest fetch, a watchlist keyword has one point per run and
day, so window partition sizes are bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    lag,
    lead,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from searchtide.functions import dates
from searchtide.functions.scores import MAX_SCORE, correlation, is_valid_score
from searchtide.operators.daily import daily_counts
from searchtide.operators.fetches import (
    is_complete_day,
    latest_fetches,
    get_latest_slot_fetches,
)
from searchtide.operators.scoring import REQUEST_KEYS, compute_request_shares
from searchtide.operators.skew import join_summary, repartition_by_keys
from searchtide.operators.watchlists import get_used_slots
from searchtide.session import checkpoint_frame

KEYWORD_KEY = ["watchlist_id", "keyword"]


def compute_score_revisions(extracts: DataFrame) -> DataFrame:
    """Summarize score changes between consecutive runs on their overlapping days."""
    valid_score = when(is_valid_score(col("score")), col("score"))
    points = _with_previous_score(
        latest_fetches(extracts).withColumn("score", valid_score)
    )
    abs_change = F.abs(col("score") - col("previous_score"))
    metrics = {
        "shared_points": count(abs_change),
        "changed_points": count_if(abs_change > 0),
        "mean_change": avg(abs_change),
        "max_change": F.max(abs_change),
    }
    previous_as_of = lag("as_of").over(
        Window.partitionBy(*KEYWORD_KEY).orderBy("as_of")
    )
    return (
        points.groupBy(*KEYWORD_KEY, "as_of")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*KEYWORD_KEY, "as_of", previous_as_of.alias("previous_as_of"), *metrics)
        .filter(col("previous_as_of").isNotNull())
    )


def stitch_series(extracts: DataFrame) -> DataFrame:
    """Chain-link each keyword's overlapping runs onto one scale, using the latest run for each day.

    Each run is rescaled so that its sum over the overlapping days matches the previous run's.
    If that ratio is zero or undefined, the previous run's scale factor is carried forward.
    """
    points = latest_fetches(extracts).filter(
        is_valid_score(col("score")) & is_complete_day()
    )
    keyword_window = Window.partitionBy(*KEYWORD_KEY)
    run_window = Window.partitionBy(*KEYWORD_KEY, "as_of")
    overlap_score = when(col("previous_score").isNotNull(), col("score"))
    ratio = try_divide(
        F.sum("previous_score").over(run_window), F.sum(overlap_score).over(run_window)
    )
    is_run_start = col("series_ts") == F.min("series_ts").over(run_window)
    rescaled_score = col("score") * product("step").over(
        keyword_window.orderBy("as_of")
    )
    stitched = try_divide(MAX_SCORE * col("level"), F.max("level").over(keyword_window))
    return (
        _with_previous_score(points)
        .withColumn("step", when(is_run_start & (ratio > 0), ratio).otherwise(1.0))
        .withColumn("level", rescaled_score)
        .filter("is_last_run")
        .select(
            *KEYWORD_KEY,
            "series_ts",
            "as_of",
            coalesce(stitched, lit(0.0)).alias("stitched")
        )
    )


def reconcile_with_log(
    searches: DataFrame, watchlists: DataFrame, extracts: DataFrame, as_of: date
) -> DataFrame:
    """Correlate each slot's fetched scores with its daily shares in the raw log."""
    points = checkpoint_frame(
        get_latest_slot_fetches(
            extracts.filter(col("as_of") == as_of), watchlists, "scope"
        )
        .filter(is_valid_score(col("score")) & is_complete_day())
        .select("watchlist_id", "slot", *REQUEST_KEYS, "series_ts", "score")
        .distinct()
        .withColumn("search_day", dates.to_day("series_ts"))
    )
    first_day, last_day = points.agg(F.min("search_day"), F.max("search_day")).first()
    counts = daily_counts(searches, watchlists, first_day or as_of, last_day or as_of)
    shares = compute_request_shares(counts, get_used_slots(watchlists), ["search_day"])
    return (
        join_summary(points, shares, [*REQUEST_KEYS, "search_day"], "left")
        .groupBy("watchlist_id", "slot")
        .agg(
            count("*").alias("points"),
            correlation(col("score"), zeroifnull("share")).alias("correlation"),
        )
    )


def _with_previous_score(points: DataFrame) -> DataFrame:
    """Deduplicate points, then add ``previous_score`` (same day, previous run) and ``is_last_run``."""
    keyword_window = Window.partitionBy(*KEYWORD_KEY).orderBy("as_of")
    day_window = Window.partitionBy(*KEYWORD_KEY, "series_ts").orderBy("as_of")
    is_consecutive = lag("run_no").over(day_window) == col("run_no") - 1
    return (
        repartition_by_keys(
            points.select(*KEYWORD_KEY, "as_of", "series_ts", "score").distinct(),
            *KEYWORD_KEY
        )
        .withColumn("run_no", dense_rank().over(keyword_window))
        .withColumn(
            "previous_score", when(is_consecutive, lag("score").over(day_window))
        )
        .withColumn("is_last_run", lead("as_of").over(day_window).isNull())
    )

"""Regional interest: keyword scores by region over the month ending on a run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMN_BY_SLOT, normalize_to_peak
from searchtide.operators import scope, scoring
from searchtide.operators.alignment import pivot_slot_scores
from searchtide.operators.columns import stamp_period
from searchtide.operators.fetches import FETCH_SERIES_KEYS, latest_fetches
from searchtide.operators.scoring import REQUEST_KEYS
from searchtide.operators.skew import broadcast_if_small, join_lookup, join_summary
from searchtide.operators.watchlists import (
    nullify_untracked_keywords,
    filter_tracked_keywords,
    slot_keyword,
    get_used_slots,
)
from searchtide.session import checkpoint_frame

# The places table does not grow with the search log, so always broadcast it up to this size.
MAX_PLACES_BYTES = 8 * 1024 * 1024


def broadcast_places(places: DataFrame) -> DataFrame:
    """Add a broadcast hint to the places table, or a projection of it, if it is small enough."""
    return broadcast_if_small(places, MAX_PLACES_BYTES)


def expand_to_regions(df: DataFrame, places: DataFrame) -> DataFrame:
    """Repeat each row for every region of its ``geo``, or of all countries if that is null."""
    regions = places.select(
        "geocode", "geoname", scope.explode_with_wildcard("geo").alias("covered_by")
    )
    join_condition = col("geo").eqNullSafe(col("covered_by"))
    return df.join(broadcast_places(regions), join_condition).drop("covered_by")


def filter_scope_regions(counts: DataFrame, places: DataFrame) -> DataFrame:
    """Keep the rows whose geocode is a region of their scope's country, and add ``geoname``."""
    regions = broadcast_places(places.select("geocode", "geoname", "geo"))
    in_scope = col("scope.geo").isNull() | (col("scope.geo") == col("geo"))
    return counts.join(regions, "geocode").filter(in_scope).drop("geo")


def interest_by_region(
    searches: DataFrame,
    watchlists: DataFrame,
    places: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return long-format scores for the regions in which each slot's keyword was searched.

    All runs are scored in a single scan of the search log.
    """
    in_range = scope.filter_range(
        searches, dates.subtract_months(min(run_dates)), max(run_dates)
    )
    geocoded = nullify_untracked_keywords(
        scope.filter_not_null(in_range, "geocode"), watchlists
    )
    group_cols = ["geo", "category", "keyword", "geocode"]
    in_window = col("search_day").between(*dates.trailing_window_bounds(col("as_of")))
    counts = checkpoint_frame(
        scope.deduplicate_searches(geocoded, *group_cols, scope.search_day())
        .withColumn("as_of", explode(lit(sorted(set(run_dates)))))
        .filter(in_window)
        .groupBy(*group_cols, "as_of")
        .agg(count("*").alias("search_count"))
    )
    slots = get_used_slots(watchlists)
    shares = filter_scope_regions(
        scoring.compute_request_shares(counts, slots, ["as_of", "geocode"]), places
    )
    scored = scoring.fan_out_to_slots(
        scoring.scale_to_peak(shares, [*REQUEST_KEYS, "as_of"]), slots
    )
    return scored.select(
        "watchlist_id", "as_of", "slot", "keyword", "geocode", "geoname", "score"
    )


def regional_interest(
    searches: DataFrame,
    watchlists: DataFrame,
    places: DataFrame,
    run_dates: Sequence[date],
    include_low_volume: bool = True,
    year_labels: bool = False,
) -> DataFrame:
    """Build the wide by-region batch for each run, labeled with the run's month.

    A keyword scores 0 in regions where it has no searches. If ``include_low_volume`` is false,
    regions with no searches for any of the watchlist's keywords are dropped. The label has the
    form ``Aug``, or ``2023-08`` with ``year_labels``.
    """
    keys = ["watchlist_id", "as_of", "geocode"]
    long_scores = interest_by_region(searches, watchlists, places, run_dates)
    wide_scores = long_scores.groupBy(*keys).agg(*pivot_slot_scores())
    zero_filled = [
        when(slot_keyword(slot).isNotNull(), coalesce(name, lit(0)))
        .cast("smallint")
        .alias(name)
        for slot, name in SCORE_COLUMN_BY_SLOT.items()
    ]
    batch = (
        expand_to_regions(watchlists, places)
        .withColumn("as_of", explode(lit(sorted(set(run_dates)))))
        .join(wide_scores, keys, "left" if include_low_volume else "inner")
        .select("watchlist_id", "as_of", "geoname", "geocode", *zero_filled)
    )
    return stamp_period(
        batch, label=dates.year_month if year_labels else dates.month_label
    )


def complete_regions(
    extracts: DataFrame,
    watchlists: DataFrame,
    places: DataFrame,
    include_low_volume: bool = True,
    include_code: bool = True,
) -> DataFrame:
    """Align each latest fetched breakdown with the official list of its country's regions.

    Fetched rows are joined on region name. A region without a fetched score gets 0 and is
    flagged ``was_filled``, or is dropped if ``include_low_volume`` is false.
    """
    fetched = (
        latest_fetches(extracts)
        .groupBy(*FETCH_SERIES_KEYS, "geoname")
        .agg(F.max("score").alias("best"))
    )
    breakdowns = (
        extracts.select(*FETCH_SERIES_KEYS).distinct().join(watchlists, "watchlist_id")
    )
    completed = (
        expand_to_regions(breakdowns, places)
        .join(fetched, [*FETCH_SERIES_KEYS, "geoname"], "left")
        .select(
            *FETCH_SERIES_KEYS,
            "geocode",
            "geoname",
            coalesce("best", lit(0)).alias("score"),
            col("best").isNull().alias("was_filled"),
        )
    )
    if not include_low_volume:
        completed = completed.filter(~col("was_filled"))
    return completed if include_code else completed.drop("geocode")


def interest_by_resolution(
    searches: DataFrame, watchlists: DataFrame, places: DataFrame
) -> DataFrame:
    """Score tracked keywords for each city, region and area in which they were searched."""
    searches = nullify_untracked_keywords(searches, watchlists)
    city_counts = scope.count_searches(searches, "geo", "geocode", "city", "keyword")
    resolutions = create_map(
        *(lit("city"), concat("geocode", lit("/"), "city")),
        *(lit("region"), col("geocode")),
        *(lit("area"), col("area")),
    )
    exploded_counts = (
        city_counts.join(broadcast_places(places), ["geo", "geocode"])
        .select(
            "keyword", "search_count", explode(resolutions).alias("resolution", "place")
        )
        .filter(col("place").isNotNull())
    )
    counts = checkpoint_frame(
        scope.sum_counts(exploded_counts, "resolution", "place", "keyword")
    )
    shares = scoring.with_share(counts, ["resolution", "place"])
    # City is free text, so a window partition could be too large. Aggregate and join the peak instead.
    tracked = checkpoint_frame(filter_tracked_keywords(shares, watchlists))
    series_keys = ["resolution", "keyword"]
    peaks = tracked.groupBy(*series_keys).agg(F.max("share").alias("peak"))
    score = normalize_to_peak(col("share"), col("peak")).alias("score")
    return join_lookup(tracked, peaks, series_keys).select(
        "resolution", "place", "keyword", "search_count", score
    )


def region_week_interest(
    searches: DataFrame, watchlists: DataFrame, places: DataFrame
) -> DataFrame:
    """Score tracked keywords by region and week, normalized per keyword and country.

    ``lift`` is the keyword's share in the region divided by its share in the whole country.
    """
    week = dates.week_start("ts").alias("week_start")
    timestamped = nullify_untracked_keywords(
        scope.filter_not_null(searches, "ts"), watchlists
    )
    weekly_counts = scope.count_searches(timestamped, "geo", "geocode", "keyword", week)
    regions = broadcast_places(places.select("geo", "geocode"))
    counts = checkpoint_frame(
        weekly_counts.join(regions, ["geo", "geocode"], "left_semi")
    )

    shares = scoring.with_share(counts, ["geocode", "week_start"])
    country_totals = scope.sum_counts(
        counts, "geo", "week_start", alias="country_total"
    )
    tracked = filter_tracked_keywords(shares, watchlists)
    scored = scoring.scale_to_peak(
        join_summary(tracked, country_totals, ["geo", "week_start"]), ["keyword", "geo"]
    )
    country_count = F.sum("search_count").over(
        Window.partitionBy("keyword", "geo", "week_start")
    )
    lift = col("share") / (country_count / col("country_total"))
    return scored.select(
        "keyword", "geocode", "week_start", "search_count", lift.alias("lift"), "score"
    )

"""Derive slots, requests and stored column names from watchlists."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import SLOTS
from searchtide.functions.text import keyword_to_column_name
from searchtide.operators.skew import join_lookup, join_summary, mark_possible_matches

# Column names reserved by the history tables.
RESERVED_NAMES = ("date", "geoname", "geocode", "mes")


def slot_keywords() -> Column:
    """Return ``keywords`` truncated to the number of slots; a null entry is an unused slot."""
    return F.slice("keywords", 1, len(SLOTS))


def slot_keyword(slot: int) -> Column:
    """Return the keyword in a slot, or null if the slot is unused."""
    return get("keywords", slot - 1)


def window_months() -> Column:
    """Return the length of a watchlist's by-date window in months."""
    return dates.timeframe_months(col("timeframe"))


def with_keywords(
    df: DataFrame, watchlists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join raw rows to their watchlist to add its ``keywords``."""
    return join_lookup(
        df, watchlists.select("watchlist_id", "keywords"), ["watchlist_id"], how
    )


def explode_slots(watchlists: DataFrame) -> DataFrame:
    """Explode watchlists into one row per slot entry, used or not, and at least one per watchlist.

    Adds ``slot`` and ``keyword``; ``scope``, the struct of geo and category; ``used_mask``, the
    bitmask of used slots; and ``is_repeat``, true if an earlier slot has the same keyword.
    """
    bits = (f"if(get(keywords, {slot - 1}) IS NULL, 0, {1 << slot})" for slot in SLOTS)
    used_mask = expr(" + ".join(bits))
    slot = col("position") + 1
    return (
        watchlists.withColumns(
            {"scope": struct("geo", "category"), "used_mask": used_mask}
        )
        .select("*", posexplode_outer(slot_keywords()).alias("position", "keyword"))
        .withColumns(
            {
                "slot": slot,
                "is_repeat": array_position("keywords", col("keyword")) < slot,
            }
        )
        .drop("position")
    )


def get_used_slots(watchlists: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_slots` that have a keyword."""
    return explode_slots(watchlists).filter(col("keyword").isNotNull())


def get_tracked_keywords(watchlists: DataFrame) -> DataFrame:
    """Return the distinct keywords across all used slots."""
    return (
        watchlists.select(explode(slot_keywords()).alias("keyword")).dropna().distinct()
    )


def filter_tracked_keywords(counts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep the aggregated rows whose keyword is in any used slot."""
    return join_summary(
        counts, get_tracked_keywords(watchlists), ["keyword"], "left_semi"
    )


def nullify_untracked_keywords(searches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Set nearly all untracked keywords to null, so the log's long tail aggregates into one group.

    False positives keep their value, so the result still has to be joined to the watchlists.
    """
    tracked_keywords = watchlists.select(explode(slot_keywords()).alias("keyword"))
    return (
        mark_possible_matches(searches, tracked_keywords, "keyword", "may_be_tracked")
        .withColumn("keyword", when(col("may_be_tracked"), col("keyword")))
        .drop("may_be_tracked")
    )


def generate_daily_runs(
    watchlists: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return one row per watchlist and run date ``as_of`` in the range."""
    dates.validate_date_range(first_run, last_run)
    return watchlists.withColumn("as_of", dates.explode_days(first_run, last_run))


def request_windows(
    watchlists: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return the window start dates, by-region timeframe label and month label for each run."""
    region_start, as_of = dates.trailing_window_bounds(col("as_of"))
    return generate_daily_runs(watchlists, first_run, last_run).select(
        "watchlist_id",
        "as_of",
        dates.subtract_months(as_of, window_months()).alias("date_start"),
        region_start.alias("region_start"),
        dates.timeframe_label(region_start, as_of).alias("timeframe_label"),
        dates.month_label(as_of).alias("mes"),
    )


def shared_requests(watchlists: DataFrame) -> DataFrame:
    """Return one day's distinct single-keyword requests and the watchlist count for each."""
    request_kinds = array(
        struct(lit("region").alias("kind"), lit(1).alias("window_months")),
        struct(lit("date").alias("kind"), window_months().alias("window_months")),
    )
    return (
        get_used_slots(watchlists)
        .filter(~col("is_repeat"))
        .select("watchlist_id", "keyword", "geo", "category", inline(request_kinds))
        .groupBy("kind", "keyword", "geo", "category", "window_months")
        .agg(
            count("*").alias("watchlist_count"),
            F.min("watchlist_id").alias("first_watchlist_id"),
        )
    )


def stored_column_names(watchlists: DataFrame) -> DataFrame:
    """Return each slot's column name and whether it collides in a case-insensitive database."""
    lowercase_name = lower("column_name")
    watchlist_window = Window.partitionBy("watchlist_id")
    matching_names = F.filter(col("all_names"), lambda name: name == lowercase_name)
    is_invalid = col("collides") | (col("keyword") == "")
    return (
        get_used_slots(
            watchlists.withColumn(
                "all_names",
                transform(
                    slot_keywords(),
                    lambda keyword: lower(keyword_to_column_name(keyword)),
                ),
            )
        )
        .withColumn("column_name", keyword_to_column_name(col("keyword")))
        .withColumn(
            "collides",
            (size(matching_names) > 1) | lowercase_name.isin(*RESERVED_NAMES),
        )
        .withColumn("list_ok", ~bool_or(is_invalid).over(watchlist_window))
        .select("watchlist_id", "slot", "keyword", "column_name", "collides", "list_ok")
    )

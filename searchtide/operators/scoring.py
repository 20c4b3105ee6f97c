"""Compute shares and scores from search counts.

A keyword's *share* of a bucket (a day, a region) is its searches divided by all searches in
that bucket, including untracked and null keywords. Its *score* is the share scaled so that the
peak of the series is 100.

A *request* is a scope and keyword pair. Watchlists can have requests in common, so shares are
computed once per request and then fanned out to the matching slots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from searchtide.functions.scores import normalize_to_peak
from searchtide.operators.scope import expand_to_scopes, sum_counts
from searchtide.operators.skew import join_lookup, join_summary, repartition_by_keys

REQUEST_KEYS = ["scope", "keyword"]


def with_share(counts: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its bucket. ``counts`` is read twice, so materialize it first."""
    totals = sum_counts(counts, *bucket_keys, alias="bucket_total")
    return _divide_by_bucket_total(join_lookup(counts, totals, bucket_keys))


def scale_to_peak(shares: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``score``: the share normalized to the peak of its series, which has one row per bucket."""
    peak = F.max("share").over(Window.partitionBy(*series_keys))
    return shares.withColumn("score", normalize_to_peak(col("share"), peak))


def compute_request_counts(
    counts: DataFrame, slots: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Sum searches per request in ``slots`` and bucket, from counts by geo, category and keyword."""
    requested = expand_to_scopes(counts).join(
        slots.select(*REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_semi"
    )
    return sum_counts(requested, *REQUEST_KEYS, *bucket_keys)


def compute_scope_totals(counts: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Return the total ``search_count`` per scope and bucket."""
    geo_category_totals = sum_counts(counts, "geo", "category", *bucket_keys)
    return sum_counts(expand_to_scopes(geo_category_totals), "scope", *bucket_keys)


def with_scope_share(
    request_counts: DataFrame, totals: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Add each request's ``share`` of its scope's total in the same bucket."""
    totals = totals.withColumnRenamed("search_count", "bucket_total")
    return _divide_by_bucket_total(
        join_summary(request_counts, totals, ["scope", *bucket_keys])
    )


def compute_request_shares(
    counts: DataFrame, slots: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Compute ``search_count`` and ``share`` for each request and bucket that has searches.

    ``counts`` is read twice, so materialize it first.
    """
    request_counts = compute_request_counts(counts, slots, bucket_keys)
    return with_scope_share(
        request_counts, compute_scope_totals(counts, bucket_keys), bucket_keys
    )


def fan_out_to_slots(results: DataFrame, slots: DataFrame) -> DataFrame:
    """Repeat each request's rows, one per day or region, for every matching slot.

    The rows are shuffled as one array per slot and exploded after repartitioning by watchlist.
    This spreads a hot request across all tasks, and later per-watchlist steps need no shuffle.
    """
    values = struct(*(name for name in results.columns if name not in REQUEST_KEYS))
    packed = results.groupBy(*REQUEST_KEYS).agg(collect_list(values).alias("packed"))
    slot_results = join_summary(
        slots.select("watchlist_id", "slot", *REQUEST_KEYS), packed, REQUEST_KEYS
    )
    return (
        repartition_by_keys(slot_results, "watchlist_id")
        .select("*", inline("packed"))
        .drop("packed")
    )


def _divide_by_bucket_total(counts: DataFrame) -> DataFrame:
    share = col("search_count") / col("bucket_total")
    return counts.withColumn("share", share).drop("bucket_total")

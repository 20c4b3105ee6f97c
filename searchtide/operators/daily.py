"""Daily interest scores for every watchlist's keywords over a trailing window.

The search log is scanned once and aggregated to counts. Each request's days are then collected
into one array spanning the window, so a keyword shared by many watchlists costs one joined row
per slot, and days without searches are zero-filled without another shuffle.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    from_json,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from searchtide.functions import dates
from searchtide.functions.dates import MINUTES_PER_DAY
from searchtide.functions.scores import SCORE_COLUMNS, normalize_to_peak
from searchtide.operators import scoring
from searchtide.operators.alignment import pivot_slot_scores
from searchtide.operators.scope import (
    count_searches,
    filter_range,
    search_day,
    sum_counts,
)
from searchtide.operators.scoring import REQUEST_KEYS
from searchtide.operators.skew import join_summary, repartition_by_keys
from searchtide.operators.watchlists import (
    explode_slots,
    nullify_untracked_keywords,
    get_used_slots,
    window_months,
)
from searchtide.session import checkpoint_frame


def daily_counts(
    searches: DataFrame, watchlists: DataFrame, start: dates.Day, end: dates.Day
) -> DataFrame:
    """Return checkpointed search counts per geo, category, keyword and ``search_day`` in a range.

    Untracked keywords only contribute to the totals, and are mostly grouped under a null keyword.
    """
    in_range = nullify_untracked_keywords(
        filter_range(searches, start, end), watchlists
    )
    return checkpoint_frame(
        count_searches(in_range, "geo", "category", "keyword", search_day())
    )


def score_window(
    counts: DataFrame, watchlists: DataFrame, as_of: dates.Day, months: int
) -> DataFrame:
    """Score every used slot on every day of one window, from checkpointed :func:`daily_counts`.

    Adds ``score_day``, ``search_count``, ``share``, ``score`` and ``is_partial`` to the columns
    of :func:`get_used_slots`. The last day is partial because it is not over when the run starts.
    """
    start, end = dates.trailing_window_bounds(as_of, months)
    slots = get_used_slots(watchlists)
    in_window = counts.filter(col("search_day").between(start, end))
    shares = scoring.compute_request_shares(in_window, slots, ["search_day"])
    scored = _score_days(_with_series(slots, shares, REQUEST_KEYS, start, end))
    return scored.withColumn("is_partial", col("score_day") == end)


def interest_over_time(
    searches: DataFrame, watchlists: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Compute daily interest in long format: one row per watchlist, used slot and window day."""
    counts = daily_counts(
        searches, watchlists, *dates.trailing_window_bounds(as_of, months)
    )
    return score_window(counts, watchlists, as_of, months).select(
        "watchlist_id",
        "slot",
        "score_day",
        "keyword",
        "search_count",
        "score",
        "is_partial",
    )


def common_scale_interest(
    searches: DataFrame, watchlists: DataFrame, as_of: date
) -> DataFrame:
    """Compute a month of daily scores against one peak per watchlist, so slots are comparable.

    ``attention`` is the keyword's share of that day's searches for all the watchlist's keywords.
    """
    counts = daily_counts(searches, watchlists, *dates.trailing_window_bounds(as_of))
    peak = F.max("share").over(Window.partitionBy("watchlist_id"))
    deduped_count = when(~col("is_repeat"), col("search_count"))
    watchlist_total = F.sum(deduped_count).over(
        Window.partitionBy("watchlist_id", "score_day")
    )
    return score_window(counts, watchlists, as_of, months=1).select(
        "watchlist_id",
        "slot",
        "score_day",
        normalize_to_peak(col("share"), peak).alias("score"),
        try_divide(col("search_count"), watchlist_total).alias("attention"),
    )


def daily_interest(
    searches: DataFrame, watchlists: DataFrame, as_of: date
) -> DataFrame:
    """Build the wide by-date batch for one run, using each watchlist's own timeframe."""
    return replay_daily_runs(searches, watchlists, as_of, as_of)


def replay_daily_runs(
    searches: DataFrame,
    watchlists: DataFrame,
    first_run: date,
    last_run: date,
    run_dates: Column | None = None,
) -> DataFrame:
    """Return the wide by-date rows that remain after one run per day, each overwriting the last.

    A run's scores are retained only for days that the next window no longer covers, so only
    those are produced; its peak is still taken over its whole window. ``as_of`` identifies the run.
    ``run_dates`` can restrict each watchlist to an ascending array of dates within the range.
    """
    dates.validate_date_range(first_run, last_run)
    if run_dates is None:
        run_dates = sequence(lit(first_run), lit(last_run))
    first_day = dates.subtract_months(first_run, max(dates.WINDOW_MONTHS))
    counts = daily_counts(searches, watchlists, first_day, last_run)
    shares = scoring.compute_request_shares(
        counts, get_used_slots(watchlists), ["search_day"]
    )
    # A watchlist with no used slots still gets a row per day, with all scores null.
    slots = _with_series(
        explode_slots(watchlists), shares, REQUEST_KEYS, first_day, lit(last_run)
    ).select(
        "watchlist_id",
        when(col("keyword").isNotNull(), col("slot")).alias("slot"),
        window_months().alias("months"),
        run_dates.alias("runs"),
        col("series.share").alias("shares"),
    )

    start, as_of = dates.trailing_window_bounds(col("as_of"), col("months"))
    next_start = dates.subtract_months(get("runs", col("run_no") + 1), col("months"))
    last_retained_day = least(as_of, date_sub(next_start, 1))
    run_shares = F.slice(
        "shares", datediff(start, first_day) + 1, datediff(as_of, start) + 1
    )
    share = get("shares", datediff("score_day", first_day))
    return (
        slots.select("*", posexplode("runs").alias("run_no", "as_of"))
        .withColumn("peak", array_max(run_shares))
        .withColumn("score_day", dates.explode_days(start, last_retained_day))
        .withColumn("score", normalize_to_peak(share, col("peak")))
        .groupBy("watchlist_id", "score_day", "as_of")
        .agg(*pivot_slot_scores())
        .withColumn("score_date", dates.format_iso_date("score_day"))
        .select("watchlist_id", "score_date", "as_of", *SCORE_COLUMNS)
    )


def local_day_interest(
    searches: DataFrame, watchlists: DataFrame, as_of: date
) -> DataFrame:
    """Compute a month of daily interest with day boundaries in each watchlist's time zone.

    The search log is aggregated once, into buckets bounded by the local midnights in use. The
    buckets are then rolled up to local days for each time zone offset.
    """
    start, end = dates.trailing_window_bounds(as_of)
    is_valid_offset = col("tz_minutes").between(-MINUTES_PER_DAY, MINUTES_PER_DAY)
    offset = when(is_valid_offset, col("tz_minutes")).otherwise(0)
    slots = get_used_slots(watchlists).withColumn("offset", offset)

    in_padded_range = filter_range(searches, date_sub(start, 1), date_add(end, 1))
    in_padded_range = nullify_untracked_keywords(in_padded_range, watchlists)
    bucket = _interval_start(slots).alias("stretch")
    counts = checkpoint_frame(
        count_searches(in_padded_range, "geo", "category", "keyword", bucket)
    )

    def sum_by_local_day(bucket_counts: DataFrame, keys: list[str]) -> DataFrame:
        local_day = dates.to_day(col("stretch") - dates.minutes_interval(col("offset")))
        with_offsets = bucket_counts.join(
            slots.select(*keys, "offset").distinct(), keys
        )
        in_window = with_offsets.filter(local_day.between(start, end))
        return sum_counts(in_window, *keys, "offset", local_day.alias("search_day"))

    shares = scoring.with_scope_share(
        sum_by_local_day(
            scoring.compute_request_counts(counts, slots, ["stretch"]), REQUEST_KEYS
        ),
        sum_by_local_day(scoring.compute_scope_totals(counts, ["stretch"]), ["scope"]),
        ["offset", "search_day"],
    )
    scored = _score_days(
        _with_series(slots, shares, [*REQUEST_KEYS, "offset"], start, end)
    )
    return scored.select("watchlist_id", "slot", "score_day", "search_count", "score")


def _interval_start(slots: DataFrame) -> Column:
    """Return the latest midnight at or before a search, in UTC or any watchlist's time zone."""
    # Safe to collect: at most one value per minute of the day.
    offsets = slots.select(pmod("offset", lit(MINUTES_PER_DAY))).distinct().collect()
    midnights = sorted({0, *(minute for (minute,) in offsets)})
    starts = [
        midnights[bisect_right(midnights, minute) - 1]
        for minute in range(MINUTES_PER_DAY)
    ]
    start_by_minute = from_json(lit(str(starts)), "array<int>")
    start_minute = get(start_by_minute, dates.minute_of_day("ts"))
    return dates.day_start(dates.to_day("ts")) + dates.minutes_interval(start_minute)


def _with_series(
    slots: DataFrame, shares: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add ``series`` to each slot: its request's count and share per day of a range, in order.

    The result is partitioned by watchlist, so later per-watchlist operations need no shuffle.
    """
    calendar = sequence(start, end)
    points = collect_list(
        _make_point(col("search_day"), col("search_count"), col("share"))
    )
    zero_points = transform(
        array_except(calendar, points["score_day"]), _make_zero_point
    )
    series = shares.groupBy(*keys).agg(
        sort_array(concat(points, zero_points)).alias("series")
    )
    joined = repartition_by_keys(
        join_summary(slots, series, keys, "left"), "watchlist_id"
    )
    return joined.withColumn(
        "series", coalesce("series", transform(calendar, _make_zero_point))
    )


def _make_point(day: Column, count: Column, share: Column) -> Column:
    return struct(
        day.alias("score_day"), count.alias("search_count"), share.alias("share")
    )


def _make_zero_point(day: Column) -> Column:
    return _make_point(day, lit(0).cast("bigint"), lit(0.0))


def _score_days(slots: DataFrame) -> DataFrame:
    """Explode ``series`` into one row per day, with scores normalized to the series peak."""
    return (
        slots.withColumn("peak", array_max("series.share"))
        .select("*", inline("series"))
        .withColumn("score", normalize_to_peak(col("share"), col("peak")))
        .drop("series", "peak")
    )

"""Reports on the history tables: keyword series, comparison charts, gaps and regional changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS, max_score_aggregates
from searchtide.operators import series
from searchtide.operators.scope import filter_not_null
from searchtide.operators.skew import top_n_per_key
from searchtide.operators.watchlists import slot_keyword, window_months, with_keywords

# The slots shown side by side in each of the three standard charts.
CHART_GROUPS = ((1, 3, 4), (9, 6, 2), (4, 3, 2))


def unpivot_history(history: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Unpivot by-date history to one row per used slot and day, adding the slot's keyword."""
    joined = series.get_daily_rows(history).join(watchlists, "watchlist_id")
    unpivoted = series.unpivot_scores(joined).withColumn(
        "keyword", get("keywords", col("slot") - 1)
    )
    return filter_not_null(unpivoted, "keyword").select(
        *series.SERIES_KEYS, "score_day", "keyword", "score"
    )


def get_timeframe_history(
    history: DataFrame, watchlists: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per stored day in each watchlist's timeframe ending on ``as_of``."""
    max_window_bounds = dates.trailing_window_bounds(as_of, max(dates.WINDOW_MONTHS))
    return (
        series.get_daily_rows(
            series.filter_history_between(history, *max_window_bounds)
        )
        .join(watchlists, "watchlist_id")
        .filter(col("score_day") >= dates.subtract_months(as_of, window_months()))
        .select(
            "watchlist_id",
            dates.format_iso_date("score_day").alias("score_date"),
            *SCORE_COLUMNS,
        )
    )


def build_comparison_groups(
    history: DataFrame,
    watchlists: DataFrame,
    last_day: date,
    months: int = 3,
    groups: Sequence[tuple[int, int, int]] = CHART_GROUPS,
) -> DataFrame:
    """Reshape history into chart groups of three keyword series, skipping groups with unused slots."""
    chart_structs = [
        struct(
            lit(group_no).alias("group_no"),
            "score_day",
            *(
                slot_keyword(slot).alias(f"keyword_{suffix}")
                for suffix, slot in zip("abc", slots)
            ),
            *(
                col(f"score_{slot}").alias(f"score_{suffix}")
                for suffix, slot in zip("abc", slots)
            ),
        )
        for group_no, slots in enumerate(groups, start=1)
    ]
    recent = series.filter_history_between(
        history, *dates.trailing_window_bounds(last_day, months)
    )
    joined = with_keywords(series.filter_valid_dates(recent), watchlists)
    chart_rows = joined.select("watchlist_id", inline(array(*chart_structs)))
    return filter_not_null(chart_rows, "keyword_a", "keyword_b", "keyword_c")


def find_history_gaps(history: DataFrame, last_day: date) -> DataFrame:
    """Find each watchlist's missing date ranges between its first stored day and ``last_day``."""
    watchlist_window = Window.partitionBy("watchlist_id").orderBy("score_day")
    gap_end = coalesce(
        date_sub(lead("score_day").over(watchlist_window), 1), lit(last_day)
    )
    return (
        series.filter_valid_dates(series.filter_history_until(history, last_day))
        .select("watchlist_id", "score_day")
        .distinct()
        .withColumns({"gap_start": date_add("score_day", 1), "gap_end": gap_end})
        .drop("score_day")
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .withColumn("is_open", col("gap_end") == last_day)
        .filter(col("missing_days") > 0)
    )


def build_refetch_plan(
    history: DataFrame, watchlists: DataFrame, last_day: date
) -> DataFrame:
    """Plan the one-month runs needed to backfill gaps for watchlists that still exist.

    Each calendar month with a gap gets one run, dated on its last missing day so that the
    trailing one-month window covers all of that month's missing days.
    """
    overlap_start = greatest("gap_start", "month")
    overlap_end = least("gap_end", F.last_day("month"))
    label = dates.timeframe_label(*dates.trailing_window_bounds(col("as_of")))
    return (
        find_history_gaps(history, last_day)
        .join(watchlists, "watchlist_id", "left_semi")
        .withColumn("month", dates.explode_months(col("gap_start"), col("gap_end")))
        .groupBy("watchlist_id", "month")
        .agg(
            F.max(overlap_end).alias("as_of"),
            F.sum(datediff(overlap_end, overlap_start) + 1).alias("missing_days"),
        )
        .select("watchlist_id", "as_of", label.alias("timeframe_label"), "missing_days")
    )


def get_top_monthly_region_changes(
    region_history: DataFrame, history_end: date, top_n: int
) -> DataFrame:
    """Return the regions with the largest absolute month-over-month change per series and month.

    Month labels have no year, so they are read as the twelve months up to ``history_end``.
    """
    labels = dates.MONTH_LABELS
    months = [*labels[history_end.month :], *labels[: history_end.month]]
    region_window = Window.partitionBy("watchlist_id", "geocode").orderBy("month_no")
    is_consecutive = lag("month_no").over(region_window) == col("month_no") - 1
    monthly_scores = (
        filter_not_null(region_history, "geocode")
        .filter(col("mes").isin(months))
        .groupBy("watchlist_id", "geocode", "mes")
        .agg(*max_score_aggregates())
        .withColumn("month_no", array_position(lit(months), col("mes")))
        .withColumn(
            "previous",
            when(is_consecutive, lag(array(*SCORE_COLUMNS)).over(region_window)),
        )
    )
    changes = (
        series.unpivot_scores(monthly_scores)
        .withColumn("previous_score", get("previous", col("slot") - 1))
        .withColumn("score_change", col("score").cast("int") - col("previous_score"))
        .filter(col("score_change") != 0)
    )
    keys = [*series.SERIES_KEYS, "mes"]
    return top_n_per_key(
        changes, keys, [F.abs("score_change").desc(), "geocode"], top_n
    ).select(*keys, "rank_no", "geocode", "score", "previous_score", "score_change")

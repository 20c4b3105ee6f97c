"""Estimate long-term interest levels by undoing per-window scaling and detecting change points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from searchtide.functions.dates import WINDOW_MONTHS, last_run_covering
from searchtide.functions.scores import SCORE_COLUMNS, MAX_SCORE, median_of_sorted
from searchtide.models import kernels
from searchtide.operators import series
from searchtide.operators.columns import evaluate_once
from searchtide.operators.series import SERIES_KEYS, day_range_window
from searchtide.operators.skew import repartition_by_keys


def rescale_history(history: DataFrame) -> DataFrame:
    """Rescale each stored series to a single scale that peaks at 100.

    Daily runs leave every day scaled to the peak of a different window, so a stored series
    dips before each spike and jumps after it. The history does not record a watchlist's window
    length, so each candidate length is tried and the smoothest result is kept. If the original
    series is the smoothest, ``window_months`` is null.

    A sustained drop is not detectable in scores that are relative to later peaks, so it cannot be
    recovered. Spikes and sustained increases can.
    """

    def rescale_watchlist(table: pa.Table) -> pa.Table:
        table = table.sort_by("day_no")
        days = table["day_no"].to_numpy()
        scores = np.column_stack([table[name].to_numpy() for name in SCORE_COLUMNS])
        scores = scores.astype(float).clip(0, MAX_SCORE)
        candidates = {None: scores}
        for months in WINDOW_MONTHS:
            end_days = table[f"window_end_{months}"].to_numpy()
            candidates[months] = kernels.undo_window_scaling(
                scores, days, end_days, MAX_SCORE
            )
        months = min(
            candidates,
            key=lambda length: kernels.compute_roughness(candidates[length], days),
        )
        peaks = np.fmax.reduce(candidates[months], initial=0)
        rescaled = MAX_SCORE * (candidates[months] / np.where(peaks > 0, peaks, 1))
        table = table.append_column(
            "window_months", pa.array([months] * len(table), pa.int32())
        )
        return table.append_column("rescaled", kernels.to_list_array(rescaled))

    window_ends = {
        f"window_end_{months}": unix_date(last_run_covering(col("score_day"), months))
        for months in WINDOW_MONTHS
    }
    wide = series.get_daily_rows(history).withColumns(
        {"day_no": series.day_number(), **window_ends}
    )
    schema = f"{wide.schema.toDDL()}, window_months int, rescaled array<double>"
    rescaled = (
        repartition_by_keys(wide, "watchlist_id")
        .groupBy("watchlist_id")
        .applyInArrow(rescale_watchlist, schema)
    )
    return series.unpivot_scores(repartition_by_keys(rescaled, "watchlist_id")).select(
        *SERIES_KEYS,
        "score_day",
        "score",
        get("rescaled", col("slot") - 1).alias("rescaled"),
        "window_months",
    )


def detect_change_points(
    df: DataFrame, days: int = 21, min_ratio: float = 1.5
) -> DataFrame:
    """Return the days on which a series' ``rescaled`` value has a sustained level shift.

    The medians of the ``days`` before a day and the ``days`` starting on it must differ by a factor
    of ``min_ratio``, and by twice the mean absolute deviation around them. A spike shorter than
    half a window affects neither median. Among nearby candidates, the day where a two-level fit
    improves most on a single-level fit is selected.
    """
    before, after = col("before"), col("after")
    low = least("level_before", "level_after")
    high = greatest("level_before", "level_after")
    windowed = df.select(
        *SERIES_KEYS,
        "score_day",
        collect_list("rescaled").over(day_range_window(-days, -1)).alias("earlier"),
        collect_list("rescaled").over(day_range_window(0, days - 1)).alias("later"),
    )
    shifts = (
        evaluate_once(windowed, before=sort_array("earlier"), after=sort_array("later"))
        .filter(least(size(before), size(after)) * 3 >= days * 2)
        .withColumn("level_before", median_of_sorted(before))
        .withColumn("level_after", median_of_sorted(after))
        .filter(high > low * min_ratio)
    )
    single_level_deviation = _absolute_deviation(sort_array(concat(before, after)))
    candidates = (
        evaluate_once(
            shifts, scatter=_absolute_deviation(before) + _absolute_deviation(after)
        )
        .filter((high - low) * (size(before) + size(after)) > 2 * col("scatter"))
        .withColumn("gain", single_level_deviation - col("scatter"))
    )
    rank_key = struct("gain", (-series.day_number()).alias("earliness"))
    return (
        candidates.withColumn(
            "fits_best", rank_key == F.max(rank_key).over(day_range_window(-days, days))
        )
        .filter("fits_best")
        .select(
            *SERIES_KEYS,
            col("score_day").alias("change_day"),
            when(high == col("level_after"), "up").otherwise("down").alias("direction"),
            "level_before",
            "level_after",
        )
    )


def _absolute_deviation(sorted_values: Column) -> Column:
    """Sum a sorted array's absolute deviations from its median, as upper half minus lower half."""
    half_size = shiftright(size(sorted_values), 1)
    lower = F.slice(sorted_values, 1, half_size)
    upper = F.slice(reverse(sorted_values), 1, half_size)
    return _array_sum(upper) - _array_sum(lower)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

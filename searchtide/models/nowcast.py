"""Predict the final score that a partial day will have once the next run corrects it.

The prediction is ``a * partial score + b * trailing 7-day mean``. The two weights are
fitted by ridge regression for each run date, across all keywords, using all corrections
available as of that date.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    floor,
    lead,
    nullifzero,
    struct,
    unix_date,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import clamp_score, is_valid_score
from searchtide.operators.fetches import (
    FETCH_SERIES_KEYS,
    is_complete_day,
    latest_fetches,
)
from searchtide.operators.skew import join_lookup
from searchtide.session import checkpoint_frame

# Regularization strength for shrinking the weights towards (0, 1), which predicts the trailing
# mean. It has about as much influence as one typical training example.
RIDGE_PENALTY = 1_000.0


def nowcast_partial_days(extracts: DataFrame, first_run: date) -> DataFrame:
    """Predict each partial point from ``first_run`` onwards, including ``final_score`` if known."""
    examples = checkpoint_frame(_build_examples(extracts))
    partial_term = col("partial_weight") * col("partial_score")
    prediction = partial_term + col("usual_weight") * col("usual")
    to_predict = examples.filter(col("as_of") >= first_run)
    return join_lookup(to_predict, _fit_weights(examples), ["as_of"], "left").select(
        "watchlist_id",
        "keyword",
        "as_of",
        "series_ts",
        "partial_score",
        "final_score",
        clamp_score(coalesce(prediction, "usual")).alias("predicted"),
    )


def _build_examples(extracts: DataFrame) -> DataFrame:
    """Return partial points with their final score and their fetch's trailing mean (``usual``)."""
    fetch_window = Window.partitionBy(*FETCH_SERIES_KEYS).orderBy(
        unix_date(dates.to_day("series_ts"))
    )
    trailing_week = fetch_window.rangeBetween(-7, -1)
    baseline = avg(when(is_complete_day(), col("score"))).over(trailing_week)
    next_observation = lead(struct("as_of", "is_partial", "score")).over(
        Window.partitionBy("watchlist_id", "keyword", "series_ts").orderBy("as_of")
    )
    is_correction = (col("later.as_of") == date_add("as_of", 1)) & ~col(
        "later.is_partial"
    )
    return (
        latest_fetches(extracts)
        .filter(is_valid_score(col("score")))
        .distinct()
        .repartition("watchlist_id", "keyword")
        .withColumns({"usual": baseline, "later": next_observation})
        .filter("is_partial")
        .select(
            *FETCH_SERIES_KEYS,
            "series_ts",
            col("score").alias("partial_score"),
            when(is_correction, col("later.score")).alias("final_score"),
            # Round to integers so the sums below are exact and the fit is deterministic.
            coalesce(floor(col("usual") + 0.5), "score").alias("usual"),
        )
    )


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Solve the 2x2 normal equations for each run date, using all earlier runs."""
    partial = col("partial_score")
    baseline = col("usual")
    final = col("final_score")
    products = {
        "partial_partial": partial * partial,
        "partial_usual": partial * baseline,
        "usual_usual": baseline * baseline,
        "partial_final": partial * final,
        "usual_final": baseline * final,
    }
    sums = examples.groupBy("as_of").agg(
        *(
            F.sum(when(final.isNotNull(), product)).alias(name)
            for name, product in products.items()
        )
    )
    # An unpartitioned window is safe here because there is only one row per run date.
    earlier_runs = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    prior_sums = {
        name: F.sum(name).over(earlier_runs).cast("double") for name in products
    }
    a11 = prior_sums["partial_partial"] + RIDGE_PENALTY
    a22 = prior_sums["usual_usual"] + RIDGE_PENALTY
    b1 = prior_sums["partial_final"]
    b2 = prior_sums["usual_final"] + RIDGE_PENALTY
    a12 = prior_sums["partial_usual"]
    determinant = nullifzero(a11 * a22 - a12 * a12)
    return sums.select(
        "as_of",
        ((b1 * a22 - b2 * a12) / determinant).alias("partial_weight"),
        ((b2 * a11 - b1 * a12) / determinant).alias("usual_weight"),
    )

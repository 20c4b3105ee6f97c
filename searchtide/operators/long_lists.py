"""Score keyword lists of any length, in long format and keyed by keyword instead of by slot.

A keyword's score depends only on its scope, so watchlists sharing a scope are merged into one list.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, struct

from searchtide.functions import dates
from searchtide.operators import scope, scoring
from searchtide.operators.regional import expand_to_regions
from searchtide.operators.scoring import REQUEST_KEYS
from searchtide.operators.watchlists import nullify_untracked_keywords
from searchtide.session import checkpoint_frame

SCORE_KEY = ["geo", "category", "keyword", "dataset", "period_label", "geocode"]


def get_distinct_scope_keywords(watchlists: DataFrame) -> DataFrame:
    """Return each scope's distinct keywords, regardless of their position in a watchlist."""
    exploded = watchlists.select(
        "geo", "category", explode("keywords").alias("keyword")
    )
    return scope.filter_not_null(exploded, "keyword").distinct()


def keyword_interest(
    searches: DataFrame,
    keywords: DataFrame,
    places: DataFrame,
    as_of: date,
    year_labels: bool = False,
) -> DataFrame:
    """Score the output of :func:`get_distinct_scope_keywords` by day and by region for one month.

    The month ends on ``as_of``. Both datasets come from a single scan of the search log.
    """
    start, end = dates.trailing_window_bounds(as_of)
    requests = checkpoint_frame(keywords.withColumn("scope", struct("geo", "category")))
    keyword_lists = requests.select(array("keyword").alias("keywords"))
    in_window = nullify_untracked_keywords(
        scope.filter_range(searches, start, end), keyword_lists
    )
    counts = checkpoint_frame(
        scope.count_searches(
            in_window, "geo", "category", "keyword", "geocode", scope.search_day()
        )
    )

    def score_buckets(
        buckets: DataFrame, bucket_column: str, dataset: str
    ) -> DataFrame:
        shares = scoring.compute_request_shares(counts, requests, [bucket_column])
        joined = buckets.join(shares, [*REQUEST_KEYS, bucket_column], "left")
        return scoring.scale_to_peak(joined, REQUEST_KEYS).withColumn(
            "dataset", lit(dataset)
        )

    days = requests.withColumn("search_day", dates.explode_days(start, end))
    days = days.withColumn("period_label", dates.format_iso_date("search_day"))
    label_fn = dates.year_month if year_labels else dates.month_label
    regions = expand_to_regions(requests, places).withColumn(
        "period_label", label_fn(end)
    )
    by_date = score_buckets(days, "search_day", "date")
    by_region = score_buckets(regions, "geocode", "region")
    return by_date.unionByName(by_region, allowMissingColumns=True).select(
        *SCORE_KEY, "score"
    )

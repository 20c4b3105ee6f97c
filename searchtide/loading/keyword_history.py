"""Long-format history for lists of any length: one row per scope, keyword and day or region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, substring

from searchtide.loading.loader import build_error_record, log_columns
from searchtide.operators.long_lists import (
    SCORE_KEY,
    keyword_interest,
    get_distinct_scope_keywords,
)
from searchtide.operators.skew import join_lookup
from searchtide.operators.upsert import append_rows
from searchtide.session import checkpoint_frame
from searchtide.sources.catalog import Namespace


class KeywordHistory:
    """Manages a namespace's ``keyword_history`` and ``keyword_history_loads`` tables."""

    def __init__(self, namespace: Namespace):
        self.table = namespace.ensure_table(
            "keyword_history",
            "geo string, category int, keyword string, dataset string, period_label string, "
            "geocode string, score smallint",
            {"month": substring("period_label", 1, len("yyyy-MM"))},
            sort_keys=SCORE_KEY,
        )
        self.log = namespace.ensure_table(
            "keyword_history_loads",
            "as_of date, geo string, category int, dataset string, status string, "
            "row_count bigint, error_text string, logged_at timestamp",
        )

    def run(
        self,
        searches: DataFrame,
        watchlists: DataFrame,
        places: DataFrame,
        as_of: date | None = None,
        year_labels: bool = False,
    ) -> None:
        """Upsert scores for all watchlist keywords over the month up to ``as_of`` (default: today).

        Writes one log row per scope and dataset, or a single error row if the run fails.
        """
        as_of = as_of or date.today()
        try:
            keywords = get_distinct_scope_keywords(watchlists)
            scores = checkpoint_frame(
                keyword_interest(searches, keywords, places, as_of, year_labels)
            )
            existing = self.table.read(self.table.partitions_of(scores))
            unmatched = join_lookup(
                existing, scores.select(*SCORE_KEY), SCORE_KEY, "left_anti"
            )
            self.table.rewrite(append_rows(unmatched, scores))
        except Exception as error:
            self._record(build_error_record(searches.sparkSession, error), as_of)
            raise
        outcomes = scores.groupBy("geo", "category", "dataset").agg(
            count("*").alias("row_count"), lit(None).cast("string").alias("error_text")
        )
        self._record(outcomes.withColumns(log_columns()), as_of)

    def _record(self, outcomes: DataFrame, as_of: date) -> None:
        self.log.append(outcomes.withColumn("as_of", lit(as_of)))

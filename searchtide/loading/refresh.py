"""Incrementally refresh a history table from fetched extracts, including late-arriving data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from searchtide.functions import dates
from searchtide.layouts import BY_DATE, BY_REGION, Layout
from searchtide.loading.feeds import (
    EXTRACTS,
    LOAD_KEY,
    with_load_id,
    extract_feed,
    get_fetched_runs,
)
from searchtide.loading.loader import Loader
from searchtide.operators.alignment import align_by_date, align_by_region
from searchtide.operators.columns import stamp_period
from searchtide.operators.fetches import get_first_fetches
from searchtide.operators.skew import MaterializedLookup, join_lookup
from searchtide.operators.upsert import diff_row_counts
from searchtide.session import checkpoint_frame


@dataclass(frozen=True)
class ExtractSpec:
    """The layout, source table and alignment function for one dataset's extracts."""

    layout: Layout
    source: str
    align: Callable[[DataFrame, DataFrame], DataFrame]

    def align_pending(
        self, loader: Loader, extracts: DataFrame, watchlists: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Align only runs that are new or have new fetches; return the aligned rows and runs."""
        pending = loader.new_or_revised(
            EXTRACTS, get_fetched_runs(extracts, watchlists)
        )
        runs = MaterializedLookup(pending, first=F.min("as_of"))
        recent = extracts.filter(
            col("as_of") >= lit(runs.summary["first"]).cast("date")
        )
        return self.align(recent, watchlists.join(runs.side, "watchlist_id")), runs.rows

    def refresh(
        self, loader: Loader, extracts: DataFrame, watchlists: DataFrame
    ) -> None:
        """Update the history to match an in-order reload of all runs from the current fetches."""
        with loader.recording_crashes(EXTRACTS):
            feed = extract_feed(*self.align_pending(loader, extracts, watchlists))
        loader.load(feed)


def _align_by_region_with_year(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    return stamp_period(align_by_region(extracts, watchlists), label=dates.year_month)


DATE_EXTRACT = ExtractSpec(BY_DATE, "series_extracts", align_by_date)


def region_extract(year_labels: bool = False) -> ExtractSpec:
    """Return the by-region spec, with labels like ``Aug``, or ``2023-08`` if ``year_labels``."""
    align = _align_by_region_with_year if year_labels else align_by_region
    return ExtractSpec(BY_REGION, "region_extracts", align)


def load_initial_fetches(
    loader: Loader, extracts: DataFrame, watchlists: DataFrame
) -> None:
    """Load the by-date runs that are not yet in the load log, excluding their re-fetches."""
    logged_keys = loader.last_outcomes(EXTRACTS).select(*LOAD_KEY)
    new_extracts = join_lookup(
        with_load_id(extracts), logged_keys, LOAD_KEY, "left_anti"
    ).drop("load_id")
    DATE_EXTRACT.refresh(
        loader, checkpoint_frame(get_first_fetches(new_extracts)), watchlists
    )


def apply_date_corrections(
    loader: Loader, extracts: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Refresh a by-date history and return added or removed rows with their ``row_change``."""
    score_dates = extracts.select(
        dates.format_iso_date("series_ts").alias("score_date")
    )
    (months,) = score_dates.agg(BY_DATE.months()).first()

    def read_affected_months() -> DataFrame:
        return loader.read_sourced(months).select(*BY_DATE.columns)

    before = checkpoint_frame(read_affected_months())
    DATE_EXTRACT.refresh(loader, extracts, watchlists)
    changes = diff_row_counts(before, read_affected_months())
    return changes.filter(col("row_change") != 0).drop("rows_before")

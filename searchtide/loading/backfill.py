"""Backfill a range of daily runs in a single job instead of one job per day.

Backfilled runs are written to the shared history table and never overwrite a later run's rows.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from searchtide.functions import dates
from searchtide.loading.feeds import (
    EXTRACTS,
    LANDED,
    LOAD_KEY,
    with_load_id,
    landed_run_feed,
    log_feed,
)
from searchtide.loading.loader import Loader
from searchtide.operators.daily import replay_daily_runs
from searchtide.operators.fetches import RUN_KEYS
from searchtide.operators.regional import regional_interest
from searchtide.operators.watchlists import generate_daily_runs
from searchtide.session import checkpoint_frame


def backfill_dates(
    loader: Loader,
    searches: DataFrame,
    watchlists: DataFrame,
    first_run: date,
    last_run: date,
) -> None:
    """Score the by-date runs in a date range from the search log and load their net result."""
    loader.load(log_feed(replay_daily_runs(searches, watchlists, first_run, last_run)))


def backfill_regions(
    loader: Loader,
    searches: DataFrame,
    watchlists: DataFrame,
    places: DataFrame,
    first_run: date,
    last_run: date,
    year_labels: bool = False,
) -> None:
    """Load the net result of the by-region runs in a date range, skipping column width checks.

    A run replaces every row with its month label, so only each label's last run is scored.
    """
    dates.validate_date_range(first_run, last_run)
    run_dates = (
        first_run + timedelta(offset)
        for offset in range((last_run - first_run).days + 1)
    )
    last_run_dates = list(
        {(year_labels and run.year, run.month): run for run in run_dates}.values()
    )
    scores = regional_interest(
        searches, watchlists, places, last_run_dates, year_labels=year_labels
    )
    loader.load(replace(log_feed(scores), checks_widths=False))


def catch_up(
    loader: Loader,
    searches: DataFrame,
    watchlists: DataFrame,
    batches: DataFrame,
    first_run: date,
    last_run: date | None = None,
) -> None:
    """Load every daily run in a date range into by-date history. The range ends today by default.

    Each run is loaded from its latest landed batch. A run with no loadable batch is recomputed
    from the search log, unless it was already loaded from fetched series.
    """
    last_run = last_run or date.today()
    expected_runs = with_load_id(generate_daily_runs(watchlists, first_run, last_run))
    batches_in_range = batches.filter(col("as_of").between(first_run, last_run))
    loader.load(landed_run_feed(batches_in_range, watchlists))

    loaded_runs = loader.last_outcomes(LANDED, EXTRACTS).filter("took_effect")
    missing_runs = checkpoint_frame(
        expected_runs.join(loaded_runs, LOAD_KEY, "left_anti").select(*RUN_KEYS)
    )
    run_dates = sort_array(collect_list("as_of")).alias("run_dates")
    schedules = missing_runs.groupBy("watchlist_id").agg(run_dates)
    pending_watchlists = checkpoint_frame(watchlists.join(schedules, "watchlist_id"))
    if not pending_watchlists.isEmpty():
        replayed_scores = replay_daily_runs(
            searches, pending_watchlists, first_run, last_run, col("run_dates")
        )
        loader.load(log_feed(replayed_scores, missing_runs))

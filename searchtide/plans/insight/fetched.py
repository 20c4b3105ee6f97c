"""Reports and models over the series fetched from the scoring service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.analytics import revisions
from searchtide.models import consensus, nowcast
from searchtide.plans.defaults import RUN_DATE
from searchtide.sources.inputs import read_table, read_tables


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each day's fetch revises previously fetched scores."""
    return revisions.compute_score_revisions(
        read_table(spark, data_dir, "series_extracts")
    )


def stitched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch overlapping windows, each scaled to its own peak, into a series on a common scale."""
    return revisions.stitch_series(read_table(spark, data_dir, "series_extracts"))


def log_service_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Reconcile the fetched series with the search shares computed from the raw log."""
    tables = read_tables(spark, data_dir, "searches", "watchlists", "series_extracts")
    return revisions.reconcile_with_log(*tables, as_of)


def consensus_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetches of the same keyword and scope into one series to reduce noise."""
    tables = read_tables(spark, data_dir, "series_extracts", "watchlists")
    return consensus.fit_consensus_series(*tables)


def partial_day_nowcast(
    spark: SparkSession, data_dir: str, *, first_run: date = RUN_DATE
) -> DataFrame:
    """Predict the score that a partial day will have once the next run revises it."""
    return nowcast.nowcast_partial_days(
        read_table(spark, data_dir, "series_extracts"), first_run
    )

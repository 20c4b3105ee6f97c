"""Streaming jobs that process an input table's available files and return the stored result.

When restarted with the same namespace, a job processes only files that landed since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtide.layouts import BY_DATE, BY_REGION, Layout
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table, stream_table
from searchtide.streaming.feeds import (
    HandoffValidationSink,
    HistoryRefreshSink,
    RunStatusSink,
)
from searchtide.streaming.searches import (
    DailyCountsSink,
    DailyInterestSink,
    SurgeAlertsSink,
)


def stream_date_refresh(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert landed snapshots into the by-date history, giving precedence to the latest run."""
    return _refresh(spark, data_dir, namespace, BY_DATE)


def stream_region_refresh(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert landed snapshots into the by-region history, keeping the latest for each month."""
    return _refresh(spark, data_dir, namespace, BY_REGION)


def refresh_stream(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Build a by-date history from landed snapshots, without seeding it from existing history."""
    sink = HistoryRefreshSink(namespace or Namespace.scratch(spark), BY_DATE)
    return sink.catch_up(stream_table(spark, data_dir, "date_batches"))


def stream_run_assembly(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Track incoming per-keyword fetches and report when a run has all its keywords."""
    watchlists = read_table(spark, data_dir, "watchlists")
    sink = RunStatusSink(namespace or Namespace.scratch(spark), watchlists)
    return sink.catch_up(stream_table(spark, data_dir, "series_extracts"))


def stream_handoff_intake(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Validate incoming CSV hand-off files and quarantine those that cannot be loaded."""
    watchlists = read_table(spark, data_dir, "watchlists")
    sink = HandoffValidationSink(namespace or Namespace.scratch(spark), watchlists)
    return sink.catch_up(stream_table(spark, data_dir, "handoff_files"))


def stream_daily_counts(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Maintain daily search counts from the log stream, finalising days older than a month."""
    sink = DailyCountsSink(namespace or Namespace.scratch(spark))
    return sink.catch_up(stream_table(spark, data_dir, "searches"))


def stream_daily_interest(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Update every watchlist's trailing-month scores as searches arrive."""
    watchlists = read_table(spark, data_dir, "watchlists")
    sink = DailyInterestSink(namespace or Namespace.scratch(spark), watchlists)
    return sink.catch_up(stream_table(spark, data_dir, "searches"))


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Emit an alert when a keyword's daily search count triples relative to the previous week."""
    sink = SurgeAlertsSink(namespace or Namespace.scratch(spark))
    return sink.catch_up(stream_table(spark, data_dir, "searches"))


def _refresh(
    spark: SparkSession, data_dir: str, namespace: Namespace | None, layout: Layout
) -> DataFrame:
    sink = HistoryRefreshSink(namespace or Namespace.scratch(spark), layout)
    sink.history.seed(read_table(spark, data_dir, layout.table))
    return sink.catch_up(stream_table(spark, data_dir, layout.batch_table))

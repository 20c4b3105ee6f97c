"""Audit jobs for feeds, loads and daily tasks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.layouts import LAYOUTS
from searchtide.loading import audit, tasks
from searchtide.operators import alignment, conformance, handoff
from searchtide.plans.defaults import FIRST_RUN, LAST_RUN
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table, read_tables


def load_report(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Save each landed batch's outcome and the number of rows it kept, replaced and added."""
    by_date, by_region = (
        audit.build_load_report(
            *read_tables(spark, data_dir, layout.table, layout.batch_table), layout
        )
        for layout in LAYOUTS
    )
    return (namespace or Namespace.scratch(spark)).save(
        "load_audit", by_date.union(by_region)
    )


def score_versions(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Save the version history of each daily score for point-in-time lookups."""
    versions = audit.score_versions(read_table(spark, data_dir, "date_batches"))
    return (namespace or Namespace.scratch(spark)).save("score_versions", versions)


def batch_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the target tables' rules by landed batch, column and rule."""
    by_date, by_region = (
        conformance.count_rule_violations(
            read_table(spark, data_dir, layout.batch_table), layout
        )
        for layout in LAYOUTS
    )
    return by_date.union(by_region)


def handoff_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV hand-off files without a schema and report each column's inferred type."""
    return handoff.infer_column_types(read_table(spark, data_dir, "handoff_files"))


def alignment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days and regions dropped or duplicated by aligning a run, and the slots responsible."""
    tables = read_tables(
        spark, data_dir, "series_extracts", "region_extracts", "watchlists"
    )
    return alignment.alignment_losses(*tables)


def task_outcome_notices(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Enqueue one success or failure notification per finished daily task in the outbox table."""
    notifications = tasks.build_task_notifications(
        read_table(spark, data_dir, "task_attempts")
    )
    return tasks.enqueue_notifications(
        notifications, namespace or Namespace.scratch(spark)
    )


def missed_run_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN
) -> DataFrame:
    """Find the daily runs that need a backfill, and the task at which each must resume."""
    tables = read_tables(spark, data_dir, "watchlists", "task_attempts")
    return tasks.find_missed_runs(*tables, first_run, last_run)


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly retry frequency and cost of failures for each daily task."""
    return tasks.task_reliability(read_table(spark, data_dir, "task_attempts"))

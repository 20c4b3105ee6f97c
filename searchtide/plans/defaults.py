"""Default dates, scope and history source for jobs.

The fixed dates match the sample data and apply only to trial runs that persist nothing. A job that
writes to an explicit namespace, or is started from the command line, runs as of today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchtide.layouts import BY_DATE, Layout
from searchtide.loading.loader import ensure_history_table
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table

LOG_START = date(2023, 4, 1)
HISTORY_START = date(2022, 9, 1)
HISTORY_END = date(2023, 8, 20)

FIRST_RUN = date(2023, 8, 1)
RUN_DATE = date(2023, 8, 31)
LAST_RUN = date(2023, 9, 5)

# The default scope: Argentina, in the politics category.
GEO = "AR"
CATEGORY = 396


def resolve_run_date(
    run_date: date | None, namespace: Namespace | None, trial_date: date
) -> date:
    """Return ``run_date``, defaulting to today with a namespace and ``trial_date`` without one."""
    return run_date or (trial_date if namespace is None else date.today())


def resolve_run_range(
    first_run: date | None,
    last_run: date | None,
    namespace: Namespace | None,
    trial_first_run: date = FIRST_RUN,
) -> tuple[date, date]:
    """Return the first and last run dates. With a namespace, the range defaults to today only."""
    last_run = resolve_run_date(last_run, namespace, LAST_RUN)
    return first_run or (trial_first_run if namespace is None else last_run), last_run


def resolve_history(
    namespace: Namespace | None,
    spark: SparkSession,
    data_dir: str,
    layout: Layout = BY_DATE,
) -> DataFrame:
    """Read history from ``namespace``, falling back to ``data_dir`` if it is missing or empty."""
    if (
        namespace is not None
        and not (
            stored_history := ensure_history_table(namespace, layout).peek()
        ).isEmpty()
    ):
        return stored_history.select(*layout.columns)
    return read_table(spark, data_dir, layout.table)

"""The scheduled daily job: two extract tasks that write CSV hand-offs, then two load tasks.

Every task is idempotent. An extract overwrites its hand-off and a load skips anything the
load log marks as applied, so an interrupted run can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchtide.loading.feeds import EXTRACTS, extract_feed
from searchtide.loading.loader import Loader
from searchtide.loading.refresh import DATE_EXTRACT, ExtractSpec, region_extract
from searchtide.sources import files
from searchtide.sources.inputs import read_table

logger = logging.getLogger(__name__)

# The tasks of a daily run, in execution order.
TASKS = ("extract_region", "extract_date", "load_region", "load_date")

RUNS_SCHEMA = "watchlist_id bigint, as_of date, revision bigint"

# Completion callback. Receives the task name and, if retries were exhausted, the last error.
Notifier = Callable[[str, Exception | None], None]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed task and the delay between attempts."""

    retries: int = 5
    delay: timedelta = timedelta(minutes=3)

    def run(self, name: str, task: Callable[[], object]) -> None:
        """Run ``task`` until it succeeds; re-raise its last error once retries are exhausted."""
        for retries_left in range(self.retries, -1, -1):
            try:
                task()
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "task %s crashed; trying again in %s", name, self.delay
                )
                sleep(self.delay.total_seconds())
            else:
                logger.info("task %s succeeded", name)
                return


@dataclass(frozen=True)
class DatasetTasks:
    """The extract and load tasks for one dataset, which share only the CSV hand-off.

    The hand-off lists the runs as well as their rows, so a fetch that lands between the two tasks
    is picked up by the next execution instead of being marked as loaded.
    """

    dataset: ExtractSpec
    loader: Loader
    data_dir: str
    handoff_folder: str
    run_dates: Sequence[date] | None

    def extract(self) -> None:
        """Align the runs that are new or have new fetches, and write them to the CSV hand-off."""
        spark = self.loader.spark
        dataset_name = self.dataset.layout.dataset
        with self.loader.recording_crashes(EXTRACTS):
            fetches = read_table(spark, self.data_dir, self.dataset.source)
            watchlists = read_table(spark, self.data_dir, "watchlists")
            if self.run_dates is not None:
                fetches = fetches.filter(col("as_of").isin(list(self.run_dates)))
            aligned, runs = self.dataset.align_pending(self.loader, fetches, watchlists)
            files.write_csv(aligned, self.handoff_folder, dataset_name)
            files.write_csv(runs, self.handoff_folder, f"{dataset_name}_runs")

    def load(self) -> None:
        """Load the CSV hand-off into the history table."""
        layout = self.dataset.layout
        with self.loader.recording_crashes(EXTRACTS):
            self.loader.seed(read_table(self.loader.spark, self.data_dir, layout.table))
            aligned = self._handed_over(layout.dataset, layout.handoff_schema)
            runs = self._handed_over(f"{layout.dataset}_runs", RUNS_SCHEMA)
        self.loader.load(extract_feed(aligned, runs))

    def _handed_over(self, name: str, schema: str) -> DataFrame:
        return files.read_csv(
            self.loader.spark, files.csv_path(self.handoff_folder, name), schema
        )


def run_daily(
    data_dir: str,
    handoff_folder: str,
    region_loader: Loader,
    date_loader: Loader,
    run_dates: Sequence[date] | None = None,
    retry: RetryPolicy = RetryPolicy(),
    notify: Notifier | None = None,
    year_labels: bool = False,
) -> None:
    """Run the four tasks for the given run dates, defaulting to all fetched dates.

    The loaders determine whether history is stored in Parquet or in a warehouse. An empty history
    table is seeded from ``data_dir``. A task that exhausts its retries aborts the run.
    """
    region_spec = region_extract(year_labels)
    region_tasks = DatasetTasks(
        region_spec, region_loader, data_dir, handoff_folder, run_dates
    )
    date_tasks = DatasetTasks(
        DATE_EXTRACT, date_loader, data_dir, handoff_folder, run_dates
    )
    for name, task in zip(
        TASKS,
        [region_tasks.extract, date_tasks.extract, region_tasks.load, date_tasks.load],
    ):
        try:
            retry.run(name, task)
        except Exception as error:
            _report(notify, name, error)
            raise
        _report(notify, name, None)


def _report(notify: Notifier | None, task_name: str, error: Exception | None) -> None:
    """Send a task notification. Delivery errors are only logged, so they cannot fail the run."""
    if notify is None:
        return
    try:
        notify(task_name, error)
    except Exception:
        logger.exception("could not report the outcome of task %s", task_name)

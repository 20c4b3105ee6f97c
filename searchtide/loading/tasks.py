"""Monitor daily tasks using the task attempt log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    format_string,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from searchtide.functions import dates
from searchtide.loading.daily_run import TASKS, RetryPolicy
from searchtide.loading.tables import append_new_rows
from searchtide.operators.skew import top_n_per_key
from searchtide.operators.watchlists import generate_daily_runs
from searchtide.sources.catalog import Namespace

TASK_RUN_KEYS = ["watchlist_id", "run_date", "task"]


def build_task_notifications(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Build one notification per task run whose last attempt succeeded or exhausted its retries."""
    last_attempts = top_n_per_key(
        attempts, TASK_RUN_KEYS, [desc("try_number"), desc("attempt_id")], 1
    )
    succeeded = col("status") == "success"
    retries_exhausted = (col("status") == "failed") & (
        col("try_number") > retry.retries
    )
    error = when(retries_exhausted, col("error_text"))
    summary = format_string(
        "Task %s of watchlist %d for %s %s on try %d",
        "task",
        "watchlist_id",
        col("run_date").cast("string"),
        when(succeeded, "succeeded").otherwise("failed"),
        "try_number",
    )
    return last_attempts.filter(succeeded | retries_exhausted).select(
        *TASK_RUN_KEYS,
        col("status").alias("outcome"),
        col("try_number").alias("tries"),
        "ended_at",
        error.alias("error_text"),
        concat_ws(": ", summary, error).alias("message"),
    )


def enqueue_notifications(notifications: DataFrame, namespace: Namespace) -> DataFrame:
    """Append notifications to the outbox for a mailer to send, at most one per task run."""
    outbox = namespace.ensure_table("notice_outbox", notifications.schema)
    append_new_rows(outbox, notifications, TASK_RUN_KEYS)
    return outbox.read()


def find_missed_runs(
    watchlists: DataFrame,
    attempts: DataFrame,
    first_run: date,
    last_run: date,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Return incomplete runs in a date range, each with its first task that has not succeeded."""
    failed = col("status") == "failed"
    progress = (
        attempts.filter(col("run_date").between(first_run, last_run))
        .groupBy(*TASK_RUN_KEYS)
        .agg(
            count_if(col("status") == "success").alias("successes"),
            count_if(failed).alias("failures"),
            F.max(when(failed, col("ended_at"))).alias("last_failure"),
        )
    )
    expected_tasks = generate_daily_runs(watchlists, first_run, last_run).select(
        "watchlist_id",
        col("as_of").alias("run_date"),
        posexplode(lit(list(TASKS))).alias("position", "task"),
    )
    incomplete_tasks = expected_tasks.join(progress, TASK_RUN_KEYS, "left").filter(
        zeroifnull("successes") == 0
    )
    state = (
        when(col("failures").isNull(), "not_started")
        .when(col("failures") > retry.retries, "exhausted")
        .otherwise("retry")
    )
    return top_n_per_key(
        incomplete_tasks, ["watchlist_id", "run_date"], ["position"], 1
    ).select(
        "watchlist_id",
        "run_date",
        col("task").alias("next_task"),
        zeroifnull("failures").alias("failed_tries"),
        state.alias("run_state"),
        when(state == "retry", col("last_failure") + retry.delay).alias("retry_at"),
    )


def task_reliability(attempts: DataFrame) -> DataFrame:
    """Count runs per task and week that succeeded on the first try, after a retry, or never.

    ``lost_seconds`` is the time spent on failed attempts.
    """
    first_success = F.min(when(col("status") == "success", col("try_number")))
    duration = dates.seconds_between(col("started_at"), col("ended_at"))
    lost_seconds = when(
        (col("status") == "failed") & (duration > 0), floor(duration)
    ).otherwise(0)
    return (
        attempts.groupBy(*TASK_RUN_KEYS)
        .agg(
            first_success.alias("first_success"),
            count("*").alias("attempts"),
            F.sum(lost_seconds).alias("lost_seconds"),
        )
        .groupBy("task", dates.week_start("run_date").alias("week_start"))
        .agg(
            count_if(col("first_success") <= 1).alias("succeeded_at_once"),
            count_if(col("first_success") > 1).alias("saved_by_retry"),
            count_if(col("first_success").isNull()).alias("never_succeeded"),
            F.sum("attempts").alias("attempts"),
            F.sum("lost_seconds").alias("lost_seconds"),
        )
    )

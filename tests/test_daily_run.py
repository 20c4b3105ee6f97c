"""Tests for the daily job's task order, retries and recovery. All failures are simulated."""

import logging
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from searchtide import BY_DATE, ParquetLoader
from searchtide.loading.daily_run import RetryPolicy
from searchtide.plans.etl.loads import daily_run
from tests.odd_tables import RUN_DATES
from tests.support import assert_matches_reference_sql, collect_row_multiset


def test_retries_failing_task_five_times_at_three_minute_intervals(monkeypatch):
    delays = []
    monkeypatch.setattr("searchtide.loading.daily_run.sleep", delays.append)
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run("doomed", lambda: 1 / 0)
    assert delays == [180] * 5


def test_recovers_from_crash_and_reruns_are_idempotent(
    spark, odd_dir, namespace, monkeypatch, caplog
):
    original_publish = ParquetLoader.publish
    pending_errors = [OSError("disk detached")]

    def flaky_publish(loader, outcomes):
        if loader.layout is BY_DATE and pending_errors:
            raise pending_errors.pop()
        original_publish(loader, outcomes)

    monkeypatch.setattr(ParquetLoader, "publish", flaky_publish)
    options = {
        "namespace": namespace,
        "retry": RetryPolicy(retries=1, delay=timedelta(0)),
    }

    with caplog.at_level(logging.INFO, "searchtide"):
        daily_run(spark, odd_dir, run_dates=RUN_DATES[:2], **options)

    assert [message.split()[1:3] for message in caplog.messages] == [
        ["extract_region", "succeeded"],
        ["extract_date", "succeeded"],
        ["load_region", "succeeded"],
        ["load_date", "crashed;"],
        ["load_date", "succeeded"],
    ]
    log_df = ParquetLoader(namespace, BY_DATE).read_log()
    assert set(collect_row_multiset(log_df, "load_id")) == {
        (20230828,),
        (20230830,),
        (None,),
    }
    assert collect_row_multiset(log_df.filter("load_id is null"), "error_text") == {
        ("OSError: disk detached",): 1
    }

    assert_matches_reference_sql(
        daily_run(spark, odd_dir, **options).toArrow(), daily_run, odd_dir
    )


def test_reports_every_outcome_even_if_notifier_raises(
    spark, odd_dir, namespace, tmp_path
):
    data_dir = tmp_path / "without_series"
    shutil.copytree(
        odd_dir, data_dir, ignore=shutil.ignore_patterns("series_extracts.parquet")
    )
    notifications = []

    def notify(task, error):
        notifications.append((task, error))
        raise ConnectionError("the mail server is down")

    with pytest.raises(AnalysisException, match="series_extracts") as exc_info:
        daily_run(
            spark,
            str(data_dir),
            namespace=namespace,
            retry=RetryPolicy(0),
            notify=notify,
        )
    assert notifications == [("extract_region", None), ("extract_date", exc_info.value)]

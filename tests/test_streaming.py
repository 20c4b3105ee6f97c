"""Streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searchtide import BY_DATE, BY_REGION, read_table, stream_table
from searchtide.plans.live import streams
from searchtide.sources.catalog import Table
from searchtide.streaming import searches
from searchtide.streaming.counter import DailyCounter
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
from tests.support import (
    assert_matches_reference_sql,
    august,
    collect_row_multiset,
    make_dataframe,
    search,
)


def seeded_refresh(namespace, read):
    sink = HistoryRefreshSink(namespace, BY_REGION)
    sink.history.seed(read("region_history"))
    return sink


def make_watchlist_sink_factory(sink_class):
    return lambda namespace, read: sink_class(namespace, read("watchlists"))


SINKS = {
    streams.stream_region_refresh: ("region_batches", seeded_refresh),
    streams.stream_run_assembly: (
        "series_extracts",
        make_watchlist_sink_factory(RunStatusSink),
    ),
    streams.stream_handoff_intake: (
        "handoff_files",
        make_watchlist_sink_factory(HandoffValidationSink),
    ),
    streams.stream_daily_counts: (
        "searches",
        lambda namespace, read: DailyCountsSink(namespace),
    ),
    streams.stream_daily_interest: (
        "searches",
        make_watchlist_sink_factory(DailyInterestSink),
    ),
    streams.stream_surge_alerts: (
        "searches",
        lambda namespace, read: SurgeAlertsSink(namespace),
    ),
}


@pytest.mark.parametrize("job", SINKS)
def test_stream_processes_exactly_once_after_crash_before_commit(
    spark, odd_dir, namespace, tmp_path, job
):
    source, make_sink = SINKS[job]
    data_dir = tmp_path / "landing [1]"
    shutil.copytree(
        odd_dir, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    landing_dir = data_dir / f"{source}.parquet"
    landing_dir.mkdir()
    # Rows in odd_dir are in random order, so duplicates, batches and fetches span both files.
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    pq.write_table(rows.slice(0, len(rows) // 2), landing_dir / "first.parquet")
    pq.write_table(rows.slice(len(rows) // 2), landing_dir / "second.parquet")

    sink = make_sink(namespace, lambda name: read_table(spark, odd_dir, name))
    original_absorb = sink.absorb

    def process_batch_then_crash(batch, epoch):
        original_absorb(batch, epoch)
        if epoch == 1:
            raise OSError("made-up crash")

    sink.absorb = process_batch_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        sink.catch_up(stream_table(spark, str(data_dir), source, files_per_batch=1))

    assert_matches_reference_sql(
        job(spark, str(data_dir), namespace=namespace).toArrow(), job, odd_dir
    )


def test_refresh_keeps_latest_snapshot_per_key_and_quarantines_only_invalid_rows(
    spark, namespace
):
    sink = HistoryRefreshSink(namespace, BY_DATE)
    newer_rows = [
        (1, 1, august(3), "2023-08-02", 80),
        (1, 1, august(3), "2023-08-03", 40000),
    ]
    stale_rows = [
        (2, 1, august(2), day, 40) for day in ("2023-08-01", "2023-08-02", None)
    ]

    for epoch, rows in enumerate([newer_rows, stale_rows]):
        sink.absorb(make_dataframe(spark, "date_batches", rows), epoch)

    stored_scores = sorted(collect_row_multiset(sink.read(), "score_date", "score_1"))
    assert stored_scores == [("2023-08-01", 40), ("2023-08-02", 80)]
    assert set(collect_row_multiset(sink.quarantine.read(), "score_1", "problem")) == {
        (40000, "score_1: overflow"),
        (40, "score_date: null_key"),
    }


def test_late_searches_for_previous_month_withdraw_alert(spark, namespace):
    sink = SurgeAlertsSink(namespace)
    surge_rows = [search("a", august(1), geo="AR") for _ in range(5)]
    late_rows = [search("a", date(2023, 7, 25), geo="AR") for _ in range(12)]

    sink.absorb(make_dataframe(spark, "searches", surge_rows), 0)
    assert collect_row_multiset(sink.read()) == {("AR", "a", august(1), 5, 0): 1}

    sink.absorb(make_dataframe(spark, "searches", late_rows), 1)
    assert collect_row_multiset(sink.read()) == {
        ("AR", "a", date(2023, 7, 25), 12, 0): 1
    }
    assert collect_row_multiset(
        sink.alerts.read().filter("withdrawn"), "search_day"
    ) == {(august(1),): 1}


def test_late_searches_are_counted_without_rewriting_existing_files(spark, namespace):
    sink = DailyCountsSink(namespace)
    first_row = search("a", august(1))
    late_row = {**search("a", august(1)), "received_at": datetime(2023, 8, 20)}

    sink.absorb(make_dataframe(spark, "searches", [first_row]), 0)
    files_before = set(sink.read().inputFiles())
    sink.absorb(make_dataframe(spark, "searches", [first_row, late_row]), 1)

    assert collect_row_multiset(sink.read(), "search_day", "search_count") == {
        (august(1), 2): 1
    }
    assert files_before < set(sink.read().inputFiles())


def test_single_row_batch_rewrites_one_bucket_of_one_month_partition(
    spark, odd_dir, namespace
):
    HistoryRefreshSink(namespace, BY_DATE, 3).history.seed(
        read_table(spark, odd_dir, "date_history")
    )
    sink = HistoryRefreshSink(namespace, BY_DATE)
    files_before = set(sink.read().inputFiles())

    sink.absorb(
        make_dataframe(spark, "date_batches", [(1, 1, august(21), "2023-08-20", 77)]), 0
    )

    (replaced_file,) = files_before - set(sink.read().inputFiles())
    assert "month=2023-08/bucket=" in replaced_file
    key_filter = "watchlist_id = 1 and score_date = '2023-08-20'"
    assert collect_row_multiset(sink.read().filter(key_filter), "score_1") == {(77,): 1}


def test_searches_on_min_and_max_dates_trigger_alerts(spark, namespace):
    sink = SurgeAlertsSink(namespace)
    boundary_dates = [date.min, date.max]
    for epoch, count in enumerate([2, 3]):
        rows = [
            search("a", day, geo="AR") for day in boundary_dates for _ in range(count)
        ]
        sink.absorb(make_dataframe(spark, "searches", rows), epoch)
    assert collect_row_multiset(sink.read()) == {
        ("AR", "a", day, 5, 0): 1 for day in boundary_dates
    }


def test_surges_are_recomputed_only_for_keywords_in_batch(
    spark, namespace, monkeypatch
):
    sink = SurgeAlertsSink(namespace)
    original_surges = searches.surges
    evaluated_keywords = []

    def spy_on_surges(counts):
        evaluated_keywords.append(
            {keyword for (keyword,) in collect_row_multiset(counts, "keyword")}
        )
        return original_surges(counts)

    monkeypatch.setattr(searches, "surges", spy_on_surges)
    for epoch, keywords in enumerate(["ab" * 5, "b"]):
        rows = [search(keyword, august(1), geo="AR") for keyword in keywords]
        sink.absorb(make_dataframe(spark, "searches", rows), epoch)

    assert evaluated_keywords == [{"a", "b"}, {"b"}]
    assert set(collect_row_multiset(sink.read(), "keyword", "search_count")) == {
        ("a", 5),
        ("b", 6),
    }


def test_counts_stay_exact_and_file_count_bounded_after_compaction_crash(
    spark, namespace
):
    original_overwrite = Table.overwrite
    first_row = search("a", august(1))

    def truncate_counts_then_crash(table, df):
        if table.name != "counts":
            return original_overwrite(table, df)
        table._empty_partition(["2023-08-01"])
        raise OSError("made-up crash")

    def add_batch(epoch):
        counter = DailyCounter(namespace, "counts", "keyword string", fold_every=3)
        counter.add(
            make_dataframe(
                spark, "searches", [first_row, {**first_row, "search_id": -epoch}]
            ),
            epoch,
        )
        return counter

    for epoch in range(7):
        if epoch == 2:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
                patch.setattr(Table, "overwrite", truncate_counts_then_crash)
                add_batch(epoch)
        counter = add_batch(epoch)
        assert all(
            len(table.read().inputFiles()) <= 3
            for table in (counter.table, counter.seen)
        )
    assert collect_row_multiset(counter.totals()) == {(august(1), "a", 8): 1}

"""Tests for date expressions and the time filters built on them."""

import calendar
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_add

from searchtide import read_table
from searchtide.functions import dates
from searchtide.operators import scope
from tests.support import (
    august,
    collect_row_multiset,
    make_dataframe,
    get_physical_plan,
    search,
)


@pytest.mark.parametrize("months", [1, 3])
def test_trailing_window_start_clamps_to_end_of_shorter_month(spark, months):
    days_df = spark.range(1).select(
        dates.explode_days(date(2023, 1, 1), date(2024, 12, 31)).alias("day")
    )
    bounds = days_df.select(*dates.trailing_window_bounds(col("day"), months)).collect()
    assert len(bounds) == 731
    for start, end in bounds:
        year, month = divmod(end.year * 12 + end.month - 1 - months, 12)
        assert start == date(
            year, month + 1, min(end.day, calendar.monthrange(year, month + 1)[1])
        )


@pytest.mark.parametrize("months", dates.WINDOW_MONTHS)
def test_last_run_covering_includes_day_and_next_run_excludes_it(spark, months):
    days_df = spark.range(1).select(
        dates.explode_days(date(2023, 1, 1), date(2024, 12, 31)).alias("day")
    )
    last_run_date = dates.last_run_covering(col("day"), months)
    window_starts = [
        dates.subtract_months(as_of, months)
        for as_of in (last_run_date, date_add(last_run_date, 1))
    ]
    assert all(
        start <= day < next_start
        for day, start, next_start in collect_row_multiset(
            days_df, "day", *window_starts
        )
    )


def test_parse_iso_date_accepts_only_strictly_valid_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-8-1",
        "2023-08-01 ",
        "2023-08-01\n",
        "0000-01-01",
        "2023",
    ]
    invalid += ["", None]
    texts_df = make_dataframe(
        spark, "text string", [(text,) for text in ["2024-02-29", *invalid]]
    )
    parsed_df = texts_df.select(dates.parse_iso_date(col("text")))
    assert collect_row_multiset(parsed_df) == {
        (date(2024, 2, 29),): 1,
        (None,): len(invalid),
    }


def test_date_expressions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_ts = datetime(2023, 9, 3, 0, 30)
    later_ts = dst_gap_ts.replace(hour=2)
    timestamps_df = make_dataframe(
        spark, "ts timestamp_ntz, later timestamp_ntz", [(dst_gap_ts, later_ts)]
    )
    result_df = timestamps_df.select(
        dates.hour_start("ts"),
        dates.week_start("ts"),
        dates.month_label("ts"),
        dates.timeframe_label(dates.month_start("ts"), "ts"),
        dates.seconds_between(col("ts"), col("later")),
    )
    assert tuple(result_df.first()) == (
        datetime(2023, 9, 3),
        august(28),
        "Sep",
        "2023-09-01 2023-09-03",
        7200.0,
    )


def test_trailing_window_includes_entire_first_and_last_day(spark):
    timestamps = {
        "before": datetime(2023, 7, 30, 23, 59, 59, 999999),
        "first": datetime(2023, 7, 31),
        "last": datetime(2023, 8, 31, 23, 59, 59, 999999),
        "after": datetime(2023, 9, 1),
    }
    searches_df = make_dataframe(
        spark, "searches", [search(*item) for item in timestamps.items()]
    )
    filtered_df = scope.filter_trailing(searches_df, dates.ONE_MONTH, august(31))
    assert set(collect_row_multiset(filtered_df, "keyword")) == {("first",), ("last",)}
    assert set(
        collect_row_multiset(
            scope.filter_keywords(filtered_df, ["last", "First"]), "keyword"
        )
    ) == {("last",)}


def test_rejects_invalid_date_ranges(spark):
    searches_df = make_dataframe(spark, "searches", [])
    with pytest.raises(ValueError, match="before its start"):
        scope.filter_range(searches_df, august(2), august(1))
    with pytest.raises(ValueError, match="unknown timeframe"):
        scope.filter_trailing(searches_df, "today 5-y", august(1))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    searches_df = scope.filter_scope(
        read_table(spark, sample_dir, "searches"), "AR", 396
    )
    in_range_df = scope.filter_range(searches_df, august(1), august(2))
    plan = get_physical_plan(scope.count_searches(in_range_df, "city"))
    range_filters = ["GreaterThanOrEqual(ts,", "LessThan(ts,"]
    for pushed_filter in ["EqualTo(geo,AR)", "EqualTo(category,396)", *range_filters]:
        assert pushed_filter in plan
    assert "keyword" not in plan

"""Test that loads, backfills, maintenance jobs and reports share one history per namespace."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from searchtide.loading.feeds import log_feed
from searchtide.plans.etl import loads
from searchtide.sources.inputs import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    august,
    collect_row_multiset,
    search,
)

TABLES = {
    "watchlists": [(1, ["a"])],
    "places": [("AR-A", "Salta", None, "AR")],
    "searches": [search("a", august(day), geocode="AR-A") for day in (9, 10)],
    "date_history": [(1, "2023-07-01", 5)],
    "series_extracts": [
        (1, 1, august(20), "a", datetime(2023, 8, day), 20) for day in (10, 20)
    ],
    "region_extracts": [
        (year, 1, date(year, 8, 20), "a", "Salta", "AR-A", year % 100)
        for year in (2023, 2024)
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small_tables")
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, TABLES.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_persisted_load_defaults_as_of_to_today(spark, small_dir, namespace):
    history = loads.daily_interest_load(spark, small_dir, namespace=namespace)
    days = sorted(day for (day,) in collect_row_multiset(history, "score_date"))
    assert days[-1] == str(date.today()) and not [
        day for day in days if "2023-08" in day
    ]


def test_year_labels_prevent_overwriting_same_month_of_previous_year(
    spark, small_dir, namespace
):
    options = {"year_labels": True, "namespace": namespace}
    loads.region_history_refresh(spark, small_dir, **options)
    loads.regional_interest_load(spark, small_dir, as_of=date(2023, 9, 1), **options)
    run_range = {"first_run": date(2021, 8, 31), "last_run": date(2022, 8, 1)}
    stored = collect_row_multiset(
        loads.region_backfill(spark, small_dir, **run_range, **options),
        "mes",
        "score_1",
    )
    assert {("2021-08", 0), ("2022-08", 0), ("2023-08", 23), ("2024-08", 24)} < set(
        stored
    )
    assert stored["2023-09", 100] == 1 and stored.total() == 16


def test_batched_catch_up_is_idempotent_and_matches_reference_sql(
    spark, odd_dir, namespace
):
    job = loads.shared_history_catch_up
    first_range = (august(21), august(30))
    for first_run, last_run in [
        first_range,
        (august(31), date(2023, 9, 5)),
        first_range,
    ]:
        table = job(
            spark, odd_dir, first_run=first_run, last_run=last_run, namespace=namespace
        )
    assert_matches_reference_sql(table.toArrow(), job, odd_dir)
    assert not spark.read.parquet(namespace.path("date_history_gaps")).isEmpty()

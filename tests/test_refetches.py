"""Test that persisted history picks up fetches that arrive after their run was loaded."""

import pytest

from searchtide import ParquetLoader, WarehouseLoader
from searchtide.loading.refresh import DATE_EXTRACT, region_extract
from searchtide.plans.etl.loads import daily_run, late_fetch_corrections
from searchtide.sources.files import csv_path, read_csv
from tests.support import collect_row_multiset, make_dataframe


@pytest.fixture(params=["namespace", "warehouse"])
def make_loader(request):
    loader_class = ParquetLoader if request.param == "namespace" else WarehouseLoader
    return lambda layout: loader_class(request.getfixturevalue(request.param), layout)


def landing(spark, dataset, loader, *columns):
    """Return a function that appends source rows, refreshes the history and returns its contents."""
    source_rows = []
    watchlists = make_dataframe(spark, "watchlists", [(1, ["a"])])

    def append_and_refresh(*rows):
        source_rows.extend(rows)
        dataset.refresh(
            loader, make_dataframe(spark, dataset.source, source_rows), watchlists
        )
        return collect_row_multiset(loader.read(), *columns)

    return append_and_refresh


def test_late_fetch_corrections_are_idempotent_and_daily_run_exports_no_date_rows(
    spark, odd_dir, namespace
):
    assert not late_fetch_corrections(spark, odd_dir, namespace=namespace).isEmpty()
    assert late_fetch_corrections(spark, odd_dir, namespace=namespace).isEmpty()

    daily_run(spark, odd_dir, namespace=namespace)
    date_path, region_path = (
        csv_path(namespace.path("handoff"), name) for name in ("date", "region")
    )
    assert (
        read_csv(spark, date_path).isEmpty()
        and not read_csv(spark, region_path).isEmpty()
    )

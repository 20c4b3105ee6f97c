"""Tests for the command-line interface."""

import json
from datetime import date

import pytest
from searchtide.cli import main
from searchtide.plans.etl.loads import warehouse_region_load
from searchtide.plans.registry import discover_jobs
from tests.support import collect_row_multiset


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_does_not_overwrite_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "filter_scope",
        odd_dir,
        "--geo",
        "ZZ",
        "--category",
        "",
        "--output",
        output_path,
    ]
    main(args)
    scopes = collect_row_multiset(spark.read.parquet(output_path), "geo", "category")
    assert set(scopes) == {("ZZ", 396), ("ZZ", 1), ("ZZ", None)}
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_run_date_defaults_to_today_and_backfill_requires_start_date(
    spark, odd_dir, tmp_path
):
    main(["daily_interest", odd_dir, "--output", str(tmp_path / "result")])
    assert set(
        collect_row_multiset(spark.read.parquet(str(tmp_path / "result")), "as_of")
    ) == {(date.today(),)}
    with pytest.raises(SystemExit):
        main(["date_backfill", odd_dir])

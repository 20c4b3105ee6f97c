"""Tests for table storage layout and job idempotency."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from searchtide import BY_DATE, BY_REGION, read_table
from searchtide.loading.ingest import ingest_searches, land_series, read_landed_searches
from searchtide.loading.loader import ensure_history_table
from searchtide.loading.maintenance import repair_history, write_clustered
from searchtide.loading.tables import upsert_table
from searchtide.operators.scope import count_searches, filter_range
from searchtide.plans.etl import audits, extracts, loads
from searchtide.session import get_checkpoint_dir
from searchtide.sources.catalog import Table
from searchtide.sources.files import scan_series
from tests.support import (
    assert_matches_reference_sql,
    august,
    collect_row_multiset,
    make_dataframe,
    get_physical_plan,
    search,
    session_settings,
)


@pytest.mark.parametrize(
    "job",
    [audits.task_outcome_notices],
)
def test_rerun_is_idempotent_and_preserves_existing_files(
    spark, odd_dir, namespace, job
):
    files = job(spark, odd_dir, namespace=namespace).inputFiles()
    rerun_result = job(spark, odd_dir, namespace=namespace)
    assert_matches_reference_sql(rerun_result.toArrow(), job, odd_dir)
    assert files and set(files) <= set(rerun_result.inputFiles())


def test_ingest_deduplicates_overlapping_batches_and_partitions_by_day(
    spark, namespace
):
    places = make_dataframe(spark, "places", [("AR-X", "Córdoba", None, "AR")])
    valid_row = search("a", august(1), geo="AR", geocode="AR-X")
    null_ts_row = {**search("b", august(1)), "ts": None}
    new_rows = [
        search("c", august(1), geo="UY", geocode="AR-X"),
        search("d", august(2)),
    ]

    ingest_searches(
        make_dataframe(spark, "searches", [valid_row, valid_row, null_ts_row]),
        places,
        namespace,
    )
    overlapping_batch = make_dataframe(
        spark, "searches", [valid_row, null_ts_row, *new_rows]
    )
    summary = ingest_searches(overlapping_batch, places, namespace)

    assert set(collect_row_multiset(summary)) == {
        (august(1), "ok", 1, 1),
        (august(1), "unplaced", 1, 0),
        (august(2), "unplaced", 1, 0),
        (None, "no_time", 1, 0),
    }
    second_day = filter_range(read_landed_searches(namespace), august(2), august(2))
    assert collect_row_multiset(second_day, "keyword") == {("d",): 1}
    assert all("search_day=2023-08-02" in path for path in second_day.inputFiles())
    assert (
        get_physical_plan(count_searches(second_day, "keyword")).count("Exchange") == 1
    )


def test_landed_and_raw_logs_produce_same_scores(spark, odd_dir, namespace):
    job = loads.daily_interest_load
    with pytest.raises(ValueError, match="no searches have been landed"):
        job(spark, odd_dir, landed=True, namespace=namespace)
    extracts.search_log_ingest(spark, odd_dir, namespace=namespace)
    history = job(spark, odd_dir, as_of=august(31), landed=True, namespace=namespace)
    assert_matches_reference_sql(history.toArrow(), job, odd_dir)


def test_land_series_preserves_existing_fetches_without_duplicating_them(
    spark, namespace
):
    first, second, third = ((fetch_id, 1, august(1), "a") for fetch_id in (1, 2, 3))
    land_series(
        make_dataframe(spark, "series_extracts", [first, first, second]), namespace
    )
    landing_dir = land_series(
        make_dataframe(spark, "series_extracts", [second, third]), namespace
    )
    assert collect_row_multiset(scan_series(spark, landing_dir), "fetch_id") == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
    }


def test_clustered_table_joins_staging_table_without_shuffle(spark, odd_dir, namespace):
    table = write_clustered(
        read_table(spark, odd_dir, "region_history"), namespace, BY_REGION, 4
    )
    staging = namespace.ensure_staging(table)
    assert staging.read().isEmpty() and staging.read().schema == table.read().schema
    joined = table.read().join(staging.read().hint("merge"), "geocode")
    assert "Exchange" not in get_physical_plan(joined)


def test_hot_bucket_is_written_and_read_by_multiple_tasks(spark, namespace):
    template_row = (
        make_dataframe(spark, "region_history", [(1, "Salta", "AR-A")]).first().asDict()
    )
    duplicates = spark.range(8_000, numPartitions=8).withColumns(
        {name: lit(value) for name, value in template_row.items()}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = write_clustered(duplicates, namespace, BY_REGION, 4)
    rows_per_task = collect_row_multiset(table.read_unbucketed(), spark_partition_id())
    assert rows_per_task.total() == 8_000 and max(rows_per_task.values()) <= 4_000


def test_repair_history_accounts_for_every_row_and_is_idempotent(spark, odd_dir):
    history = read_table(spark, odd_dir, "date_history")
    repaired, removed = repair_history(history)
    assert collect_row_multiset(repaired, *history.columns) + collect_row_multiset(
        removed, *history.columns
    ) == collect_row_multiset(history)
    reasons = {reason for (reason,) in collect_row_multiset(removed, "reason")}
    assert reasons == {"unusable_date", "repeated_row", "conflicting_row"}
    assert repair_history(repaired.select(*history.columns))[1].isEmpty()


def test_upsert_preserves_existing_rows_in_null_partition(spark, namespace):
    schema = "key int, value int"
    table = namespace.ensure_table("numbers", schema, {"parity": col("key") % 2})
    table.append(make_dataframe(spark, schema, [(1, 0), (2, 0), (3, 0), (None, 0)]))
    upsert_table(table, make_dataframe(spark, schema, [(1, 1), (None, 1)]), ["key"])
    assert set(collect_row_multiset(table.read())) == {
        (1, 1),
        (2, 0),
        (3, 0),
        (None, 0),
        (None, 1),
    }


def test_month_partition_is_one_sorted_file_regardless_of_input_partitioning(
    spark, odd_dir, namespace
):
    history = read_table(spark, odd_dir, "date_history").repartition(8)
    ensure_history_table(namespace, BY_DATE).seed(history)
    (path,) = Path(namespace.path("date_history", "month=2023-08")).glob("*.parquet")
    keys = [
        tuple(row.values())
        for row in pq.read_table(path, columns=BY_DATE.keys).to_pylist()
    ]
    assert keys == sorted(keys)


def test_partition_lost_in_crash_is_restored_after_restart(spark, namespace):
    def truncate_partition_then_crash(table, df):
        table._empty_partition(["1"])
        raise OSError("made-up crash")

    schema = "key int, value int"
    partition_spec = {"parity": col("key") % 2}
    table = namespace.ensure_table("numbers", schema, partition_spec)
    table.append(make_dataframe(spark, schema, [(1, 0), (2, 0), (3, 0)]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite", truncate_partition_then_crash)
        upsert_table(table, make_dataframe(spark, schema, [(1, 1)]), ["key"])

    reopened = namespace.ensure_table("numbers", schema, partition_spec)
    expected = [(1, 1), (2, 0), (3, 0)]
    assert sorted(collect_row_multiset(reopened.peek()).elements()) == expected
    assert set(collect_row_multiset(spark.table(table.identifier), "key")) == {(2,)}
    assert sorted(collect_row_multiset(reopened.read()).elements()) == expected


def test_ensure_table_rejects_same_name_at_different_location(namespace, tmp_path):
    namespace.ensure_table("numbers", "value int")
    namespace.ensure_table("numbers", "value int")
    with pytest.raises(ValueError, match="already kept at"):
        replace(namespace, location=str(tmp_path / "other")).ensure_table(
            "numbers", "value int"
        )


def test_checkpoint_dir_comes_from_session_config(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)

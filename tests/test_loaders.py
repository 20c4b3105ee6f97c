"""Tests for loading history into Parquet and a SQL database, including crash recovery."""

from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from searchtide import BY_DATE, BY_REGION, Namespace, ParquetLoader
from searchtide.loading.feeds import batch_feed, file_feed, log_feed
from searchtide.plans.etl.loads import warehouse_history_sync
from tests.support import august, collect_row_multiset, make_dataframe

HISTORY = [
    ("2023-06-30", 5),
    ("2023-07-31", 10),
    ("2023-08-01", 20),
    ("2023-08-02", 30),
    (None, 40),
]
BATCHES = [
    (1, "2023-07-31", 11),
    (1, "2023-08-01", 21),
    (1, None, 41),
    (2, "2023-08-01", None),
    (2, "2023-08-03", 50),
    (2, "2023-08-03", 50),
    (3, "2023-08-02", 31),
    (3, "2023-08-04", 40000),
]
EXPECTED_HISTORY = Counter(
    [
        ("2023-06-30", 5),
        ("2023-07-31", 11),
        ("2023-08-01", None),
        ("2023-08-02", 30),
        ("2023-08-03", 50),
        ("2023-08-03", 50),
        (None, 40),
        (None, 41),
    ]
)


def feed(spark, batches=BATCHES):
    rows = [(batch_id, 1, august(5), day, score) for batch_id, day, score in batches]
    return batch_feed(make_dataframe(spark, "date_batches", rows))


def seed_loader(loader, history=HISTORY):
    loader.seed(
        make_dataframe(loader.spark, "date_history", [(1, *row) for row in history])
    )
    return loader


def stored(loader):
    return collect_row_multiset(loader.read(), "score_date", "score_1")


day_texts = st.sampled_from(["2023-07-31", "2023-08-01", "2023-08-02", "x", "x ", None])
scores = st.sampled_from([*range(15), None, 40000])


@given(
    st.lists(st.tuples(day_texts, st.integers(0, 2)), min_size=6),
    st.lists(st.tuples(st.integers(1, 6), day_texts, scores), min_size=20),
)
def test_single_pass_load_matches_applying_batches_sequentially(
    spark, history, batches
):
    expected = history
    for _, rows in groupby(
        sorted(batches, key=lambda row: row[0]), key=lambda row: row[0]
    ):
        batch = [row[1:] for row in rows]
        if all(score != 40000 for _, score in batch):
            upsert_keys = {day for day, _ in batch} - {None}
            expected = [row for row in expected if row[0] not in upsert_keys] + batch

    loader = seed_loader(ParquetLoader(Namespace.scratch(spark), BY_DATE), history)
    loader.load(feed(spark, batches))
    assert stored(loader) == Counter(expected)


def test_restart_discards_staged_data_and_rewrites_only_affected_partitions(
    spark, namespace
):
    interrupted_loader = seed_loader(ParquetLoader(namespace, BY_DATE))
    files_before = set(interrupted_loader.read().inputFiles())
    interrupted_loader.stage(feed(spark, [(9, "2023-06-30", 99)]))
    assert stored(interrupted_loader) == Counter(HISTORY)

    restarted_loader = ParquetLoader(
        replace(namespace, name=f"{namespace.name}_unknown_so_far"), BY_DATE
    )
    restarted_loader.load(feed(spark))

    assert stored(restarted_loader) == EXPECTED_HISTORY
    (unchanged_file,) = files_before & set(restarted_loader.read().inputFiles())
    assert "month=2023-06" in unchanged_file


def test_retry_after_log_write_failure_does_not_duplicate_null_key_rows(
    spark, namespace, monkeypatch
):
    def fail_log_write(outcomes):
        raise OSError("power lost")

    interrupted_loader = seed_loader(ParquetLoader(namespace, BY_DATE))
    monkeypatch.setattr(interrupted_loader, "_write_log", fail_log_write)
    with pytest.raises(OSError, match="power lost"):
        interrupted_loader.load(feed(spark))
    assert (
        stored(interrupted_loader) == EXPECTED_HISTORY
        and interrupted_loader.read_log().isEmpty()
    )

    restarted_loader = ParquetLoader(namespace, BY_DATE)
    restarted_loader.load(feed(spark))
    assert stored(restarted_loader) == EXPECTED_HISTORY


def test_rescoring_run_overwrites_previous_scores(spark, namespace):
    loader = ParquetLoader(namespace, BY_DATE)
    for score in (40, 70):
        scored_df = make_dataframe(
            spark, BY_DATE.handoff_schema, [(1, august(5), "2023-08-05", score)]
        )
        loader.load(log_feed(scored_df))
    assert stored(loader) == {("2023-08-05", 70): 1}


def test_logs_rejected_files_with_reason(spark, namespace):
    # The invalid files are synthetic test data.
    header = ",Mes,a b,geoCode,geoName\n"
    bodies = [
        header + "0,Aug,37.0,AR-X,Córdoba\n",
        header,
        header + "0,Aug,<1,AR-X,Córdoba\n1,Aug,1,AR-A,Salta\n",
        header + "0,Aug,1,AR-XX,Córdoba\n",
        header + "0,Aug,1\n",
        ",date,a b\n",
    ]
    files = [
        (file_id, 1, august(1), "region", body) for file_id, body in enumerate(bodies)
    ]
    watchlists_df = make_dataframe(spark, "watchlists", [(1, ["a b"])])
    loader = ParquetLoader(namespace, BY_REGION)

    loader.load(
        file_feed(
            make_dataframe(spark, "handoff_files", files), watchlists_df, BY_REGION
        )
    )

    assert collect_row_multiset(loader.read(), "geoname", "score_1", "mes") == {
        ("Córdoba", 37, "Aug"): 1
    }
    assert [
        error
        for _, error in sorted(
            collect_row_multiset(loader.read_log(), "load_id", "error_text")
        )
    ] == [
        None,
        None,
        "score_1: not_a_score",
        "geocode: too_long",
        "malformed",
        "bad_header",
    ]

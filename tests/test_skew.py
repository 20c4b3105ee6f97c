"""Code paths for large or skewed data return the same results as the default paths."""

import random
from bisect import bisect_left
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    desc,
    lit,
    repeat,
    sign,
    spark_partition_id,
    when,
    zeroifnull,
)

from searchtide import BY_DATE, read_table
from searchtide.analytics.switching import count_keyword_switches, partition_timelines
from searchtide.loading import audit
from searchtide.models.consensus import fit_consensus_series
from searchtide.operators import running, skew
from searchtide.operators.components import connected_components
from searchtide.operators.upsert import delete_matching, keep_latest
from searchtide.operators.watchlists import nullify_untracked_keywords
from searchtide.plans.etl import audits
from searchtide.plans.insight import fetched
from searchtide.session import (
    MAX_SIZE_ESTIMATE,
    checkpoint_with_metrics,
    estimate_size_bytes,
)
from searchtide.sources.inputs import read_tables
from tests.support import (
    assert_matches_reference_sql,
    collect_row_multiset,
    make_dataframe,
    get_physical_plan,
    search,
    session_settings,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 > 0, col("id") % 2_000)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(spark, lopsided, how):
    lookup = spark.range(0, 2_000, 2).select(
        col("id").alias("key"), lit("text").alias("value")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        salted = skew.join_lookup(lopsided, lookup, ["key"], how)
        assert "Broadcast" not in get_physical_plan(
            salted
        ) and "_salt" in get_physical_plan(salted)
        unsalted = lopsided.join(lookup, "key", how)
        assert salted.columns == ["id", "key", *unsalted.columns[2:]]
        assert collect_row_multiset(salted) == collect_row_multiset(
            unsalted, *salted.columns
        )


def test_only_hot_keys_are_salted_in_proportion_to_frequency(lopsided):
    key = zeroifnull(col("key") + 1)
    ((hot_key, num_salts),) = skew.compute_hot_key_salts(lopsided, key).items()
    assert hot_key == 1 and num_salts == pytest.approx(
        8 * skew.SALTS_PER_TASK / 3, abs=2
    )
    assert skew.compute_hot_key_salts(lopsided, col("id")) == {}
    assert skew.compute_hot_key_salts(lopsided.limit(0), key) == {}


def test_salted_join_does_not_broadcast_large_side_despite_small_size_estimate(
    spark, lopsided
):
    lookup = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        skew.join_salted(lopsided, lookup, ["key"], "inner")
    )


@pytest.mark.parametrize(
    "threshold, most_kept", [("10m", 100), ("1k", 300), ("-1", 2_000)]
)
def test_nullify_untracked_keywords_preserves_tracked_keywords(
    spark, threshold, most_kept
):
    searches = spark.range(2_000).withColumn("keyword", col("id").cast("string"))
    watchlists = searches.filter("id < 100").select(array("keyword").alias("keywords"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        rows = nullify_untracked_keywords(searches, watchlists).collect()
    preserved_ids = {row.id for row in rows if row.keyword == str(row.id)}
    assert (
        len(rows) == 2_000
        and preserved_ids >= set(range(100))
        and len(preserved_ids) <= most_kept
    )


def test_fits_broadcast_counts_bytes_of_variable_length_values(spark):
    for value in (repeat(lit("é"), 600), array_repeat(lit("abc"), 600)):
        assert not skew.fits_broadcast(
            spark.range(1).select(value.alias("value")), 1_000
        )
    assert skew.fits_broadcast(spark.range(10), 1_000) and skew.fits_broadcast(
        spark.range(0)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: delete_matching(df, df.filter("key between 1 and 9"), ["key"]),
        lambda df: keep_latest(df, ["key"], "version"),
    ],
    ids=["delete_matching", "keep_latest"],
)
def test_upsert_distributes_hot_key_across_tasks(spark, lopsided, operator):
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, cluster_like_conf):
        result = operator(lopsided.select("key", sign("key").alias("version")))
        rows_per_task = collect_row_multiset(result, "key", spark_partition_id())
    hot_key_counts = [count for (key, _), count in rows_per_task.items() if key == 0]
    assert sum(hot_key_counts) == 10_000 and max(hot_key_counts) <= 5_000


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark, lopsided):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, low_threshold_conf):
        result = skew.join_summary(lopsided, lopsided.groupBy("key").count(), ["key"])
        result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_top_n_per_key_applies_limit_before_shuffle(lopsided):
    plan = get_physical_plan(skew.top_n_per_key(lopsided, ["key"], [desc("id")], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("cuts", [[5], [1, 3], [0, 2, 4, 6], [1, 2, 3, 4, 5, 6, 7]])
def test_count_below_matches_bisect_left_for_any_boundary_count(spark, cuts):
    values = spark.range(9).withColumn("cuts", lit(cuts))
    result = running.count_below(values, "cuts", col("id"), len(cuts))
    assert set(collect_row_multiset(result, "id", "below")) == {
        (n, bisect_left(cuts, n)) for n in range(9)
    }


def test_range_boundaries_are_computed_only_for_oversized_groups(lopsided):
    assert (
        running.compute_range_boundaries(lopsided, ["key"], "id", max_group_rows=10_000)
        == []
    )
    boundaries = running.compute_range_boundaries(
        lopsided, ["key"], "id", max_group_rows=9_999
    )
    assert (
        max(high - low for low, high in zip([0, *boundaries], [*boundaries, 30_000]))
        < 300
    )


def test_audits_are_unchanged_when_long_histories_are_range_partitioned(spark, odd_dir):
    history, batches = read_tables(spark, odd_dir, "date_history", "date_batches")
    versions = audit.score_versions(batches, max_group_rows=1)
    assert_matches_reference_sql(versions.toArrow(), audits.score_versions, odd_dir)
    report = audit.build_load_report(history, batches, BY_DATE, max_group_rows=1)
    assert collect_row_multiset(report) == collect_row_multiset(
        audit.build_load_report(history, batches, BY_DATE)
    )


def test_consensus_is_unchanged_when_large_requests_use_distributed_fit(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "series_extracts", "watchlists")
    result = fit_consensus_series(*tables, max_local_points=100)
    assert_matches_reference_sql(result.toArrow(), fetched.consensus_series, odd_dir)


def test_crawler_keyword_switches_are_counted_once_across_partitions(spark, odd_dir):
    start = datetime(2023, 8, 1, 0, 29, 59)
    timestamps = [start + timedelta(minutes=30 * step) for step in range(100)]
    crawler_rows = [
        search(keyword, ts, searcher_id=1) for keyword, ts in zip("ab" * 50, timestamps)
    ]
    assert set(
        collect_row_multiset(
            count_keyword_switches(
                make_dataframe(spark, "searches", crawler_rows * 2), cut_count=20
            )
        )
    ) == {
        (None, "a", 1),
        ("a", "b", 50),
        ("b", "a", 49),
    }
    searches = read_table(spark, odd_dir, "searches")
    assert collect_row_multiset(
        count_keyword_switches(searches, cut_count=1)
    ) == collect_row_multiset(count_keyword_switches(searches, cut_count=10_000))


def test_searches_with_identical_timestamps_are_split_into_small_partitions(
    spark, lopsided
):
    searches = lopsided.toDF("search_id", "searcher_id").withColumns(
        {"ts": lit("2023-08-01 12:00:00").cast("timestamp_ntz"), "keyword": lit("a")}
    )
    sizes = collect_row_multiset(
        partition_timelines(searches).filter("searcher_id = 0 and is_home"), "piece"
    )
    assert sizes.total() == 10_000 and max(sizes.values()) < 2_000


def test_lookup_collects_size_and_metrics_during_materialization(spark):
    lookup = skew.MaterializedLookup(spark.range(10), last=F.max("id"))
    assert lookup.is_small and lookup.summary == {"bytes": 240, "last": 9}
    assert skew.MaterializedLookup(spark.range(0), last=F.max("id")).summary == {
        "bytes": 0,
        "last": None,
    }


def test_size_estimates_stay_bounded_over_many_self_joins(spark):
    df = spark.range(3)
    for _ in range(10):
        df, metrics = checkpoint_with_metrics(df.join(df, "id"), rows=F.count("*"))
        assert metrics == {"rows": 3} and estimate_size_bytes(df) < MAX_SIZE_ESTIMATE


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(1_500, leaf) for leaf in range(1_000, 2_000)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (7_001, 7_000),
        (7_000, 7_001),
        (9_000, 9_000),
    ]

    roots = connected_components(make_dataframe(spark, "a int, b int", edges))

    assert sorted(map(tuple, roots.collect())) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 1_000) for node in range(1_001, 2_000)),
        (7_001, 7_000),
    ]

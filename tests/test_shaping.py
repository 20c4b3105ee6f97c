"""Test extract alignment, column mapping and validation, and DataFrame upserts."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from searchtide import BY_REGION
from searchtide.functions import dates
from searchtide.operators import columns
from searchtide.operators.alignment import align_by_date, align_by_region, pivot_slots
from searchtide.operators.conformance import conform_types
from searchtide.operators.upsert import upsert
from tests.support import (
    august,
    collect_row_multiset,
    make_dataframe,
    get_physical_plan,
    session_settings,
)

RUN_KEY = (1, august(3))
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def watchlists(spark):
    return make_dataframe(spark, "watchlists", [(1, [None, "a", "b"])])


def test_date_alignment_drops_unmatched_days_but_keeps_null_scores_and_partial_days(
    spark, watchlists
):
    points = [
        (1, "b", 1, 99),
        (2, "a", 1, 10),
        (2, "a", 2, 20),
        (2, "a", 3, 30),
        (2, "a", 3, 30),
        (3, "b", 2, None),
        (3, "b", 3, 70),
    ]
    extracts = make_dataframe(
        spark,
        "series_extracts",
        [
            (fetch_id, *RUN_KEY, keyword, datetime(2023, 8, day), score, day == 3)
            for fetch_id, keyword, day, score in points
        ],
    )
    aligned = align_by_date(extracts, watchlists)
    assert collect_row_multiset(
        aligned, "score_date", "score_1", "score_2", "score_3"
    ) == Counter([("2023-08-02", None, 20, None), ("2023-08-03", None, 30, 70)])


def test_region_alignment_joins_on_name_keeps_first_geocode_and_fans_out_duplicates(
    spark, watchlists
):
    a_rows = [
        ("Córdoba", "AR-X", 100),
        ("Salta", "AR-A", 4),
        ("Twin", "T-1", 1),
        ("Twin", "T-2", 2),
    ]
    b_rows = [
        ("Córdoba", "XX-X", 55),
        ("Jujuy", "AR-Y", 9),
        ("Twin", "T-1", 3),
        ("Twin", "T-2", 3),
    ]
    null_name_row = (None, "AR-Z", 5)
    extracts = make_dataframe(
        spark,
        "region_extracts",
        [(1, *RUN_KEY, "a", *row) for row in [*a_rows, null_name_row]]
        + [(2, *RUN_KEY, "b", *row) for row in [*b_rows, *b_rows, null_name_row]],
    )
    aligned = align_by_region(extracts, watchlists)
    assert collect_row_multiset(
        aligned, "geoname", "geocode", "score_2", "score_3", "mes"
    ) == {
        ("Córdoba", "AR-X", 100, 55, "Aug"): 1,
        ("Twin", "T-1", 1, 3, "Aug"): 2,
        ("Twin", "T-2", 2, 3, "Aug"): 2,
    }


def test_region_alignment_skips_join_when_names_are_unique(spark, watchlists):
    rows = [
        (1, *RUN_KEY, "a", "Salta", "AR-A", 4),
        *[(2, *RUN_KEY, "b", "Salta", None, 5)] * 2,
    ]
    aligned = align_by_region(
        make_dataframe(spark, "region_extracts", rows), watchlists
    )
    assert collect_row_multiset(aligned, "geocode", "score_2", "score_3") == {
        ("AR-A", 4, 5): 1
    }
    assert "Join" not in get_physical_plan(aligned)


@pytest.mark.parametrize("slots, settings", [(10, {}), (6, CLUSTER_LIKE_CONF)])
def test_duplicate_name_fan_out_is_distributed_across_partitions(
    spark, slots, settings
):
    keywords = list("abcdefghij"[:slots])
    rows = [
        (1, *RUN_KEY, keyword, "Twin", str(score), score)
        for keyword in keywords
        for score in range(4)
    ]
    tables = make_dataframe(spark, "region_extracts", rows), make_dataframe(
        spark, "watchlists", [(1, keywords)]
    )
    with session_settings(spark, settings):
        aligned = align_by_region(*tables).withColumn("task", spark_partition_id())
        partition_counts = (
            aligned.filter("geocode = score_1").groupBy("task").count().collect()
        )
        assert aligned.drop("task").distinct().count() == 4**slots
    partition_sizes = [size for _, size in partition_counts]
    assert sum(partition_sizes) == 4 ** slots and max(partition_sizes) < 4**slots / 4


def test_pivot_rejects_duplicate_slot(spark):
    rows = [(1, 1, 30, 2), (1, 1, 31, 2)]
    long_df = make_dataframe(spark, "day int, slot int, score int, used_mask int", rows)
    with pytest.raises(Exception, match="a slot is repeated"):
        pivot_slots(long_df, ["day"]).collect()


def test_columns_are_mapped_by_exact_name(spark):
    wide_df = make_dataframe(spark, "`J. Paz` int, `a``b` int, other int", [(1, 2, 3)])
    mapped = columns.map_columns(wide_df, {"a`b": "second", "J. Paz": "J._Paz"})
    assert mapped.first().asDict() == {"second": 2, "J._Paz": 1}
    with pytest.raises(ValueError, match="collide"):
        columns.map_columns(wide_df, {"a`b": "a_b", "other": "A_b"})
    with pytest.raises(ValueError, match="missing"):
        columns.select_series(wide_df, ["other"], ["j. paz"])
    with pytest.raises(ValueError, match="missing"):
        columns.drop_columns(wide_df, "is_partial")


def test_month_label_can_include_year(spark):
    batch = spark.range(1)
    assert columns.stamp_period(batch, date(2024, 8, 1)).first().mes == "Aug"
    assert (
        columns.stamp_period(batch, date(2024, 8, 1), dates.year_month).first().mes
        == "2024-08"
    )


@pytest.mark.parametrize(
    "row, problem",
    [
        ({"score_2": 40000}, "score_2: overflow"),
        ({"geocode": "AR-XX"}, "geocode: too_long"),
    ],
)
def test_schema_violation_is_reported_or_raises_in_strict_mode(spark, row, problem):
    batch = make_dataframe(
        spark, "region_batches", [row, {"geocode": "🌊" * 4, "score_2": -32768}]
    )
    assert set(collect_row_multiset(conform_types(batch, BY_REGION), "problem")) == {
        (problem,),
        (None,),
    }
    with pytest.raises(Exception, match=problem):
        conform_types(batch, BY_REGION, strict=True).count()


def test_upsert_replaces_whole_rows_keeps_duplicates_and_never_matches_null_keys(spark):
    schema = "key int, value int"
    target = make_dataframe(
        spark, schema, [(1, 10), (2, 20), (2, 21), (3, 30), (None, 40)]
    )
    rows = [(2, 25), (3, None), (4, 50), (4, 50), (None, 60)]
    batch = make_dataframe(spark, schema, rows)

    upserted = upsert(target, batch, ["key"])

    assert collect_row_multiset(upserted) == Counter([(1, 10), (None, 40), *rows])
    assert collect_row_multiset(
        upsert(upserted, batch, ["key"])
    ) - collect_row_multiset(upserted) == {(None, 60): 1}
    assert collect_row_multiset(
        upsert(target, batch.limit(0), ["key"])
    ) == collect_row_multiset(target)

"""Tests that shards are balanced, contiguously numbered and deterministic."""

import pyarrow.parquet as pq
import pytest

from searchtide.llm.queries import shard_manifest
from searchtide.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.support import documents, generate_text
from tests.support import collect_row_multiset, get_physical_plan

VARIABLE_LENGTH_DOCS = [
    (doc_id, generate_text(doc_id % 1_000, 1 + doc_id % 1_000 % 40))
    for doc_id in range(2_000)
]


def assert_valid_shards(pdf, num_shards):
    shard_sizes = pdf.groupby("shard")["size"].sum()
    mean_size = pdf["size"].sum() / num_shards
    assert list(shard_sizes.index) == list(range(num_shards))
    assert (shard_sizes - mean_size).abs().max() <= max(
        0.01 * mean_size, pdf["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


@pytest.mark.parametrize("hot_ids", [range(-1_500, 0), [7] * 1_500, [None] * 1_500])
def test_splits_skewed_duplicate_group_across_shards(spark, hot_ids):
    docs_df = documents(
        spark,
        VARIABLE_LENGTH_DOCS
        + [(doc_id, generate_text("hot", 20)) for doc_id in hot_ids],
    )
    assert_valid_shards(
        assign_shards(docs_df, 5).withColumn("size", text_size()).toArrow().to_pandas(),
        5,
    )


def test_colocates_small_duplicate_groups_regardless_of_input_partitioning(spark):
    docs_df = documents(spark, VARIABLE_LENGTH_DOCS)
    baseline, repartitioned = (
        collect_row_multiset(assign_shards(df, 3))
        for df in (docs_df, docs_df.repartition(7))
    )
    assert baseline == repartitioned
    assert len({(row[1], row[-2]) for row in baseline}) == len(
        {row[1] for row in baseline}
    )


def test_manifest_is_balanced_and_uses_no_python_udfs(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir)
    assert_valid_shards(manifest.toArrow().to_pandas(), 16)
    assert collect_row_multiset(manifest, "law", "grown_shard") == {
        ("bytes", None): 1_000
    }
    assert "Python" not in get_physical_plan(manifest)


def test_each_output_file_has_contiguous_slots(spark, tmp_path):
    write_shards(documents(spark, VARIABLE_LENGTH_DOCS), str(tmp_path / "shards"), 3)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("*/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(VARIABLE_LENGTH_DOCS)
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )

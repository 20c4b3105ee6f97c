"""Split a corpus into shards of near-equal size using sample-based range partitioning.

Keys are sampled in proportion to their byte size, and the sample's quantiles split the key space
into ranges much smaller than a shard. Exact range sizes are then computed, and oversized ranges
are resampled and split again. Each shard is made up of consecutive ranges. Rows are numbered per
range, so no task has to hold a whole shard. Only samples and per-range totals are collected to
the driver; their number depends on the shard count and the number of shuffle partitions.
"""

import itertools
import json
from collections.abc import Iterator, Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    from_json,
    get,
    greatest,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from searchtide.llm.frames import checkpoint_and_free_shuffles, unique_column_name
from searchtide.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 16

# Hex digits in each of a key's three parts: group hash, document id hash and unique row id.
KEY_PART_LENGTH = 16

# Sorts after every hex digit, so ``prefix + SUCCESSOR_SUFFIX`` follows all keys with that prefix.
SUCCESSOR_SUFFIX = "~"


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | str = "text",
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each record's zero-based ``shard`` and its consecutive, zero-based ``slot`` in it.

    ``size`` defaults to :func:`text_size` and is clamped to at least 1. A shard's total size
    differs from the mean by at most ``tolerance`` times the mean or one record's size, whichever
    is larger. Records with the same ``group``, including null, are placed consecutively; only a
    group larger than that tolerance can span shards. The order is pseudo-random and independent of
    the input partitioning. Duplicate rows each get their own slot.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key_col, size_col, range_col, partition_col = (
        unique_column_name(records, base_name)
        for base_name in ("key", "size", "range_no", "task")
    )
    key_parts = xxhash64(group), xxhash64("doc_id"), monotonically_increasing_id()
    temp_columns = {
        key_col: concat(
            *(lpad(F.hex(part), KEY_PART_LENGTH, "0") for part in key_parts)
        ),
        size_col: greatest(text_size() if size is None else size, lit(1)).cast(
            "bigint"
        ),
    }
    keyed_records = checkpoint_and_free_shuffles(records.withColumns(temp_columns))

    num_partitions = get_shuffle_partitions(records.sparkSession)
    sizes = keyed_records.select(col(key_col).alias("key"), col(size_col).alias("size"))
    bounds, ranges = _compute_range_bounds(
        sizes, max(shards / tolerance, num_partitions)
    )
    range_to_shard, first_slots = _assign_ranges_to_shards(
        ranges, len(bounds) + 1, shards
    )

    row_number = F.row_number().over(
        Window.partitionBy(partition_col, range_col).orderBy(key_col)
    )
    return (
        keyed_records.withColumn(range_col, _find_range_index(col(key_col), bounds))
        .withColumn(
            partition_col,
            (col(range_col) / len(range_to_shard) * num_partitions).cast("int"),
        )
        .repartitionById(num_partitions, partition_col)
        .withColumn("shard", _array_literal(range_to_shard, "int")[col(range_col)])
        .withColumn(
            "slot",
            _array_literal(first_slots, "bigint")[col(range_col)] + row_number - 1,
        )
        .drop(key_col, size_col, range_col, partition_col)
    )


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write a new Parquet dataset partitioned by ``shard``; each file holds consecutive slots."""
    sorted_documents = assign_shards(documents, shards).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_documents.write.partitionBy("shard").parquet(path)


def _compute_range_bounds(
    sizes: DataFrame, target_ranges: float
) -> tuple[list[str], list[Row]]:
    """Return the range bounds and per-range totals.

    Ranges are split until no multi-row range exceeds ``1 / target_ranges`` of the total size.
    """
    bounds: list[str] = []
    for attempt in itertools.count():
        bucketed = sizes.withColumn("range_no", _find_range_index(col("key"), bounds))
        ranges = _collect_range_totals(bucketed)
        max_size = sum(key_range.size for key_range in ranges) / target_ranges
        oversized = [
            key_range
            for key_range in ranges
            if key_range.size > max_size and key_range.rows > 1
        ]
        if not oversized:
            return bounds, ranges
        # Split a range between groups if it has several, else between ids, else between rows.
        prefix_lengths = [0] * (len(bounds) + 1)
        for key_range in oversized:
            shared_parts = (
                len(commonprefix([key_range.first_key, key_range.last_key]))
                // KEY_PART_LENGTH
            )
            prefix_lengths[key_range.range_no] = (shared_parts + 1) * KEY_PART_LENGTH
        prefix = left(
            col("key"), _array_literal(prefix_lengths, "int")[col("range_no")]
        )
        rows_to_split = bucketed.withColumn("key", prefix).filter(col("key") != "")
        sample = _weighted_sample(
            rows_to_split, max_size / 2 / SAMPLES_PER_RANGE, attempt
        )
        bounds = sorted({*bounds, *_quantile_keys(sample, max_size / 2)})


def _collect_range_totals(bucketed: DataFrame) -> list[Row]:
    """Collect the exact totals of every non-empty range, in key order."""
    totals = bucketed.groupBy("range_no").agg(
        count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    return sorted(totals.collect())


def _weighted_sample(sizes: DataFrame, stride: float, seed: int) -> list[Row]:
    """Sample about one key per ``stride`` bytes, returning sorted (key, weight in bytes) rows."""
    uniform_draw = pmod(xxhash64("key", lit(seed)), lit(2**52)) / 2**52
    key_sizes = sizes.groupBy("key").agg(F.sum("size").alias("size"))
    sampled = key_sizes.filter(uniform_draw * stride < col("size"))
    return sorted(sampled.select("key", greatest("size", lit(stride))).collect())


def _quantile_keys(sample: Sequence[Row], target_size: float) -> Iterator[str]:
    """Yield a bound every ``target_size`` bytes. A key at least that large gets its own range."""
    running_size = 0.0
    for key, size in sample:
        running_size += size
        if running_size >= target_size:
            running_size %= target_size
            yield key
        if size >= target_size:
            yield key + SUCCESSOR_SUFFIX


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_ranges: int, shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by the range's midpoint, and its first slot."""
    total_size = sum(key_range.size for key_range in ranges)
    offset = 0
    range_to_shard = [0] * num_ranges
    first_slots = [0] * num_ranges
    row_counts = [0] * shards
    for key_range in ranges:
        shard = (2 * offset + key_range.size) * shards // (2 * total_size)
        range_to_shard[key_range.range_no], first_slots[key_range.range_no] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.rows
        offset += key_range.size
    return range_to_shard, first_slots


def _find_range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = _array_literal(bounds, "string")
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(_array_literal(steps, "int"), lit(0), advance)


def _array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")

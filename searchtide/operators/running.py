"""Running aggregates over groups of unbounded size, such as all loads of a key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    last,
    lead,
    lit,
    percentile_approx,
    when,
)

from searchtide.operators.skew import join_summary
from searchtide.session import checkpoint_frame

MAX_GROUP_ROWS = 50_000
RANGE_BUCKETS = 256


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable aggregate for the sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def last_non_null(value: Column) -> MergeableAggregate:
    """Return a mergeable aggregate for the last non-null ``value``."""
    return MergeableAggregate(
        value, lambda column: last(column, True), lambda old, new: coalesce(new, old)
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    aggregates: Mapping[str, MergeableAggregate],
    boundaries: Sequence[int] = (),
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the preceding rows with the same keys.

    ``order_col`` must be numeric and unique within a key; the first row of a key gets nulls.
    Without ``boundaries`` this uses a single window. With them, each group is split into range
    buckets on ``order_col``, the buckets are aggregated in parallel, and only one row per bucket
    passes through a window over the whole group. Both paths give the same result.
    """
    if not boundaries:
        return df.withColumns(
            _aggregate_over_window(aggregates, _preceding(keys, order_col))
        )

    bucket_keys = [*keys, "_piece"]
    bucketed = count_below(
        df.withColumn("_cuts", lit(sorted(boundaries))),
        "_cuts",
        order_col,
        len(boundaries),
    )
    is_last = (
        lead(order_col)
        .over(Window.partitionBy(*bucket_keys).orderBy(order_col))
        .isNull()
    )
    partials = checkpoint_frame(
        bucketed.select(*df.columns, col("below").alias("_piece")).withColumns(
            {
                **_aggregate_over_window(
                    aggregates, _preceding(bucket_keys, order_col)
                ),
                "_is_last": is_last,
            }
        )
    )
    preceding_buckets = _preceding(keys, col("_piece"))
    prefix_aggregates = partials.filter("_is_last").select(
        *bucket_keys,
        *(
            agg.aggregate(agg.merge(col(name), agg.value))
            .over(preceding_buckets)
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return join_summary(partials, prefix_aggregates, bucket_keys).select(
        *df.columns,
        *(
            agg.merge(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def compute_range_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> list[int]:
    """Return the values of ``order_col`` that split oversized groups into even range buckets.

    A group's size is its number of distinct ``order_col`` values. The result has fewer than
    ``RANGE_BUCKETS`` boundaries, and is empty if no group exceeds ``max_group_rows``.
    """
    order_values = df.select(*keys, order_col).distinct()
    oversized_groups = (
        order_values.groupBy(*keys).count().filter(col("count") > max_group_rows)
    )
    if oversized_groups.isEmpty():
        return []
    quantiles = percentile_approx(
        order_col, [bucket / RANGE_BUCKETS for bucket in range(1, RANGE_BUCKETS)]
    )
    return sorted(
        set(
            join_summary(order_values, oversized_groups, keys, "left_semi")
            .agg(quantiles)
            .first()[0]
        )
    )


def count_below(
    df: DataFrame, boundaries_col: str, value: Column, max_boundaries: int
) -> DataFrame:
    """Add ``below``: the count of elements less than ``value`` in the sorted array ``boundaries_col``.

    Uses a binary search with one column expression per step, which supports codegen; filtering
    the array would run an interpreted comparison for every boundary. A null array counts as empty.
    """
    df = df.withColumn("below", lit(0))
    below = col("below")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        exceeds_boundary = get(boundaries_col, below + step - 1) < value
        df = df.withColumn(
            "below", when(exceeds_boundary, below + step).otherwise(below)
        )
    return df


def _preceding(keys: Sequence[str], order_col: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(
    aggregates: Mapping[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }

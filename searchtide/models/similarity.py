"""Approximate nearest neighbour search for correlated series, avoiding an all-pairs comparison.

After centring and scaling to unit length, the dot product of two series is their Pearson
correlation. The search descends a hierarchy of nested random samples, following Houle and Sakuma,
"Fast Approximate Similarity Search in Extremely High-Dimensional Data Sets" (2005). The last level
contains all series. Each series is assigned to the *cell* of its nearest *pivot*, a series from
the level above. A query probes only the cells of its nearest few pivots so far, its *beam*.

A series is shuffled once per probed cell, so the beam width is fixed. Instead, the cell size is
increased until recall meets the target, measured against exact results for a small sample, before
the full search runs. The top level is sent to every task; the other levels are DataFrames, and
more are added as the data grows, which keeps the cost at O(n log n).
"""

import math
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from searchtide.models import kernels
from searchtide.operators import series
from searchtide.operators.series import SERIES_KEYS
from searchtide.operators.skew import join_lookup, repartition_by_keys, top_n_per_key
from searchtide.session import checkpoint_frame

BEAM_WIDTH = 24

# Size ratio between a level of pivots and the level above it.
BRANCHING = 64

# Bounds on the last level's initial mean cell size, and its growth factor when recall is too low.
FIRST_CELL_ROWS = (64, 1_024)
CELL_GROWTH = 2

# Limits on the series sent to every task, and on the queries or members a task holds at once.
CALIBRATION_SERIES = 256
TOP_LEVEL_SERIES = 4_096
BLOCK_ROWS = 32_768

# The cell that every query probes. It holds fallback candidates, or all series for small inputs.
COMMON_CELL = 0

_OTHER_SERIES_KEYS = ["other_watchlist_id", "other_slot"]
_MATCH_SCHEMA = "watchlist_id bigint, slot int, other_watchlist_id bigint, other_slot int, correlation double"


def build_unit_vectors(
    history: DataFrame, first: date, last: date, min_values: int
) -> DataFrame:
    """Build a unit vector for each non-constant series with at least ``min_values`` values.

    The vector ``(scores - mean) / length`` is stored as those three columns, which is lossless and
    takes a third of the space. Missing days have a null score and are imputed with the mean.
    """
    series_stats = (
        series.get_series_values(series.filter_history_between(history, first, last))
        .groupBy(*SERIES_KEYS)
        .agg(
            map_from_entries(collect_list(struct("score_day", "score"))).alias(
                "scores"
            ),
            avg("score").alias("mean"),
            sqrt(var_pop("score") * F.count("*")).alias("length"),
        )
        .where((F.size("scores") >= min_values) & (col("length") > 0))
    )
    scores = transform(sequence(lit(first), lit(last)), lambda day: col("scores")[day])
    return series_stats.select(*SERIES_KEYS, scores.alias("scores"), "mean", "length")


def find_nearest_series(
    vectors: DataFrame,
    count: int,
    recall: float = 0.97,
    tolerance: float = 0.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each vector's ``count`` approximate nearest neighbours in other watchlists.

    The returned correlations are exact, and a fraction of about ``recall`` are within ``tolerance``
    of that of the true neighbour at the same rank. Even a small tolerance avoids most of the work.
    ``vectors`` must come from :func:`build_unit_vectors` or have a unit-length ``vector`` column.
    """
    vectors = checkpoint_frame(vectors.withColumn("node", xxhash64(*SERIES_KEYS)))
    size = vectors.count()
    fallbacks = _select_fallback_candidates(vectors, count)
    ground_truth = None
    min_rows, max_rows = FIRST_CELL_ROWS
    cell_rows = min(max(math.isqrt(size) // 2, min_rows), max_rows)
    while size > BEAM_WIDTH * cell_rows:
        if ground_truth is None:
            ground_truth = _compute_exact_sample(vectors, count)
        indexed = _assign_cells(vectors, size, cell_rows, block_rows)
        sample = checkpoint_frame(
            indexed.join(broadcast(ground_truth), SERIES_KEYS, "left_semi")
        )
        matches = _search_neighbours(sample, indexed, fallbacks, count, block_rows)
        is_close = col("correlation") >= col("exact") - tolerance - kernels.TIE_BREAK
        comparison = matches.join(broadcast(ground_truth), [*SERIES_KEYS, "rank_no"])
        (measured_recall,) = comparison.agg(avg(is_close.cast("int"))).first()
        if measured_recall is None or measured_recall >= recall:
            break
        cell_rows *= CELL_GROWTH
    else:
        indexed = vectors.withColumn("cells", _common_cell_array())
    return checkpoint_frame(
        _search_neighbours(indexed, indexed, fallbacks, count, block_rows)
    )


def _assign_cells(
    vectors: DataFrame, size: int, cell_rows: int, block_rows: int
) -> DataFrame:
    """Add each vector's last-level beam as ``cells``, ordered nearest first."""
    stride = cell_rows
    while size > stride * TOP_LEVEL_SERIES:
        stride *= BRANCHING
    top_level = vectors.where(col("node") % stride == 0).toArrow()
    indexed = checkpoint_frame(_with_nearest_cells(vectors, top_level))
    while stride > cell_rows:
        stride //= BRANCHING
        pivots = indexed.where(col("node") % stride == 0)
        matches = _match_within_cells(
            indexed, pivots, BEAM_WIDTH, block_rows, is_final=False
        )
        ranked_cell = struct("rank_no", xxhash64(*_OTHER_SERIES_KEYS).alias("cell"))
        cells = sort_array(collect_list(ranked_cell))["cell"].alias("cells")
        beams = (
            _select_top_matches(matches, BEAM_WIDTH).groupBy(*SERIES_KEYS).agg(cells)
        )
        indexed = checkpoint_frame(vectors.join(beams, SERIES_KEYS))
    return indexed


def _with_nearest_cells(vectors: DataFrame, pivots: pa.Table) -> DataFrame:
    """Add each vector's beam over a small set of ``pivots`` as ``cells``, without a shuffle."""
    beam_width = min(BEAM_WIDTH, len(pivots))
    fields = ["correlation", *_OTHER_SERIES_KEYS]

    def add_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = kernels.best_matches(
                pa.table(batch), pivots, beam_width, False
            ).select(fields)
            offsets = pa.array(range(0, len(matches) + 1, beam_width), pa.int32())
            nearest = pa.ListArray.from_arrays(
                offsets, matches.to_struct_array().combine_chunks()
            )
            yield batch.append_column("cells", nearest)

    match_type = StructType(
        [StructType.fromDDL(_MATCH_SCHEMA)[name] for name in fields]
    )
    schema = StructType([*vectors.schema]).add("cells", ArrayType(match_type))
    cells = transform(
        sort_array("cells", asc=False),
        lambda pivot: xxhash64(*map(pivot.getField, _OTHER_SERIES_KEYS)),
    )
    return vectors.mapInArrow(add_nearest_pivots, schema).withColumn("cells", cells)


def _search_neighbours(
    queries: DataFrame,
    members: DataFrame,
    fallbacks: DataFrame,
    count: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``count`` matches from its ``cells`` and the fallback candidates."""
    queries = queries.withColumn("cells", array_union("cells", _common_cell_array()))
    members = members.join(broadcast(fallbacks), SERIES_KEYS, "left_anti").unionByName(
        fallbacks.withColumn("cells", _common_cell_array())
    )
    return _select_top_matches(
        _match_within_cells(queries, members, count, block_rows, is_final=True), count
    )


def _common_cell_array() -> Column:
    return array(lit(COMMON_CELL).cast("bigint"))


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_key(
        matches, SERIES_KEYS, [desc("correlation"), *_OTHER_SERIES_KEYS], count
    )
    return ranked.select(*SERIES_KEYS, "rank_no", *_OTHER_SERIES_KEYS, "correlation")


def _compute_exact_sample(vectors: DataFrame, count: int) -> DataFrame:
    """Compute the ``exact`` correlation at each rank for a fixed-size, hash-based sample."""
    sample = vectors.orderBy(xxhash64("node")).limit(CALIBRATION_SERIES).toArrow()

    def match_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernels.best_matches(
                sample, pa.table(batch), count, True
            ).to_batches()

    ground_truth = _select_top_matches(
        vectors.mapInArrow(match_sample, _MATCH_SCHEMA), count
    )
    return checkpoint_frame(
        ground_truth.select(*SERIES_KEYS, "rank_no", col("correlation").alias("exact"))
    )


def _select_fallback_candidates(vectors: DataFrame, count: int) -> DataFrame:
    """Select a small set of candidates shared by all queries, so that each gets enough matches.

    Taking ``2 * count`` series, at most ``count`` per watchlist, leaves ``count`` candidates after
    excluding a query's own watchlist.
    """
    per_watchlist = top_n_per_key(vectors, ["watchlist_id"], ["slot"], count).drop(
        "rank_no"
    )
    return checkpoint_frame(per_watchlist.orderBy(*SERIES_KEYS).limit(2 * count))


def _match_within_cells(
    queries: DataFrame, members: DataFrame, count: int, block_rows: int, is_final: bool
) -> DataFrame:
    """Find each query's top matches in each of its ``cells``; members belong to their first cell.

    Oversized cells are split into blocks on both sides, and each block pair is its own cogroup.
    """
    queries = queries.withColumn("cell", explode("cells")).drop("cells")
    members = members.withColumn("cell", col("cells")[0]).drop("cells")

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / block_rows).cast("int").alias(output_col)
        )

    group_keys = ["cell", "query_block", "member_block"]
    block_counts = checkpoint_frame(
        count_blocks(queries, group_keys[1]).join(
            count_blocks(members, group_keys[2]), "cell"
        )
    )

    def salt_and_replicate(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        salted = join_lookup(df, block_counts, ["cell"]).withColumn(
            block_col, pmod(F.hash("node"), block_col)
        )
        replicated = salted.withColumn(
            other_block_col, _explode_range(col(other_block_col))
        )
        # Both sides share the same lineage; re-alias the columns to avoid ambiguous references.
        return repartition_by_keys(replicated.toDF(*replicated.columns), *group_keys)

    empty_matches = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA)).empty_table()

    def match_blocks(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(member_block)):
            return empty_matches
        return kernels.best_matches(query_block, member_block, count, is_final)

    return (
        salt_and_replicate(queries, "query_block", "member_block")
        .groupBy(*group_keys)
        .cogroup(
            salt_and_replicate(members, "member_block", "query_block").groupBy(
                *group_keys
            )
        )
        .applyInArrow(match_blocks, _MATCH_SCHEMA)
    )


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))

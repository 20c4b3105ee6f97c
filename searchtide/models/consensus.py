"""Estimate a consensus series from multiple noisy fetches of the same keyword and scope.

Each fetch has its own scale, so the model is ``ln(score) = level[day] + offset[fetch]``.
Levels and offsets are fitted by alternating group means.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, pmod, xxhash64

from searchtide.functions.scores import MAX_SCORE
from searchtide.models import kernels
from searchtide.operators.fetches import is_complete_day
from searchtide.operators.skew import join_lookup, repartition_by_keys
from searchtide.session import checkpoint_frame

FIT_ITERATIONS = 10

# A request with more points than this is never shuffled into a single task.
MAX_LOCAL_POINTS = 200_000

# Smaller requests are batched into blocks of about this many points for fitting.
BLOCK_POINTS = 20_000

_REQUEST_KEYS = ["keyword", "geo", "category"]
_DAY_KEYS = [*_REQUEST_KEYS, "series_ts"]
_FETCH_KEYS = [*_REQUEST_KEYS, "fetch_id"]


def fit_consensus_series(
    extracts: DataFrame,
    watchlists: DataFrame,
    iterations: int = FIT_ITERATIONS,
    max_local_points: int = MAX_LOCAL_POINTS,
) -> DataFrame:
    """Fit a level for each request and day, scaled so that each request peaks at 100.

    A small request is fitted in a single task, where all iterations run without a shuffle.
    The points of a hot request key stay distributed, and only their means are exchanged.
    """
    points = checkpoint_frame(
        extracts.filter(col("score").between(1, MAX_SCORE) & is_complete_day())
        .select("watchlist_id", "keyword", "fetch_id", "series_ts", "score")
        .distinct()
        .join(watchlists, "watchlist_id")
        .select(*_DAY_KEYS, "fetch_id", log("score").alias("log_score"))
    )
    request_sizes = points.groupBy(*_REQUEST_KEYS).count()
    total_points, max_request_size = (
        request_sizes.agg(F.sum("count"), F.max("count")).fillna(1).first()
    )
    num_blocks = math.ceil(total_points / BLOCK_POINTS)
    if max_request_size <= max_local_points:
        levels = _fit_in_blocks(points, num_blocks, iterations)
    else:
        hot_keys = checkpoint_frame(
            request_sizes.filter(col("count") > max_local_points)
        )
        local_points = join_lookup(points, hot_keys, _REQUEST_KEYS, "left_anti")
        hot_points = checkpoint_frame(
            join_lookup(points, hot_keys, _REQUEST_KEYS, "left_semi")
        )
        levels = _fit_in_blocks(local_points, num_blocks, iterations).unionByName(
            _fit_distributed(hot_points, iterations)
        )

    peak = F.max("level").over(Window.partitionBy(*_REQUEST_KEYS))
    consensus = MAX_SCORE * exp(col("level") - peak)
    return levels.select(*_DAY_KEYS, "fetch_count", consensus.alias("consensus"))


def _fit_in_blocks(points: DataFrame, num_blocks: int, iterations: int) -> DataFrame:
    def fit_block(block: pa.Table) -> pa.Table:
        day_codes, day_row_indices = kernels.factorize_keys(block.select(_DAY_KEYS))
        fetch_codes, _ = kernels.factorize_keys(block.select(_FETCH_KEYS))
        log_scores = block["log_score"].to_numpy()
        counts, levels = kernels.fit_two_way_effects(
            log_scores, day_codes, fetch_codes, iterations
        )
        fitted = block.select(_DAY_KEYS).take(day_row_indices)
        return fitted.append_column("fetch_count", [counts]).append_column(
            "level", [levels]
        )

    schema = (
        f"{points.select(*_DAY_KEYS).schema.toDDL()}, fetch_count bigint, level double"
    )
    with_block = points.withColumn(
        "block", pmod(xxhash64(*_REQUEST_KEYS), lit(num_blocks))
    )
    return (
        repartition_by_keys(with_block, "block")
        .groupBy("block")
        .applyInArrow(fit_block, schema)
    )


def _fit_distributed(points: DataFrame, iterations: int) -> DataFrame:
    def compute_levels(with_offsets: DataFrame) -> DataFrame:
        level = avg(col("log_score") - col("offset")).alias("level")
        return with_offsets.groupBy(*_DAY_KEYS).agg(
            count("*").alias("fetch_count"), level
        )

    levels = compute_levels(points.withColumn("offset", lit(0.0)))
    offset = avg(col("log_score") - col("level")).alias("offset")
    for _ in range(iterations - 1):
        offsets = (
            join_lookup(points, levels, _DAY_KEYS).groupBy(*_FETCH_KEYS).agg(offset)
        )
        levels = compute_levels(join_lookup(points, offsets, _FETCH_KEYS))
    return levels

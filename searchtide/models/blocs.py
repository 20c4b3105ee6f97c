"""Cluster each watchlist's regions by search interest using k-means.

Each iteration aggregates by watchlist and cluster, then joins the small set of centroids back to
the regions. The same approach works whether a watchlist has ten regions or a billion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from searchtide.functions.scores import SCORE_COLUMNS
from searchtide.operators.scope import filter_not_null
from searchtide.operators.skew import join_summary
from searchtide.session import checkpoint_frame

KMEANS_ITERATIONS = 4

# Profiles are scaled by this factor and rounded to integers, so sums do not depend on row order.
RESOLUTION = 1024


def cluster_regions(
    region_history: DataFrame, num_clusters: int, iterations: int = KMEANS_ITERATIONS
) -> DataFrame:
    """Cluster each watchlist's regions by mean scores, numbering clusters by ascending centroid.

    Uses farthest-first initialization, followed by ``iterations`` rounds of Lloyd's algorithm.
    """
    means = (rint(zeroifnull(avg(name)) * RESOLUTION) for name in SCORE_COLUMNS)
    regions = checkpoint_frame(
        filter_not_null(region_history, "geocode")
        .groupBy("watchlist_id", "geocode")
        .agg(count("*").alias("stored_rows"), array(*means).alias("profile"))
    )
    centroids = _init_farthest_centroids(regions, num_clusters)
    for _ in range(iterations):
        centroids = _compute_centroids(_assign_clusters(regions, centroids))
    clustered = _assign_clusters(regions, centroids)
    return clustered.select("watchlist_id", "geocode", "stored_rows", "cluster_no")


def _init_farthest_centroids(regions: DataFrame, num_clusters: int) -> DataFrame:
    """Initialize centroids farthest-first, starting with the profile farthest from the mean."""
    centroids = _compute_centroids(regions.withColumn("cluster_no", lit(1)))
    farthest_profile = F.max(struct("distance", "profile"))["profile"]
    for num_selected in range(num_clusters):
        next_centroids = array_append(
            F.slice(first("centres"), 1, num_selected), farthest_profile
        )
        by_watchlist = _assign_clusters(regions, centroids).groupBy("watchlist_id")
        centroids = checkpoint_frame(by_watchlist.agg(next_centroids.alias("centres")))
    return centroids


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return a sorted array of cluster centroids (mean profiles) for each watchlist."""
    mean_profile = array(
        *(expr(f"avg(profile[{i}])") for i in range(len(SCORE_COLUMNS)))
    )
    return checkpoint_frame(
        clustered.groupBy("watchlist_id", "cluster_no")
        .agg(mean_profile.alias("centre"))
        .groupBy("watchlist_id")
        .agg(sort_array(collect_list("centre")).alias("centres"))
    )


def _assign_clusters(regions: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` and squared ``distance`` of each region's nearest centroid."""
    return (
        join_summary(regions, centroids, ["watchlist_id"])
        .withColumn("distances", transform("centres", _squared_distance_from_profile))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster_no", array_position("distances", col("distance")).cast("int")
        )
    )


def _squared_distance_from_profile(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter.
Neighbourhoods are reduced by aggregation, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from searchtide.operators.skew import join_summary
from searchtide.session import checkpoint_frame


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node of its component.

    ``edges`` has two columns of the same orderable type. Root nodes get no row of their own.
    """
    left, right = map(col, edges.columns)
    edges = edges.filter(left != right)
    edges = checkpoint_frame(
        edges.select(
            greatest(left, right).alias("high"), least(left, right).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(checkpoint_frame(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    joined = join_summary(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_summary(edges, _find_min_neighbours(edges, "high"), ["high"])
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()

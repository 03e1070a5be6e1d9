"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count, and long chains converge in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import HotKeys, detect_hot_keys, join_with_salting
from wakeline.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each string or integer node of the edges ``(a, b)`` to its component's smallest node.

    Returns ``(node, root)``, excluding the roots themselves.
    """
    oriented = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented.distinct())
    while not _has_converged(edges):
        hot_keys = detect_hot_keys(
            edges.selectExpr("explode(array(high, low)) AS node"), "node"
        )
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_with_salting(edges, min_neighbours, "low", "left", ["high"], hot_keys)
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = join_with_salting(
        edges, _get_min_neighbours(edges), "high", "inner", ["low"], hot_keys
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node is either a star centre or the high endpoint of exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = F.expr("count(*) > 1 AND bool_or(is_high) AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).where("unsettled").isEmpty()

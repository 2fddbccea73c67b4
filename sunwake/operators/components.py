"""Connected components by alternating large-star and small-star operations (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame

from sunwake.functions.sql import named
from sunwake.operators.joins import join_lookup
from sunwake.sources.scratch import checkpoint_rows


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node of its component."""
    current_edges = _orient_edges(edges.toDF("node", "other"))
    while True:
        current_edges = checkpoint_rows(current_edges.distinct())
        if _is_star_forest(current_edges):
            return current_edges.toDF("node", "root")
        current_edges = _small_star(_large_star(current_edges).distinct())


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(*named(least="least(node, min(other))"))
    return join_lookup(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return neighbours.where("other > node").selectExpr(
        "other AS node", "least AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named(degree="count(*)", least="min(other)"))
    )
    return degrees.where("least < node AND degree > 1").isEmpty()

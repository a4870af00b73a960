"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges` (`a`, `b`) to `root`, the smallest node in its component.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize(directed_edges.distinct(), "component-links")
    while not _has_converged(links):
        # Large-star never increases a node's count of smaller neighbours, so its input can be used to find hot keys.
        links = materialize(
            _small_star(_large_star(links), sized_by=links), "component-links"
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(links, min_neighbours, "root", spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(links: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(
        links, min_neighbours, "node", spread_by="root", sized_by=sized_by
    )
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an outgoing link has no other links."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    return (
        endpoints.groupBy("member")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )

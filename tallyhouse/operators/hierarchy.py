"""Transitive closure of a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return one row per `id` and `ancestor` reachable through `parent_id`, including the node itself.

    Traversal stops at a parent that is missing from `nodes`, and each node in a cycle is counted once. Every
    iteration doubles the search depth, so the number of iterations is logarithmic in the hierarchy's depth.
    """
    edges = nodes.selectExpr(
        "id", "stack(2, id, 0L, parent_id, 1L) AS (ancestor, distance)"
    )
    paths = _keep_shortest_paths(
        edges.join(nodes.selectExpr("id AS ancestor"), "ancestor", "left_semi")
    )
    depth = 1
    while not (frontier := paths.filter(f"distance = {depth}")).isEmpty():
        extensions = paths.selectExpr(
            "id AS via", "ancestor", f"distance + {depth} AS distance"
        )
        extended_paths = (
            frontier.selectExpr("id", "ancestor AS via")
            .join(extensions, "via")
            .drop("via")
        )
        paths = _keep_shortest_paths(paths.unionByName(extended_paths))
        depth *= 2
    return paths.select("id", "ancestor")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return materialize(
        paths.groupBy("id", "ancestor").agg(F.min("distance").alias("distance")),
        "ancestors",
    )

"""PageRank by power iteration over DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import union_all
from tallyhouse.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 8
_EDGES_PER_SALT_BUCKET = 100_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_bucket: int = _EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over weighted `edges` (`source`, `target`, `weight`).

    The random walk follows an edge with probability `damping` and otherwise teleports to a random node. It always
    teleports from dangling nodes. Iteration stops once the L1 error is guaranteed to be within `tolerance`.

    Several iterations run in one query plan before the scores are materialized. They share one estimate of the
    teleport mass, which is updated at each checkpoint. This converges to the same result without a global
    aggregation per iteration. Nodes with a very high out-degree are salted to avoid skew.
    """
    fan_out = edges.groupBy(F.col("source").alias("node")).agg(
        F.expr("sum(weight) AS total_weight"),
        F.expr(f"cast(ceil(count(*) / {edges_per_bucket}) AS int) AS lanes"),
    )
    nodes = nodes.join(fan_out, "node", "left").fillna({"lanes": 0})
    transitions = edges.join(fan_out, F.expr("source = node")).selectExpr(
        "node",
        "pmod(hash(target), lanes) AS lane",
        "target",
        f"{damping}D * weight / total_weight AS share",
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.selectExpr(
        "node", "0 AS lane", "node AS target", "0D AS share", "lanes AS own_lanes"
    )
    links = materialize(union_all([transitions, self_loops]), "pagerank-links")

    scores = links.filter("own_lanes IS NOT NULL").selectExpr(
        "node", "own_lanes AS lanes", "1D AS score", "0D AS was"
    )
    while True:
        num_nodes, total_mass, dangling_mass, l1_delta = scores.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(if(lanes = 0, score, 0))",
            "sum(abs(score - was))",
        ).first()
        if (
            num_nodes == 0
            or 2 * damping / (1 - damping) * l1_delta <= tolerance * total_mass
        ):
            return scores.select(
                "node", (F.col("score") / (total_mass or 1.0)).alias("score")
            )
        teleport_mass = (
            (1 - damping) * total_mass + damping * dangling_mass
        ) / num_nodes
        scores = scores.withColumn("score", F.col("score") / teleport_mass)
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, links)
        scores = materialize(scores, "pagerank-scores")


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Run one power iteration on scores scaled so that each node receives a teleport mass of 1."""
    salted_scores = scores.selectExpr(
        "node", "score", "explode(sequence(0, greatest(lanes - 1, 0))) AS lane"
    )
    return (
        links.join(salted_scores, ["node", "lane"])
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("max(own_lanes) AS lanes"),
            F.expr("1D + sum(share * score) AS score"),
            F.expr("max(if(own_lanes IS NULL, NULL, score)) AS was"),
        )
    )

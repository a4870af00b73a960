"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np


def compute_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_exact_pagerank(
    nodes: Sequence, weights: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def compute_roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_best_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 60
) -> float:
    """Return the lowest sum of squared distances across random restarts of Lloyd's algorithm."""
    random = np.random.default_rng(0)
    costs = []
    for _ in range(num_restarts):
        centroids = random.choice(
            np.unique(points, axis=0), num_clusters, replace=False
        )
        for _ in range(50):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == label].mean(axis=0)
                    for label in np.unique(assignments)
                ]
            )
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)

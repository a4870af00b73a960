"""Candidate generation for the Chosen Path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented by a
MinHash *sketch*; the fraction of positions where two sketches match estimates their Jaccard similarity. A bucket
samples 1 / threshold sketch positions and assigns each set to one child bucket per sampled token. A pair at the
threshold is therefore expected to share one child bucket at every level, while dissimilar pairs separate quickly.
Small buckets are searched by brute force, and large ones are split again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_lookup
from tallyhouse.llm.texts import GOLDEN_GAMMA, mix64
from tallyhouse.operators.keyed import union_all
from tallyhouse.storage.scratch import materialize

SKETCH_SIZE = 96
# Levels to descend in each pass before counting bucket sizes; every count requires a shuffle.
LEVELS_PER_PASS = (1, 2, 2, 2)

_PERMUTATIONS = mix64(
    GOLDEN_GAMMA * np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)
) | np.uint64(1)
_TOKEN_BATCH_SIZE = 1024
# The fraction of the false negative budget allowed for sketches that underestimate the true similarity.
_SKETCH_MISS_RATE = 0.02


@dataclass(frozen=True)
class SimilaritySearch:
    """Search parameters for finding a pair at the similarity `threshold` with probability `recall`.

    Recall is higher for more similar pairs. The probability assumes that a pair must descend through all levels.
    Most pairs are alone in a bucket after the first level, and are then almost certain to be found.
    """

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch positions for two sets to be a candidate pair."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), _SKETCH_MISS_RATE * (1 - self.recall)
            )
        )

    def runs(self) -> int:
        """Return the minimum number of runs needed to reach the target recall."""
        return next(
            num_runs for num_runs in count(1) if self.recall_of(num_runs) >= self.recall
        )

    def recall_of(self, num_runs: int) -> float:
        """Return the probability that a pair at the threshold shares a last-level bucket in any of `num_runs` runs."""
        similarity = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        collision_prob = np.ones_like(similarity)
        for _ in range(sum(LEVELS_PER_PASS)):
            miss_prob = 1 - similarity * collision_prob
            collision_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return float(
            (self._agreement_odds() * (1 - (1 - collision_prob) ** num_runs))[
                self.least_agreement() :
            ].sum()
        )

    def _agreement_odds(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def compute_minhash(tokens: np.ndarray) -> np.ndarray:
    """Compute the MinHash sketch of a non-empty set of 64-bit tokens, using `SKETCH_SIZE` permutations."""
    batches = (
        tokens[start : start + _TOKEN_BATCH_SIZE]
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE)
    )
    return np.min(
        [np.multiply.outer(_PERMUTATIONS, batch).min(axis=1) for batch in batches],
        axis=0,
    ).view(np.int64)


def compute_sketch_digest(sketch: np.ndarray) -> bytes:
    """Truncate each MinHash value to one byte. This is enough to compare sketches, as collisions only add matches."""
    return sketch.astype(np.uint8).tobytes()


def find_candidate_edges(sets: DataFrame, search: SimilaritySearch) -> DataFrame:
    """Return edges (`a`, `b`) that connect every candidate pair in `sets` (`id`, `sketch`, `digest`).

    Each bucket emits a spanning forest instead of all its pairs, so a pair may be connected only transitively.
    All runs share the same shuffles.
    """
    root_buckets = F.array(
        *(F.xxhash64(F.lit(search.seed), F.lit(run)) for run in range(search.runs()))
    )
    active_sets = sets.select("id", "sketch", root_buckets.alias("buckets"))
    leaves = []
    for num_levels in LEVELS_PER_PASS:
        members = materialize(
            _split_buckets(active_sets, num_levels, search.threshold), "bucket-members"
        )
        bucket_sizes = members.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("id").alias("first")
        )
        oversized_buckets = bucket_sizes.filter(
            F.col("size") > search.small_bucket
        ).selectExpr("bucket AS key", "first")
        members = with_lookup(
            members, F.col("bucket"), oversized_buckets, spread_by=F.col("id")
        )
        leaves.append(members.filter("first IS NULL").select("bucket", "id"))
        oversized_members = members.filter("first IS NOT NULL")
        if oversized_members.isEmpty():
            return _compare_within_buckets(union_all(leaves), sets, search)
        active_sets = materialize(
            _with_buckets(active_sets, oversized_members), "crowd"
        )
    return _compare_within_buckets(union_all(leaves), sets, search).unionByName(
        _link_oversized_buckets(oversized_members, active_sets, search)
    )


def label_connected_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the minimum id in its connected component, given a symmetric `adjacency` matrix."""
    labels = ids.copy()
    visited = ~adjacency.any(axis=1)
    for start_node in np.argsort(ids):
        frontier = [] if visited[start_node] else [start_node]
        while len(frontier):
            labels[frontier], visited[frontier] = ids[start_node], True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return labels


def _split_buckets(sets: DataFrame, num_levels: int, threshold: float) -> DataFrame:
    """Split each set's `buckets` `num_levels` times. A bucket's hash decides how many and which positions to sample."""
    num_branches = (
        f"cast({1 / threshold}D + pmod(xxhash64(bucket), 65536) / 65536 AS int)"
    )
    token = f"sketch[cast(pmod(xxhash64(bucket, branch), {SKETCH_SIZE}) AS int)]"
    members = sets.withColumn("bucket", F.explode("buckets"))
    for _ in range(num_levels):
        branches = members.withColumn(
            "branch", F.expr(f"explode(sequence(1, {num_branches}))")
        )
        members = branches.selectExpr(
            "id", "sketch", f"xxhash64(bucket, branch, {token}) AS bucket"
        )
    return members.select("bucket", "id")


def _with_buckets(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Filter `sets` to those in `members` and add their `buckets`. Each set has only a few per run and level."""
    buckets = members.groupBy(F.col("id").alias("key")).agg(
        F.collect_set("bucket").alias("buckets")
    )
    return with_lookup(sets, F.col("id"), buckets, spread_by=F.col("id")).filter(
        "buckets IS NOT NULL"
    )


def _compare_within_buckets(
    leaves: DataFrame, sets: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, deduplicating identical buckets across runs."""
    buckets = (
        leaves.groupBy("bucket")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .filter("size(ids) > 1")
    )
    members = (
        buckets.select("ids")
        .distinct()
        .selectExpr("xxhash64(ids) AS bucket", "explode(ids) AS id")
    )
    min_matches = search.least_agreement()

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch["members"].flatten().flatten()
            ids = ids.to_numpy()
            digests = np.frombuffer(b"".join(digests.to_pylist()), np.uint8)
            digests = digests.reshape(-1, SKETCH_SIZE)
            labels = ids.copy()
            for start, end in pairwise(
                [0, *np.cumsum(batch["members"].value_lengths())]
            ):
                labels[start:end] = label_connected_components(
                    ids[start:end],
                    _count_digest_matches(digests[start:end]) >= min_matches,
                )
            yield pa.record_batch(
                [ids[ids != labels], labels[ids != labels]], ["a", "b"]
            )

    bucket_digests = (
        members.join(sets, "id")
        .groupBy("bucket")
        .agg(F.expr("collect_list(struct(id, digest)) AS members"))
    )
    return bucket_digests.mapInArrow(search_buckets, "a long, b long")


def _count_digest_matches(digests: np.ndarray) -> np.ndarray:
    """Count the matching positions for each pair of digests, with the diagonal set to zero."""
    by_position = np.ascontiguousarray(digests.T)
    match_counts = (
        (by_position[:, :, None] == by_position[:, None, :])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
    np.fill_diagonal(match_counts, 0)
    return match_counts


def _link_oversized_buckets(
    members: DataFrame, sets: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Connect the members of each bucket that is still oversized at the last level, such as a near-duplicate cluster.

    Sets that only share a long passage can also end up in these buckets. They are excluded because they have too
    many unique tokens to reach the minimum match count with any other member.
    """
    tokens = sets.select("id", F.explode("sketch").alias("token"))
    unique_tokens = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .filter("holders = 1")
    )
    outliers = (
        unique_tokens.groupBy("id")
        .count()
        .filter(F.col("count") > SKETCH_SIZE - search.least_agreement())
    )
    return members.join(outliers, "id", "left_anti").selectExpr("id AS a", "first AS b")

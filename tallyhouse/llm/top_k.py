"""Exact top-k inner product search with coarse-to-fine pruning on segment means and standard deviations.

Split two vectors into segments of n components. Their squared distance is at least the sum over the segments of
n * ((mean - mean')^2 + (std - std')^2); see Hwang, Han and Ahn, "A Fast Nearest Neighbor Search
Algorithm by Nonlinear Embedding" (2012). That sum is the squared distance between two short vectors of segment
statistics, which preserve the original norms. Since a score is (norm^2 + norm'^2 - distance^2) / 2, this lower bound
on distance gives an upper bound on the score: the inner product of the segment statistics. Only candidates that
could still enter a query's top k at every resolution are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COMPONENTS = 1 << 21

_SEGMENT_LENGTHS = (32, 8, 2)
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_COMPONENT_BATCH_SIZE = 1 << 17
# Above this fraction of unpruned pairs, one dense matrix product over the tile is cheaper than gathering them.
_DENSITY_THRESHOLD = 0.03
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantise_vectors(
    rows: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's `id` and its `vector` quantised as floor(scale * x), clamped to the int64 range.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns are not read.
    """
    components = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantised = F.transform(components, lambda x: F.floor(x * scale))
    valid_rows = rows.filter(F.isnotnull(id_column) & is_finite)
    return valid_rows.select(
        F.col(id_column).cast("long").alias("id"), quantised.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, 1-based `rank`, `id` and `score`.

    Both inputs come from `quantise_vectors`. Self-matches are excluded by id, ties go to the smaller id, and all
    candidates are returned if there are fewer than `k`. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range. Identical rows are deduplicated, while different vectors that share an id are all ranked under
    that id. The result is empty if either input is.

    Both inputs are hash-partitioned into blocks of about `block_components` vector components, and each task
    searches one candidate block for one query block. Nothing is broadcast or collected.
    """
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (queries, candidates)
    )
    rows_per_block = max(
        block_components // max(query_dim, candidate_dim, _SEGMENT_LENGTHS[0]), 1
    )
    n_query_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    min_tasks = min(
        queries.sparkSession.sparkContext.defaultParallelism,
        n_candidates // _CANDIDATE_BATCH_SIZE,
    )
    n_candidate_blocks = max(
        math.ceil(n_candidates / rows_per_block),
        math.ceil(min_tasks / n_query_blocks),
        1,
    )

    def assign_blocks(
        df: DataFrame,
        block_key: str,
        n_blocks: int,
        other_key: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.selectExpr(
            "id",
            "vector",
            f"pmod(xxhash64(id), {n_blocks}) AS {block_key}",
            f"explode(sequence(0L, {n_other_blocks - 1})) AS {other_key}",
            f"{block_key == 'query_block'} AS is_query",
        )

    block_pairs = assign_blocks(
        queries, "query_block", n_query_blocks, "block", n_candidate_blocks
    ).unionByName(
        assign_blocks(
            candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
        )
    )

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        return _search_cell(block_pair, k)

    # Block pairs are compute-heavy for their size, so repartition explicitly to stop Spark from coalescing them.
    partitioned = block_pairs.repartition(
        min(2 * n_query_blocks * n_candidate_blocks, 1 << 20), "query_block", "block"
    )
    matches = partitioned.groupBy("query_block", "block").applyInArrow(
        search_block_pair, "query_id long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def compute_segment_stats(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return the per-segment means and standard deviations of each vector, scaled to preserve its norm."""
    segments = vectors.reshape(
        len(vectors), vectors.shape[1] // segment_length, segment_length
    ).astype(np.float64)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class _Tile:
    """A batch of vectors with their ids, norms and coarse-to-fine segment statistics."""

    def __init__(self, rows: np.ndarray) -> None:
        self.ids, self.vectors = rows[:, 0], rows[:, 1:]
        self.levels = [
            compute_segment_stats(self.vectors, length) for length in _SEGMENT_LENGTHS
        ]
        self.norms = np.linalg.norm(self.levels[0], axis=1)


class _TopKAccumulator:
    """Tracks the running top k of each query in a tile, and the minimum score a new candidate needs to enter it."""

    def __init__(self, queries: _Tile, k: int) -> None:
        self._queries, self._k = queries, k
        self._found = np.empty((3, 0), np.int64)
        self._to_reach = np.full(len(queries.ids), -np.inf)

    def challenge(self, candidates: _Tile) -> None:
        rows, columns = self._survivors(candidates)
        scores = _compute_inner_products(
            self._queries.vectors, candidates.vectors, rows, columns
        )
        for pair in np.flatnonzero(
            self._queries.norms[rows] * candidates.norms[columns] > _INT64_INFO.max / 2
        ):
            query = self._queries.vectors[rows[pair]]
            candidate = candidates.vectors[columns[pair]]
            scores[pair] = min(
                max(query.astype(object) @ candidate.astype(object), _INT64_INFO.min),
                _INT64_INFO.max,
            )
        new_matches = np.stack([rows, candidates.ids[columns], scores])[
            :, scores >= self._to_reach[rows]
        ]
        rows, ids, scores = matches = np.hstack([self._found, new_matches])
        rows, _, scores = matches = matches[:, np.lexsort((ids, ~scores, rows))]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        self._found = matches[:, ranks <= self._k]
        self._to_reach[rows[ranks == self._k]] = scores[ranks == self._k]

    def result(self) -> np.ndarray:
        rows, ids, scores = self._found
        return np.stack([self._queries.ids[rows], ids, scores])

    def _survivors(self, candidates: _Tile) -> tuple[np.ndarray, np.ndarray]:
        thresholds = (
            self._to_reach
            - _ROUNDING_TOLERANCE * self._queries.norms * candidates.norms.max()
        )
        levels = list(zip(self._queries.levels, candidates.levels))
        keep_mask = self._queries.ids[:, None] != candidates.ids
        while (
            levels and np.count_nonzero(keep_mask) > _DENSITY_THRESHOLD * keep_mask.size
        ):
            query_stats, candidate_stats = levels.pop(0)
            keep_mask &= query_stats @ candidate_stats.T >= thresholds[:, None]
        rows, columns = np.nonzero(keep_mask)
        for query_stats, candidate_stats in levels:
            meets_threshold = (
                _compute_inner_products(query_stats, candidate_stats, rows, columns)
                >= thresholds[rows]
            )
            rows = rows[meets_threshold]
            columns = columns[meets_threshold]
        return rows, columns


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = max(_COMPONENT_BATCH_SIZE // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _search_cell(block_pair: pa.Table, k: int) -> pa.Table:
    coarsest_length = _SEGMENT_LENGTHS[0]
    dim = coarsest_length * max(
        math.ceil(
            pc.max(pc.list_value_length(block_pair["vector"])).as_py() / coarsest_length
        ),
        1,
    )
    queries, candidates = (
        _to_padded_matrix(block_pair.filter(predicate), dim)
        for predicate in (pc.field("is_query"), ~pc.field("is_query"))
    )
    query_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    accumulators = [
        _TopKAccumulator(_Tile(queries[start : start + _QUERY_BATCH_SIZE]), k)
        for start in query_starts
    ]
    # Nothing can be pruned before a query has k candidates, so the tiles start small.
    start = 0
    while accumulators and start < len(candidates):
        tile = _Tile(
            candidates[start : start + min(start + 4 * k, _CANDIDATE_BATCH_SIZE)]
        )
        for accumulator in accumulators:
            accumulator.challenge(tile)
        start += len(tile.ids)
    matches = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(accumulator.result() for accumulator in accumulators),
        ]
    )
    return pa.table(list(matches), ["query_id", "id", "score"])


def _to_padded_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return a deduplicated matrix sorted by id. Each row is an id followed by its vector, zero-padded to `dim`."""
    matrix = np.zeros((len(table), 1 + dim), np.int64)
    matrix[:, 0] = table["id"].to_numpy()
    has_value = (
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[:, 1:][has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return np.unique(matrix, axis=0)

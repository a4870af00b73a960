"""Word shingling, and exact Jaccard comparison of a bounded number of shingle sets within one task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.chosen_path import (
    compute_sketch_digest,
    label_connected_components,
    compute_minhash,
)
from tallyhouse.llm.texts import (
    GOLDEN_GAMMA,
    distinct,
    find_run_starts,
    mix64,
    hash_words,
)

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingling:
    """Texts are similar if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    width: int
    threshold: Fraction

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text of 1 to `width` words yields a single shingle."""
        word_hashes = hash_words(text)
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
        return distinct(mix64(hashes))

    def signatures(self, texts: list[bytes]) -> list[tuple | None]:
        """Return the fingerprint, size, MinHash sketch and digest of each text's shingle set, or None if empty."""
        return [
            _compute_signature(hashes) if len(hashes) else None
            for hashes in map(self.shingles, texts)
        ]

    def compare(self, group: pa.Table) -> pa.Table:
        """Compare blocks `low` and `high`, returning each matched set's component (minimum id) and weighted degree."""
        group, sets = self._read(group)
        keys, ids, weights, blocks = (
            group[name].to_numpy() for name in ("row_key", "id", "weight", "block")
        )
        left, right = (
            np.flatnonzero(blocks == group[side][0].as_py()) for side in ("low", "high")
        )
        adjacency = self._linked(sets, left, right)
        results = np.stack(
            [keys, ids, label_connected_components(ids, adjacency), adjacency @ weights]
        )
        return pa.table(
            list(results[:, adjacency.any(axis=1)]), ["row_key", "id", "root", "links"]
        )

    def tight_core(self, group: pa.Table) -> pa.Table:
        """Return the keys of sets close enough to the `anchor` rows' consensus to be pairwise similar across groups.

        Given a consensus of c shingles, two sets with a total of m missing and e extra shingles have a Jaccard
        similarity of at least (c - m) / (c + e).
        """
        group, sets = self._read(group)
        anchors = [
            hashes
            for hashes, is_anchor in zip(sets, group["anchor"].to_pylist())
            if is_anchor
        ]
        shingles, doc_freqs = np.unique(np.concatenate(anchors), return_counts=True)
        consensus = shingles[2 * doc_freqs > len(anchors)]
        overlap = np.array(
            [
                len(np.intersect1d(hashes, consensus, assume_unique=True))
                for hashes in sets
            ]
        )
        missing = len(consensus) - overlap
        extra = np.array([len(hashes) for hashes in sets]) - overlap
        numerator, denominator = self.threshold.as_integer_ratio()
        return group.select(["row_key"]).filter(
            2 * (denominator * missing + numerator * extra)
            <= (denominator - numerator) * len(consensus)
        )

    def connected_core(self, group: pa.Table) -> pa.Table:
        """Return the keys of sets connected to the largest `anchor` component, which is the same in every group."""
        group, sets = self._read(group)
        indices = np.arange(len(sets))
        anchors = np.flatnonzero(group["anchor"].to_numpy())
        adjacency = self._linked(sets, indices, indices)
        largest_component = np.bincount(
            label_connected_components(anchors, adjacency[np.ix_(anchors, anchors)])
        ).argmax()
        roots = label_connected_components(indices, adjacency)
        return group.select(["row_key"]).filter(roots == roots[largest_component])

    def _read(self, group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        group = group.take(np.unique(group["row_key"].to_numpy(), return_index=True)[1])
        return group, [self.shingles(text) for text in group["text"].to_pylist()]

    def _linked(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sizes = np.array([len(hashes) for hashes in sets])
        overlap = _count_intersections(sets, left, right)
        numerator, denominator = self.threshold.as_integer_ratio()
        adjacency = np.zeros((len(sets), len(sets)), bool)
        adjacency[np.ix_(left, right)] = denominator * overlap >= numerator * (
            sizes[left, None] + sizes[right] - overlap
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T


def _compute_signature(shingles: np.ndarray) -> tuple:
    sketch = compute_minhash(shingles)
    return (
        xxhash.xxh3_128_digest(shingles),
        len(shingles),
        sketch,
        compute_sketch_digest(sketch),
    )


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each `left` set shares with every other set in `right`, using matrix multiplication."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(shingles))
    rows = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _SHINGLE_BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, len(doc_freqs) - offset)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap

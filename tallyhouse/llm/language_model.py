"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the lower-cased words of a text plus an end token. Each token and n-gram is hashed to a 64-bit key. Keys
are range-partitioned into *shards* and counted. Each shard becomes one row of the model, holding a Bloom filter for
its n-grams and exact counts for its relatively few unigrams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import build_filter, estimate_counts, scale_hashes
from tallyhouse.llm.frames import with_lookup
from tallyhouse.llm.texts import (
    GOLDEN_GAMMA,
    distinct,
    limit_arrow_batch_size,
    map_texts,
    find_run_starts,
    iter_text_chunks,
    mix64,
    utf8,
    hash_words,
)
from tallyhouse.storage.scratch import materialize

BROADCAST_BYTES = 192 << 20
SHARD_TEXT_BYTES = 4 << 20
LOOKUP_BATCH_TEXT_BYTES = 8 << 20

_KEYS_PER_FLUSH = 1 << 22
_KEYS_PER_BATCH = 1 << 18
_INDEX_BYTES_PER_SHARD = 16
_END_TOKEN = np.array([GOLDEN_GAMMA])
# A context with count c has interpolation weight _MAX_INTERPOLATION_WEIGHT * c / (c + _HALF_WEIGHT_COUNT).
_MAX_INTERPOLATION_WEIGHT = 0.5
_HALF_WEIGHT_COUNT = 10
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}

CountLookup = Callable[[np.ndarray], np.ndarray]


class _NGrams:
    """N-gram keys for a batch of texts. Unigrams have even keys, and higher-order n-grams have odd keys.

    Tokens are stored in a flat array. Each end token doubles as the next text's start token, so an extra one is
    prepended for the first text.
    """

    def __init__(self, texts: list[bytes], order: int) -> None:
        hashes = [hash_words(text) for text in texts]
        tokens = np.concatenate(
            [_END_TOKEN, *(part for doc in hashes for part in (doc, _END_TOKEN))]
        ) << np.uint64(1)
        self.lengths = np.array([len(doc) + 1 for doc in hashes])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        positions = np.arange(len(tokens) - 1) - np.repeat(self.firsts, self.lengths)
        self.ending_at = [tokens]
        for _ in range(1, order):
            self.ending_at.append(
                mix64(np.roll(self.ending_at[-1], 1) * GOLDEN_GAMMA + tokens)
                | np.uint64(1)
            )
        self.within_text = [positions >= length - 2 for length in range(1, order + 1)]

    def occurrences(self) -> np.ndarray:
        return np.concatenate(
            [keys[1:][mask] for keys, mask in zip(self.ending_at, self.within_text)]
        )


@dataclass(frozen=True)
class _Smoothing:
    """Computes smoothed probabilities from n-gram counts and training corpus totals."""

    order: int
    tokens: int
    types: int

    def scores(self, ngrams: _NGrams, lookup_counts: CountLookup) -> pa.StructArray:
        counts = [
            lookup_counts(unique_keys)[codes]
            for codes, unique_keys in map(pd.factorize, ngrams.ending_at)
        ]
        probabilities = unigram_probabilities = (counts[0][1:] + 0.5) / (
            self.tokens + 0.5 * (self.types + 1)
        )
        for (lower_order, higher_order), mask in zip(
            pairwise(counts), ngrams.within_text[1:]
        ):
            context_counts = lower_order[:-1] * mask
            # An n-gram cannot be more frequent than its prefix or suffix, so capping removes many false positives.
            higher_order[1:] = np.minimum(
                higher_order[1:], np.minimum(context_counts, lower_order[1:])
            )
            count_weight = _MAX_INTERPOLATION_WEIGHT / (
                context_counts + _HALF_WEIGHT_COUNT
            )
            probabilities = (
                count_weight * higher_order[1:]
                + (1 - count_weight * context_counts) * probabilities
            )
        per_token = (
            (counts[0][1:] > 0).astype(np.int64),
            np.log10(unigram_probabilities),
            np.log10(probabilities),
        )
        sums = [np.add.reduceat(values, ngrams.firsts) for values in per_token]
        return pa.StructArray.from_arrays([ngrams.lengths, *sums], list(_SCORE_FIELDS))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, stored in `table` as `shards` shards totalling `size` bytes."""

    table: DataFrame
    shards: int
    size: int
    smoothing: _Smoothing

    @property
    def train_tokens(self) -> int:
        return self.smoothing.tokens

    def with_scores(
        self,
        documents: DataFrame,
        output: str = "scores",
        broadcast_bytes: int = BROADCAST_BYTES,
        batch_bytes: int = LOOKUP_BATCH_TEXT_BYTES,
    ) -> DataFrame:
        """Add or replace the struct column `output`, holding the scores for each document's `text`.

        - `n_tokens`, `n_known`: the total token count and the number of those tokens seen in training.
        - `base_score`: the log10 probability under the unigram model, with additive smoothing of 0.5.
        - `score`: the log10 probability with each order interpolated with the next lower order.

        A null or empty text is scored as just the end token. Returns one row per input row, including duplicates.

        A model of up to `broadcast_bytes` is broadcast to avoid shuffling the texts. A larger model stays sharded and
        is queried in batches of about `batch_bytes` of text. Both strategies produce the same scores.
        """
        if self.size > broadcast_bytes:
            return self._with_routed_scores(documents, output, batch_bytes)
        model_bc = documents.sparkSession.sparkContext.broadcast(self._fetch())
        smoothing = self.smoothing

        def create_scorer():
            lookup_counts = _Counts(*model_bc.value)
            return lambda texts: smoothing.scores(
                _NGrams(texts, smoothing.order), lookup_counts
            )

        return documents.withColumn(
            output, map_texts("text", create_scorer, _score_type())
        )

    def _fetch(self) -> tuple[np.ndarray, ...]:
        """Concatenate the shards in order, fetching one partition at a time so the driver holds only one copy."""
        sizes = np.zeros((2, self.shards), np.int64)
        for shard, *lengths in self.table.selectExpr(
            "shard", "length(filter) div 8", "length(tokens) div 8"
        ).collect():
            sizes[:, shard] = lengths
        # A shard with no row gets an empty filter of one 64-bit word.
        sizes[0] = np.maximum(sizes[0], 1)
        filter_starts, token_starts = np.cumsum(sizes, axis=1) - sizes
        filter_words, tokens = (np.zeros(size, np.uint64) for size in sizes.sum(axis=1))
        counts = np.zeros(len(tokens), np.int64)
        buffers = (
            (filter_words, filter_starts),
            (tokens, token_starts),
            (counts, token_starts),
        )
        for shard, *packed in self.table.select(
            "shard", "filter", "tokens", "counts"
        ).toLocalIterator():
            for (buffer, starts), data in zip(buffers, packed):
                buffer[starts[shard] :][: len(data) // 8] = np.frombuffer(
                    data, buffer.dtype
                )
        return filter_words, filter_starts, sizes[0].astype(np.uint64), tokens, counts

    def _with_routed_scores(
        self, documents: DataFrame, output: str, batch_bytes: int
    ) -> DataFrame:
        smoothing = self.smoothing
        num_shards = self.shards
        digest = F.unhex(F.sha2(utf8("text"), 256))
        # Batch by row position to spread out duplicates. Scores do not depend on the assignment; materializing pins it.
        batch_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.lit(_pieces(documents, batch_bytes)),
        )
        batches = materialize(
            documents.select(batch_id, digest, utf8("text")).toDF(
                "parcel", "key", "text"
            ),
            "parcels",
        )

        def extract_ngrams(batch: pa.Table) -> tuple[list[_NGrams], np.ndarray]:
            chunks = [
                _NGrams(texts, smoothing.order)
                for texts in iter_text_chunks(batch["text"])
            ]
            return chunks, distinct(
                np.concatenate(
                    [distinct(np.concatenate(chunk.ending_at)) for chunk in chunks]
                )
            )

        def build_requests(group_key: tuple, batch: pa.Table) -> pa.Table:
            _, keys = extract_ngrams(batch)
            shard_ids, slices = _split_by_shard(keys, num_shards)
            packed_keys = [keys[shard_slice].tobytes() for shard_slice in slices]
            return pa.table(
                {
                    "asker": [group_key[0].as_py()] * len(slices),
                    "shard": shard_ids,
                    "keys": packed_keys,
                }
            )

        def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
            # Shards are key ranges, so sorted responses align with the batch's keys and need not include them.
            chunks, requested_keys = extract_ngrams(batch)
            key_index = pd.Index(requested_keys)
            counts = _joined(responses.sort_by("shard")["counts"], np.float64)
            scores = [
                smoothing.scores(
                    chunk, lambda keys: counts[key_index.get_indexer(keys)]
                )
                for chunk in chunks
            ]
            return pa.table({"key": batch["key"], output: pa.chunked_array(scores)})

        requests = batches.groupBy("parcel").applyInArrow(
            build_requests, "asker long, shard long, keys binary"
        )
        by_shard = requests.groupBy("shard").cogroup(self.table.groupBy("shard"))
        responses = by_shard.applyInArrow(
            _lookup_shard_counts, "asker long, shard long, counts binary"
        )
        by_batch = batches.groupBy("parcel").cogroup(responses.groupBy("asker"))
        scores = by_batch.applyInArrow(
            score_batch, f"key binary, `{output}` {_score_type()}"
        ).dropDuplicates(["key"])
        return with_lookup(documents, digest, scores, spread_by=F.spark_partition_id())


@dataclass(frozen=True)
class _Counts:
    """In-memory count lookup over shards: Bloom filter estimates for n-grams, exact counts for the sorted `tokens`."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys))
        is_ngram = (keys & np.uint64(1)).astype(bool)
        if len(self.tokens):
            indices = np.searchsorted(self.tokens[:-1], keys[~is_ngram])
            counts[~is_ngram] = self.token_counts[indices] * (
                self.tokens[indices] == keys[~is_ngram]
            )
        shard_ids = scale_hashes(keys[is_ngram], np.uint64(len(self.starts)))
        counts[is_ngram] = estimate_counts(
            self.words, self.starts[shard_ids], self.lengths[shard_ids], keys[is_ngram]
        )
        return counts


def train_language_model(
    documents: DataFrame, order: int = 2, shard_bytes: int = SHARD_TEXT_BYTES
) -> LanguageModel:
    """Train a model by counting all n-grams up to `order` in `text`, with one shard per `shard_bytes` of text.

    Counts are not pruned. Nulls are treated as empty texts, duplicate rows are each counted, and other columns are
    ignored. With empty input the vocabulary holds only the unknown token, so every text scores 0.
    """
    num_shards = _pieces(documents, shard_bytes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_arrays = (
            _NGrams(texts, order).occurrences()
            for batch in batches
            for texts in iter_text_chunks(batch[0])
        )
        for keys in _iter_sorted_chunks(key_arrays):
            starts = find_run_starts(keys)
            keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(
                np.uint32
            )
            shard_ids, slices = _split_by_shard(keys, num_shards)
            packed = (
                [values[shard_slice].tobytes() for shard_slice in slices]
                for values in (keys, counts)
            )
            yield pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])

    limit_arrow_batch_size(documents.sparkSession)
    partial = documents.select(utf8("text")).mapInArrow(
        count_partition, "shard long, keys binary, counts binary"
    )
    schema = "shard long, filter binary, tokens binary, counts binary, total long"
    table = materialize(
        partial.groupBy("shard").applyInArrow(_build_shard, schema), "language-model"
    )
    sum_exprs = (
        "total",
        "length(tokens) div 8",
        "length(filter) + length(tokens) + length(counts)",
    )
    tokens, types, size = table.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
    ).first()
    return LanguageModel(
        table,
        num_shards,
        size + _INDEX_BYTES_PER_SHARD * num_shards,
        _Smoothing(order, tokens, types),
    )


def _build_shard(partial: pa.Table) -> pa.Table:
    keys = _joined(partial["keys"], np.uint64)
    counts = _joined(partial["counts"], np.uint32)
    sort_indices = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[sort_indices])
    keys = keys[sort_indices[starts]]
    counts = np.add.reduceat(counts[sort_indices].astype(np.int64), starts)
    is_ngram = (keys & np.uint64(1)).astype(bool)
    filter_words = build_filter(keys[is_ngram], counts[is_ngram])
    arrays = {
        "filter": filter_words,
        "tokens": keys[~is_ngram],
        "counts": counts[~is_ngram],
    }
    packed = {
        name: pa.array([values.tobytes()], pa.binary())
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "shard": partial["shard"][:1],
            **packed,
            "total": [int(arrays["counts"].sum())],
        }
    )


def _lookup_shard_counts(questions: pa.Table, shard: pa.Table) -> pa.Table:
    filter_words = (
        _joined(shard["filter"], np.uint64) if len(shard) else np.zeros(1, np.uint64)
    )
    unigrams = _joined(shard["tokens"], np.uint64), _joined(shard["counts"], np.int64)
    lookup_counts = _Counts(
        filter_words,
        np.zeros(1, np.int64),
        np.array([len(filter_words)], np.uint64),
        *unigrams,
    )
    counts = lookup_counts(_joined(questions["keys"], np.uint64))
    offsets = np.cumsum(
        [0, *(len(keys) // 8 for keys in questions["keys"].to_pylist())]
    )
    packed = pa.array(
        [counts[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )
    return questions.select(["asker", "shard"]).append_column("counts", packed)


def _score_type() -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _SCORE_FIELDS.items())}>"


def _pieces(documents: DataFrame, target_bytes: int) -> int:
    return math.ceil(
        (documents.select(F.sum(F.length(utf8("text")) + 1)).first()[0] or 1)
        / target_bytes
    )


def _split_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, list[slice]]:
    shard_ids = scale_hashes(sorted_keys, np.uint64(num_shards))
    starts = find_run_starts(shard_ids)
    return shard_ids[starts], [
        slice(start, end) for start, end in pairwise([*starts, len(shard_ids)])
    ]


def _joined(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _iter_sorted_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sort keys in bulk to group duplicates, yielding small chunks that are views into one reused buffer."""
    buffer = np.empty(_KEYS_PER_FLUSH, np.uint64)
    num_buffered = 0

    def split_into_chunks(keys: np.ndarray) -> list[np.ndarray]:
        return [
            keys[start : start + _KEYS_PER_BATCH]
            for start in range(0, len(keys), _KEYS_PER_BATCH)
        ]

    for keys in chain.from_iterable(map(split_into_chunks, arrays)):
        if num_buffered + len(keys) > len(buffer):
            buffer[:num_buffered].sort()
            yield from split_into_chunks(buffer[:num_buffered])
            num_buffered = 0
        buffer[num_buffered : num_buffered + len(keys)] = keys
        num_buffered += len(keys)
    buffer[:num_buffered].sort()
    yield from split_into_chunks(buffer[:num_buffered])

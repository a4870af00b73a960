"""A toxicity classifier: a linear model over character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Spark counts the n-grams of all labelled documents to
compute the ratios and select the n-grams associated with toxicity. Only the logistic regression weights are
fitted on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import (
    ChunkFunction,
    limit_arrow_batch_size,
    map_texts,
    find_run_starts,
    iter_text_chunks,
)
from tallyhouse.llm.training import (
    Adam,
    SampleLimit,
    sample_labelled_texts,
    get_labelled_texts,
    prior_logit,
    sigmoid,
    get_valid_labels,
)
from tallyhouse.storage.scratch import materialize

SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=32 << 20)

_NGRAM_SIZES = range(3, 7)
# N-grams are hashed into a fixed number of slots, which bounds table and model sizes regardless of the corpus.
_SLOT_BITS = 22
_NUM_SLOTS = 1 << _SLOT_BITS
_DOC_COUNT_SLOT = _NUM_SLOTS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
_CHI_SQUARED_THRESHOLD = 10.83
# Insults tend to recur within a text, but counts are capped so that no single text can make an n-gram look toxic.
_MAX_COUNT_PER_DOC = 3
_MIN_DOC_FREQUENCY = 3
_SMOOTHING_COUNT = 2.0
_TYPICAL_NGRAM_COUNT = 4000
_REGULARISATION = 5.0
_STEPS = 200
# Small enough for a batch's working arrays to stay in the CPU cache. Does not affect the fitted model.
_TEXT_BATCH_SIZE = 32
_LEARNING_RATE = 0.1


def hash_char_ngrams(text: bytes) -> np.ndarray:
    """Return the hash slot of each character n-gram of the lowercased text, padded with a space at both ends."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    hashes, slots = code_points * _HASH_MULTIPLIER, []
    for ngram_size in range(2, _NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ code_points[ngram_size - 1 :]) * _HASH_MULTIPLIER
        if ngram_size in _NGRAM_SIZES:
            slots.append(hashes >> np.uint32(32 - _SLOT_BITS))
    return np.concatenate(slots)


class _FeatureExtractor:
    """Converts a text to the indices and values of its scaled sparse feature vector."""

    def __init__(self, slots: np.ndarray, ratios: np.ndarray) -> None:
        self._slots = slots
        self._ratios = ratios
        self.width = len(slots)
        self._used = np.zeros(_NUM_SLOTS, bool)
        self._used[slots] = True

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ngrams = hash_char_ngrams(text)
        slots, counts = np.unique(ngrams[self._used.take(ngrams)], return_counts=True)
        indices = np.searchsorted(self._slots, slots)
        # Long texts match more n-grams by chance. Sublinear length normalisation keeps one toxic passage detectable.
        return (
            indices,
            self._ratios[indices]
            * np.sqrt(counts)
            / (1 + len(ngrams) / _TYPICAL_NGRAM_COUNT) ** 0.25,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected hash slots in ascending order, with their log-count ratios and weights."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the n-grams of the full text. Null is scored as empty."""
        return map_texts(text, self._scorer, "double")

    def _scorer(self) -> ChunkFunction:
        extractor = _FeatureExtractor(self.slots, self.ratios)
        return lambda texts: sigmoid(
            [
                self.bias + values @ self.weights[idx]
                for idx, values in map(extractor, texts)
            ]
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Train on the labelled `documents` (`doc_id`, `text`): ratios on all of them, weights on a sample up to `limit`.

    Invalid labels are ignored (see `get_valid_labels`), null texts are treated as empty and other columns are not
    read. Duplicates with the same label count as one text and share its per-n-gram cap; otherwise their ordinary
    n-grams would look toxic. Unless both classes are present, every text is scored with the smoothed prior of
    label 1, which is 0.5 for empty tables.
    """
    labels = materialize(get_valid_labels(labels), "labels")
    examples = get_labelled_texts(documents, labels).groupBy("text", "label").count()
    selected_features = (
        compute_log_count_ratios(examples, copies="count").toArrow().sort_by("slot")
    )
    slots = selected_features["slot"].to_numpy()
    ratios = selected_features["ratio"].to_numpy()
    texts, sample_labels = sample_labelled_texts(documents, labels, limit)
    if len(set(sample_labels)) < 2:
        return ToxicityModel(
            slots, ratios, np.zeros(len(slots)), prior_logit(sample_labels)
        )
    return ToxicityModel(
        slots,
        ratios,
        *_fit_logistic(_FeatureExtractor(slots, ratios), texts, sample_labels),
    )


def compute_log_count_ratios(
    examples: DataFrame, copies: str | None = None
) -> DataFrame:
    """Return the log `ratio` of per-text counts for each slot that is significantly more frequent in toxic texts.

    Each row is treated as a distinct text. `copies` optionally names a column holding that text's occurrence count.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.select(
        "text", "label", (F.col(copies) if copies else F.lit(1)).alias("copies")
    )
    partial_counts = examples.mapInArrow(
        _count_slots, "slot long, clean long, toxic long, texts long"
    )
    counts = materialize(
        partial_counts.groupBy("slot").agg(
            *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
        ),
        "grams",
    )
    totals = counts.filter(F.col("slot") == _DOC_COUNT_SLOT).first()
    toxic_prior = (
        (totals.toxic + 1) / (totals.toxic + totals.clean + 2) if totals else 0.5
    )
    class_priors = {"toxic": toxic_prior, "clean": 1 - toxic_prior}
    g_test_terms = [
        F.when(
            F.col(name) > 0,
            F.col(name) * F.log(F.col(name) / F.expr("clean + toxic") / prior),
        ).otherwise(0)
        for name, prior in class_priors.items()
    ]
    log_toxic, log_clean = (
        F.log(F.col(name) / prior + _SMOOTHING_COUNT)
        for name, prior in class_priors.items()
    )
    slot_stats = counts.withColumns(
        {"evidence": 2 * sum(g_test_terms), "ratio": log_toxic - log_clean}
    )
    selected = slot_stats.filter(
        f"ratio > 0 AND evidence > {_CHI_SQUARED_THRESHOLD} AND texts >= {_MIN_DOC_FREQUENCY}"
    )
    return selected.select("slot", "ratio")


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate per-label counts and document frequencies within a partition, emitting one row per slot seen."""
    counts = np.zeros((3, _NUM_SLOTS + 1), np.int32)
    for batch in batches:
        texts = (text for chunk in iter_text_chunks(batch["text"]) for text in chunk)
        for text, label, copies in zip(
            texts, batch["label"].to_pylist(), batch["copies"].to_pylist()
        ):
            slots = np.append(np.sort(hash_char_ngrams(text)), _DOC_COUNT_SLOT)
            starts = find_run_starts(slots)
            counts[label][slots[starts]] += np.minimum(
                copies * np.diff(starts, append=len(slots)), _MAX_COUNT_PER_DOC
            )
            counts[2][slots[starts]] += 1
    seen_slots = np.flatnonzero(counts[2])
    yield pa.record_batch(
        [seen_slots, *counts[:, seen_slots].astype(np.int64)],
        ["slot", "clean", "toxic", "texts"],
    )


def _fit_logistic(
    extractor: _FeatureExtractor, texts: list[bytes], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression with balanced class weights and return its weights and bias."""
    sample_weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
    batches = [
        slice(start, start + _TEXT_BATCH_SIZE)
        for start in range(0, len(labels), _TEXT_BATCH_SIZE)
    ]
    matrices = [
        _to_sparse_rows(list(map(extractor, texts[batch]))) for batch in batches
    ]
    weights = np.zeros(extractor.width)
    bias = np.array([prior_logit(labels)])
    optimiser = Adam([weights, bias])
    for step in range(_STEPS):
        weight_grad = _REGULARISATION * weights
        bias_grad = 0.0
        for batch, (row_lengths, indices, values) in zip(batches, matrices):
            logits = _row_sums(values * weights.take(indices), row_lengths) + bias
            errors = sample_weights[batch] * (sigmoid(logits) - labels[batch])
            np.add.at(weight_grad, indices, values * errors.repeat(row_lengths))
            bias_grad += errors.sum()
        optimiser.step([weight_grad, bias_grad], _LEARNING_RATE * (1 - step / _STEPS))
    return weights, float(bias[0])


def _to_sparse_rows(
    features: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack a batch of sparse vectors into row lengths, indices and values, using eight bytes per feature."""
    indices, values = zip(*features)
    row_lengths = np.array(list(map(len, indices)))
    return (
        row_lengths,
        np.concatenate(indices, dtype=np.int32),
        np.concatenate(values, dtype=np.float32),
    )


def _row_sums(values: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive slices of `values` with the given `row_lengths`, which may be 0."""
    sums = np.zeros(len(row_lengths))
    non_empty = row_lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (row_lengths.cumsum() - row_lengths)[non_empty]
    )
    return sums

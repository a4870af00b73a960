"""A quality classifier: a small convolutional network over the bytes of the whole document.

    bytes -> convolution -> max pooling per overlapping chunk -> ReLU -> mean pooling over chunks -> probability

The input has two channels: the byte, and a flag for whether the n-gram starting there repeats a recent one. Without
the flag, filters a few bytes wide could detect a repeated word only by memorising it. Both channels are one-hot, so
the convolution is one table lookup per kernel position.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.texts import map_texts
from tallyhouse.llm.training import (
    Adam,
    SampleLimit,
    sample_labelled_texts,
    prior_logit,
    sigmoid,
    get_valid_labels,
)

SAMPLE_LIMIT = SampleLimit(rows=4000, text_bytes=16 << 20)

_NUM_FILTERS = 16
_KERNEL_SIZE = 4
_CELL_BYTES = 64
_CELL_BATCH_SIZE = 96
_REPEAT_BYTES = 8
_REPEAT_LOOKBACK = 32
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_TEXTS_PER_LABEL = 12
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-4


class _Chunks:
    """Concatenated texts split into cells of `_CELL_BYTES` bytes. A chunk is a cell plus the next in the same text."""

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([max(len(text), 1) for text in texts])
        cell_counts = -(-lengths // _CELL_BYTES)
        padded = (
            text.ljust(count * _CELL_BYTES + _REPEAT_LOOKBACK, bytes([_PADDING]))
            for text, count in zip(texts, cell_counts)
        )
        data = np.frombuffer(b"".join(padded), np.uint8)
        self.symbols = data + np.uint16(256) * _detect_repeats(data)
        self.firsts = np.cumsum(cell_counts) - cell_counts
        self.owners = np.repeat(np.arange(len(texts)), cell_counts)
        self.cells = np.arange(len(self.owners))
        self.offsets = self.cells * _CELL_BYTES + self.owners * _REPEAT_LOOKBACK
        remaining_bytes = (
            lengths[self.owners] - (self.cells - self.firsts[self.owners]) * _CELL_BYTES
        )
        self.next_cells = self.cells + (remaining_bytes > _CELL_BYTES)
        self.shares = (np.minimum(remaining_bytes, _CELL_BYTES) / lengths[self.owners])[
            :, None
        ]

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * self.shares, self.firsts)


def _detect_repeats(data: np.ndarray) -> np.ndarray:
    """Flag positions whose n-gram of `_REPEAT_BYTES` bytes also starts in the previous `_REPEAT_LOOKBACK` bytes."""
    ngrams = sliding_window_view(data, _REPEAT_BYTES).view(np.uint64)[:, 0].copy()
    is_repeat = np.zeros(len(data), bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance : len(ngrams)] |= ngrams[distance:] == ngrams[:-distance]
    return is_repeat & (data != _PADDING)


@dataclass(frozen=True)
class QualityModel:
    """The network's weights: convolution filters of shape (kernel position, input, filter), and the output layer."""

    byte_filters: np.ndarray
    echo_filters: np.ndarray
    filter_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from the full text alone. Null is scored as empty text."""
        return map_texts(text, lambda: self.probabilities, "double")

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        chunks = _Chunks(texts)
        maxima = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._output(chunks.mean_per_text(self._pooled(maxima, chunks)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss for each parameter, in field order."""
        chunks = _Chunks(texts)
        batch_results = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks)
        ]
        maxima, positions = map(np.concatenate, zip(*batch_results))
        pooled = self._pooled(maxima, chunks)
        features = chunks.mean_per_text(pooled)
        errors = (self._output(features) - labels) / len(texts)

        # Max pooling backpropagates only through each chunk's argmax position.
        grad_pooled = (
            (pooled > 0)
            * chunks.shares
            * np.outer(errors[chunks.owners], self.output_weights)
        )
        positions += chunks.offsets[:, None]
        max_positions = np.where(
            maxima >= maxima[chunks.next_cells], positions, positions[chunks.next_cells]
        )
        grad_symbols = np.zeros((_KERNEL_SIZE, 2 * 256, _NUM_FILTERS))
        for k in range(_KERNEL_SIZE):
            np.add.at(
                grad_symbols[k],
                (chunks.symbols[max_positions + k], np.arange(_NUM_FILTERS)),
                grad_pooled,
            )
        grad_nonrepeat = grad_symbols[:, :256]
        grad_repeat = grad_symbols[:, 256:]
        return [
            grad_nonrepeat + grad_repeat,
            grad_repeat.sum(axis=1, keepdims=True),
            grad_pooled.sum(axis=0),
            errors @ features,
            errors.sum(),
        ]

    def _responses(self, chunks: _Chunks):
        """Yield convolution outputs of shape (position in cell, cell, filter), in cache-sized batches of cells."""
        tables = np.concatenate(
            [self.byte_filters, self.byte_filters + self.echo_filters],
            axis=1,
            dtype=np.float32,
        )
        window_offsets = np.arange(_CELL_BYTES + _KERNEL_SIZE - 1)[:, None]
        for start in range(0, len(chunks.cells), _CELL_BATCH_SIZE):
            symbols = chunks.symbols[
                chunks.offsets[start : start + _CELL_BATCH_SIZE] + window_offsets
            ].astype(np.intp)
            activations = tables[0].take(symbols[:_CELL_BYTES], axis=0)
            for k in range(1, _KERNEL_SIZE):
                activations += tables[k].take(symbols[k : k + _CELL_BYTES], axis=0)
            yield activations

    def _pooled(self, maxima: np.ndarray, chunks: _Chunks) -> np.ndarray:
        return np.maximum(
            np.maximum(maxima, maxima[chunks.next_cells]) + self.filter_bias, 0
        )

    def _output(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.output_weights).sum(axis=1) + self.output_bias)


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    limit: SampleLimit = SAMPLE_LIMIT,
    steps: int = 240,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample, capped by `limit`, of the rows in `documents_df` (`doc_id`, `text`) that have a `label`.

    Invalid labels are ignored (see `get_valid_labels`), rows are deduplicated, null texts are treated as empty and
    other columns are not read. If either class is missing, the model predicts the smoothed prior of label 1 for
    every text, which is 0.5 for empty tables.
    """
    return fit_network(
        *sample_labelled_texts(documents_df, get_valid_labels(labels_df), limit),
        steps,
        seed
    )


def fit_network(
    texts: list[bytes], labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Minimise the log loss on class-balanced batches, so that rare low-quality examples are also learnt."""
    rng = np.random.default_rng(seed)
    parameters = [
        rng.normal(0, 0.02, (_KERNEL_SIZE, 256, _NUM_FILTERS)),
        rng.normal(0, 0.5, (_KERNEL_SIZE, 1, _NUM_FILTERS)),
        np.zeros(_NUM_FILTERS),
        np.zeros(_NUM_FILTERS),
        np.array([prior_logit(labels)]),
    ]
    model = QualityModel(*parameters)
    optimiser = Adam(parameters)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(steps if all(map(len, indices_by_label)) else 0):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_LABEL) for indices in indices_by_label]
        )
        gradients = model.gradients([texts[index] for index in batch], labels[batch])
        regularised = [
            gradient + _WEIGHT_DECAY * parameter
            for gradient, parameter in zip(gradients, parameters)
        ]
        optimiser.step(regularised, _LEARNING_RATE * (1 - step / steps))
    return model

"""Training utilities shared by the two classifiers: joining labels to texts, bounded sampling and the optimiser."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import utf8
from tallyhouse.operators.joins import BROADCAST_KEY_LIMIT, broadcast_if_small
from tallyhouse.storage.scratch import materialize

_MIN_SAMPLE_ROWS = 16


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of labelled rows and text bytes used to fit weights in a single process."""

    rows: int
    text_bytes: int


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one `label`, 0 or 1, per `doc_id`, dropping other values, null ids and ids with conflicting labels."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent_labels.selectExpr("doc_id", "cast(label AS int) AS label")


def get_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join documents to the output of `get_valid_labels`, returning `text` (as bytes) and `label`."""
    texts = documents.select("doc_id", utf8("text").alias("text"))
    return texts.join(broadcast_if_small(labels, BROADCAST_KEY_LIMIT), "doc_id").select(
        "text", "label"
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[list[bytes], np.ndarray]:
    """Sample distinct, untruncated texts and their labels by hash, so the result does not depend on partitioning.

    Texts larger than a sixteenth of the byte limit are skipped.
    """
    sample_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit.rows)
    examples = get_labelled_texts(documents, sample_labels).filter(
        F.length("text") <= limit.text_bytes // _MIN_SAMPLE_ROWS
    )
    examples = materialize(
        examples.distinct().withColumn("ticket", F.xxhash64("text", "label")),
        "examples",
    )
    sizes = (
        examples.select("ticket", F.length("text")).orderBy("ticket").take(limit.rows)
    )
    n_samples = sum(
        total <= limit.text_bytes for total in accumulate(size for _, size in sizes)
    )
    sample = (
        examples.filter(
            F.col("ticket") <= sizes[n_samples - 1].ticket
        ).toLocalIterator()
        if n_samples
        else []
    )
    sample = sorted(sample, key=lambda example: example.ticket)
    return [bytes(example.text) for example in sample], np.array(
        [example.label for example in sample], int
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, first_moment, second_moment, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

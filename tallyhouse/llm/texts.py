"""Utilities for passing whole texts to Python in size-bounded chunks and hashing their words."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ChunkFunction = Callable[[list[bytes]], Sequence]


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at two chunks, unless the session already has a byte limit configured.

    Spark's default suits short rows. With documents, each task would hold several copies of tens of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, 2 * CHUNK_BYTES)


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about `CHUNK_BYTES`. A single text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield texts[start:end].to_pylist()


def map_texts(
    text: Column | str, chunk_fn_factory: Callable[[], ChunkFunction], result_type: str
) -> Column:
    """Compute a column from `text` with an Arrow UDF. Only the text leaves the JVM, and nothing is shuffled.

    `chunk_fn_factory` runs once per task and returns a function that maps a chunk to one result per text.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = chunk_fn_factory()
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield pa.array(chunk_fn(chunk), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(utf8(text))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]

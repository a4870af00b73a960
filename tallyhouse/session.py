"""Spark session helpers: session creation, scoped settings, scoped caching and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.app.name": "tallyhouse",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Together the jobs generate far more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A message with duplicate keys is still a valid JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
_SPLITS_PER_PARTITION = 4
MAX_SPLITS = 50_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the warehouse defaults, overridden by `settings`."""
    return SparkSession.builder.config(
        map=_SESSION_SETTINGS | dict(settings or {})
    ).getOrCreate()


def get_num_splits(rows: DataFrame) -> int:
    """Return the number of splits needed for hashing to spread work roughly evenly across shuffle partitions."""
    return min(
        _SPLITS_PER_PARTITION
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLITS,
    )


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, worthwhile: bool = True) -> Iterator[DataFrame]:
    """Persist `rows` within the context if `worthwhile` is true. Lost cache blocks are recomputed."""
    if not worthwhile:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small tables do not queue behind large ones."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap once per item: each wrapper holds one copy of the caller's job properties, which Spark mutates.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it on exit. Raise if the action or the block fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()

"""Run test queries concurrently, since one small Spark query leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@contextmanager
def computing(
    spark: SparkSession, work: Mapping[Hashable, tuple[Query, str]]
) -> Iterator[dict[Hashable, Future]]:
    """Run each query on its landing directory in a separate session, yielding futures of `(columns, rows)` by key."""

    def run_query(query: Query, data_dir: str):
        result = query(spark.newSession(), data_dir)
        return result.columns, result.collect()

    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(run_query, *task) for key, task in work.items()}
    finally:
        pool.shutdown(cancel_futures=True)

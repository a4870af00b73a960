"""Compare query results as multisets of rows, against each other or against the reference SQL queries."""

from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.dictionary import DICTIONARY_TABLE
from tallyhouse.sources.messages import TOPICS
from tallyhouse.sql_definitions import load_sql_definitions

REFERENCE_QUERIES = load_sql_definitions()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each normalized row, ignoring row order."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}, missing: {list(expected_counts - actual_counts)[:5]}"


def get_reference_rows(
    data_dir: str, query_name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Run a reference query in DuckDB against a landing directory and return its rows."""
    return (
        _get_duckdb_connection(data_dir)
        .execute(
            f"SELECT {columns} FROM ({REFERENCE_QUERIES[query_name]}) WHERE {where}"
        )
        .fetchall()
    )


def get_reference_columns(data_dir: str, query_name: str) -> list[str]:
    return [
        column
        for column, *_ in _get_duckdb_connection(data_dir)
        .execute(f"DESCRIBE {REFERENCE_QUERIES[query_name]}")
        .fetchall()
    ]


@cache
def _get_duckdb_connection(data_dir: str):
    connection = duckdb.connect()
    for name in (*TOPICS, DICTIONARY_TABLE):
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return frozenset((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value

"""Deduplication and merging by key, using map-side aggregation to reduce hot keys before the shuffle."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by` with nulls first."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


@dataclass(frozen=True)
class MergeStrategy:
    """Merge logic for an upsert table. `reduce` must return one row per `key` and be associative."""

    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.reduce(rows)


def keep_latest(keys: Sequence[str], order_by: Sequence[str]) -> MergeStrategy:
    return MergeStrategy(tuple(keys), lambda rows: latest_by_key(rows, keys, order_by))


def aggregate_by_key(keys: Sequence[str], **aggregations: str) -> MergeStrategy:
    """Build a strategy that merges each named column with its SQL aggregate function, e.g. `views="sum"`."""
    agg_exprs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in aggregations.items()
    ]
    return MergeStrategy(
        tuple(keys), lambda rows: rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    )


def payload_hash() -> Column:
    """Return the SHA-256 digest of `payload`, which is cheaper to shuffle and store than the full text."""
    return F.expr("unhex(sha2(payload, 256))")


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` and the lowest `msg_id` per distinct payload. `columns` must depend only on the payload."""
    hashed = messages.select(payload_hash().alias("_digest"), *columns, "msg_id")
    return (
        hashed.groupBy(hashed.columns[:-1])
        .agg(F.min("msg_id").alias("msg_id"))
        .drop("_digest")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Select one row per key using `agg_func` (`min_by` or `max_by`).

    Map columns are aggregated separately so they can be pruned from the scan and shuffle when unused.
    Both aggregates see the same rows in the same order, so they select the same row even if `order_by` has ties.
    """
    group_of = {
        name: "_maps" if dtype.startswith("map<") else "_rest"
        for name, dtype in rows.dtypes
        if name not in keys
    }
    col_groups = {
        group: [name for name in group_of if group_of[name] == group]
        for group in ("_rest", "_maps")
    }
    agg_exprs = (
        agg_func(F.struct(*names), F.struct(*order_by)).alias(group)
        for group, names in col_groups.items()
    )
    deduplicated = rows.groupBy(*keys).agg(*agg_exprs)
    return deduplicated.select(
        *(name if name in keys else f"{group_of[name]}.{name}" for name in rows.columns)
    )

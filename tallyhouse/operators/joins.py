"""Join helpers that Spark lacks built-in APIs for: interval, as-of and salted joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline
from tallyhouse.session import get_num_splits

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_KEY_LIMIT = 1_000_000
BROADCAST_STATE_LIMIT = 256
ROWS_PER_SALT_BUCKET = 20_000
MAX_HOT_KEYS = 2000
_TIME_BIN_WIDTH_FACTOR = 4


def has_at_most(df: DataFrame, row_limit: int) -> bool:
    """Return whether `df` has at most `row_limit` rows, stopping the scan once the limit is exceeded."""
    return df.select().offset(row_limit).isEmpty()


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `df` has at most `row_limit` rows. Assumes narrow rows."""
    return F.broadcast(df) if has_at_most(df, row_limit) else df


def semi_join(
    df: DataFrame, keys_df: DataFrame, key_limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """Return the rows of `df` that match `keys_df`, broadcasting the keys if there are at most `key_limit`."""
    return df.join(
        broadcast_if_small(keys_df.distinct(), key_limit), keys_df.columns, "left_semi"
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal `on` keys whose `time_cols` (left, right) differ by at most `tolerance`.

    A time bin is added to the join key, and each right row is replicated to the one or two bins that its
    interval overlaps. This distributes a hot key across bins and avoids comparing rows far apart in time.
    """
    left_time, right_time = time_cols
    bin_width = max(_TIME_BIN_WIDTH_FACTOR * tolerance, 1)
    bins_expr = f"sequence(({right_time} - {tolerance}) div {bin_width}, ({right_time} + {tolerance}) div {bin_width})"
    right_keys = {key: f"_right_{key}" for key in on}
    binned_right = right.withColumnsRenamed(right_keys).withColumn(
        "_band", F.explode(F.expr(bins_expr))
    )
    conditions = [
        *(f"{key} = {right_key}" for key, right_key in right_keys.items()),
        f"{left_time} div {bin_width} = _band",
        f"abs({left_time} - {right_time}) <= {tolerance}",
    ]
    return left.join(binned_right, F.expr(" AND ".join(conditions)), how).drop(
        "_band", *right_keys.values()
    )


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    tie: str,
    broadcast_limit: int = BROADCAST_STATE_LIMIT,
) -> DataFrame:
    """Left join each row to the latest state for its `key` at or before its `time`.

    Ties on `time` are resolved by the highest `tie` value. Up to `broadcast_limit` states are broadcast as
    validity intervals. Larger inputs are unioned with `df` and forward-filled, so the cost per key is
    O(rows + states) rather than O(rows * states). Set `broadcast_limit` to 0 to skip the size check when
    `states` is known to be large.
    """
    state_cols = [name for name in states.columns if name not in (key, time, tie)]
    states = states.filter(F.isnotnull(key)).select(
        key, time, F.col(tie).alias("_tie"), F.struct(*state_cols).alias("_state")
    )
    if broadcast_limit and has_at_most(states, broadcast_limit):
        valid_to = F.lead(time).over(Window.partitionBy(key).orderBy(time, "_tie"))
        intervals = states.withColumn("_until", valid_to).withColumnsRenamed(
            {key: "_key", time: "_since"}
        )
        join_condition = F.expr(
            f"{key} = _key AND {time} >= _since AND (_until IS NULL OR {time} < _until)"
        )
        joined = df.join(F.broadcast(intervals), join_condition, "left")
    else:
        # States have a null `_is_row`, so they sort before rows with the same timestamp.
        combined = df.withColumn("_is_row", F.lit(True)).unionByName(
            states, allowMissingColumns=True
        )
        # Null keys never match, so they can be salted to avoid skew.
        combined = combined.withColumn(
            "_apart", F.when(F.isnull(key), F.hash(F.to_json(F.struct(*df.columns))))
        )
        timeline = Timeline([key, "_apart"], time, ["_is_row", "_tie"])
        joined = timeline.filled(combined, forward=["_state"]).filter("_is_row")
    return joined.select(*df.columns, "_state.*")


def find_hot_keys(
    df: DataFrame, key: str, threshold: int = ROWS_PER_SALT_BUCKET
) -> dict[object, int]:
    """Return row counts for keys with more than `threshold` rows, limited to the top `MAX_HOT_KEYS`."""
    key_counts = df.groupBy(key).count().filter(f"count > {threshold}")
    return dict(key_counts.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join a skewed `df` to `lookup`, salting hot keys across several buckets.

    `spread_by` names a column that varies within a key. The salt is derived from its hash, so it is stable
    across task retries. At most `MAX_HOT_KEYS` keys are salted; any key beyond that cap holds less than
    1 / `MAX_HOT_KEYS` of the rows and is joined unsalted. Finding hot keys takes an extra pass over `df`, which
    should be materialized or cached. Pass `sized_by` to scan a cheaper table with a similar key distribution.
    """
    hot_keys = find_hot_keys(df if sized_by is None else sized_by, key, rows_per_bucket)
    if not hot_keys:
        return df.join(lookup, key, how)
    max_salts = min(
        math.ceil(max(hot_keys.values()) / rows_per_bucket), get_num_splits(df)
    )
    # Salt null keys too: they never match, but an outer join keeps their rows, which can cause skew.
    num_salts = F.when(F.isnull(key) | F.col(key).isin(*hot_keys), max_salts).otherwise(
        1
    )
    salted_df = df.withColumn("_lane", F.pmod(F.hash(spread_by), num_salts))
    salted_lookup = lookup.filter(F.isnotnull(key)).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [key, "_lane"], how).drop("_lane")

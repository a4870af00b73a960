"""Helpers for adding columns to a DataFrame while handling column name collisions and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialize

BROADCAST_CONF_KEY = "spark.tallyhouse.llm.lookupBroadcastBytes"
_BROADCAST_BYTES = 16 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, spread_by: Column
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` onto `df`, matching `join_key` to the lookup's `key` column.

    Columns with the same name are replaced. The lookup table is materialized and, if its estimated size is within
    the `BROADCAST_CONF_KEY` threshold, broadcast to avoid shuffling `df`. Otherwise hot keys are salted by `spread_by`.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    lookup_df = materialize(lookup_df, "lookup")
    size_bytes = (
        lookup_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    df = df.drop(*value_cols)
    # Temporarily rename the input columns so they cannot collide with the join's columns.
    temp_cols = [f"_column{i}" for i in range(len(df.columns))]
    keyed = df.select("*", join_key, spread_by).toDF(*temp_cols, "key", "spread")
    if size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(_BROADCAST_BYTES))
    ):
        joined = keyed.join(F.broadcast(lookup_df), "key", "left")
    else:
        joined = salted_join(keyed, lookup_df, "key", spread_by="spread", how="left")
    return joined.select(*temp_cols, *value_cols).toDF(*df.columns, *value_cols)

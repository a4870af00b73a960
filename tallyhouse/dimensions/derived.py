"""Derived dimensions: the SCD Type 2 user history and the denormalized SKU table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_amount
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.keyed import latest_by_key
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.changes import (
    current_rows,
    read_source_table,
    read_source_tables,
    filter_row_versions,
)
from tallyhouse.storage.tables import replace_table

TRACKED_USER_FIELDS = ("nick_name", "email", "user_level")


def build_validity_periods(
    history: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows: one per `id` and commit-time interval in which `tracked_columns` are unchanged.

    `valid_to` is exclusive and null for an open period. Among versions committed in the same second, the last
    to arrive is kept. A delete closes the current period without opening a new one.
    """
    timeline = Timeline(["id"], "ts")
    latest_per_second = latest_by_key(
        filter_row_versions(history), ["id", "ts"], ["msg_id"]
    )
    unchanged_sql = " AND ".join(
        f"{column} <=> previous.{column}" for column in tracked_columns
    )
    change_points = (
        timeline.with_previous(
            latest_per_second, "previous", ["type", *tracked_columns]
        )
        .filter(
            f"previous IS NULL OR 'delete' IN (type, previous.type) OR NOT ({unchanged_sql})"
        )
        .drop("previous")
    )
    return (
        timeline.with_next(change_points, "next", ["ts"])
        .filter("type != 'delete'")
        .selectExpr("id", "ts AS valid_from", "next.ts AS valid_to", *tracked_columns)
    )


def dim_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's nickname, email and level."""
    history = read_source_table(spark, data_dir, "user_info", *TRACKED_USER_FIELDS)
    periods = build_validity_periods(history, TRACKED_USER_FIELDS).withColumnRenamed(
        "id", "user_id"
    )
    return replace_table(periods, output_dir, "dim_user_history")


def dim_sku_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current SKUs, denormalized with their trademark, category and parent category names."""
    skus, trademarks, categories = map(
        current_rows,
        read_source_tables(
            spark,
            data_dir,
            sku_info=["sku_name", "price", "tm_id", "category_id"],
            base_trademark=["tm_name"],
            base_category=["name", "parent_id"],
        ),
    )
    parent_lookup = categories.selectExpr(
        "id AS parent_id", "name AS parent_category_name"
    )
    category_lookup = categories.selectExpr(
        "id AS category_id", "name AS category_name", "parent_id"
    )
    enriched_skus = (
        skus.join(
            broadcast_if_small(trademarks.selectExpr("id AS tm_id", "tm_name")),
            "tm_id",
            "left",
        )
        .join(
            broadcast_if_small(
                category_lookup.join(parent_lookup, "parent_id", "left")
            ),
            "category_id",
            "left",
        )
        .select(
            F.col("id").alias("sku_id"),
            "sku_name",
            as_amount("price").alias("price"),
            "tm_id",
            "tm_name",
            "category_id",
            "category_name",
            "parent_category_name",
        )
    )
    return replace_table(enriched_skus, output_dir, "dim_sku_wide")

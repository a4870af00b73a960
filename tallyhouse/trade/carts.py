"""Add-to-cart fact table and cart abandonment report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import DAY_SECONDS, day_from_seconds
from tallyhouse.functions.values import as_integer
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.changes import (
    data_fields,
    deduplicate_inserts,
    is_insert,
    is_update,
    read_source_tables,
)
from tallyhouse.sources.dictionary import with_name
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.facts import build_enriched_fact_job
from tallyhouse.streaming.runner import run_and_read_output

ABANDONED_AFTER_SECONDS = DAY_SECONDS

CART_ADDS = AppendTable(
    "dwd_trade_cart_add",
    """id string, user_id string, sku_id string, source_id string, source_type_code string,
       source_type_name string, sku_num int, ts bigint""",
)


def is_cart_add() -> Column:
    return is_insert("cart_info") | (
        is_update("cart_info") & (_quantity("data") > _quantity("old"))
    )


def cart_adds(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Extract add-to-cart events, using the full quantity for inserts and the quantity increase for updates."""
    quantity_delta = F.try_subtract(_quantity("data"), _quantity("old"))
    additions = changes.filter(is_cart_add()).select(
        *data_fields(
            "id", "user_id", "sku_id", "source_id", source_type_code="source_type"
        ),
        F.when(F.expr("type = 'insert'"), _quantity("data"))
        .otherwise(quantity_delta)
        .alias("sku_num"),
        "ts",
    )
    return with_name(
        additions, dictionary, "source_type_code", "source_type_name"
    ).select(CART_ADDS.columns)


def _quantity(row_image: str) -> Column:
    return as_integer(f"{row_image}.sku_num", "int")


cart_add_job = build_enriched_fact_job(
    "trade_cart_add", "cart_info", cart_adds, CART_ADDS
)


def trade_cart_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cart job and return one row per add-to-cart event, enriched with its source type name."""
    return run_and_read_output(spark, data_dir, cart_add_job)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new cart rows per day and SKU, and how many the user did not order within 24 hours.

    Unordered carts still within that window as of the latest cart or order change count as `open` and are
    excluded from the abandonment rate.
    """
    carts, details, headers = read_source_tables(
        spark,
        data_dir,
        cart_info=["user_id", "sku_id"],
        order_detail=["order_id", "sku_id"],
        order_info=["user_id"],
    )
    buyers = deduplicate_inserts(headers).selectExpr("id AS order_id", "user_id")
    lines = salted_join(
        deduplicate_inserts(details),
        buyers,
        "order_id",
        spread_by="id",
        sized_by=details,
    )
    events_by_ts = (
        union_all(
            [
                deduplicate_inserts(carts).withColumn("is_cart", F.lit(True)),
                lines.selectExpr("*", "ts AS ordered_ts"),
            ]
        )
        .filter("user_id IS NOT NULL AND sku_id IS NOT NULL")
        .groupBy("user_id", "sku_id", "ts")
        .agg(F.expr("count(is_cart) AS carts"), F.expr("min(ordered_ts) AS ordered_ts"))
    )
    max_ts = (
        union_all(table.select("ts") for table in (carts, details, headers))
        .selectExpr("max(ts)")
        .first()[0]
        or 0
    )
    unconverted_carts = f"if(ordered_ts - ts <= {ABANDONED_AFTER_SECONDS}, 0, carts)"
    is_window_open = f"ts + {ABANDONED_AFTER_SECONDS} >= {max_ts}"
    return (
        Timeline(["user_id", "sku_id"], "ts")
        .filled(events_by_ts, backward=["ordered_ts"])
        .filter("carts > 0")
        .groupBy(day_from_seconds("ts").alias("cart_date"), "sku_id")
        .agg(
            F.expr("sum(carts) AS carts"),
            F.expr(f"sum(if({is_window_open}, {unconverted_carts}, 0)) AS open"),
            F.expr(f"sum(if({is_window_open}, 0, {unconverted_carts})) AS abandoned"),
        )
        .selectExpr("*", "try_divide(abandoned, carts - open) AS abandonment_rate")
    )

"""Last-touch attribution: attribute each order to the channel of the buyer's most recent page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import DAY_SECONDS, day_from_seconds
from tallyhouse.functions.values import as_amount, sum_or_zero
from tallyhouse.operators.joins import join_as_of
from tallyhouse.sources.app_log import read_page_views
from tallyhouse.sources.changes import deduplicate_inserts, read_source_table

LOOKBACK_SECONDS = DAY_SECONDS


def attribute_orders(
    orders: DataFrame, page_views: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Add the last-touch `channel` as of the order's second, and flag whether the lookback window had a page view."""
    touchpoints = (
        page_views.selectExpr(
            "common.uid AS user_id",
            "ts div 1000 AS ts",
            "struct(ts, msg_id) AS tie",
            "common.channel",
        )
        .groupBy("user_id", "ts")
        .agg(
            F.expr("max_by(channel, tie) AS channel"),
            F.expr("max(tie) AS tie"),
            F.expr("ts AS touched_ts"),
        )
    )
    return (
        join_as_of(
            orders, touchpoints, "user_id", time="ts", tie="tie", broadcast_limit=0
        )
        .withColumn(
            "attributed",
            F.expr(f"coalesce(ts - touched_ts <= {lookback_seconds}, false)"),
        )
        .withColumn("channel", F.expr("if(attributed, channel, NULL)"))
        .drop("touched_ts")
    )


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders, buyers and revenue by last-touch channel, using a one-day lookback window."""
    orders = deduplicate_inserts(
        read_source_table(spark, data_dir, "order_info", "user_id", "total_amount")
    )
    return (
        attribute_orders(
            orders, read_page_views(spark, data_dir, "common.uid", "common.channel")
        )
        .groupBy(day_from_seconds("ts").alias("order_date"), "attributed", "channel")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(DISTINCT user_id) AS buyers"),
            sum_or_zero(as_amount("total_amount")).alias("amount"),
        )
    )

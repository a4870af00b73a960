"""Fact tables for coupon claims, orders and payments, and a coupon usage summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import date_id
from tallyhouse.operators.keyed import first_by_key
from tallyhouse.operators.ordering import with_median
from tallyhouse.sources.changes import (
    VERSION_ORDER,
    data_fields,
    is_insert,
    is_update,
    read_changes,
)
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.facts import build_fact_job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade.codes import COUPON_APPLIED, COUPON_UNUSED

COUPON_CLAIMS = AppendTable(
    "dwd_tool_coupon_get",
    "id string, coupon_id string, user_id string, date_id string, get_time string, ts bigint",
)
COUPON_ORDERS = AppendTable(
    "dwd_tool_coupon_order",
    "id string, coupon_id string, order_id string, user_id string, date_id string, order_time string, ts bigint",
)
COUPON_PAYMENTS = AppendTable(
    "dwd_tool_coupon_pay",
    "id string, coupon_id string, order_id string, user_id string, date_id string, payment_time string, ts bigint",
)


def is_claimed() -> Column:
    return is_insert("coupon_use")


def is_applied_to_order() -> Column:
    status_transition = f"old['coupon_status'] = '{COUPON_UNUSED}' AND data['coupon_status'] = '{COUPON_APPLIED}'"
    return is_update("coupon_use") & F.expr(status_transition)


def is_redeemed() -> Column:
    """Match coupon redemptions. Also matches later updates to a redeemed coupon, where `old` omits `used_time`."""
    return is_update("coupon_use") & F.expr(
        "old['used_time'] IS NULL AND data['used_time'] IS NOT NULL"
    )


def coupon_claims(changes: DataFrame) -> DataFrame:
    """Extract events for coupons claimed by users."""
    return _select_coupon_events(
        changes.filter(is_claimed()), "get_time", "get_time"
    ).drop("order_id")


def coupon_orders(changes: DataFrame) -> DataFrame:
    """Extract events for coupons applied to an order."""
    return _select_coupon_events(
        changes.filter(is_applied_to_order()), "using_time", "order_time"
    )


def coupon_payments(changes: DataFrame) -> DataFrame:
    """Extract events for coupons redeemed in a payment."""
    return _select_coupon_events(
        changes.filter(is_redeemed()), "used_time", "payment_time"
    )


def _select_coupon_events(
    changes: DataFrame, time_field: str, time_column: str
) -> DataFrame:
    return changes.select(
        *data_fields("id", "coupon_id", "order_id", "user_id"),
        date_id(f"data.{time_field}").alias("date_id"),
        *data_fields(**{time_column: time_field}),
        "ts",
        "msg_id",
    )


coupon_claim_job = build_fact_job(
    "coupon_get", "coupon_use", coupon_claims, COUPON_CLAIMS
)
coupon_order_job = build_fact_job(
    "coupon_order", "coupon_use", coupon_orders, COUPON_ORDERS
)
coupon_payment_job = build_fact_job(
    "coupon_pay", "coupon_use", coupon_payments, COUPON_PAYMENTS
)


def coupon_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coupon claim job and return one row per coupon claimed by a user."""
    return run_and_read_output(spark, data_dir, coupon_claim_job)


def coupon_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coupon order job and return one row for each time an unused coupon is applied to an order."""
    return run_and_read_output(spark, data_dir, coupon_order_job)


def coupon_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coupon payment job and return one row per update that shows a coupon as redeemed."""
    return run_and_read_output(spark, data_dir, coupon_payment_job)


def coupon_pay_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per redeemed coupon, keeping the earliest update that actually set `used_time`."""
    changes = read_changes(spark, data_dir, "coupon_use").filter(
        "map_contains_key(old, 'used_time')"
    )
    return first_by_key(
        coupon_payments(changes).filter("id IS NOT NULL"), ["id"], VERSION_ORDER
    ).drop("msg_id")


def coupon_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim, order and redemption counts per coupon, with the median time from claim to redemption."""
    coupon_uses = (
        read_changes(spark, data_dir, "coupon_use")
        .filter(is_claimed() | is_applied_to_order() | is_redeemed())
        .groupBy(*data_fields("coupon_id", "id"))
        .agg(
            F.min(F.when(is_claimed(), F.col("ts"))).alias("claimed_ts"),
            F.min(F.when(is_applied_to_order(), F.col("ts"))).alias("ordered_ts"),
            F.min(F.when(is_redeemed(), F.col("ts"))).alias("paid_ts"),
        )
        .filter("coupon_id IS NOT NULL AND id IS NOT NULL")
    )
    stages = ("claimed", "ordered", "paid")
    # Wait times are whole seconds, so even a hot coupon's row count is bounded by its lifetime in seconds.
    wait_histogram = coupon_uses.groupBy(
        "coupon_id", F.expr("paid_ts - claimed_ts AS wait")
    ).agg(*(F.count(f"{stage}_ts").alias(stage) for stage in stages))
    return (
        with_median(
            wait_histogram, "median_wait", ["coupon_id"], value="wait", weight="paid"
        )
        .groupBy("coupon_id")
        .agg(
            *(F.sum(stage).alias(stage) for stage in stages),
            F.max("median_wait").alias("median_wait_seconds"),
        )
    )

"""Trade data audits: events that stream joins cannot match, and order and payment reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_amount, sum_or_zero
from tallyhouse.operators.keyed import first_by_key, union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.changes import (
    deduplicate_inserts,
    is_insert,
    is_status_change,
    read_changes,
)
from tallyhouse.trade.codes import ORDER_CANCELLED
from tallyhouse.trade.orders import ORDER_JOIN_SECONDS, extract_order_id
from tallyhouse.trade.payments import PAYMENT_JOIN_SECONDS, is_payment
from tallyhouse.trade.refunds import REFUND_JOIN_SECONDS, is_refund_requested

_JOIN_LIMITS = {
    "cancel": ORDER_JOIN_SECONDS,
    "pay": PAYMENT_JOIN_SECONDS,
    "refund": REFUND_JOIN_SECONDS,
}


def join_retention_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations, payments and refunds that match within the join window, outside it or not at all."""
    changes = read_changes(
        spark,
        data_dir,
        "order_info",
        "order_detail",
        "payment_info",
        "order_refund_info",
    )
    events_by_ts = (
        changes.select(extract_order_id(), "ts", F.inline(_join_roles()))
        .groupBy("join_name", "order_id", "ts")
        .agg(
            F.expr("count_if(is_event) AS events"),
            F.expr(
                "if(any(NOT is_event) AND order_id IS NOT NULL, ts, NULL) AS earlier"
            ),
        )
        .withColumn("later", F.col("earlier"))
    )
    # Forward- and backward-fill the nearest match timestamps to avoid a many-to-many join.
    gaps = Timeline(["join_name", "order_id"], "ts").filled(
        events_by_ts, forward=["earlier"], backward=["later"]
    )
    limits = (
        "map("
        + ", ".join(f"'{name}', {limit}" for name, limit in _JOIN_LIMITS.items())
        + ")"
    )
    all_joins = spark.range(1).selectExpr(
        f"explode(map_keys({limits})) AS join_name", "0L AS events"
    )
    return (
        union_all(
            [
                gaps.selectExpr(
                    "join_name", "events", "least(ts - earlier, later - ts) AS gap"
                ),
                all_joins,
            ]
        )
        .groupBy("join_name")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr(f"sum(if(gap <= {limits}[join_name], events, 0)) AS in_time"),
            F.expr(f"sum(if(gap > {limits}[join_name], events, 0)) AS too_far"),
            F.expr("sum(if(gap IS NULL, events, 0)) AS no_partner"),
            F.expr("max(gap) FILTER (WHERE events > 0) AS max_gap"),
        )
    )


def _join_roles() -> Column:
    """Return an array of the joins a change participates in, flagging whether it is on the event side of each."""
    join_sides = {
        "cancel": (
            is_status_change("order_info", "order_status", ORDER_CANCELLED),
            is_insert("order_detail"),
        ),
        "pay": (is_payment(), is_insert("order_detail")),
        "refund": (is_insert("order_refund_info"), is_refund_requested()),
    }
    roles = [
        F.when(
            condition,
            F.expr(f"named_struct('join_name', '{name}', 'is_event', {is_event})"),
        )
        for name, (event_side, match_side) in join_sides.items()
        for condition, is_event in ((event_side, True), (match_side, False))
    ]
    return F.array_compact(F.array(*roles))


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no header, no lines, an unparseable amount or mismatched header and line totals."""
    amount = as_amount(
        F.expr(
            "data[if(source_table = 'order_info', 'total_amount', 'split_total_amount')]"
        )
    )
    order_changes = read_changes(spark, data_dir, "order_info", "order_detail").select(
        F.expr("source_table = 'order_info' AS is_header"),
        "data.id",
        "type",
        "msg_id",
        extract_order_id(),
        amount.alias("amount"),
    )
    problem = """CASE WHEN NOT has_header THEN 'no_header'
                      WHEN line_count = 0 THEN 'no_lines'
                      WHEN is_unreadable THEN 'unreadable'
                      WHEN header_amount != line_amount THEN 'mismatch' END"""
    return (
        deduplicate_inserts(order_changes, keys=["is_header", "id"])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("any(is_header) AS has_header"),
            F.expr("any(amount IS NULL) AS is_unreadable"),
            F.expr("max(if(is_header, amount, NULL)) AS header_amount"),
            sum_or_zero(F.expr("if(is_header, NULL, amount)")).alias("line_amount"),
            F.expr("count_if(NOT is_header) AS line_count"),
        )
        .selectExpr(
            "order_id",
            f"{problem} AS problem",
            "header_amount",
            "line_amount",
            "line_count",
        )
        .filter("problem IS NOT NULL")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with payment discrepancies, each labelled with the first problem that applies.

    - 'no_order': a payment or refund request references an order that was never placed.
    - 'paid_twice': more than one payment settled.
    - 'unreadable': an amount is missing or unparseable, and is excluded from the totals.
    - 'wrong_amount': the payment differs from the order total.
    - 'refund_too_high': the requested refunds exceed the amount paid.

    Orders, payments and refund requests are deduplicated by ID.
    """
    kind = F.when(is_insert("order_info"), "order").when(is_payment(), "payment")
    amount = as_amount(
        F.expr(
            "data[if(source_table = 'order_refund_info', 'refund_amount', 'total_amount')]"
        )
    )
    transactions = read_changes(
        spark, data_dir, "order_info", "payment_info", "order_refund_info"
    ).select(
        kind.when(is_insert("order_refund_info"), "refund").alias("kind"),
        "data.id",
        "msg_id",
        extract_order_id(),
        amount.alias("amount"),
    )
    problem = """CASE WHEN NOT was_placed THEN 'no_order'
                      WHEN payments > 1 THEN 'paid_twice'
                      WHEN is_unreadable THEN 'unreadable'
                      WHEN payments = 1 AND payment_amount != order_amount THEN 'wrong_amount'
                      WHEN refund_amount > payment_amount THEN 'refund_too_high' END"""
    totals = (
        sum_or_zero(F.expr(f"if(kind = '{name}', amount, NULL)")).alias(
            f"{name}_amount"
        )
        for name in ("order", "payment", "refund")
    )
    return (
        first_by_key(
            transactions.dropna(subset=["kind", "id", "order_id"]),
            ["kind", "id"],
            ["msg_id"],
        )
        .groupBy("order_id")
        .agg(
            F.expr("any(kind = 'order') AS was_placed"),
            F.expr("any(amount IS NULL) AS is_unreadable"),
            F.expr("count_if(kind = 'payment') AS payments"),
            *totals,
        )
        .selectExpr(
            "order_id",
            f"{problem} AS problem",
            "payments",
            "order_amount",
            "payment_amount",
            "refund_amount",
        )
        .filter("problem IS NOT NULL")
    )

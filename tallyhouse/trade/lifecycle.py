"""Order lifecycle milestones and alerts for unpaid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.values import AMOUNT_TYPE, as_amount
from tallyhouse.operators.keyed import MergeStrategy, aggregate_by_key, keep_latest
from tallyhouse.session import cached
from tallyhouse.sources.changes import (
    data_fields,
    is_insert,
    is_from_table,
    is_status_change,
    is_update,
    filter_row_versions,
)
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.history import HistoryStore
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade import codes
from tallyhouse.trade.orders import extract_order_id
from tallyhouse.trade.payments import PAYMENT_JOIN_SECONDS, is_payment

_STATUS_MILESTONES = {
    "paid_ts": codes.ORDER_PAID,
    "cancelled_ts": codes.ORDER_CANCELLED,
    "received_ts": codes.ORDER_RECEIVED,
    "refund_asked_ts": codes.ORDER_REFUND_REQUESTED,
    "refunded_ts": codes.ORDER_REFUNDED,
}
_MILESTONES = ("placed_ts", *_STATUS_MILESTONES)


def extract_order_milestones(changes: DataFrame) -> DataFrame:
    """Return one row per order version, with its timestamp in the column of the milestone it reaches, if any."""
    conditions = {"placed_ts": is_insert("order_info")} | {
        name: is_status_change("order_info", "order_status", status)
        for name, status in _STATUS_MILESTONES.items()
    }
    return filter_row_versions(
        changes.filter(is_from_table("order_info")).select("*", "data.id")
    ).select(
        *data_fields(order_id="id", user_id="user_id", status="order_status"),
        *(
            F.when(condition, F.col("ts")).alias(name)
            for name, condition in conditions.items()
        ),
        F.struct("ts", "msg_id").alias("last_version"),
    )


def merge_milestones(milestones: DataFrame) -> DataFrame:
    """Aggregate to one row per order, with each milestone's earliest timestamp and the latest user and status."""
    return milestones.groupBy("order_id").agg(
        *(F.max_by(name, "last_version").alias(name) for name in ("user_id", "status")),
        *(F.min(name).alias(name) for name in _MILESTONES),
        F.max("last_version").alias("last_version"),
    )


ORDER_LIFECYCLES = UpsertTable(
    "dwd_trade_order_lifecycle",
    f"""order_id string, user_id string, status string, {", ".join(f"{name} bigint" for name in _MILESTONES)},
        last_version struct<ts bigint, msg_id bigint>""",
    merge=MergeStrategy(("order_id",), merge_milestones),
    view=lambda orders: orders.selectExpr(
        "* EXCEPT (last_version)", "paid_ts - placed_ts AS seconds_to_pay"
    ),
)


@job("order_lifecycle", reads=[CHANGE_CAPTURE], writes=[ORDER_LIFECYCLES])
def lifecycle_job(context: JobContext) -> DataStreamWriter:
    """Upsert one row per order with the times at which it was placed, paid, cancelled, received or refunded."""
    return context.upserting(
        extract_order_milestones(context.changes("order_info")), ORDER_LIFECYCLES
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifecycle job and return each order's milestones, regardless of the time between them."""
    return run_and_read_output(spark, data_dir, lifecycle_job)


UNPAID_ALERTS = UpsertTable(
    "ads_unpaid_order_alert",
    f"order_id string, user_id string, total_amount {AMOUNT_TYPE}, deadline_ts bigint, raised boolean, as_of bigint",
    merge=keep_latest(["order_id"], ["as_of"]),
    view=lambda alerts: alerts.filter("raised").drop("raised", "as_of"),
)
_TRACKED_ORDERS = UpsertTable(
    "watched_orders",
    f"""order_id string, settled_ts bigint,
        placed struct<msg_id bigint, user_id string, total_amount {AMOUNT_TYPE}, deadline_ts bigint>""",
    merge=aggregate_by_key(["order_id"], settled_ts="min", placed="min"),
)
_WATERMARK = AppendTable("clock", "ts bigint")


def _extract_order_events(changes: DataFrame) -> DataFrame:
    """Return the timestamp of every change, with order fields set for placements, payments and cancellations."""
    is_cancellation = is_update("order_info") & F.expr(
        f"data['order_status'] = '{codes.ORDER_CANCELLED}'"
    )
    is_placement = is_insert("order_info")
    is_settlement = is_payment() | is_cancellation
    placement = F.struct(
        "msg_id",
        *data_fields("user_id"),
        as_amount("data.total_amount").alias("total_amount"),
        F.expr(f"ts + {PAYMENT_JOIN_SECONDS} AS deadline_ts"),
    )
    return changes.select(
        "ts",
        F.when(is_placement | is_settlement, extract_order_id()).alias("order_id"),
        F.when(is_settlement, F.col("ts")).alias("settled_ts"),
        F.when(is_placement, placement).alias("placed"),
    )


def _advance_watermark(batch: MicroBatch, events: DataFrame) -> tuple[int, int]:
    """Advance the watermark to the maximum commit time seen, and return its previous and new values."""
    previous_ts = (
        _WATERMARK.read_batch(batch.state, batch.id - 1).first().ts if batch.id else 0
    )
    _WATERMARK.append(
        batch.state,
        events.selectExpr(f"greatest(max(ts), {previous_ts}L) AS ts"),
        batch.id,
    )
    return previous_ts, _WATERMARK.read_batch(batch.state, batch.id).first().ts


def _update_unpaid_alerts(batch: MicroBatch) -> None:
    with cached(batch.rows) as events:
        start_ts, end_ts = _advance_watermark(batch, events)
        order_events = events.filter("order_id IS NOT NULL")
        _TRACKED_ORDERS.upsert(batch.state, order_events, batch.id)

        # Also index orders by deadline, so newly due orders can be found without a full scan.
        deadline_index = HistoryStore(
            batch.state, batch.id, "deadline_ts", PAYMENT_JOIN_SECONDS
        )
        deadlines = order_events.filter("placed IS NOT NULL").select(
            "order_id", "placed.deadline_ts"
        )
        due = deadline_index.between(deadlines, [(start_ts, end_ts)])
        deadline_index.record(deadlines)
        keys = order_events.select("order_id")
        if due is not None:
            keys = keys.union(
                due.filter(
                    f"deadline_ts >= {start_ts} AND deadline_ts < {end_ts}"
                ).select("order_id")
            )

        candidates = _TRACKED_ORDERS.stored(batch.state, keys=keys)
        is_unpaid = f"placed.deadline_ts < {end_ts} AND coalesce(settled_ts > placed.deadline_ts, true)"
        alert_states = candidates.selectExpr(
            "order_id", "placed.*", f"{is_unpaid} AS raised", f"{batch.id}L AS as_of"
        )
        existing_alerts = UNPAID_ALERTS.stored(
            batch.output, keys=order_events.select("order_id")
        )
        cleared_alerts = alert_states.filter("NOT raised").join(
            existing_alerts, "order_id", "left_semi"
        )
        batch.upsert(
            UNPAID_ALERTS, alert_states.filter("raised").unionByName(cleared_alerts)
        )


@job("unpaid_order_alerts", reads=[CHANGE_CAPTURE], writes=[UNPAID_ALERTS])
def unpaid_alert_job(context: JobContext) -> DataStreamWriter:
    """Flag orders that are neither paid nor cancelled within half an hour.

    Deadlines are checked against the watermark, the maximum commit time across all changes. An alert is cleared
    if a late-arriving payment or cancellation was committed by the deadline.
    """
    return context.each_batch(
        _extract_order_events(context.changes()), _update_unpaid_alerts
    )


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return orders that stayed open longer than the payment fact's join window."""
    return run_and_read_output(spark, data_dir, unpaid_alert_job)

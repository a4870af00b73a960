"""Fact tables for refund requests and refund payments."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.values import date_id
from tallyhouse.operators.changelog import (
    get_arrival_order,
    with_join_metadata,
    drop_metadata_columns,
)
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.keyed import keep_latest
from tallyhouse.sources.changes import (
    data_fields,
    is_insert,
    is_from_table,
    is_status_change,
    is_update,
    prune_data_fields,
)
from tallyhouse.sources.dictionary import with_name
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.message_log import MessageLog
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.facts import EnrichedFactBuilder
from tallyhouse.streaming.history import join_inputs
from tallyhouse.streaming.job import JobContext, MicroBatch, Warehouse, job
from tallyhouse.streaming.runner import run_until_caught_up, run_and_read_output
from tallyhouse.trade.codes import ORDER_REFUND_REQUESTED
from tallyhouse.trade.orders import extract_order_id

REFUND_JOIN_SECONDS = 600
_JOINED_FIELDS = """
    id user_id order_id sku_id province_id order_status create_time refund_type refund_reason_type refund_reason_txt
    refund_num refund_amount payment_type total_amount callback_time""".split()

REFUND_REQUESTS = AppendTable(
    "dwd_trade_order_refund",
    """id string, user_id string, order_id string, sku_id string, province_id string, date_id string,
       create_time string, refund_type_code string, refund_type_name string, refund_reason_type_code string,
       refund_reason_type_name string, refund_reason_txt string, refund_num string, refund_amount string,
       ts bigint, row_op_ts timestamp""",
)
REFUND_PAYMENTS = AppendTable(
    "dwd_trade_refund_pay_suc",
    """id string, user_id string, order_id string, sku_id string, province_id string,
       payment_type_code string, payment_type_name string, date_id string, callback_time string,
       refund_num string, refund_amount string, ts bigint, type string, row_op_ts timestamp,
       origin struct<payment bigint, request bigint, header bigint>""",
)
LATEST_REFUND_PAYMENTS = UpsertTable(
    "dwd_trade_refund_pay_latest",
    REFUND_PAYMENTS.schema,
    merge=keep_latest(["id"], ["ts", "origin"]),
    view=lambda payments: payments.filter("type != 'delete'"),
)


def is_refund_requested() -> Column:
    return is_status_change("order_info", "order_status", ORDER_REFUND_REQUESTED)


def refund_requests(
    changes: DataFrame, dictionary: DataFrame, limit: int = REFUND_JOIN_SECONDS
) -> DataFrame:
    """Join each refund request with its order's status change to "refund requested" within `limit` seconds."""
    requests = changes.filter(is_insert("order_refund_info")).select(
        *data_fields("id", "user_id", "order_id", "sku_id", "create_time"),
        *data_fields("refund_reason_txt", "refund_num", "refund_amount"),
        *data_fields(
            refund_type_code="refund_type", refund_reason_type_code="refund_reason_type"
        ),
        date_id("data.create_time").alias("date_id"),
        "ts",
        get_arrival_order(changes, "request"),
    )
    requests = with_name(requests, dictionary, "refund_type_code", "refund_type_name")
    requests = with_name(
        requests, dictionary, "refund_reason_type_code", "refund_reason_type_name"
    )
    headers = changes.filter(is_refund_requested()).select(
        *data_fields("province_id", order_id="id"),
        F.expr("ts AS header_ts"),
        get_arrival_order(changes, "header"),
    )
    return with_join_metadata(
        interval_join(requests, headers, ["order_id"], ("ts", "header_ts"), limit),
        ["request", "header"],
    )


def refund_payments(
    changes: DataFrame, dictionary: DataFrame, limit: int = REFUND_JOIN_SECONDS
) -> DataFrame:
    """Join each refund payment change with its request and each update to its order within `limit` seconds.

    One refund usually produces several rows. To sum amounts, read the table compacted by `latest_refund_job`.
    """
    payments = changes.filter(is_from_table("refund_payment")).select(
        *data_fields("id", "order_id", "sku_id", "callback_time"),
        *data_fields(payment_type_code="payment_type", refund_amount="total_amount"),
        date_id("data.callback_time").alias("date_id"),
        "type",
        "ts",
        get_arrival_order(changes, "payment"),
    )
    requests = changes.filter(is_insert("order_refund_info")).select(
        *data_fields("order_id", "sku_id", "refund_num"),
        F.expr("ts AS request_ts"),
        get_arrival_order(changes, "request"),
    )
    headers = changes.filter(is_update("order_info")).select(
        *data_fields("user_id", "province_id", order_id="id"),
        F.expr("ts AS header_ts"),
        get_arrival_order(changes, "header"),
    )
    joined = with_name(payments, dictionary, "payment_type_code", "payment_type_name")
    joined = interval_join(
        joined, requests, ["order_id", "sku_id"], ("ts", "request_ts"), limit
    )
    joined = interval_join(joined, headers, ["order_id"], ("ts", "header_ts"), limit)
    return with_join_metadata(joined, ["payment", "request", "header"])


def _build_refund_join_writer(
    context: JobContext,
    changes: DataFrame,
    build_fact: EnrichedFactBuilder,
    table: AppendTable,
) -> DataStreamWriter:
    def process_batch(batch: MicroBatch) -> None:
        with join_inputs(batch, REFUND_JOIN_SECONDS) as inputs:
            batch.append(
                table,
                build_fact(inputs, batch.dictionary()).filter(f"batch = {batch.id}"),
            )

    keyed_changes = prune_data_fields(changes, _JOINED_FIELDS).withColumn(
        "links", F.array(extract_order_id())
    )
    return context.each_batch(keyed_changes, process_batch)


@job("trade_order_refund", reads=[CHANGE_CAPTURE], writes=[REFUND_REQUESTS])
def refund_request_job(context: JobContext) -> DataStreamWriter:
    """Write refund requests, enriched with the order's province and the refund type and reason names."""
    changes = context.changes("order_refund_info", "order_info")
    relevant_changes = changes.filter(
        is_insert("order_refund_info") | is_refund_requested()
    )
    return _build_refund_join_writer(
        context, relevant_changes, refund_requests, REFUND_REQUESTS
    )


@job("trade_refund_pay_success", reads=[CHANGE_CAPTURE], writes=[REFUND_PAYMENTS])
def refund_payment_job(context: JobContext) -> DataStreamWriter:
    """Write refund payments, enriched with their request, order and payment type."""
    changes = context.changes("refund_payment", "order_refund_info", "order_info")
    relevant_changes = changes.filter(
        is_from_table("refund_payment")
        | is_insert("order_refund_info")
        | is_update("order_info")
    )
    return _build_refund_join_writer(
        context, relevant_changes, refund_payments, REFUND_PAYMENTS
    )


@job("refund_pay_latest", reads=[REFUND_PAYMENTS], writes=[LATEST_REFUND_PAYMENTS])
def latest_refund_job(context: JobContext) -> DataStreamWriter:
    """Upsert the latest row per refund payment, so that amounts can be summed without double counting."""
    return context.upserting(
        context.follow(REFUND_PAYMENTS).filter("id IS NOT NULL"), LATEST_REFUND_PAYMENTS
    )


def trade_order_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refund request job and return its fact table."""
    return drop_metadata_columns(
        run_and_read_output(spark, data_dir, refund_request_job)
    )


def trade_refund_pay_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refund payment job and return its fact table without deduplication."""
    return drop_metadata_columns(
        run_and_read_output(spark, data_dir, refund_payment_job)
    ).drop("type")


def refund_pay_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refund payment job and compact its fact table to one row per non-deleted refund payment."""
    latest = run_and_read_output(spark, data_dir, refund_payment_job, latest_refund_job)
    return drop_metadata_columns(latest).drop("type", "payment_type_code")


def fact_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish refund request facts as JSON messages and return the rows a consumer would deserialize."""
    warehouse = replace(Warehouse.over(spark, data_dir), publishing=True)
    message_log = MessageLog(REFUND_REQUESTS)
    run_until_caught_up(warehouse, [refund_request_job])
    return message_log.decode(warehouse.read(message_log)).select(
        "id",
        "order_id",
        "sku_id",
        "date_id",
        "refund_reason_type_name",
        "refund_reason_txt",
        "refund_amount",
        "ts",
    )

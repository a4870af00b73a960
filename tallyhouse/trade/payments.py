"""The payment fact table: the lines of each paid order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.changelog import standing, drop_metadata_columns
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.keyed import union_all
from tallyhouse.sources.changes import data_fields, is_status_change
from tallyhouse.sources.dictionary import with_name
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.history import join_inputs
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade.codes import PAYMENT_SETTLED
from tallyhouse.trade.orders import (
    LINE_ORIGIN,
    ORDER_LINES,
    order_fact_job,
    pre_process_job,
)

PAYMENT_JOIN_SECONDS = 1800

PAID_LINES = AppendTable(
    "dwd_trade_pay_detail_suc",
    f"""order_detail_id string, order_id string, user_id string, sku_id string, sku_name string,
        province_id string, activity_id string, activity_rule_id string, coupon_id string,
        payment_type_code string, payment_type_name string, callback_time string, source_id string,
        source_type_code string, source_type_name string, sku_num string, split_original_amount string,
        split_activity_amount string, split_coupon_amount string, split_total_amount string, ts bigint,
        row_op_ts timestamp, origin struct<payment bigint, line {LINE_ORIGIN}>, withdrawn boolean""",
    partition_by=("withdrawn",),
    view=standing,
)


def is_payment() -> Column:
    return is_status_change("payment_info", "payment_status", PAYMENT_SETTLED)


def extract_settled_payments(changes: DataFrame) -> DataFrame:
    return changes.filter(is_payment()).select(
        *data_fields("order_id", "callback_time", payment_type_code="payment_type"),
        "ts",
        "msg_id",
    )


def join_payments_to_lines(
    payments: DataFrame,
    lines: DataFrame,
    dictionary: DataFrame,
    limit: int = PAYMENT_JOIN_SECONDS,
) -> DataFrame:
    """Join each payment with its order's rows in the order fact table within `limit` seconds."""
    enriched_payments = with_name(
        payments, dictionary, "payment_type_code", "payment_type_name"
    )
    lines = lines.withColumnsRenamed({"id": "order_detail_id", "ts": "line_ts"})
    joined = interval_join(
        lines, enriched_payments, ["order_id"], ("line_ts", "ts"), limit
    )
    return joined.withColumn(
        "origin", F.expr("struct(msg_id AS payment, origin AS line)")
    ).drop("msg_id", "line_ts")


@job("trade_pay_success", reads=[CHANGE_CAPTURE, ORDER_LINES], writes=[PAID_LINES])
def payment_fact_job(context: JobContext) -> DataStreamWriter:
    """Write the lines of each order paid within 30 minutes, enriched with the payment type."""

    def process_batch(batch: MicroBatch) -> None:
        with join_inputs(batch, PAYMENT_JOIN_SECONDS) as inputs:
            payments = inputs.filter("payment IS NOT NULL").selectExpr(
                "payment.*", "batch AS payment_batch"
            )
            lines = inputs.filter("line IS NOT NULL").selectExpr(
                "line.*", "batch AS line_batch"
            )
            new_matches = join_payments_to_lines(
                payments, lines, batch.dictionary()
            ).filter(f"{batch.id} IN (payment_batch, line_batch)")
            batch.append(PAID_LINES, new_matches)

    streams = {
        "payment": extract_settled_payments(context.changes("payment_info")),
        "line": context.follow(ORDER_LINES),
    }
    combined_stream = union_all(
        stream.selectExpr("ts", "array(order_id) AS links", f"struct(*) AS {side}")
        for side, stream in streams.items()
    )
    return context.each_batch(combined_stream, process_batch)


def trade_pay_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order pipeline through the payment fact job and return paid lines with their payment timestamp."""
    return drop_metadata_columns(
        run_and_read_output(
            spark, data_dir, pre_process_job, order_fact_job, payment_fact_job
        )
    )

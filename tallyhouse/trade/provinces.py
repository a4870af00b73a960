"""Hourly orders and revenue per province, updated incrementally from the order fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.local_time import HOUR_SECONDS
from tallyhouse.functions.values import AMOUNT_TOTAL_TYPE, as_amount, sum_or_zero
from tallyhouse.operators.keyed import keep_latest
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.history import join_inputs
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade.orders import ORDER_LINES, order_fact_job, pre_process_job

HOURLY_PROVINCE_ORDERS = UpsertTable(
    "dws_trade_province_order_window",
    f"window_start bigint, province_id string, lines bigint, orders bigint, amount {AMOUNT_TOTAL_TYPE}, as_of bigint",
    merge=keep_latest(["window_start", "province_id"], ["as_of"]),
    view=lambda df: df.drop("as_of"),
)

# Order fact rows that match on these columns are duplicates of one line, caused by redeliveries or activities.
_LINE_DEDUP_COLUMNS = ("id", "order_id", "province_id", "split_total_amount", "ts")
_WINDOW_START = f"ts - ts % {HOUR_SECONDS}"


def aggregate_hourly_province_orders(order_fact: DataFrame) -> DataFrame:
    """Count distinct lines and orders and sum revenue per hour and province."""
    return (
        order_fact.select(*_LINE_DEDUP_COLUMNS)
        .distinct()
        .groupBy(F.expr(f"{_WINDOW_START} AS window_start"), "province_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT order_id) AS orders"),
            sum_or_zero(as_amount("split_total_amount")).alias("amount"),
        )
    )


@job("province_order_windows", reads=[ORDER_LINES], writes=[HOURLY_PROVINCE_ORDERS])
def province_job(context: JobContext) -> DataStreamWriter:
    """Aggregate orders and revenue per province and hour, recomputing any window that receives a late line."""

    def process_batch(batch: MicroBatch) -> None:
        with join_inputs(batch, limit=0) as affected_window_rows:
            metrics = aggregate_hourly_province_orders(
                affected_window_rows.select("line.*")
            )
            batch.upsert(
                HOURLY_PROVINCE_ORDERS, metrics.selectExpr("*", f"{batch.id}L AS as_of")
            )

    # Retractions do not affect the aggregates: a retracted row and its replacement represent the same line.
    lines = context.follow(ORDER_LINES).filter("NOT withdrawn")
    windowed_lines = lines.selectExpr(
        f"struct({', '.join(_LINE_DEDUP_COLUMNS)}) AS line",
        f"array(struct({_WINDOW_START} AS hour, province_id)) AS links",
        f"{_WINDOW_START} AS ts",
    )
    return context.each_batch(windowed_lines, process_batch)


def province_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order pipeline and province job and return hourly line counts, order counts and revenue per province."""
    return run_and_read_output(
        spark, data_dir, pre_process_job, order_fact_job, province_job
    )

"""Customer acquisition: each user's first order and first payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.local_time import day_from_seconds
from tallyhouse.operators.keyed import aggregate_by_key, union_all
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import JobContext, job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade.orders import ORDER_LINES, order_fact_job, pre_process_job
from tallyhouse.trade.payments import PAID_LINES, payment_fact_job


def _count_first_purchases_by_day(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy(day_from_seconds("ts").alias("trade_date")).agg(
        F.expr("count_if(step = 'order') AS first_orders"),
        F.expr("count_if(step = 'payment') AS first_payments"),
    )


FIRST_PURCHASES = UpsertTable(
    "dws_trade_first_purchase",
    "user_id string, step string, ts bigint",
    merge=aggregate_by_key(["user_id", "step"], ts="min"),
    view=_count_first_purchases_by_day,
)


@job(
    "first_time_buyers_daily", reads=[ORDER_LINES, PAID_LINES], writes=[FIRST_PURCHASES]
)
def first_purchase_job(context: JobContext) -> DataStreamWriter:
    """Upsert each user's first order and first payment times, updating them if an earlier event arrives late."""
    # Retractions can be ignored: the replacement row has the same user and timestamp as the retracted one.
    purchase_events = union_all(
        context.follow(fact_table)
        .filter("NOT withdrawn")
        .selectExpr("user_id", f"'{step}' AS step", "ts")
        for step, fact_table in (("order", ORDER_LINES), ("payment", PAID_LINES))
    )
    return context.upserting(
        purchase_events.filter("user_id IS NOT NULL"), FIRST_PURCHASES
    )


def first_time_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order pipeline and count users' first orders and first payments per day."""
    return run_and_read_output(
        spark,
        data_dir,
        pre_process_job,
        order_fact_job,
        payment_fact_job,
        first_purchase_job,
    )

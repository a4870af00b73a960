"""App log data quality and app health: rejected messages, late records and error rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.local_time import day_from_millis
from tallyhouse.operators.ordering import with_running_max
from tallyhouse.session import cached
from tallyhouse.sources.app_log import (
    MAX_OUT_OF_ORDER_MS,
    LOG_SECTIONS,
    classify_log,
    is_late,
    read_log,
    record_schema,
)
from tallyhouse.sources.messages import APP_LOG, repartition_by_payload_size
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output

LOG_QUARANTINE = AppendTable(
    "ods_log_quarantine", "msg_id bigint, reason string, payload string"
)
VALID_RECORDS = AppendTable("ods_log_valid", record_schema(*LOG_SECTIONS))


@job("log_validation", reads=[APP_LOG], writes=[LOG_QUARANTINE, VALID_RECORDS])
def log_validation_job(context: JobContext) -> DataStreamWriter:
    """Write parsed valid records, and quarantine invalid messages with their raw payload and rejection reason."""

    def process_batch(batch: MicroBatch) -> None:
        classified = classify_log(repartition_by_payload_size(batch.rows))
        with cached(
            classified.withColumn(
                "payload", F.expr("if(reason IS NULL, NULL, payload)")
            )
        ) as messages:
            batch.append(VALID_RECORDS, messages.filter("reason IS NULL"))
            batch.append(LOG_QUARANTINE, messages.filter("reason IS NOT NULL"))

    return context.each_batch(context.messages(APP_LOG), process_batch)


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log validation job and return the quarantined messages."""
    return run_and_read_output(spark, data_dir, log_validation_job)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order records per day against the traffic jobs' five-second tolerance.

    `disorder` is how far a record's `ts` lags behind the maximum `ts` seen so far in arrival order.
    """
    records = read_log(spark, data_dir).select(
        "msg_id", "ts", is_late().alias("is_late")
    )
    return (
        with_running_max(
            materialize(records, "log-times"), "high_water", value="ts", order="msg_id"
        )
        .withColumn("disorder", F.expr("high_water - ts"))
        .groupBy(day_from_millis("ts").alias("log_date"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(disorder > 0) AS out_of_order"),
            F.expr(f"count_if(disorder > {MAX_OUT_OF_ORDER_MS}) AS too_disordered"),
            F.expr("max(disorder) AS max_disorder_ms"),
            F.expr("count_if(is_late) AS arrived_late"),
        )
    )


def app_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate, affected device count and most frequent error code per day and app version.

    App startup errors are included, although the error stream excludes them.
    """
    # Each error is counted twice, once by device and once by code; other records only add to the total.
    count_keys_sql = """explode(if(err IS NULL,
                            map('none', NULL),
                            map('device', mid, 'code', err['error_code']))) AS (tally, value)"""
    return (
        read_log(spark, data_dir, "common.version", "err.error_code")
        .select(
            day_from_millis("ts").alias("log_date"),
            "common.version",
            F.expr(count_keys_sql),
        )
        .groupBy("log_date", "version", "tally", "value")
        .agg(F.expr("count(*) AS n"))
        .groupBy("log_date", "version")
        .agg(
            F.expr("sum(if(tally = 'code', 0, n)) AS records"),
            F.expr("sum(if(tally = 'device', n, 0)) AS errors"),
            F.expr("count_if(tally = 'device') AS devices_hit"),
            F.expr(
                "min(struct(-n, value)) FILTER (WHERE tally = 'code' AND value IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "errors / records AS error_rate",
            "top.value AS top_error_code",
        )
    )

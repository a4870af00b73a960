"""CDC stream audits: missing and late changes, schema drift and observed order status transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.local_time import DAY_SECONDS, HOUR_SECONDS, day_from_seconds
from tallyhouse.operators.keyed import MergeStrategy
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.changes import parse_changes, read_changes, filter_row_versions
from tallyhouse.sources.messages import CHANGE_CAPTURE, Landing
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import JobContext, job
from tallyhouse.streaming.runner import run_and_read_output

_LAG_THRESHOLDS = {
    "over_a_minute": 60,
    "over_an_hour": HOUR_SECONDS,
    "over_a_day": DAY_SECONDS,
}

ORDER_STATUS_TRANSITIONS = UpsertTable(
    "ads_order_status_transition",
    "type string, new_status string, old_status string",
    merge=MergeStrategy(
        ("type", "new_status", "old_status"), lambda transitions: transitions.distinct()
    ),
)


def cdc_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates inconsistent with the row's previous version, which suggests lost or out-of-order changes."""
    # This audit compares entire rows, so shuffle the raw payload, which is smaller than its parsed fields.
    deduplicated = (
        Landing(data_dir)
        .read(spark, CHANGE_CAPTURE)
        .groupBy("payload")
        .agg(F.min("msg_id").alias("msg_id"))
    )
    row_versions = filter_row_versions(
        parse_changes(deduplicated).select("*", "data.id")
    )
    mismatched_fields_sql = "array_sort(array_distinct(filter(map_keys(old), key -> NOT old[key] <=> previous.data[key])))"
    problem_sql = """CASE WHEN previous IS NULL THEN 'no_predecessor'
                      WHEN previous.type = 'delete' THEN 'after_delete'
                      WHEN size(differing) > 0 THEN 'old_mismatch' END"""
    return (
        Timeline(["source_table", "id"], "ts", ["msg_id"])
        .with_previous(row_versions, "previous", ["type", "data"])
        .filter("type = 'update'")
        .withColumn("differing", F.expr(mismatched_fields_sql))
        .withColumn("problem", F.expr(problem_sql))
        .withColumn(
            "fields",
            F.expr("if(problem = 'old_mismatch', array_join(differing, ','), NULL)"),
        )
        .filter("problem IS NOT NULL")
        .select("msg_id", "source_table", "id", "ts", "problem", "fields")
    )


def cdc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's fields: present, null and absent counts, maximum length, and first and last seen."""
    # Append a null sentinel field to count each table's total changes in the same pass.
    explode_fields_sql = "explode(array_append(array_distinct(map_keys(data)), NULL))"
    return (
        read_changes(spark, data_dir)
        .selectExpr("source_table", "ts", "data", f"{explode_fields_sql} AS field")
        .selectExpr("source_table", "ts", "field", "length(data[field]) AS length")
        .groupBy("source_table", "field")
        .agg(
            F.expr("count(*) AS present"),
            F.expr("count_if(length IS NULL) AS null_values"),
            F.expr("max(length) AS max_length"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
        .withColumn(
            "absent", F.expr("max(present) OVER (PARTITION BY source_table) - present")
        )
        .filter("field IS NOT NULL")
        .select(
            "source_table",
            "field",
            "present",
            "null_values",
            "absent",
            "max_length",
            "first_ts",
            "last_ts",
        )
    )


def cdc_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commit-to-arrival lag per day and source table, including redeliveries.

    The maximum lag determines how many days of history the joins and deduplication must retain.
    """
    return (
        read_changes(spark, data_dir)
        .withColumn("lag", F.expr("unix_seconds(arrived_at) - ts"))
        .groupBy(day_from_seconds("ts").alias("commit_date"), "source_table")
        .agg(
            F.expr("count(*) AS changes"),
            *(
                F.expr(f"count_if(lag > {seconds}) AS {name}")
                for name, seconds in _LAG_THRESHOLDS.items()
            ),
            F.expr("max(lag) AS max_lag_seconds"),
        )
    )


@job(
    "order_status_transitions",
    reads=[CHANGE_CAPTURE],
    writes=[ORDER_STATUS_TRANSITIONS],
)
def status_transition_job(context: JobContext) -> DataStreamWriter:
    """Upsert the distinct combinations of change type, new order status and old order status."""
    transitions = context.changes("order_info").selectExpr(
        "type", "data.order_status AS new_status", "old.order_status AS old_status"
    )
    return context.upserting(transitions, ORDER_STATUS_TRANSITIONS)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CDC stream from the beginning and return the distinct order status transitions."""
    return run_and_read_output(spark, data_dir, status_transition_job)

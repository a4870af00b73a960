"""Forward messages published by jobs to Kafka."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.messages import Kafka
from tallyhouse.storage.message_log import MessageLog
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import Job, JobContext


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink, partitioned and sorted to preserve per-key ordering."""
    metadata = F.expr(
        "map('msg_id', msg_id, 'pos', pos, 'arrived_at', unix_micros(arrived_at))"
    )
    headers = F.map_filter(metadata, lambda _, value: value.isNotNull()).cast(
        "map<string, string>"
    )
    sorted_messages = messages.repartition(
        F.coalesce("msg_key", "payload")
    ).sortWithinPartitions("msg_key", "position")
    return sorted_messages.select(
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
        F.map_entries(headers.cast("map<string, binary>")).alias("headers"),
    )


def publish_to_kafka(table: AppendTable, kafka: Kafka) -> Job:
    """Build a job that sends the messages of `table` to the Kafka topic of the same name.

    The warehouse must have `publishing` enabled. Spark's Kafka sink provides at-least-once delivery, so the last
    micro-batch may be resent after a failure.
    """

    def define(context: JobContext) -> DataStreamWriter:
        messages = context.published(table)
        return context.each_batch(
            messages, lambda batch: kafka.send(to_kafka_records(batch.rows), table.name)
        )

    return Job(
        f"{table.name}_kafka",
        f"Send {MessageLog(table).name} to Kafka.",
        define,
        writes=[],
        reads=[table],
    )

"""Ingest raw topics into a landing folder that jobs read as a stream and reports read as full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.messages import Topic, get_landing_file_name
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import Job, JobContext, MicroBatch

_LAST_ID = AppendTable("last_id", "msg_id bigint")


def assign_message_ids(records: DataFrame, last_id: int, scratch: Folder) -> DataFrame:
    """Assign Kafka records sequential `msg_id`s after `last_id`, ordered by broker time, partition and offset.

    Offsets are not comparable across partitions. Within a partition, offset order is preserved even if broker
    timestamps are out of order.
    """
    max_ts = F.max("arrived_at").over(Window.partitionBy("partition").orderBy("offset"))
    numbered = with_row_number(
        records.withColumn("clock", max_ts),
        "msg_id",
        ["clock", "partition", "offset"],
        scratch,
    )
    return numbered.withColumn("msg_id", F.col("msg_id") + last_id)


def build_landing_job(topic: Topic) -> Job:
    """Build a job that stores every raw message of `topic`, using the warehouse output as the landing folder."""
    table = AppendTable(get_landing_file_name(topic.name), topic.schema)

    def write_batch(batch: MicroBatch) -> None:
        if set(topic.columns) <= set(batch.rows.columns):
            table.append(batch.output, batch.rows, batch.id)
            return
        last_id = (
            _LAST_ID.read_batch(batch.state, batch.id - 1).first().msg_id
            if batch.id
            else 0
        )
        with batch.state.temporary() as scratch:
            table.append(
                batch.output,
                assign_message_ids(batch.rows, last_id, scratch / "ordered"),
                batch.id,
            )
        landed = table.read_batch(batch.output, batch.id)
        _LAST_ID.append(
            batch.state,
            landed.selectExpr(f"coalesce(max(msg_id), {last_id}) AS msg_id"),
            batch.id,
        )

    def define(context: JobContext) -> DataStreamWriter:
        (context.output / table.name).create()
        # Readers pick up every visible file in the landing folder, so each batch must be written atomically.
        return context.each_batch(context.messages(topic), write_batch)

    return Job(
        f"land_{topic.name}",
        f"Land {topic.name} as Parquet.",
        define,
        writes=[table],
        reads=[topic],
    )

"""Jobs that build a fact table from one source table's CDC events, processing each event independently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.tables import AppendTable, Transform
from tallyhouse.streaming.job import Job, JobContext, MicroBatch, summary

EnrichedFactBuilder = Callable[[DataFrame, DataFrame], DataFrame]


def build_fact_job(
    name: str, source_table: str, transform: Transform, target_table: AppendTable
) -> Job:
    """Build a job that appends `transform(changes)` to `target_table`."""

    def define_query(context: JobContext) -> DataStreamWriter:
        return context.appending(transform(context.changes(source_table)), target_table)

    return Job(
        name,
        summary(transform),
        define_query,
        writes=[target_table],
        reads=[CHANGE_CAPTURE],
    )


def build_enriched_fact_job(
    name: str,
    source_table: str,
    transform: EnrichedFactBuilder,
    target_table: AppendTable,
) -> Job:
    """Build a job that appends `transform(changes, dictionary)`, reloading the dictionary for each micro-batch."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append(target_table, transform(batch.rows, batch.dictionary()))

    def define_query(context: JobContext) -> DataStreamWriter:
        return context.each_batch(context.changes(source_table), process_batch)

    return Job(
        name,
        summary(transform),
        define_query,
        writes=[target_table],
        reads=[CHANGE_CAPTURE],
    )

"""Enrichment of a feed of raw codes with their dictionary names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.dictionary import with_name
from tallyhouse.sources.messages import CODE_FEED
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output

RESOLVED_CODES = AppendTable("feed_resolved_code", "id string, dic_name string")


@job("code_lookup", reads=[CODE_FEED], writes=[RESOLVED_CODES])
def code_lookup_job(context: JobContext) -> DataStreamWriter:
    """Look up the dictionary name of each code in the feed by exact match."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            RESOLVED_CODES, with_name(batch.rows, batch.dictionary(), "id", "dic_name")
        )

    return context.each_batch(
        context.messages(CODE_FEED).selectExpr("payload AS id"), process_batch
    )


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the code lookup job and return one row per message with a known code."""
    return run_and_read_output(spark, data_dir, code_lookup_job)

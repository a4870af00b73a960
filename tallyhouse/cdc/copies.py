"""Persist the CDC stream as per-table changelogs, a deduplicated log and current snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_text import FIELD_MAP_TYPE
from tallyhouse.operators.keyed import keep_latest, payload_hash, union_all
from tallyhouse.session import cached
from tallyhouse.sources.changes import (
    VERSION_ORDER,
    classify_changes,
    parse_changes,
    encode_source_folder_name,
    filter_row_versions,
)
from tallyhouse.sources.messages import CHANGE_CAPTURE, repartition_by_payload_size
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.history import first_arrivals
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import process_all, run_and_read_output

_CHANGE_SCHEMA = f"msg_id bigint, arrived_at timestamp, source_table string, type string, ts bigint, data {FIELD_MAP_TYPE}"

TABLE_CHANGELOGS = AppendTable(
    "ods_db_by_table",
    f"{_CHANGE_SCHEMA}, old {FIELD_MAP_TYPE}, source string",
    partition_by=("source",),
)
CHANGE_QUARANTINE = AppendTable(
    "ods_db_quarantine", f"{CHANGE_CAPTURE.schema}, outcome string"
)
CLEAN_CHANGES = AppendTable(
    "ods_db_clean",
    f"{CHANGE_CAPTURE.schema}, source_table string, type string, id string, ts bigint",
)
CURRENT_SNAPSHOTS = UpsertTable(
    "ods_db_current",
    f"id string, {_CHANGE_SCHEMA}, source string",
    partition_by=("source",),
    merge=keep_latest(["source_table", "id"], VERSION_ORDER),
    # Store deletes as tombstones so that a late-arriving older change cannot restore the row.
    view=lambda df: df.filter("type != 'delete'"),
)


@job(
    "cdc_demultiplex",
    reads=[CHANGE_CAPTURE],
    writes=[TABLE_CHANGELOGS, CHANGE_QUARANTINE],
)
def demultiplex_job(context: JobContext) -> DataStreamWriter:
    """Write valid changes partitioned by source table and quarantine all other messages."""

    def process_batch(batch: MicroBatch) -> None:
        classified = classify_changes(
            repartition_by_payload_size(batch.rows), context.warehouse.database
        )
        with cached(
            classified.withColumn(
                "payload", F.expr("if(outcome = 'ok', NULL, payload)")
            )
        ) as messages:
            changes = messages.filter("outcome = 'ok'").withColumn(
                "source", encode_source_folder_name()
            )
            # These tables only reorganize the raw messages, so they are not republished.
            TABLE_CHANGELOGS.append(batch.output, changes, batch.id)
            CHANGE_QUARANTINE.append(
                batch.output, messages.filter("outcome != 'ok'"), batch.id
            )

    return context.each_batch(context.messages(CHANGE_CAPTURE), process_batch)


def cdc_demultiplex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demultiplexer and count all messages by outcome, source table and change type."""
    warehouse = process_all(spark, data_dir, demultiplex_job)
    outputs = [
        warehouse.read(TABLE_CHANGELOGS).withColumn("outcome", F.lit("ok")),
        warehouse.read(CHANGE_QUARANTINE),
    ]
    return (
        union_all(outputs)
        .groupBy("outcome", "source_table", "type")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


@job("cdc_redelivery_dedup", reads=[CHANGE_CAPTURE], writes=[CLEAN_CHANGES])
def dedup_job(context: JobContext) -> DataStreamWriter:
    """Deduplicate changes, keeping the first delivery no matter how late a redelivery arrives.

    A redelivery has an identical payload, including the commit time, so only digests with that timestamp are checked.
    """

    def process_batch(batch: MicroBatch) -> None:
        with first_arrivals(batch, ["digest"], time="ts") as deduplicated:
            batch.append(CLEAN_CHANGES, deduplicated)

    changes = parse_changes(
        context.messages(CHANGE_CAPTURE), database=context.warehouse.database
    )
    hashed_changes = changes.select("*", "data.id").select(
        *CLEAN_CHANGES.columns, payload_hash().alias("digest")
    )
    return context.each_batch(hashed_changes, process_batch)


def cdc_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication job and return the deduplicated changes."""
    return run_and_read_output(spark, data_dir, dedup_job).drop("arrived_at", "payload")


@job("cdc_current_snapshot", reads=[CHANGE_CAPTURE], writes=[CURRENT_SNAPSHOTS])
def current_copy_job(context: JobContext) -> DataStreamWriter:
    """Maintain a snapshot of every source table, keeping the latest version by commit time rather than arrival."""
    changes = context.changes().select(
        "*", "data.id", encode_source_folder_name().alias("source")
    )
    return context.upserting(filter_row_versions(changes), CURRENT_SNAPSHOTS)


def cdc_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job and return each non-deleted row's latest version and non-null field count."""
    return run_and_read_output(spark, data_dir, current_copy_job).selectExpr(
        "source_table",
        "id",
        "msg_id",
        "type",
        "ts",
        "size(array_compact(map_values(data))) AS filled_fields",
    )

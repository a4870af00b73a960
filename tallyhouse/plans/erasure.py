"""Erase users deleted at the source from the fact tables and user dimension, which otherwise retain them indefinitely.

Erasure does not cover the raw streams and their demultiplexed copy, job progress and join history, published
messages, or the tables of optional jobs and reports.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cdc.copies import TABLE_CHANGELOGS
from tallyhouse.dimensions.store import DIMENSIONS, Dimension
from tallyhouse.plans.jobs import CORE_JOBS, count_output_rows, select_jobs
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import data_fields, get_deleted_ids, parse_changes
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.removal import RowRemover
from tallyhouse.storage.scratch import materialize
from tallyhouse.streaming.job import Output, Warehouse
from tallyhouse.streaming.runner import run_until_caught_up

USER_DIMENSION = "dim_user_info"
# Maps a top-level column to its user id path. The first of these columns present in a fact table is used.
_USER_ID_PATHS = {"user_id": "user_id", "common": "common.uid", "fields": "fields.uid"}


def get_deleted_users(warehouse: Warehouse) -> DataFrame:
    """Return the `id` of each user whose latest CDC event is a delete."""
    messages = warehouse.messages.read(warehouse.spark, CHANGE_CAPTURE)
    changes = parse_changes(messages, ["user_info"], warehouse.database)
    return get_deleted_ids(changes.select("msg_id", "type", "ts", *data_fields("id")))


def erase_deleted_users(warehouse: Warehouse) -> DataFrame:
    """Remove deleted users' rows, including retracted and superseded ones, from the core jobs' tables.

    The jobs must be stopped first. Returns each table's row counts before and after, read from storage. Rows of
    guests and of other users on the same device are kept. The old files are moved to a backup folder, so erasure
    is only permanent once the folders listed by `find_reclaimable_folders` are deleted.
    """
    remover = RowRemover(
        warehouse.output, materialize(get_deleted_users(warehouse), "deleted-users")
    )

    def erase_from(table: Output) -> None:
        if table is not DIMENSIONS:
            remover.from_log(
                table,
                next(
                    path
                    for column, path in _USER_ID_PATHS.items()
                    if column in table.columns
                ),
            )
        elif Dimension.exists(warehouse.output, USER_DIMENSION):
            remover.from_keyed(
                Dimension.open(warehouse.output, USER_DIMENSION).table, "_pk"
            )

    def snapshot_row_counts(count_col: str) -> DataFrame:
        return materialize(
            count_output_rows(warehouse, CORE_JOBS).toDF("job", count_col), count_col
        )

    counts_before = snapshot_row_counts("rows_before")
    run_concurrently(
        warehouse.spark,
        erase_from,
        [table for job in CORE_JOBS for table in job.writes],
    )
    counts = counts_before.join(snapshot_row_counts("rows_after"), "job")
    return counts.selectExpr(
        "job", "rows_before", "rows_before - rows_after AS rows_erased", "rows_after"
    )


def user_erasure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bring the warehouse in `work_dir` up to date, erase deleted users and return row counts per job."""
    warehouse = replace(
        Warehouse.over(spark, data_dir, work_dir), change_log=TABLE_CHANGELOGS
    )
    run_until_caught_up(warehouse, select_jobs(parse_once=True), input_ended=True)
    return erase_deleted_users(warehouse)

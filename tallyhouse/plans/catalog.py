"""Warehouse catalog: read stored tables by name and find obsolete folders to clean up."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.dimensions.store import DIMENSIONS, Dimension
from tallyhouse.plans.jobs import TABLES
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.removal import REMOVAL_BACKUP_DIR
from tallyhouse.storage.tables import REPLACED_PARTITIONS_DIR, get_current_version
from tallyhouse.storage.upserts import find_unreferenced_buckets
from tallyhouse.streaming.history import HISTORY_DIR
from tallyhouse.streaming.job import STATE_DIR

# Retain the latest generation and the previous one, which an active reader or a retried micro-batch may need.
_GENERATIONS_TO_RETAIN = 2
_EPOCH = date(1970, 1, 1)


def read_table(output: Folder, name: str) -> DataFrame:
    """Read the current snapshot of a job output, dimension or report table."""
    if name in TABLES:
        return TABLES[name].read(output)
    if Dimension.exists(output, name):
        return Dimension.open(output, name).table.read(output)
    if not (output / name).exists():
        raise ValueError(f"{output.path} has no table {name}")
    return output.spark.read.parquet(
        (get_current_version(output / name) or output / name).path
    )


def find_reclaimable_folders(
    output: Folder, progress: Folder, history_before: date | None = None
) -> list[str]:
    """List the folders that can be deleted without affecting any table or any job's next micro-batch.

    If `history_before` is set, join and deduplication history before that date (UTC) is included. Deleting it
    limits allowed lateness: late messages for those days can no longer be joined or deduplicated against it.
    """
    state_dirs = [progress / job / STATE_DIR for job in progress.children()]
    tables = [
        root / name
        for root in (output, output / DIMENSIONS.name, *state_dirs)
        for name in root.children()
    ]
    folders = [
        folder
        for table in tables
        for folder in _find_expired_generations(table, "version")
    ]
    folders += [
        folder
        for table in tables
        for folder in find_unreferenced_buckets(table, _GENERATIONS_TO_RETAIN)
    ]
    folders += [
        table / REPLACED_PARTITIONS_DIR
        for table in tables
        if (table / REPLACED_PARTITIONS_DIR).exists()
    ]
    folders += [
        output / REMOVAL_BACKUP_DIR / backup
        for backup in (output / REMOVAL_BACKUP_DIR).children()
    ]
    # Append-only state tables only pass state to the next micro-batch, so older batches can be deleted.
    folders += [
        folder
        for root in state_dirs
        for name in root.children()
        for folder in _find_expired_generations(root / name, "batch")
    ]
    if history_before:
        cutoff_day = (history_before - _EPOCH).days
        history_dirs = (state_dir / HISTORY_DIR for state_dir in state_dirs)
        folders += [
            root / f"day={day}"
            for root in history_dirs
            for day in root.numbered("day")
            if day < cutoff_day
        ]
    return sorted(folder.path for folder in folders)


def _find_expired_generations(table: Folder, prefix: str) -> Iterator[Folder]:
    return (
        table / f"{prefix}={generation}"
        for generation in table.numbered(prefix)[:-_GENERATIONS_TO_RETAIN]
    )

"""Append-only and versioned tables. The keyed tables in `upserts` build on these.

A table object is only a definition. Its methods take the root folder, so the same definition works in
any warehouse. Every streaming write carries its micro-batch ID and is skipped if that batch is already
committed, which gives exactly-once output when Spark replays a batch after a failure.

Published data is never deleted. Only `removal` replaces files in an append-only table, and it backs up the originals.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import resolve_folder

REPLACED_PARTITIONS_DIR = "_replaced"
REWRITTEN = "_rewritten"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table(ABC):
    """A named Parquet table. `view` transforms the stored rows on read, e.g. to filter out tombstones."""

    name: str
    schema: str
    _: KW_ONLY
    partition_by: tuple[str, ...] = ()
    view: Transform | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @abstractmethod
    def stored(self, root: Folder) -> DataFrame:
        """Return the stored rows, including internal columns. The result is empty if the table was never written."""

    @abstractmethod
    def was_streamed_to(self, root: Folder) -> bool:
        """Return whether a streaming job has committed a micro-batch to this table."""

    def read(self, root: Folder) -> DataFrame:
        df = self.stored(root)
        return self.view(df) if self.view else df

    def empty(self, root: Folder) -> DataFrame:
        return create_empty_df(root.spark, self.schema)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order."""
        return df.selectExpr(*(f"`{name}`" for name in self.columns))

    def _write(self, df: DataFrame, folder: Folder) -> None:
        self.conformed(df).write.parquet(
            folder.path, partitionBy=list(self.partition_by)
        )

    def _scan(self, folder: Folder, subpaths: Sequence[Folder] = ()) -> DataFrame:
        reader = folder.spark.read.schema(self._schema_on_disk)
        reader = reader.option("basePath", folder.path) if subpaths else reader
        return self.conformed(
            reader.parquet(*(entry.path for entry in subpaths or [folder]))
        )

    @property
    def _schema_on_disk(self) -> StructType:
        """The read schema, with partition columns last and in nesting order, as the streaming file source requires."""
        data_fields = [
            field for field in self.struct if field.name not in self.partition_by
        ]
        partition_fields = [
            StructField("batch", LongType()),
            *(self.struct[name] for name in self.partition_by),
        ]
        return StructType(data_fields + partition_fields)


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table. New rows always go to new files, so downstream jobs can read it as a stream.

    With a `key` it is a change log, where rows that share a key are versions of the same record.
    """

    key: tuple[str, ...] = ()

    def append(self, root: Folder, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch, unless it is already committed."""
        if not self.has_batch(root, batch_id):
            with (root / self.name).publishing(f"batch={batch_id}") as staging_dir:
                self._write(df, staging_dir)

    def has_batch(self, root: Folder, batch_id: int) -> bool:
        return (root / self.name / f"batch={batch_id}").exists()

    def last_batch(self, root: Folder) -> int | None:
        return max((root / self.name).numbered("batch"), default=None)

    def read_batch(self, root: Folder, batch_id: int) -> DataFrame:
        return self._scan(root / self.name / f"batch={batch_id}")

    def stored(self, root: Folder) -> DataFrame:
        """Return the stored rows, reading pending replacements under `_rewritten` instead of their original files."""
        folder = root / self.name
        if not folder.exists():
            return self.empty(root)
        # List files before checking for `_rewritten`, so a file swap that starts during the listing is detected.
        df = self._scan(folder)
        if not (folder / REWRITTEN).exists():
            return df
        rewritten_df = self._scan(folder / REWRITTEN)
        return (
            self._scan(folder)
            .filter(~self.file_of_row.isin(self.files_of(rewritten_df)))
            .unionByName(rewritten_df)
        )

    def read_files(self, root: Folder, files: Sequence[str]) -> DataFrame:
        return self._scan(root / self.name, [root / self.name / file for file in files])

    @property
    def file_of_row(self) -> Column:
        """The path of a row's source file, relative to the table folder."""
        path = F.substring_index("_metadata.file_path", "/", -self._file_depth)
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the input files of `df`, including empty ones, as paths relative to the table folder."""
        return [
            unquote("/".join(path.split("/")[-self._file_depth :]))
            for path in df.inputFiles()
        ]

    def was_streamed_to(self, root: Folder) -> bool:
        return bool((root / self.name).children())

    def follow(self, root: Folder) -> DataFrame:
        """Read the table as a stream, starting from the earliest row."""
        folder = root / self.name
        folder.create()
        return self.conformed(
            root.spark.readStream.schema(self._schema_on_disk).parquet(folder.path)
        )

    @property
    def _file_depth(self) -> int:
        return len(("batch", *self.partition_by, "file"))


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table that is replaced in full. Readers use the highest `version=` folder, which is always complete."""

    def exists(self, root: Folder) -> bool:
        return self._current(root) is not None

    def replace(self, root: Folder, df: DataFrame) -> None:
        """Publish `df` as the next version. A streaming job that writes to the table resumes from that version."""
        self._publish_version(root, df, self._last_batch(root))

    def stored(self, root: Folder) -> DataFrame:
        version_dir = self._current(root)
        return self._scan(version_dir) if version_dir else self.empty(root)

    def was_streamed_to(self, root: Folder) -> bool:
        return self._last_batch(root) >= 0

    def _current(self, root: Folder) -> Folder | None:
        return get_current_version(root / self.name)

    def _last_batch(self, root: Folder) -> int:
        version_dir = self._current(root)
        return version_dir.numbered("batch")[-1] if version_dir else -1

    def _publish_version(self, root: Folder, df: DataFrame, batch_id: int) -> None:
        with publish_version(root / self.name) as staging_dir:
            self._write(df, staging_dir / f"batch={batch_id}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def get_current_version(table_dir: Folder) -> Folder | None:
    versions = table_dir.numbered("version")
    return table_dir / f"version={versions[-1]}" if versions else None


def publish_version(table_dir: Folder) -> AbstractContextManager[Folder]:
    """Provide a staging folder that atomically becomes the table's current version when the block exits."""
    return table_dir.publishing(
        f"version={max(table_dir.numbered('version'), default=-1) + 1}"
    )


def replace_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a batch result as the next version of table `name` and read it back."""
    table_dir = resolve_folder(df.sparkSession, output_dir, name) / name
    with publish_version(table_dir) as staging_dir:
        df.write.parquet(staging_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(
        get_current_version(table_dir).path
    )


def overwrite_day_partitions(
    df: DataFrame, output_dir: str | None, name: str, day_col: str
) -> DataFrame:
    """Write `df` partitioned by `day_col`, overwriting only the days it contains, and return the full table.

    Replaced partitions are backed up under `_replaced`, so a bad rerun can be rolled back.
    """
    table_dir = resolve_folder(df.sparkSession, output_dir, name) / name
    backup_dir = table_dir / REPLACED_PARTITIONS_DIR / uuid.uuid4().hex
    with table_dir.temporary() as staging_dir:
        df.hint("rebalance", day_col).write.parquet(
            staging_dir.path, partitionBy=day_col
        )
        for partition in staging_dir.children():
            if (table_dir / partition).exists():
                (table_dir / partition).move_to(backup_dir / partition)
            (staging_dir / partition).move_to(table_dir / partition)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(table_dir.path)
        .selectExpr(*df.columns)
    )

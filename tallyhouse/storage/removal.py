"""Delete rows from stored tables without breaking the jobs that write to them or stream from them.

Files that contained the deleted rows are moved to a backup folder under `_removed`, which an operator must purge.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BROADCAST_KEY_LIMIT, has_at_most, salted_join
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import REWRITTEN, AppendTable
from tallyhouse.storage.upserts import UpsertTable, find_unreferenced_buckets

REMOVAL_BACKUP_DIR = "_removed"
_FILE_MANIFEST = "_files.json"


@dataclass(frozen=True)
class RowRemover:
    """Deletes rows belonging to `owners`, a materialized single-column DataFrame, from tables under `root`.

    Stop the tables' jobs before running a removal. An interrupted removal is completed by the next one.
    """

    root: Folder
    owners: DataFrame
    broadcast_limit: int = BROADCAST_KEY_LIMIT

    def from_log(self, table: AppendTable, owner_col: str) -> None:
        """Delete rows whose column or field `owner_col` matches an owner, rewriting only the affected files.

        Replacement files are published atomically and take precedence for readers from then on. Each then takes the
        name and modification time of its original, so streaming consumers do not treat it as new input.
        """
        self._exchange_files(table)
        if not table.was_streamed_to(self.root):
            return
        owner_files_df = table.stored(self.root).select(
            F.col(owner_col).alias("_owner"), table.file_of_row.alias("_file")
        )
        files = [
            file
            for (file,) in self._joined(owner_files_df, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        ]
        if files:
            df = table.read_files(self.root, files).withColumns(
                {"_owner": F.col(owner_col), "_file": table.file_of_row}
            )
            self._publish_replacements(table, files, self._joined(df, "left_anti"))
            self._exchange_files(table)

    def from_keyed(self, table: UpsertTable, owner_col: str) -> None:
        """Publish a version without the owners' rows. Older versions may also contain them and are moved to backup."""
        table_dir = self.root / table.name
        df = table.stored(self.root).withColumns(
            {"_owner": F.col(owner_col), "_key": F.xxhash64(*table.merge.key)}
        )
        if not self._joined(df, "left_semi", spread_by="_key").isEmpty():
            table.replace(self.root, self._joined(df, "left_anti", spread_by="_key"))
        old_version_dirs = [
            table_dir / f"version={version}"
            for version in table_dir.numbered("version")[:-1]
        ]
        for folder in (
            *find_unreferenced_buckets(table_dir, versions_kept=1),
            *old_version_dirs,
        ):
            self._set_aside(folder)

    def _joined(self, df: DataFrame, how: str, spread_by: str = "_file") -> DataFrame:
        owners_df = self.owners.toDF("_owner")
        if self._owners_are_few:
            return df.join(F.broadcast(owners_df), "_owner", how)
        return salted_join(df, owners_df, "_owner", spread_by, how)

    def _publish_replacements(
        self, table: AppendTable, files: Sequence[str], retained_df: DataFrame
    ) -> None:
        table_dir = self.root / table.name
        columns = [name for name in table.columns if name not in table.partition_by]
        output_df = retained_df.select(*columns, "_file")
        # A broadcast join preserves the input partitioning, so no shuffle is needed in that case.
        output_df = (
            output_df
            if self._owners_are_few
            else output_df.repartition(len(files), "_file")
        )
        with table_dir.temporary() as scratch_dir, table_dir.publishing(
            REWRITTEN
        ) as staging_dir:
            _write_files(output_df, scratch_dir, staging_dir)
            # A consumer may have listed a file without reading it yet, so keep an empty file when no rows remain.
            if emptied_files := [
                file for file in files if not (staging_dir / file).exists()
            ]:
                table.empty(self.root).select(columns).write.parquet(
                    (scratch_dir / "empty").path
                )
            for file in emptied_files:
                _get_single_file(scratch_dir / "empty").copy_to(staging_dir / file)
            for file in files:
                (staging_dir / file).date_like(table_dir / file)
            staging_dir.write_note(_FILE_MANIFEST, files)

    def _exchange_files(self, table: AppendTable) -> None:
        table_dir = self.root / table.name
        for file in (table_dir / REWRITTEN).read_note(_FILE_MANIFEST) or []:
            if (table_dir / REWRITTEN / file).exists():
                self._set_aside(table_dir / file)
                (table_dir / REWRITTEN / file).move_to(table_dir / file)
        self._set_aside(table_dir / REWRITTEN)

    def _set_aside(self, entry: Folder) -> None:
        if entry.exists():
            entry.move_to(
                self._aside / entry.path.removeprefix(self.root.path).lstrip("/")
            )

    @cached_property
    def _aside(self) -> Folder:
        return self.root / REMOVAL_BACKUP_DIR / uuid.uuid4().hex

    @cached_property
    def _owners_are_few(self) -> bool:
        return has_at_most(self.owners, self.broadcast_limit)


def _write_files(df: DataFrame, scratch_dir: Folder, target_dir: Folder) -> None:
    """Write each row to its `_file` under `target_dir`. Only files split across multiple tasks are shuffled."""
    df.write.option("maxRecordsPerFile", 0).parquet(
        scratch_dir.path, partitionBy="_file"
    )
    multipart_paths = []
    for name in scratch_dir.children():
        first_part, *other_parts = (scratch_dir / name).children()
        if other_parts:
            multipart_paths.append((scratch_dir / name).path)
        else:
            (scratch_dir / name / first_part).move_to(
                target_dir / unquote(name.removeprefix("_file="))
            )
    if multipart_paths:
        parts_df = (
            df.sparkSession.read.schema(df.schema)
            .option("basePath", scratch_dir.path)
            .parquet(*multipart_paths)
        )
        _write_files(
            parts_df.repartition(len(multipart_paths), "_file"),
            scratch_dir / "joined",
            target_dir,
        )


def _get_single_file(folder: Folder) -> Folder:
    [name] = folder.children()
    return folder / name

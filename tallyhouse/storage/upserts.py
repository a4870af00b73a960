"""Keyed tables whose upsert cost scales with the number of changes rather than the table size.

    version=V/batch=B/                   rows for the keys changed by one micro-batch
    version=V/_buckets.json              manifest with the snapshot and row count of each hash bucket
    buckets/_snapshot=V-id/_bucket=K/    one merged row per key

A table starts without buckets, and its first batch serves as the snapshot. Every `batches_per_version` batches,
compaction rewrites the buckets with many changed keys. Changes to other buckets carry over to the next version.
"""

import math
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BROADCAST_KEY_LIMIT, has_at_most, semi_join
from tallyhouse.operators.keyed import MergeStrategy
from tallyhouse.session import cached
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import VersionedTable, create_empty_df, publish_version

_BUCKETS_DIR = "buckets"
_BUCKET_MANIFEST = "_buckets.json"
# Rewrite a bucket once this fraction of its keys has changed, limiting write amplification to a few rows per change.
_CHANGE_RATIO_THRESHOLD = 0.2


class Bucket(NamedTuple):
    snapshot: str | None
    rows: int


@dataclass(frozen=True, kw_only=True)
class UpsertTable(VersionedTable):
    """A table with one row per merge key."""

    merge: MergeStrategy
    batches_per_version: int = 64
    rows_per_bucket: int = 2_000_000

    def upsert(
        self, root: Folder, df: DataFrame, batch_id: int, one_per_key: bool = False
    ) -> bool:
        """Merge one micro-batch into the table. Return False without writing if it is already committed.

        Set `one_per_key` if `df` is already unique by key, to write it without a shuffle.
        """
        version_dir = self._current(root)
        batch_ids = version_dir.numbered("batch") if version_dir else []
        if batch_ids and batch_ids[-1] > batch_id:
            raise ValueError(
                f"{version_dir.path} is ahead of the job: its progress folder was lost or replaced"
            )
        if batch_id in batch_ids:
            return False
        df = self.conformed(df)
        changes_df = df if one_per_key else self.merge(df)
        if version_dir is None:
            self._publish_version(root, changes_df, batch_id)
        elif len(batch_ids) >= self.batches_per_version:
            self._compact(root / self.name, version_dir, df, batch_id)
        else:
            with version_dir.publishing(f"batch={batch_id}") as staging_dir:
                self._write(changes_df, staging_dir)
        return True

    def stored(self, root: Folder, keys: DataFrame | None = None) -> DataFrame:
        """Return one row per key. If `keys` is given, scan only their buckets and return only matching rows.

        As long as the changed keys are small enough to broadcast, only snapshot rows with those keys are shuffled.
        """
        table_dir = root / self.name
        version_dir = self._current(root)
        if version_dir is None:
            return self.empty(root)
        buckets = _read_bucket_manifest(version_dir)
        batch_ids = version_dir.numbered("batch")
        changes_df = self._scan(version_dir)
        is_merged = not buckets and len(batch_ids) == 1
        if keys is not None:
            bucket_ids = (
                self._sizes(keys, len(buckets))
                if len(buckets) > 1
                else range(len(buckets))
            )
            matched_df = semi_join(
                changes_df.unionByName(self._snapshot(table_dir, buckets, bucket_ids)),
                keys,
            )
            return self.conformed(matched_df if is_merged else self.merge(matched_df))
        if is_merged:
            return changes_df
        if buckets:
            return self._applied(
                changes_df, self._snapshot(table_dir, buckets, range(len(buckets)))
            )
        snapshot_dir, *change_dirs = (
            version_dir / f"batch={batch_id}" for batch_id in batch_ids
        )
        return self._applied(
            self._scan(version_dir, change_dirs),
            self._scan(version_dir, [snapshot_dir]),
        )

    def _applied(self, changes_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        if not has_at_most(changes_df, BROADCAST_KEY_LIMIT):
            return self.conformed(self.merge(snapshot_df.unionByName(changes_df)))
        changed_keys_df = F.broadcast(
            changes_df.select(self._key_hash.alias("_touched"))
        )
        is_changed = self._key_hash == F.col("_touched")
        updated_df = self.merge(
            snapshot_df.join(changed_keys_df, is_changed, "semi").unionByName(
                changes_df
            )
        )
        return snapshot_df.join(changed_keys_df, is_changed, "anti").unionByName(
            self.conformed(updated_df)
        )

    def _compact(
        self, table_dir: Folder, version_dir: Folder, df: DataFrame, batch_id: int
    ) -> None:
        buckets = _read_bucket_manifest(version_dir) or [Bucket(None, 0)]
        with cached(
            self.conformed(self.merge(df.unionByName(self._scan(version_dir))))
        ) as changes_df:
            change_counts = self._sizes(changes_df, len(buckets))
            rewrite_ids = [
                i
                for i, count in change_counts.items()
                if count >= _CHANGE_RATIO_THRESHOLD * buckets[i].rows
            ]
            max_rows = sum(change_counts.values()) + sum(
                bucket.rows for bucket in buckets
            )
            # Rebucket each time the table doubles in size, which also amortizes to a few rows per change.
            needs_rebucketing = max_rows > 2 * self.rows_per_bucket * len(buckets)
            rewrite_ids = range(len(buckets)) if needs_rebucketing else rewrite_ids
            needs_rewrite = self._bucket(len(buckets)).isin(*rewrite_ids)
            merged_df = self.merge(
                changes_df.filter(needs_rewrite).unionByName(
                    self._snapshot(table_dir, buckets, rewrite_ids)
                )
            )
            if needs_rebucketing:
                buckets = [Bucket(None, 0)] * math.ceil(max_rows / self.rows_per_bucket)
            new_buckets = (
                self._write_snapshot(table_dir, merged_df, len(buckets))
                if rewrite_ids
                else {}
            )
            with publish_version(table_dir) as staging_dir:
                self._write(
                    changes_df.filter(~needs_rewrite), staging_dir / f"batch={batch_id}"
                )
                staging_dir.write_note(
                    _BUCKET_MANIFEST,
                    [new_buckets.get(i, bucket) for i, bucket in enumerate(buckets)],
                )

    def _write_snapshot(
        self, table_dir: Folder, df: DataFrame, num_buckets: int
    ) -> dict[int, Bucket]:
        name = f"_snapshot={table_dir.numbered('version')[-1] + 1}-{uuid.uuid4().hex}"
        bucketed_df = (
            self.conformed(df)
            .withColumn("_bucket", self._bucket(num_buckets))
            .hint("rebalance", "_bucket")
        )
        partition_cols = ["_bucket", *self.partition_by]
        with (table_dir / _BUCKETS_DIR).publishing(name) as staging_dir:
            bucketed_df.sortWithinPartitions(
                *partition_cols, *self.merge.key
            ).write.parquet(staging_dir.path, partitionBy=partition_cols)
        snapshot_df = table_dir.spark.read.schema(bucketed_df.schema).parquet(
            (table_dir / _BUCKETS_DIR / name).path
        )
        return {
            bucket_id: Bucket(name, count)
            for bucket_id, count in snapshot_df.groupBy("_bucket").count().collect()
        }

    def _snapshot(
        self, table_dir: Folder, buckets: list[Bucket], bucket_ids: Collection[int]
    ) -> DataFrame:
        buckets_dir = table_dir / _BUCKETS_DIR
        non_empty_ids = [i for i in bucket_ids if buckets[i].rows]
        if not non_empty_ids:
            return create_empty_df(table_dir.spark, self.schema)
        paths = (
            (buckets_dir / buckets[i].snapshot / f"_bucket={i}").path
            for i in non_empty_ids
        )
        return self.conformed(
            table_dir.spark.read.schema(self.struct)
            .option("basePath", buckets_dir.path)
            .parquet(*paths)
        )

    def _sizes(self, df: DataFrame, num_buckets: int) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(num_buckets)).count().collect())

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(self._key_hash, F.lit(num_buckets))

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(*self.merge.key)


def find_unreferenced_buckets(table_dir: Folder, versions_kept: int) -> list[Folder]:
    """Return bucket folders not referenced by the latest `versions_kept` versions or by a version being written."""
    versions = table_dir.numbered("version")[-versions_kept:]
    referenced_buckets = {
        (bucket.snapshot, bucket_id)
        for version in versions
        for bucket_id, bucket in enumerate(
            _read_bucket_manifest(table_dir / f"version={version}")
        )
    }
    return [
        table_dir / _BUCKETS_DIR / snapshot / f"_bucket={bucket_id}"
        for snapshot in (table_dir / _BUCKETS_DIR).children()
        if int(snapshot.partition("=")[2].partition("-")[0]) <= versions[-1]
        for bucket_id in (table_dir / _BUCKETS_DIR / snapshot).numbered("_bucket")
        if (snapshot, bucket_id) not in referenced_buckets
    ]


def _read_bucket_manifest(version_dir: Folder) -> list[Bucket]:
    return [Bucket(*bucket) for bucket in version_dir.read_note(_BUCKET_MANIFEST) or []]

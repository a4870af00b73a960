"""Scratch space under `spark.checkpoint.dir`, which every executor reaches and none takes with it."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import settings_applied
from tallyhouse.storage.folder import Folder

_SCOPE_SETTING = "spark.tallyhouse.scratchScope"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder. It outlives the call because lazily evaluated results still need to read it."""
    return _get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at `path`, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Write or collect any results before then."""
    with _get_scratch_root(spark).temporary("scope") as scope, settings_applied(
        spark, {_SCOPE_SETTING: scope.path}
    ):
        yield


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes for join selection.
    """
    return materialize_to(
        create_scratch_folder(df.sparkSession, prefix), df, partition_by
    )


def materialize_to(
    folder: Folder, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `materialize`, but write to a new folder provided by the caller."""
    df.write.parquet(folder.path, partitionBy=list(partition_by))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    return materialized_df.select(df.columns) if partition_by else materialized_df


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    configured_path = spark.conf.get(_SCOPE_SETTING, None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured_path and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return Folder(spark, configured_path or sc.getCheckpointDir())

"""Streaming job definitions and their runtime context."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import settings_applied
from tallyhouse.sources.changes import (
    SHOP_DATABASE,
    parse_changes,
    encode_source_folder_name,
)
from tallyhouse.sources.dictionary import DictionarySource, LandedDictionary
from tallyhouse.sources.messages import (
    CHANGE_CAPTURE,
    Landing,
    MessageSource,
    Topic,
    apply_backlog_filter,
)
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.message_log import MessageLog
from tallyhouse.storage.scratch import resolve_folder
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable

STATE_DIR = "state"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class Output(Protocol):
    """A job output that users can read back."""

    name: str

    def read(self, root: Folder) -> DataFrame: ...

    def was_streamed_to(self, root: Folder) -> bool: ...


@dataclass(frozen=True)
class Warehouse:
    """The sources, output and progress locations, and runtime settings shared by jobs.

    `start` applies only to a job's first run; later runs resume from its checkpoint. `parallelism` is the
    number of shuffle partitions and defaults to the session's. If `change_log` (the demultiplexer's output) is
    set, fact jobs read only their source tables' partitions of it instead of each scanning the raw CDC stream.
    With `publishing`, jobs also write appended rows as JSON messages, which downstream jobs then consume.
    """

    messages: MessageSource
    dictionary: DictionarySource
    output: Folder
    progress: Folder
    start: Literal["earliest", "latest"] = "earliest"
    parallelism: int | None = None
    database: str = SHOP_DATABASE
    change_log: AppendTable | None = None
    publishing: bool = False

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )
        if self.parallelism is not None and self.parallelism < 1:
            raise ValueError("parallelism must be at least 1")

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> "Warehouse":
        """Create a warehouse that reads the landing zone `data_dir`, stored in `work_dir` or a new scratch folder."""
        landing_zone = Landing(data_dir)
        root = resolve_folder(spark, work_dir, "warehouse")
        return cls(
            landing_zone,
            LandedDictionary(landing_zone),
            root / "tables",
            root / "progress",
        )

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    def read(self, table: Output) -> DataFrame:
        return table.read(self.output)

    def append(self, table: AppendTable, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of job output and publish it if publishing is enabled. Both writes are idempotent."""
        output_dir = Folder(df.sparkSession, self.output.path)
        table.append(output_dir, df, batch_id)
        if self.publishing:
            MessageLog(table).publish(output_dir, batch_id)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a job. After a failure, Spark replays the last batch with the same `id` and `rows`."""

    rows: DataFrame
    id: int
    output: Folder
    state: Folder
    warehouse: Warehouse

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def dictionary(self) -> DataFrame:
        """Reload the code dictionary, so that edits take effect from the next micro-batch."""
        return self.warehouse.dictionary.read(self.spark)

    def sized_shuffles(self) -> AbstractContextManager[None]:
        """Scale the number of shuffle partitions with the batch size within the block.

        Use at least one per input partition, unless the warehouse sets `parallelism`. Unless the session sets a size,
        small partitions are coalesced only up to 16 MB, since cached rows take several times as much space.
        """
        conf = self.spark.conf
        num_partitions = self.warehouse.parallelism or max(
            int(conf.get(_SHUFFLE_PARTITIONS_SETTING)), self.rows.rdd.getNumPartitions()
        )
        advisory_size = conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) or "16m"
        return settings_applied(
            self.spark,
            {
                _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
                _ADVISORY_PARTITION_SIZE_SETTING: advisory_size,
            },
        )

    def append(self, table: AppendTable, df: DataFrame) -> None:
        self.warehouse.append(table, df, self.id)

    def upsert(self, table: UpsertTable, df: DataFrame) -> None:
        table.upsert(self.output, df, self.id)


@dataclass(frozen=True)
class JobContext:
    """Gives one job access to the warehouse's streaming sources and sinks."""

    warehouse: Warehouse
    job_name: str

    @property
    def output(self) -> Folder:
        return self.warehouse.output

    @property
    def checkpoint(self) -> Folder:
        return self.warehouse.progress / self.job_name / "checkpoint"

    @property
    def state(self) -> Folder:
        return self.warehouse.progress / self.job_name / STATE_DIR

    @property
    def _skips_backlog(self) -> bool:
        return self.warehouse.start == "latest" and not self.checkpoint.exists()

    def messages(self, topic: Topic) -> DataFrame:
        return self.warehouse.messages.follow(topic, self.state, self._skips_backlog)

    def changes(self, *tables: str) -> DataFrame:
        """Return the CDC stream for `tables`, or for all tables if none are given, without the raw payload."""
        log = self.warehouse.change_log
        if log is None:
            return parse_changes(
                self.messages(CHANGE_CAPTURE), tables, self.warehouse.database
            ).drop("payload")
        changes_df = log.follow(self.output)
        changes_df = apply_backlog_filter(
            changes_df,
            CHANGE_CAPTURE,
            self.state,
            self._skips_backlog,
            lambda: log.read(self.output),
        )
        if tables:
            changes_df = changes_df.filter(
                F.col("source").isin(
                    *(encode_source_folder_name(F.lit(table)) for table in tables)
                )
            )
        return changes_df.drop("source")

    def follow(self, table: AppendTable) -> DataFrame:
        """Stream an upstream job's fact table or change log, reading from its message log if publishing is enabled."""
        if self.warehouse.publishing:
            return MessageLog(table).decode(self.published(table))
        return table.follow(self.output)

    def published(self, table: AppendTable) -> DataFrame:
        return MessageLog(table).log.follow(self.output)

    def appending(self, stream_df: DataFrame, table: AppendTable) -> DataStreamWriter:
        return self.each_batch(
            table.conformed(stream_df), lambda batch: batch.append(table, batch.rows)
        )

    def upserting(self, stream_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
        return self.each_batch(
            table.conformed(stream_df), lambda batch: batch.upsert(table, batch.rows)
        )

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> DataStreamWriter:
        def process_batch(df: DataFrame, batch_id: int) -> None:
            # Use the batch's session, which has the job's settings; the session that started the job does not.
            output_dir, state_dir = (
                Folder(df.sparkSession, folder.path)
                for folder in (self.output, self.state)
            )
            handler(MicroBatch(df, batch_id, output_dir, state_dir, self.warehouse))

        return stream_df.writeStream.foreachBatch(process_batch)


JobDefinition = Callable[[JobContext], DataStreamWriter]


@dataclass(frozen=True, eq=False)
class Job:
    """A named streaming query. Its checkpoint and state are stored under that name.

    `reads` lists the topics and tables it consumes, so it runs after the jobs that write them. `drain`
    flushes any state the job still has buffered once its input is known to have ended.
    """

    name: str
    purpose: str
    define: JobDefinition
    writes: Sequence[Output]
    reads: Sequence[Topic | Output] = ()
    drain: Callable[[JobContext], None] | None = None

    @property
    def topics(self) -> list[Topic]:
        return [source for source in self.reads if isinstance(source, Topic)]


def job(
    name: str,
    writes: Sequence[Output],
    reads: Sequence[Topic | Output] = (),
    drain: Callable[[JobContext], None] | None = None,
) -> Callable[[JobDefinition], Job]:
    """Declare a job. The first line of the decorated function's docstring becomes its `purpose`."""
    return lambda define_query: Job(
        name, summary(define_query), define_query, writes, reads, drain
    )


def summary(function: Callable) -> str:
    return (function.__doc__ or "").strip().partition("\n")[0]

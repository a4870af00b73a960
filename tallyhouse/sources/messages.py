"""Raw message topics and their two sources: a landing zone and Kafka."""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage.folder import Folder

_COLUMN_TYPES = {
    "msg_id": "bigint",
    "arrived_at": "timestamp",
    "msg_key": "string",
    "payload": "string",
}

# Target number of payload bytes for each task to parse and cache.
PARTITION_BYTES_SETTING = "spark.tallyhouse.portionBytes"
_DEFAULT_PARTITION_BYTES = 32 * 1024 * 1024
_MIN_BYTES_PER_CORE = 4 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16
_OVERSIZE_FACTOR = 8


@dataclass(frozen=True)
class Topic:
    """A stream of text messages, ordered by `msg_id` if it has that column and by `arrived_at` otherwise."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {_COLUMN_TYPES[column]}" for column in self.columns)

    @property
    def is_numbered(self) -> bool:
        return "msg_id" in self.columns

    @property
    def position(self) -> str:
        """SQL expression for a message's position in the stream."""
        return "msg_id" if self.is_numbered else "unix_micros(arrived_at)"


APP_LOG = Topic("ods_log", ("msg_id", "arrived_at", "payload"))
CHANGE_CAPTURE = Topic("ods_db", ("msg_id", "arrived_at", "payload"))
ROUTING_RULES = Topic("table_process", ("msg_id", "arrived_at", "payload"))
PROFILE_CHANGELOG = Topic(
    "profile_changelog", ("msg_id", "arrived_at", "msg_key", "payload")
)
NAME_FEED = Topic("name_feed", ("arrived_at", "payload"))
AGE_FEED = Topic("age_feed", ("arrived_at", "payload"))
CODE_FEED = Topic("code_feed", ("arrived_at", "payload"))
TOPICS = {
    topic.name: topic
    for topic in (
        APP_LOG,
        CHANGE_CAPTURE,
        ROUTING_RULES,
        PROFILE_CHANGELOG,
        NAME_FEED,
        AGE_FEED,
        CODE_FEED,
    )
}


def get_landing_file_name(name: str) -> str:
    return f"{name}.parquet"


class MessageSource(Protocol):
    def read(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def follow(
        self, topic: Topic, progress_dir: Folder, skip_backlog: bool
    ) -> DataFrame:
        """Read the topic as a stream. `progress_dir` is private to the consuming job.

        `skip_backlog` is set only on a job's first start, to skip the messages that already exist.
        """


@dataclass(frozen=True)
class Landing:
    """A folder with one Parquet file or folder, `<topic>.parquet`, per topic.

    A micro-batch reads all new files, so their order and overlap do not matter. `sources.steps` bounds its size.
    """

    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{get_landing_file_name(name)}"

    def read(self, spark: SparkSession, topic: Topic) -> DataFrame:
        reader = spark.read.schema(topic.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.location(topic.name))

    def follow(
        self, topic: Topic, progress_dir: Folder, skip_backlog: bool
    ) -> DataFrame:
        reader = progress_dir.spark.readStream.schema(topic.schema).option(
            "recursiveFileLookup", True
        )
        # The streaming file source only accepts a single file if the path is a glob pattern.
        stream = reader.parquet(self.location("{" + topic.name + "}"))
        return apply_backlog_filter(
            stream,
            topic,
            progress_dir,
            skip_backlog,
            lambda: self.read(progress_dir.spark, topic),
        )


def apply_backlog_filter(
    stream: DataFrame,
    topic: Topic,
    progress_dir: Folder,
    skip_backlog: bool,
    read_backlog: Callable[[], DataFrame],
) -> DataFrame:
    """Filter out the backlog if `skip_backlog` is set now or was set on the job's first start."""
    bookmark = f"start-of-{topic.name}"
    if skip_backlog:
        progress_dir.write_note(
            bookmark, read_backlog().selectExpr(f"max({topic.position})").first()[0]
        )
    backlog_end = progress_dir.read_note(bookmark)
    return (
        stream
        if backlog_end is None
        else stream.filter(f"{topic.position} > {backlog_end}")
    )


@dataclass(frozen=True)
class Kafka:
    """Kafka source and sink, using the same topic names. Requires `spark-sql-kafka-0-10` on the cluster.

    Kafka does not order messages across partitions, so `msg_id` is only assigned when they are landed.
    `options` are passed to the connector. They may contain a password, so the repr omits them.
    """

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, topic: Topic, skip_backlog: bool = False
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.isolation.level": "read_committed",
            "subscribe": topic.name,
            "startingOffsets": "latest" if skip_backlog else "earliest",
            **self.options,
        }

    def read(self, spark: SparkSession, topic: Topic) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options(topic)), topic
        )

    def follow(
        self, topic: Topic, progress_dir: Folder, skip_backlog: bool
    ) -> DataFrame:
        records = progress_dir.spark.readStream.load(
            format="kafka", **self.reader_options(topic, skip_backlog)
        )
        return from_kafka_records(records, topic)

    def send(self, messages: DataFrame, topic_name: str) -> None:
        """Write rows with a `value` column and an optional `key` column to a Kafka topic."""
        options = {"kafka.bootstrap.servers": self.brokers, **self.options}
        messages.write.save(format="kafka", topic=topic_name, **options)


def from_kafka_records(records: DataFrame, topic: Topic) -> DataFrame:
    """Convert Kafka records to the topic's schema, with `partition` and `offset` in place of `msg_id`."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    ).select(
        "partition",
        "offset",
        *(column for column in topic.columns if column != "msg_id"),
    )


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition a scan of a few highly compressed files across all cores, as parsing costs more than a shuffle."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(num_cores, "msg_id")
        if 2 * messages.rdd.getNumPartitions() < num_cores
        else messages
    )


def repartition_by_payload_size(messages: DataFrame) -> DataFrame:
    """Repartition messages by `msg_id` if any partition exceeds twice the target payload size.

    File size is a poor proxy for payload size, and a scan cannot split a row group, so the payloads are measured.
    This costs a fraction of parsing them. Range partitioning keeps adjacent messages together, which improves
    compression and aggregation. However, ranges have equal row counts, so hash partitioning is used instead if
    a run of oversized messages could skew a range.
    """
    spark = messages.sparkSession
    sizes = messages.selectExpr(
        "spark_partition_id() AS task",
        f"coalesce(octet_length(payload), 0) + {_ROW_OVERHEAD_BYTES}L AS size",
    )
    # Collect one row per partition and power-of-two size bucket.
    size_buckets = sizes.groupBy("task", F.expr("floor(log2(size))"))
    histogram = size_buckets.agg(
        F.expr("count(*) AS messages"), F.expr("sum(size) AS size")
    ).collect()
    bytes_by_partition = Counter()
    for row in histogram:
        bytes_by_partition[row.task] += row.size
    total_bytes = bytes_by_partition.total()
    bytes_per_core = max(
        total_bytes / spark.sparkContext.defaultParallelism, _MIN_BYTES_PER_CORE
    )
    target_bytes = min(
        bytes_per_core,
        int(spark.conf.get(PARTITION_BYTES_SETTING, str(_DEFAULT_PARTITION_BYTES))),
    )
    if max(bytes_by_partition.values(), default=0) <= 2 * target_bytes:
        return messages
    mean_bytes = total_bytes / sum(row.messages for row in histogram)
    oversized_bytes = sum(
        row.size
        for row in histogram
        if row.size > _OVERSIZE_FACTOR * mean_bytes * row.messages
    )
    repartition = (
        messages.repartition
        if oversized_bytes > target_bytes
        else messages.repartitionByRange
    )
    return repartition(math.ceil(total_bytes / target_bytes), "msg_id")

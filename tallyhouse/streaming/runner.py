"""Run streaming jobs, either continuously or until all available input is processed."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import settings_applied
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.streaming.job import Job, JobContext, Warehouse

_POLL_SECONDS = 0.02
_SOURCES_MANIFEST = "_wiring.json"

# Spark defaults applied while jobs run. User settings take precedence.
_JOB_DEFAULTS = {
    # Broadcast join sides of up to 64 MB at runtime; otherwise split skewed partitions above that size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a cached micro-batch keeps all its shuffle partitions and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A few megabytes of compressed JSON take seconds to parse, so split small batches into more partitions.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Compressed messages grow to about 20 times their on-disk size once parsed and cached.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Duplicate keys in a JSON object must not fail the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def run_until_caught_up(
    warehouse: Warehouse, jobs: Sequence[Job], input_ended: bool = False
) -> None:
    """Run jobs in dependency order until each has processed all available input.

    Checkpoints and state persist, so a later call resumes from them. With `input_ended`, jobs also flush any
    records buffered while waiting for further messages. If one job fails, all are stopped.
    """
    graph = _build_dependency_graph(warehouse, jobs)
    graph.prepare()
    running: dict[Job, StreamingQuery] = {}
    with _apply_job_settings(warehouse), ExitStack() as stack:
        while graph.is_active():
            for job in graph.get_ready():
                running[job] = _start(warehouse, job, availableNow=True)
                stack.callback(running[job].stop)
            for job in [
                job
                for job, query in running.items()
                if query.awaitTermination(_POLL_SECONDS)
            ]:
                del running[job]
                if input_ended and job.drain:
                    job.drain(JobContext(warehouse, job.name))
                graph.done(job)


@contextmanager
def running_continuously(
    warehouse: Warehouse, jobs: Sequence[Job], interval: str
) -> Iterator[list[StreamingQuery]]:
    """Run the jobs until the context exits, triggering a micro-batch every `interval` (such as "1 minute")."""
    queries: list[StreamingQuery] = []
    with _apply_job_settings(warehouse), ExitStack() as stack:
        for job in _build_dependency_graph(warehouse, jobs).static_order():
            queries.append(_start(warehouse, job, processingTime=interval))
            stack.callback(queries[-1].stop)
        yield queries


def run_until_stopped(warehouse: Warehouse, jobs: Sequence[Job], interval: str) -> None:
    """Run the jobs continuously until one of them is stopped or fails, and then stop the others."""
    with running_continuously(warehouse, jobs, interval) as queries:
        while not any(query.awaitTermination(1) for query in queries):
            continue


def process_all(spark: SparkSession, data_dir: str, *jobs: Job) -> Warehouse:
    """Run the jobs on all data in a landing folder, writing to a new scratch warehouse."""
    warehouse = Warehouse.over(spark, data_dir)
    run_until_caught_up(warehouse, jobs, input_ended=True)
    return warehouse


def run_and_read_output(spark: SparkSession, data_dir: str, *jobs: Job) -> DataFrame:
    """Run `process_all` and return the last job's first output table."""
    return process_all(spark, data_dir, *jobs).read(jobs[-1].writes[0])


def _build_dependency_graph(
    warehouse: Warehouse, jobs: Sequence[Job]
) -> TopologicalSorter:
    producers = {table.name: job for job in jobs for table in job.writes}
    graph = TopologicalSorter()
    for job in jobs:
        shared_inputs = (
            [warehouse.change_log]
            if warehouse.change_log and CHANGE_CAPTURE in job.topics
            else []
        )
        inputs = [
            table.name
            for table in (*job.reads, *shared_inputs)
            if table not in job.writes
        ]
        graph.add(job, *(producers[name] for name in inputs if name in producers))
    return graph


def _start(warehouse: Warehouse, job: Job, **trigger: str | bool) -> StreamingQuery:
    context = JobContext(warehouse, job.name)
    # Without the checkpoint, batch IDs would restart at 0 and the tables would skip new batches as duplicates.
    if not context.checkpoint.exists() and any(
        table.was_streamed_to(warehouse.output) for table in job.writes
    ):
        raise ValueError(
            f"{job.name} has written to {warehouse.output.path}, but {context.checkpoint.path} is missing"
        )
    _validate_checkpoint_sources(context)
    writer = (
        job.define(context)
        .trigger(**trigger)
        .option("checkpointLocation", context.checkpoint.path)
    )
    return writer.queryName(f"{job.name} -> {warehouse.output.path}").start()


def _validate_checkpoint_sources(context: JobContext) -> None:
    """Record the source configuration on the first run, and raise if it differs on a later one.

    A checkpoint only tracks its original sources, so changing them would make the job reprocess all input.
    """
    warehouse = context.warehouse
    source_config = {
        "source": type(warehouse.messages).__name__,
        "parse_once": warehouse.change_log is not None,
        "publishing": warehouse.publishing,
    }
    saved_config = context.state.read_note(_SOURCES_MANIFEST)
    if saved_config is None:
        context.state.write_note(_SOURCES_MANIFEST, source_config)
    elif saved_config != source_config:
        raise ValueError(
            f"{context.job_name} began with {saved_config} and cannot carry on with {source_config}"
        )


def _apply_job_settings(warehouse: Warehouse) -> AbstractContextManager[None]:
    conf = warehouse.spark.conf
    settings = {
        key: value
        for key, value in _JOB_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    if warehouse.parallelism:
        settings["spark.sql.shuffle.partitions"] = str(warehouse.parallelism)
    return settings_applied(warehouse.spark, settings)

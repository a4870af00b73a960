"""Process a landing zone backlog in bounded steps, leaving every table consistent after each step."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from time import monotonic, sleep

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently
from tallyhouse.sources.messages import Landing, Topic
from tallyhouse.sources.steps import StepPlanner, Step, SteppedLanding
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import create_empty_df
from tallyhouse.streaming.job import Job, JobContext, Warehouse
from tallyhouse.streaming.runner import run_until_caught_up

# Callback that returns extra metrics for the progress log when a job completes a step of a topic.
Audit = Callable[[Job, Topic, Step], Mapping[str, object]]


def with_stepped_source(warehouse: Warehouse, planner: StepPlanner) -> Warehouse:
    """Return a copy of the warehouse that reads its landing zone in the steps defined by `planner`."""
    if not isinstance(warehouse.messages, Landing):
        raise ValueError("only a landing folder can be read in steps")
    return replace(
        warehouse,
        messages=SteppedLanding(
            warehouse.messages, warehouse.progress / "steps", planner
        ),
    )


def run_steps(
    warehouse: Warehouse, jobs: Sequence[Job], audit: Audit | None = None
) -> Iterator[None]:
    """Run jobs on a warehouse from `with_stepped_source` until they catch up, yielding after each step.

    All queries stop between steps. An interrupted step is completed first, and no step is processed twice.
    """
    source = warehouse.messages
    consumers = list(_iter_topic_consumers(warehouse, jobs))

    def get_pending_steps() -> list[tuple[Job, Topic, Folder, Step]]:
        return [
            (*consumer, step)
            for consumer in consumers
            if (step := source.planned_step(*consumer[1:]))
        ]

    def commit_step(completed_step: tuple[Job, Topic, Folder, Step]) -> None:
        job, topic, state_dir, step = completed_step
        entry = {
            "job": job.name,
            "topic": topic.name,
            "step": step.number,
            "last_msg_id": step.up_to,
        }
        metrics = audit(job, topic, step) if audit else {}
        source.finished(topic, state_dir).write_note(
            f"step-{step.number}", entry | metrics
        )

    run_concurrently(
        warehouse.spark, source.plan_more, {topic for _, topic, _ in consumers}
    )
    while steps := get_pending_steps():
        run_until_caught_up(warehouse, jobs)
        run_concurrently(warehouse.spark, commit_step, steps)
        yield


def process_backlog(
    warehouse: Warehouse,
    jobs: Sequence[Job],
    input_ended: bool = False,
    audit: Audit | None = None,
) -> None:
    """Run all pending steps. If `input_ended` is set, the jobs then drain their buffered state."""
    num_steps = sum(1 for _ in run_steps(warehouse, jobs, audit))
    # Even if no step ran, the jobs' upstream feeds and tables may have new rows.
    if not num_steps or (input_ended and any(job.drain for job in jobs)):
        run_until_caught_up(warehouse, jobs, input_ended)


def process_continuously(
    warehouse: Warehouse, jobs: Sequence[Job], interval_seconds: float = 3.0
) -> None:
    """Process the backlog, then poll for and process new messages every `interval_seconds`."""
    while True:
        start_time = monotonic()
        process_backlog(warehouse, jobs)
        sleep(max(start_time + interval_seconds - monotonic(), 0))


def read_progress_log(
    warehouse: Warehouse, jobs: Sequence[Job], schema: str
) -> DataFrame:
    """Return one row per job and completed step, with any of `job`, `topic`, `step`, `last_msg_id` or audit metrics."""
    folders = (
        SteppedLanding.finished(topic, state_dir)
        for _, topic, state_dir in _iter_topic_consumers(warehouse, jobs)
    )
    paths = [folder.path for folder in folders if folder.exists()]
    return (
        warehouse.spark.read.schema(schema).json(paths)
        if paths
        else create_empty_df(warehouse.spark, schema)
    )


def _iter_topic_consumers(
    warehouse: Warehouse, jobs: Sequence[Job]
) -> Iterator[tuple[Job, Topic, Folder]]:
    for job in jobs:
        yield from (
            (job, topic, JobContext(warehouse, job.name).state)
            for topic in job.topics
            if topic.is_numbered
        )

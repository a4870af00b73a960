"""Read a landing zone in `msg_id` ranges (steps), so a backlog is processed in bounded, ordered micro-batches.

Files may overlap in time, so they cannot define step boundaries. Instead, each step is an id range that is pushed
down to the file scan. No data is copied: a job streams a folder of trigger files, each of which releases one
step's messages.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.messages import Landing, Topic
from tallyhouse.storage.folder import Folder

# Takes a topic, its pending message ids and a scratch folder. Returns each step's last id in ascending order.
StepPlanner = Callable[[Topic, DataFrame, Folder], list[int]]


class Step(NamedTuple):
    """A `msg_id` range from `after` (exclusive, None for the first step) to `up_to` (inclusive)."""

    number: int
    after: int | None
    up_to: int

    def covers(self) -> Column:
        return F.expr(
            f"msg_id <= {self.up_to}"
            + ("" if self.after is None else f" AND msg_id > {self.after}")
        )


def split_by_size(get_step_size: Callable[[Topic], int]) -> StepPlanner:
    """Return a planner for fixed-size steps; the last may be smaller. Only the ids are sorted, once per backlog."""

    def plan_steps(topic: Topic, ids: DataFrame, scratch_dir: Folder) -> list[int]:
        count, max_id = ids.selectExpr("count(*)", "max(msg_id)").first()
        if not count:
            return []
        if (step_size := get_step_size(topic)) < 1:
            raise ValueError("a step must take at least one message")
        if count <= step_size:
            return [max_id]
        end_ids = with_row_number(ids, "place", ["msg_id"], scratch_dir).filter(
            f"place % {step_size} = 0 OR place = {count}"
        )
        return sorted(row.msg_id for row in end_ids.collect())

    return plan_steps


def split_at_ids(end_ids: Sequence[int]) -> StepPlanner:
    """Return a planner whose steps end at the given ids, with a final step for any remaining messages."""

    def plan_steps(_: Topic, ids: DataFrame, __: Folder) -> list[int]:
        min_id, max_id = ids.selectExpr("min(msg_id)", "max(msg_id)").first()
        return (
            []
            if max_id is None
            else sorted(
                {max_id, *(end for end in end_ids if min_id - 1 <= end < max_id)}
            )
        )

    return plan_steps


def enqueue_micro_batch(
    messages: DataFrame, topic: Topic, progress_dir: Folder, trigger_id: int | None
) -> DataFrame:
    """Stream `messages` as the next micro-batch, once per `trigger_id` and job. None enqueues nothing."""
    trigger_dir = progress_dir / f"tickets-of-{topic.name}"
    trigger_dir.create()
    if trigger_id is not None:
        trigger_dir.write_note(f"ticket-{trigger_id}", trigger_id)
    triggers = progress_dir.spark.readStream.text(trigger_dir.path).selectExpr(
        "cast(value AS bigint) AS _ticket"
    )
    pending = messages.withColumn(
        "_ticket", F.when(F.isnotnull(topic.columns[0]), F.lit(trigger_id or 0))
    )
    return pending.join(F.broadcast(triggers), "_ticket").drop("_ticket")


@dataclass(frozen=True)
class SteppedLanding:
    """Message source that serves one step per topic each time a job starts.

    Step boundaries are stored in `plan`, so all jobs share them. Topics without `msg_id` are streamed unsplit.
    """

    landing: Landing
    plan: Folder
    cut: StepPlanner

    def read(self, spark: SparkSession, topic: Topic) -> DataFrame:
        return self.landing.read(spark, topic)

    def follow(
        self, topic: Topic, progress_dir: Folder, skip_backlog: bool
    ) -> DataFrame:
        if skip_backlog:
            raise ValueError("a backlog cannot be both skipped and worked off in steps")
        if not topic.is_numbered:
            return self.landing.follow(topic, progress_dir, skip_backlog)
        messages = self.read(progress_dir.spark, topic)
        step = self.planned_step(topic, progress_dir)
        return enqueue_micro_batch(
            messages.filter(step.covers() if step else "false"),
            topic,
            progress_dir,
            step and step.number,
        )

    def planned_step(self, topic: Topic, progress_dir: Folder) -> Step | None:
        """Return the job's first unfinished step according to `progress_dir`, or None if none is planned."""
        number = _count_steps(self.finished(topic, progress_dir)) + 1
        bounds = (self.plan / topic.name).read_note(f"step-{number}")
        return bounds and Step(number, *bounds)

    def plan_more(self, topic: Topic) -> None:
        """Split the messages after the last planned step into new steps."""
        steps_dir = self.plan / topic.name
        num_planned = _count_steps(steps_dir)
        last_id = steps_dir.read_note(f"step-{num_planned}")[1] if num_planned else None
        ids = (
            self.read(steps_dir.spark, topic)
            .select("msg_id")
            .filter("true" if last_id is None else f"msg_id > {last_id}")
        )
        with self.plan.temporary() as scratch_dir:
            end_ids = self.cut(topic, ids, scratch_dir / "ids")
        for number, bounds in enumerate(pairwise([last_id, *end_ids]), num_planned + 1):
            steps_dir.write_note(f"step-{number}", bounds)

    @staticmethod
    def finished(topic: Topic, progress_dir: Folder) -> Folder:
        """Return the folder that holds one marker file for each step of `topic` the job has completed."""
        return progress_dir / f"steps-of-{topic.name}"


def _count_steps(steps_dir: Folder) -> int:
    """Count step files by exponential search, which relies on them being numbered from 1 without gaps."""
    upper_bound = 1
    while (steps_dir / f"step-{upper_bound}").exists():
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not (steps_dir / f"step-{number}").exists(),
    )

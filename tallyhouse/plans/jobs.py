"""Streaming job registry and helpers to run selected jobs with their upstream dependencies."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cdc import audits, copies
from tallyhouse.customers import acquisition, facts
from tallyhouse.dimensions import code_names, sync
from tallyhouse.feeds import codes, people, profiles
from tallyhouse.operators.keyed import union_all
from tallyhouse.sources.dictionary import LandedDictionary
from tallyhouse.sources.messages import CHANGE_CAPTURE, Kafka, Landing
from tallyhouse.storage.scratch import resolve_folder
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import Job, Output, Warehouse
from tallyhouse.streaming.publish import publish_to_kafka
from tallyhouse.streaming.runner import run_until_caught_up
from tallyhouse.trade import (
    carts,
    coupons,
    lifecycle,
    orders,
    payments,
    provinces,
    refunds,
)
from tallyhouse.traffic import bounces, quality, split, visits, windowed

# Jobs for the detail and dimension layers. These run by default when no job is specified.
CORE_JOBS = (
    split.full_split_job,
    visits.unique_visit_job,
    bounces.bounce_job,
    orders.pre_process_job,
    orders.order_fact_job,
    orders.cancel_fact_job,
    payments.payment_fact_job,
    sync.dimension_sync_job,
    refunds.refund_request_job,
    refunds.refund_payment_job,
    carts.cart_add_job,
    coupons.coupon_claim_job,
    coupons.coupon_order_job,
    coupons.coupon_payment_job,
    facts.favourite_job,
    facts.comment_job,
    facts.registration_job,
)
OPTIONAL_JOBS = (
    quality.log_validation_job,
    windowed.page_count_job,
    windowed.first_window_job,
    windowed.search_word_job,
    bounces.silent_bounce_job,
    orders.retraction_job,
    orders.latest_lines_job,
    refunds.latest_refund_job,
    lifecycle.lifecycle_job,
    lifecycle.unpaid_alert_job,
    provinces.province_job,
    acquisition.first_purchase_job,
    copies.demultiplex_job,
    copies.dedup_job,
    copies.current_copy_job,
    audits.status_transition_job,
    code_names.live_names_job,
    people.people_job,
    profiles.profile_log_job,
    profiles.profile_table_job,
    codes.code_lookup_job,
)

# Each output stream of the log split job has its own name. Selecting any of them runs the split job.
_SPLIT_STREAMS = {
    f"traffic_{branch.label}": table for table, branch in split.BRANCHES.items()
}

JOBS = {job.name: job for job in CORE_JOBS + OPTIONAL_JOBS}
TABLES = {table.name: table for job in JOBS.values() for table in job.writes}
_JOBS_BY_OUTPUT_TABLE = {
    table.name: job for job in JOBS.values() for table in job.writes
}


def select_jobs(
    names: Sequence[str] = (), with_upstream: bool = True, parse_once: bool = False
) -> list[Job]:
    """Return the named jobs (default: core jobs), plus their upstream dependencies if `with_upstream` is set.

    With `parse_once`, jobs that consume the CDC stream read it from the demultiplexer.
    """
    producers = _JOBS_BY_OUTPUT_TABLE | (
        {CHANGE_CAPTURE.name: copies.demultiplex_job} if parse_once else {}
    )
    registry = JOBS | dict.fromkeys(_SPLIT_STREAMS, split.full_split_job)
    if unknown := [name for name in names if name not in registry]:
        raise ValueError(
            f"unknown job {', '.join(unknown)}; choose from {', '.join(sorted(registry))}"
        )

    def resolve_dependencies(job: Job) -> Iterable[Job]:
        for source in job.reads if with_upstream else ():
            if producers.get(source.name, job) is not job:
                yield from resolve_dependencies(producers[source.name])
        yield job

    selected_jobs = [registry[name] for name in names] or CORE_JOBS
    return list(
        dict.fromkeys(
            required_job
            for job in selected_jobs
            for required_job in resolve_dependencies(job)
        )
    )


def build_publisher_jobs(jobs: Sequence[Job], kafka: Kafka) -> list[Job]:
    """Build jobs that publish the append-only outputs of `jobs` to Kafka, excluding the demultiplexer's."""
    output_tables = [
        table
        for job in jobs
        if job is not copies.demultiplex_job
        for table in job.writes
    ]
    return [
        publish_to_kafka(table, kafka)
        for table in output_tables
        if isinstance(table, AppendTable)
    ]


def count_output_rows(warehouse: Warehouse, jobs: Sequence[Job]) -> DataFrame:
    """Count the rows in each job's output tables."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(label).alias("job"), F.expr("count(*) AS row_count")
        )
        for job in jobs
        for label, table in _get_outputs_by_label(job).items()
    )


def run_jobs(
    warehouse: Warehouse, names: Sequence[str] = (), input_ended: bool = False
) -> DataFrame:
    """Run the named jobs (default: core jobs) until they are caught up and return their output row counts."""
    run_until_caught_up(
        warehouse,
        select_jobs(names, parse_once=warehouse.change_log is not None),
        input_ended,
    )
    return count_output_rows(warehouse, select_jobs(names))


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (),
    output_dir: str | None = None,
    progress_dir: str | None = None,
    start: Literal["earliest", "latest"] = "earliest",
    parallelism: int | None = None,
) -> DataFrame:
    """Run the named jobs (default: core jobs) to completion on a landing folder and return their row counts.

    The CDC stream is read and parsed once, and each job reads only the tables it needs from the result.
    Rerunning with the same output and progress folders resumes the jobs and processes only new data.
    """
    landing = Landing(data_dir)
    output = resolve_folder(spark, output_dir, "tables")
    progress = resolve_folder(spark, progress_dir, "progress")
    dictionary = LandedDictionary(landing)
    warehouse = Warehouse(
        landing,
        dictionary,
        output,
        progress,
        start,
        parallelism,
        change_log=copies.TABLE_CHANGELOGS,
    )
    return run_jobs(warehouse, names, input_ended=True)


def _get_outputs_by_label(job: Job) -> Mapping[str, Output]:
    if job is split.full_split_job:
        return _SPLIT_STREAMS
    return {
        job.name if len(job.writes) == 1 else f"{job.name}.{table.name}": table
        for table in job.writes
    }

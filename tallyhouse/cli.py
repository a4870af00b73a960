"""Run the warehouse's jobs and reports, and inspect their output."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.cdc.copies import TABLE_CHANGELOGS
from tallyhouse.plans.catalog import read_table, find_reclaimable_folders
from tallyhouse.plans.erasure import erase_deleted_users
from tallyhouse.plans.jobs import (
    CORE_JOBS,
    OPTIONAL_JOBS,
    build_publisher_jobs,
    count_output_rows,
    select_jobs,
)
from tallyhouse.plans.reports import REPORTS, run_report
from tallyhouse.session import build_session
from tallyhouse.sources.changes import SHOP_DATABASE
from tallyhouse.sources.dictionary import (
    DictionarySource,
    JdbcDictionary,
    LandedDictionary,
)
from tallyhouse.sources.messages import TOPICS, Kafka, Landing
from tallyhouse.sources.steps import split_by_size
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.streaming.backlog import (
    with_stepped_source,
    process_continuously,
    process_backlog,
)
from tallyhouse.streaming.job import Job, Warehouse, summary
from tallyhouse.streaming.landing import build_landing_job
from tallyhouse.streaming.runner import run_until_caught_up, run_until_stopped


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 2
    return 0


def _list(_: argparse.Namespace) -> None:
    sections = {
        "Core jobs": {job.name: job.purpose for job in CORE_JOBS},
        "Optional jobs": {job.name: job.purpose for job in OPTIONAL_JOBS},
        "Reports": {name: summary(report) for name, report in REPORTS.items()},
    }
    for title, descriptions in sections.items():
        print(
            title,
            *(
                f"  {name:30}{description}"
                for name, description in sorted(descriptions.items())
            ),
            sep="\n",
        )


def _run(options: argparse.Namespace) -> None:
    jobs = select_jobs(
        options.jobs, with_upstream=not options.only, parse_once=options.parse_once
    )
    if options.publish == "kafka":
        jobs += build_publisher_jobs(jobs, _create_kafka_source(options))
    if not options.landing:
        raise ValueError(
            "name the input with --landing; the command `land` fills that folder from Kafka"
        )
    spark = _create_session(options)
    warehouse = Warehouse(
        Landing(options.landing),
        _create_dictionary_source(options),
        output=Folder(spark, options.output),
        progress=Folder(spark, options.progress),
        start=options.start,
        parallelism=options.parallelism,
        database=options.database,
        change_log=TABLE_CHANGELOGS if options.parse_once else None,
        publishing=options.publish is not None,
    )
    if options.step_size is None:
        _run_jobs(warehouse, jobs, options.every, options.final)
    else:
        _run_jobs_in_steps(
            with_stepped_source(warehouse, split_by_size(lambda _: options.step_size)),
            jobs,
            options.every,
            options.final,
        )
    _print_counts(warehouse, select_jobs(options.jobs, with_upstream=not options.only))


def _land(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    landing = Folder(spark, options.landing)
    progress = Folder(spark, options.progress)
    warehouse = Warehouse(
        _create_kafka_source(options),
        LandedDictionary(Landing(landing.path)),
        landing,
        progress,
        options.start,
    )
    jobs = [build_landing_job(TOPICS[name]) for name in options.topics]
    _run_jobs(warehouse, jobs, options.every)
    _print_counts(warehouse, jobs)


def _report(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    for name in options.reports:
        print(
            f"{name}\t{run_report(spark, name, options.landing, options.output).count()}"
        )


def _show(options: argparse.Namespace) -> None:
    read_table(Folder(_create_session(options), options.output), options.table).show(
        options.rows, truncate=False
    )


def _erase(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    landing = Landing(options.landing)
    output = Folder(spark, options.output)
    progress = Folder(spark, options.progress)
    warehouse = Warehouse(
        landing, LandedDictionary(landing), output, progress, database=options.database
    )
    with scratch_scope(spark):
        for job_stats in erase_deleted_users(warehouse).orderBy("job").collect():
            print(*job_stats, sep="\t")


def _reclaimable(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    for path in find_reclaimable_folders(
        Folder(spark, options.output),
        Folder(spark, options.progress),
        options.history_before,
    ):
        print(path)


def _run_jobs(
    warehouse: Warehouse,
    jobs: Sequence[Job],
    interval: str | None,
    input_ended: bool = False,
) -> None:
    if interval:
        run_until_stopped(warehouse, jobs, interval)
    else:
        run_until_caught_up(warehouse, jobs, input_ended)


def _run_jobs_in_steps(
    warehouse: Warehouse, jobs: Sequence[Job], interval: str | None, input_ended: bool
) -> None:
    if interval:
        process_continuously(
            warehouse,
            jobs,
            warehouse.spark.sql(f"SELECT INTERVAL '{interval}'")
            .first()[0]
            .total_seconds(),
        )
    else:
        process_backlog(warehouse, jobs, input_ended)


def _print_counts(warehouse: Warehouse, jobs: Sequence[Job]) -> None:
    for job, row_count in count_output_rows(warehouse, jobs).collect():
        print(f"{job}\t{row_count}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(_parse_settings(options.conf))


def _create_kafka_source(options: argparse.Namespace) -> Kafka:
    if not options.kafka:
        raise ValueError("publishing to Kafka needs --kafka")
    return Kafka(options.kafka, _read_settings_file(options.kafka_options))


def _create_dictionary_source(options: argparse.Namespace) -> DictionarySource:
    if options.jdbc_url:
        return JdbcDictionary(
            options.jdbc_url, _read_settings_file(options.jdbc_properties)
        )
    return LandedDictionary(Landing(options.landing))


def _read_settings_file(path: Path | None) -> dict[str, str]:
    """Read KEY=VALUE settings from a file, keeping secrets off the command line where other users could see them."""
    lines = path.read_text(encoding="utf-8").splitlines() if path else []
    return _parse_settings([line for line in lines if line.strip()])


def _parse_settings(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise ValueError("settings must have the form KEY=VALUE")
    return dict(pair.split("=", 1) for pair in pairs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    folder_flags = {
        "--landing": "the folder of the raw topics and the dictionary",
        "--output": "the folder of the tables",
        "--progress": "the folder of the jobs' checkpoints and state",
    }
    interval_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running, with one micro-batch per interval such as '1 minute'",
    }
    start_kwargs = {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a new job begins",
    }
    database_kwargs = {
        "default": SHOP_DATABASE,
        "help": "the database whose changes count",
    }
    settings_file_kwargs = {
        "type": Path,
        "metavar": "FILE",
        "help": "KEY=VALUE lines for the connector, such as credentials",
    }

    def add_command(
        handler, description: str, *required_folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=description, description=description
        )
        subparser.set_defaults(command=handler)
        for flag in required_folders:
            subparser.add_argument(
                flag, required=True, metavar="FOLDER", help=folder_flags[flag]
            )
        return subparser

    add_command(_list, "list the jobs and reports with what each does")

    run_parser = add_command(
        _run,
        "run streaming jobs until they have caught up, or for good",
        "--output",
        "--progress",
    )
    run_parser.add_argument(
        "jobs", nargs="*", metavar="JOB", help="default: all core jobs"
    )
    run_parser.add_argument(
        "--only",
        action="store_true",
        help="leave out the jobs upstream, because they run elsewhere",
    )
    run_parser.add_argument(
        "--landing", metavar="FOLDER", help=folder_flags["--landing"]
    )
    run_parser.add_argument(
        "--step-size",
        type=int,
        metavar="N",
        help="take at most N messages of a topic per micro-batch",
    )
    run_parser.add_argument(
        "--kafka", metavar="BROKERS", help="where --publish kafka sends the messages"
    )
    run_parser.add_argument("--kafka-options", **settings_file_kwargs)
    run_parser.add_argument(
        "--jdbc-url",
        metavar="URL",
        help="read the dictionary from the shop's database instead",
    )
    run_parser.add_argument("--jdbc-properties", **settings_file_kwargs)
    run_parser.add_argument("--database", **database_kwargs)
    run_parser.add_argument("--start", **start_kwargs)
    run_parser.add_argument(
        "--parallelism", type=int, metavar="N", help="shuffle partitions"
    )
    run_parser.add_argument(
        "--no-parse-once",
        dest="parse_once",
        action="store_false",
        help="let each job scan ods_db itself",
    )
    run_parser.add_argument(
        "--publish",
        choices=["files", "kafka"],
        help="also hand the facts on as JSON messages",
    )
    run_mode_group = run_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument("--every", **interval_kwargs)
    run_mode_group.add_argument(
        "--final",
        action="store_true",
        help="also settle the entry pages that are still waiting",
    )

    land_parser = add_command(
        _land, "copy Kafka topics into the landing folder", "--landing", "--progress"
    )
    land_parser.add_argument("topics", nargs="+", choices=TOPICS, metavar="TOPIC")
    land_parser.add_argument("--kafka", required=True, metavar="BROKERS")
    land_parser.add_argument("--kafka-options", **settings_file_kwargs)
    land_parser.add_argument("--start", **start_kwargs)
    land_parser.add_argument("--every", **interval_kwargs)

    report_parser = add_command(
        _report, "compute and store batch reports", "--landing", "--output"
    )
    report_parser.add_argument(
        "reports", nargs="+", choices=sorted(REPORTS), metavar="REPORT"
    )

    show_parser = add_command(
        _show, "print the first rows of a stored table", "--output"
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--rows", type=int, default=20)

    erase_parser = add_command(
        _erase,
        "take deleted users out of the core tables while the jobs are stopped",
        *folder_flags,
    )
    erase_parser.add_argument("--database", **database_kwargs)

    reclaimable_parser = add_command(
        _reclaimable, "list the folders that can be deleted", "--output", "--progress"
    )
    reclaimable_parser.add_argument(
        "--history-before",
        type=date.fromisoformat,
        metavar="DATE",
        help="and older join history",
    )
    return parser

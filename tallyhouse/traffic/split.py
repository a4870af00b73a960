"""Log split job: correct each device's new-visitor flag and split the app log into five streams.

Apps report `is_new = '1'` whenever their local storage is empty, so a reinstall looks like a new visitor.
The job stores each device's first visit date, inferred from its first record, and keeps the flag only on that date.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_text import FIELD_MAP_TYPE, may_contain_any, merge_maps
from tallyhouse.functions.local_time import day_from_millis
from tallyhouse.functions.values import as_integer
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.keyed import MergeStrategy, union_all
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.app_log import (
    IS_PAGE_VIEW,
    LOG_SECTIONS,
    is_page_view,
    parse_log,
    parse_page_views,
    record_schema,
)
from tallyhouse.sources.messages import (
    APP_LOG,
    repartition_by_payload_size,
    repartition_for_parsing,
)
from tallyhouse.storage.tables import AppendTable, Transform
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import Job, JobContext, MicroBatch, summary
from tallyhouse.streaming.runner import process_all, run_and_read_output
from tallyhouse.traffic.record_messages import (
    element_messages,
    record_message,
    with_typed_record,
)

IS_REPORTED_NEW = "common['is_new'] <=> '1'"
_IS_ERROR = "has_err AND NOT is_start"

# The row serialized as JSON in the source record's structure; null unless the warehouse publishes messages.
_MESSAGE_SCHEMA = "message string"
_ELEMENT_SCHEMA = f"msg_id bigint, pos int, mid string, is_new string, ts bigint, fields {FIELD_MAP_TYPE}, arrived_at timestamp"

STARTS = AppendTable(
    "dwd_traffic_start", f"{record_schema(*LOG_SECTIONS)}, {_MESSAGE_SCHEMA}"
)
PAGES = AppendTable(
    "dwd_traffic_page", f"{record_schema('common', 'page')}, {_MESSAGE_SCHEMA}"
)
DISPLAYS = AppendTable("dwd_traffic_display", f"{_ELEMENT_SCHEMA}, {_MESSAGE_SCHEMA}")
ACTIONS = AppendTable("dwd_traffic_action", f"{_ELEMENT_SCHEMA}, {_MESSAGE_SCHEMA}")
ERRORS = AppendTable(
    "dwd_traffic_err", f"{record_schema('common', 'page', 'err')}, {_MESSAGE_SCHEMA}"
)


def infer_first_visit_date(
    ts: str = "ts", reported_new_col: str = "claims_new"
) -> Column:
    """Infer a device's first visit date from its first record: that day if reported as new, else the day before."""
    return F.date_sub(
        day_from_millis(ts), F.expr(f"if({reported_new_col}, 0, 1)")
    ).alias("first_day")


def with_reported_new_flag(records: DataFrame) -> DataFrame:
    """Add `claims_new`: whether the record reports its device as a new visitor."""
    return records.selectExpr("*", f"{IS_REPORTED_NEW} AS claims_new")


def get_first_visit_candidates(records: DataFrame) -> DataFrame:
    """Return a candidate `first_day` for each record, assuming it is the first to arrive from its device."""
    return records.select("mid", infer_first_visit_date(), "msg_id")


def first_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("mid").agg(
        F.expr("min_by(first_day, msg_id) AS first_day"),
        F.expr("min(msg_id) AS msg_id"),
    )


FIRST_VISIT_DATES = UpsertTable(
    "first_days",
    "mid string, first_day date, msg_id bigint",
    merge=MergeStrategy(("mid",), first_sightings),
)


def correct_is_new_flags(
    reported_new: DataFrame, first_visit_dates: DataFrame
) -> DataFrame:
    """Set `common.is_new` to '0' on records reported as new, unless they fall on the device's first visit date."""
    joined = salted_join(
        reported_new,
        first_visit_dates.select("mid", "first_day"),
        "mid",
        spread_by="msg_id",
    )
    returning_common = F.expr(
        "transform_values(common, (key, value) -> if(key = 'is_new', '0', value))"
    )
    common = F.when(
        day_from_millis("ts") == F.col("first_day"), F.col("common")
    ).otherwise(returning_common)
    return joined.withColumn("common", common).drop("first_day")


def app_starts(records: DataFrame) -> DataFrame:
    """Return app start records with all sections. They go to no other stream, even if they have a page or an error."""
    return records.filter("is_start").withColumn("message", _build_message(records))


def page_views(records: DataFrame) -> DataFrame:
    return _drop_sections(records.filter(is_page_view()), "displays", "actions", "err")


def app_errors(records: DataFrame) -> DataFrame:
    return _drop_sections(records.filter(_IS_ERROR), "displays", "actions")


def displayed_items(records: DataFrame) -> DataFrame:
    """Return one row per impression, using the parent record's timestamp."""
    return _explode_with_context(records, "displays", ts=F.col("ts"))


def user_actions(records: DataFrame) -> DataFrame:
    """Return one row per action, using the action's own timestamp."""
    return _explode_with_context(records, "actions", ts=as_integer("element.ts"))


def _has_elements_sql(section: str) -> str:
    return f"NOT is_start AND size({section}) > 0"


def _drop_sections(records: DataFrame, *sections: str) -> DataFrame:
    other = F.expr(f"map_filter(other, (key, _) -> key NOT IN {sections})")
    return records.drop(*sections).withColumns(
        {"other": other, "message": _build_message(records, *sections)}
    )


def _explode_with_context(records: DataFrame, section: str, ts: Column) -> DataFrame:
    """Explode the array `section`, merging `common` and then `page` into each element. Later values take precedence."""
    messages = element_messages(section, with_record_time=section == "displays")
    messages = (
        messages if "record" in records.columns else F.array().cast("array<string>")
    )
    with_context = records.filter(_has_elements_sql(section)).select(
        *("msg_id", "mid", "common.is_new", "ts", "arrived_at"),
        merge_maps("common", "page").alias("context"),
        F.arrays_zip(F.col(section).alias("element"), messages.alias("message")).alias(
            "elements"
        ),
    )
    elements = with_context.select(
        "*", F.posexplode("elements").alias("pos", "pair")
    ).select("*", "pair.*")
    fields = merge_maps("element", "context").alias("fields")
    return elements.select(
        "msg_id",
        "pos",
        "mid",
        "is_new",
        ts.alias("ts"),
        fields,
        "arrived_at",
        "message",
    )


def _build_message(records: DataFrame, *excluded_sections: str) -> Column:
    return (
        record_message(*excluded_sections)
        if "record" in records.columns
        else F.lit(None).cast("string")
    )


class Branch(NamedTuple):
    """One output stream of the split: its label, identifying section, required sections and row transform.

    `takes` is a SQL predicate matching the records that produce output rows.
    """

    label: str
    marker: str
    members: Sequence[str]
    rows: Transform
    takes: str


BRANCHES = {
    STARTS: Branch("start", "start", LOG_SECTIONS, app_starts, "is_start"),
    PAGES: Branch("page", "page", ("common", "page"), page_views, IS_PAGE_VIEW),
    DISPLAYS: Branch(
        "display",
        "displays",
        ("common", "page", "displays"),
        displayed_items,
        _has_elements_sql("displays"),
    ),
    ACTIONS: Branch(
        "action",
        "actions",
        ("common", "page", "actions"),
        user_actions,
        _has_elements_sql("actions"),
    ),
    ERRORS: Branch("err", "err", ("common", "page", "err"), app_errors, _IS_ERROR),
}


def log_split_job(
    tables: Sequence[AppendTable] = tuple(BRANCHES), backdate_returning: bool = True
) -> Job:
    """Validate the app log, correct the new-visitor flag and split the log into five streams.

    The log is read and parsed once for all of `tables`, and only records reported as new are joined.
    If `backdate_returning` is false, other records are ignored when inferring first visit dates, so a
    device's first record reported as new always keeps its flag.
    """
    sections = [section for table in tables for section in BRANCHES[table].members]
    # Without the page stream, most records are needed only for first visit dates, so they get a cheaper parse.
    use_prefilter = PAGES not in tables
    output_predicate = " OR ".join(f"({BRANCHES[table].takes})" for table in tables)

    def process_batch(batch: MicroBatch) -> None:
        prefilter = may_contain_any(
            "payload", [BRANCHES[table].marker for table in tables]
        )
        messages = repartition_by_payload_size(
            batch.rows.filter(prefilter) if use_prefilter else batch.rows
        )
        parsed = with_reported_new_flag(parse_log(messages, sections))
        parsed = (
            parsed.filter(output_predicate)
            if use_prefilter
            else _mask_unwritten_records(parsed, output_predicate)
        )
        parsed = parsed if batch.warehouse.publishing else parsed.drop("payload")
        with batch.sized_shuffles(), cached(parsed) as records:
            visit_records = (
                with_reported_new_flag(
                    parse_log(repartition_for_parsing(batch.rows), ["common.is_new"])
                )
                if use_prefilter
                else records
            )
            visit_records = (
                visit_records
                if backdate_returning
                else visit_records.filter("claims_new")
            )
            with _resolve_first_visit_dates(
                batch, get_first_visit_candidates(visit_records)
            ) as first_visit_dates:
                _write_corrected_records(batch, records, first_visit_dates, tables)

    def build_writer(context: JobContext) -> DataStreamWriter:
        return context.each_batch(context.messages(APP_LOG), process_batch)

    return Job(
        "base_log_split",
        summary(log_split_job),
        build_writer,
        writes=tables,
        reads=[APP_LOG],
    )


def _mask_unwritten_records(records: DataFrame, output_predicate: str) -> DataFrame:
    """Null out the content of records that will not be written; they are needed only for first visit dates."""
    content_columns = (
        name for name in (*LOG_SECTIONS, "other", "payload") if name in records.columns
    )
    return records.withColumns(
        {
            name: F.expr(f"if({output_predicate}, {name}, NULL)")
            for name in content_columns
        }
    )


@contextmanager
def _resolve_first_visit_dates(
    batch: MicroBatch, sightings: DataFrame
) -> Iterator[DataFrame]:
    """Yield first visit dates for the batch's devices, scanning the state once and upserting only new devices."""
    if batch.id == 0:
        FIRST_VISIT_DATES.upsert(batch.state, sightings, batch.id)
        yield FIRST_VISIT_DATES.stored(batch.state)
        return
    with cached(first_sightings(sightings)) as batch_dates:
        stored_dates = FIRST_VISIT_DATES.stored(
            batch.state, keys=batch_dates.select("mid")
        )
        with cached(
            first_sightings(stored_dates.unionByName(batch_dates))
        ) as first_visit_dates:
            new_devices = first_visit_dates.join(batch_dates, ["mid", "msg_id"], "semi")
            FIRST_VISIT_DATES.upsert(
                batch.state, new_devices, batch.id, one_per_key=True
            )
            yield first_visit_dates


def _write_corrected_records(
    batch: MicroBatch,
    records: DataFrame,
    first_visit_dates: DataFrame,
    tables: Sequence[AppendTable],
) -> None:
    with cached(
        correct_is_new_flags(records.filter("claims_new"), first_visit_dates),
        worthwhile=len(tables) > 1,
    ) as validated:
        corrected = records.filter("NOT claims_new").unionByName(validated)
        corrected = (
            with_typed_record(corrected) if batch.warehouse.publishing else corrected
        )
        run_concurrently(
            batch.spark,
            lambda table: batch.append(table, BRANCHES[table].rows(corrected)),
            tables,
        )


full_split_job = log_split_job()


def stream_stored_page_views(context: JobContext) -> DataFrame:
    """Stream the log split's page views, reading the published messages if publishing is enabled."""
    if context.warehouse.publishing:
        return _to_page_views(context.published(PAGES), message=F.col("payload"))
    return context.follow(PAGES)


def stream_raw_page_views(context: JobContext) -> DataFrame:
    """Stream page views from the raw app log, for jobs that run without the split. `is_new` is not corrected."""
    if context.warehouse.publishing:
        raise ValueError(
            f"{context.job_name} cannot publish page messages; those come from the log split"
        )
    return _to_page_views(context.messages(APP_LOG), message=F.lit(None).cast("string"))


def _to_page_views(messages: DataFrame, message: Column) -> DataFrame:
    return PAGES.conformed(
        parse_page_views(messages, BRANCHES[PAGES].members).withColumn(
            "message", message
        )
    )


def get_log_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return the union of its five streams, with the corrected `is_new` flag."""
    warehouse = process_all(spark, data_dir, full_split_job)

    def read_labeled_rows(stream: str, table: AppendTable) -> DataFrame:
        pos, is_new = (
            ("pos", "is_new")
            if "pos" in table.columns
            else ("0 AS pos", "common.is_new")
        )
        return warehouse.read(table).selectExpr(
            f"'{stream}' AS stream", "msg_id", pos, "mid", is_new, "ts"
        )

    return union_all(
        read_labeled_rows(branch.label, table) for table, branch in BRANCHES.items()
    )


def get_app_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return app starts with their entry point, loading time and any error code."""
    return run_and_read_output(spark, data_dir, log_split_job([STARTS])).select(
        "msg_id",
        "mid",
        *_nested_field_paths("common", "uid is_new channel version"),
        "start.entry",
        as_integer("start.loading_time").alias("loading_time"),
        "err.error_code",
        "ts",
    )


def get_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return page views, the stream consumed by the visitor and bounce jobs."""
    return run_and_read_output(spark, data_dir, log_split_job([PAGES])).select(
        "msg_id",
        "mid",
        *_nested_field_paths("common", "uid is_new channel version"),
        *_nested_field_paths("page", "page_id last_page_id item item_type"),
        as_integer("page.during_time").alias("during_time"),
        "ts",
    )


def get_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return one row per impression, with its device and page."""
    return run_and_read_output(spark, data_dir, log_split_job([DISPLAYS])).select(
        "msg_id",
        "pos",
        *_nested_field_paths("fields", "mid uid"),
        "is_new",
        *_nested_field_paths("fields", "page_id display_type item item_type pos_id"),
        "ts",
    )


def get_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return one row per user action, with its device and page."""
    return run_and_read_output(spark, data_dir, log_split_job([ACTIONS])).select(
        "msg_id",
        "pos",
        *_nested_field_paths("fields", "mid uid"),
        "is_new",
        *_nested_field_paths("fields", "page_id action_id item item_type"),
        "ts",
    )


def get_app_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split and return errors raised after app startup, with the full error message."""
    return run_and_read_output(spark, data_dir, log_split_job([ERRORS])).select(
        "msg_id",
        "mid",
        *_nested_field_paths("common", "uid is_new version"),
        "page.page_id",
        *_nested_field_paths("err", "error_code msg"),
        "ts",
    )


def _nested_field_paths(column: str, field_names: str) -> list[str]:
    return [f"{column}.{name}" for name in field_names.split()]

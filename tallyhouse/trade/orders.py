"""Order lines: the pre-processed changelog, and the order and cancellation facts derived from it.

The changelog joins each order line with every change to its order within an hour, and with the line's activities
and coupons. Doing this join once reduces the downstream facts to simple filters. A line whose activity or coupon
arrives in a later micro-batch is first emitted with nulls and then retracted and replaced; the facts propagate
retractions, which are applied when a table is read.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_text import FIELD_MAP_TYPE
from tallyhouse.functions.values import as_amount, as_integer, date_id
from tallyhouse.operators.changelog import (
    get_arrival_order,
    build_outer_join_changelog,
    standing,
    drop_metadata_columns,
)
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.keyed import keep_latest
from tallyhouse.session import cached
from tallyhouse.sources.changes import (
    data_fields,
    is_insert,
    is_update,
    prune_data_fields,
)
from tallyhouse.sources.dictionary import with_name
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.history import join_inputs
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output
from tallyhouse.trade.codes import ORDER_CANCELLED

ORDER_JOIN_SECONDS = 3600

# Field order defines the tie-breaking precedence between versions of a line.
LINE_ORIGIN = "struct<header bigint, line bigint, activity bigint, coupon bigint>"
_REQUIRED_SIDES = ("header", "line")
_OPTIONAL_SIDES = {
    "activity": ("activity_id", "activity_rule_id"),
    "coupon": ("coupon_id",),
}
_JOINED_FIELDS = """
    id order_id order_detail_id sku_id sku_name create_time source_id source_type sku_num order_price
    split_activity_amount split_coupon_amount split_total_amount user_id province_id order_status operate_time
    activity_id activity_rule_id coupon_id""".split()

_LOG_COLUMNS = f"""
    id string, order_id string, user_id string, order_status string, sku_id string, sku_name string,
    province_id string, activity_id string, activity_rule_id string, coupon_id string, date_id string,
    create_time string, operate_date_id string, operate_time string, source_id string, source_type string,
    source_type_name string, sku_num string, split_original_amount string, split_activity_amount string,
    split_coupon_amount string, split_total_amount string, type string, old {FIELD_MAP_TYPE}, od_ts bigint,
    oi_ts bigint, row_op_ts timestamp, origin {LINE_ORIGIN}"""
_FACT_SCHEMA = f"""
    id string, order_id string, user_id string, sku_id string, sku_name string, province_id string,
    activity_id string, activity_rule_id string, coupon_id string, date_id string, create_time string,
    source_id string, source_type_code string, source_type_name string, sku_num string,
    split_original_amount string, split_activity_amount string, split_coupon_amount string,
    split_total_amount string, ts bigint, row_op_ts timestamp, origin {LINE_ORIGIN}, withdrawn boolean"""

ORDER_CHANGELOG = AppendTable(
    "dwd_trade_order_pre_process",
    f"{_LOG_COLUMNS}, caused_by bigint, withdrawn boolean",
    key=("id",),
    partition_by=("withdrawn",),
    view=standing,
)
ORDER_VERSIONS = replace(
    ORDER_CHANGELOG, name="dwd_trade_order_pre_process_versions", view=None
)
ORDER_LINES = AppendTable(
    "dwd_trade_order_detail", _FACT_SCHEMA, partition_by=("withdrawn",), view=standing
)
CANCELLED_LINES = AppendTable(
    "dwd_trade_cancel_detail", _FACT_SCHEMA, partition_by=("withdrawn",), view=standing
)
LATEST_LINES = UpsertTable(
    "dwd_trade_order_pre_process_latest",
    _LOG_COLUMNS,
    merge=keep_latest(ORDER_CHANGELOG.key, ["oi_ts", "origin"]),
)


def extract_order_id() -> Column:
    """Extract the order ID from a change record."""
    return F.expr("data[if(source_table = 'order_info', 'id', 'order_id')] AS order_id")


def original_amount(price: str, quantity: str) -> Column:
    """Compute a line's amount before discounts."""
    return as_amount(price) * as_integer(quantity)


def join_order_lines(
    changes: DataFrame, dictionary: DataFrame, limit: int = ORDER_JOIN_SECONDS
) -> DataFrame:
    """Join each line with its order changes, activities and coupons within `limit` seconds, one row per combination."""
    lines = changes.filter(is_insert("order_detail")).select(
        *data_fields(
            "id",
            "order_id",
            "sku_id",
            "sku_name",
            "create_time",
            "source_id",
            "source_type",
        ),
        *data_fields(
            "sku_num",
            "split_activity_amount",
            "split_coupon_amount",
            "split_total_amount",
        ),
        date_id("data.create_time").alias("date_id"),
        original_amount("data.order_price", "data.sku_num")
        .cast("string")
        .alias("split_original_amount"),
        F.expr("ts AS od_ts"),
        get_arrival_order(changes, "line"),
    )
    headers = changes.filter(is_insert("order_info") | is_update("order_info")).select(
        *data_fields(
            "user_id", "province_id", "order_status", "operate_time", order_id="id"
        ),
        date_id("data.operate_time").alias("operate_date_id"),
        "type",
        "old",
        F.expr("ts AS oi_ts"),
        get_arrival_order(changes, "header"),
    )
    # Run both joins on line ID first: they share one shuffle, before the join with order changes fans out the rows.
    joined = with_name(lines, dictionary, "source_type", "source_type_name")
    for side, fields in _OPTIONAL_SIDES.items():
        optional_rows = changes.filter(is_insert(f"order_detail_{side}")).select(
            *data_fields(*fields, id="order_detail_id"),
            "ts",
            get_arrival_order(changes, side),
        )
        joined = interval_join(
            joined, optional_rows, ["id"], ("od_ts", "ts"), limit, "left"
        ).drop("ts")
    return interval_join(joined, headers, ["order_id"], ("od_ts", "oi_ts"), limit)


def build_order_changelog(
    joined: DataFrame, batch_id: int = 0, every_version: bool = False
) -> DataFrame:
    """Build the changelog entries for micro-batch `batch_id`, or the full changelog for an unbatched change history."""
    return ORDER_CHANGELOG.conformed(
        build_outer_join_changelog(
            joined, _REQUIRED_SIDES, _OPTIONAL_SIDES, batch_id, every_version
        )
    )


def get_placed_lines(changelog: DataFrame) -> DataFrame:
    """Return the changelog entries that join a line to its order's insert event."""
    return _to_fact_schema(changelog.filter("type = 'insert'"))


def get_cancelled_lines(changelog: DataFrame) -> DataFrame:
    """Return the changelog entries that join a line to its order's cancellation. `ts` remains the line's timestamp."""
    is_cancellation = f"type = 'update' AND old['order_status'] IS NOT NULL AND order_status = '{ORDER_CANCELLED}'"
    return _to_fact_schema(changelog.filter(is_cancellation))


def _to_fact_schema(changelog: DataFrame) -> DataFrame:
    return ORDER_LINES.conformed(
        changelog.withColumnsRenamed({"source_type": "source_type_code", "od_ts": "ts"})
    )


def _build_order_join_writer(
    context: JobContext, table: AppendTable, every_version: bool
) -> DataStreamWriter:
    join_keys_sql = """CASE source_table
                   WHEN 'order_info' THEN array('order ' || data['id'])
                   WHEN 'order_detail' THEN array('order ' || data['order_id'], 'line ' || data['id'])
                   ELSE array('line ' || data['order_detail_id']) END"""

    def process_batch(batch: MicroBatch) -> None:
        with join_inputs(batch, ORDER_JOIN_SECONDS, hops=2) as changes:
            may_retract = every_version or batch.id > 0
            with cached(
                join_order_lines(changes, batch.dictionary()), worthwhile=may_retract
            ) as joined:
                batch.append(
                    table, build_order_changelog(joined, batch.id, every_version)
                )

    changes = context.changes(
        "order_info", "order_detail", "order_detail_activity", "order_detail_coupon"
    )
    relevant_changes = prune_data_fields(
        changes.filter(F.expr("type = 'insert'") | is_update("order_info")),
        _JOINED_FIELDS,
    )
    return context.each_batch(
        relevant_changes.withColumn("links", F.expr(join_keys_sql)), process_batch
    )


@job("trade_order_pre_process", reads=[CHANGE_CAPTURE], writes=[ORDER_CHANGELOG])
def pre_process_job(context: JobContext) -> DataStreamWriter:
    """Join order lines with their order's changes, activities and coupons into the pre-processed changelog.

    Null-padded versions that are superseded within the same micro-batch are skipped.
    """
    return _build_order_join_writer(context, ORDER_CHANGELOG, every_version=False)


@job("order_pre_process_retractions", reads=[CHANGE_CAPTURE], writes=[ORDER_VERSIONS])
def retraction_job(context: JobContext) -> DataStreamWriter:
    """Write the rows a per-message order join would emit and retract, regardless of micro-batch boundaries."""
    return _build_order_join_writer(context, ORDER_VERSIONS, every_version=True)


@job("trade_order_detail", reads=[ORDER_CHANGELOG], writes=[ORDER_LINES])
def order_fact_job(context: JobContext) -> DataStreamWriter:
    """Append the lines of placed orders to the order fact table."""
    return context.appending(
        get_placed_lines(context.follow(ORDER_CHANGELOG)), ORDER_LINES
    )


@job("trade_cancel_detail", reads=[ORDER_CHANGELOG], writes=[CANCELLED_LINES])
def cancel_fact_job(context: JobContext) -> DataStreamWriter:
    """Append the lines of cancelled orders to the cancellation fact table."""
    return context.appending(
        get_cancelled_lines(context.follow(ORDER_CHANGELOG)), CANCELLED_LINES
    )


@job("order_pre_process_latest", reads=[ORDER_CHANGELOG], writes=[LATEST_LINES])
def latest_lines_job(context: JobContext) -> DataStreamWriter:
    """Compact the pre-processed changelog to the latest version of each order line."""
    # Retractions can be ignored: a null-padded row always ranks below the row that replaces it.
    return context.upserting(
        context.follow(ORDER_CHANGELOG).filter("id IS NOT NULL AND NOT withdrawn"),
        LATEST_LINES,
    )


def trade_order_pre_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order pre-processing and return the changelog, with the previous order status extracted from `old`."""
    changelog = drop_metadata_columns(
        run_and_read_output(spark, data_dir, pre_process_job)
    )
    return changelog.withColumn("old", F.col("old.order_status")).withColumnRenamed(
        "old", "old_order_status"
    )


def trade_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-processing and order fact jobs and return the lines of placed orders."""
    return drop_metadata_columns(
        run_and_read_output(spark, data_dir, pre_process_job, order_fact_job)
    )


def trade_cancel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-processing and cancellation fact jobs and return the lines of orders cancelled within an hour."""
    return drop_metadata_columns(
        run_and_read_output(spark, data_dir, pre_process_job, cancel_fact_job)
    )


def order_pre_process_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order pre-processing and compaction and return each line with its latest matching order change."""
    return run_and_read_output(
        spark, data_dir, pre_process_job, latest_lines_job
    ).select(
        "id",
        "order_id",
        "user_id",
        "order_status",
        "sku_id",
        "activity_id",
        "activity_rule_id",
        "coupon_id",
        "split_total_amount",
        "type",
        "od_ts",
        "oi_ts",
    )


def order_pre_process_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order pre-processing with per-message output and return all emitted rows and null-padded row retractions.

    Applying the rows in `msg_id` order, retractions first, keeps a consumer in sync with the join.
    """
    return run_and_read_output(spark, data_dir, retraction_job).selectExpr(
        "caused_by AS msg_id",
        "if(withdrawn, 'withdraw', 'publish') AS op",
        "id",
        "order_id",
        "user_id",
        "order_status",
        "sku_id",
        "activity_id",
        "activity_rule_id",
        "coupon_id",
        "source_type_name",
        "split_total_amount",
        "type",
        "od_ts",
        "oi_ts",
    )

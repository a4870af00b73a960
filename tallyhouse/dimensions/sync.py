"""Streaming sync and full rebuild of the dimension tables defined by the routing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.dimensions.rules import (
    Router,
    get_current_rules,
    read_rules,
    build_rule_periods,
)
from tallyhouse.dimensions.store import DIMENSIONS, Dimension, read_long_format
from tallyhouse.operators.keyed import latest_by_key, union_all
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.changes import VERSION_ORDER, parse_changes, read_changes
from tallyhouse.sources.messages import CHANGE_CAPTURE, ROUTING_RULES, Landing
from tallyhouse.storage.scratch import resolve_folder, materialize
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output

_ROUTED_COLUMNS = ("sink_table", "pk", "sink_columns", "data", "ts", "msg_id")
_RULE_MESSAGES = AppendTable("rule_messages", ROUTING_RULES.schema)


def _accumulate_rule_messages(batch: MicroBatch) -> DataFrame:
    """Return all rule messages seen so far. Each batch saves them to state because topic retention is limited."""
    messages = batch.warehouse.messages.read(batch.spark, ROUTING_RULES)
    if batch.id:
        messages = messages.unionByName(
            _RULE_MESSAGES.read_batch(batch.state, batch.id - 1)
        ).distinct()
    _RULE_MESSAGES.append(batch.state, messages, batch.id)
    return _RULE_MESSAGES.read_batch(batch.state, batch.id)


def _sync_batch(batch: MicroBatch) -> None:
    router = Router.of(build_rule_periods(_accumulate_rule_messages(batch)))
    is_parsed = batch.warehouse.change_log is not None
    changes = (
        batch.rows
        if is_parsed
        else parse_changes(batch.rows, router.source_tables, batch.warehouse.database)
    )
    with cached(router.route(changes).select(*_ROUTED_COLUMNS)) as routed_changes:
        # Collects at most one table name per rule.
        changed_tables = {
            row.sink_table
            for row in routed_changes.select("sink_table").distinct().collect()
        }

        def upsert_dimension(name: str) -> None:
            if name in changed_tables or not Dimension.exists(batch.output, name):
                dimension = Dimension.open(
                    batch.output, name, router.sink_columns[name]
                )
                batch.upsert(dimension.table, dimension.rows_from(routed_changes))

        run_concurrently(batch.spark, upsert_dimension, router.sink_columns)


@job("dim_sync", reads=[CHANGE_CAPTURE, ROUTING_RULES], writes=[DIMENSIONS])
def dimension_sync_job(context: JobContext) -> DataStreamWriter:
    """Upsert changes into the dimension tables, using the rule in effect when each change arrived.

    Every micro-batch adds the latest rule messages to the job's state, so rule edits do not require a restart.
    """
    # Raw messages are parsed inside the micro-batch, where the rules determine which source tables are needed.
    changes = (
        context.messages(CHANGE_CAPTURE)
        if context.warehouse.change_log is None
        else context.changes()
    )
    # Rule edits only trigger a micro-batch. The batch reads the whole rules topic, so no change misses an earlier rule.
    rule_edits = context.messages(ROUTING_RULES).select("arrived_at")
    return context.each_batch(union_all([changes, rule_edits]), _sync_batch)


def dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension sync job and return all stored tables in long format, one row per key and column."""
    return run_and_read_output(spark, data_dir, dimension_sync_job)


def dim_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension tables from the full history using the current rules, e.g. to backfill a new column.

    Unlike the streaming job, this keeps the latest commit per key. Readers see each table's previous version until
    the new one is complete.
    """
    root = resolve_folder(spark, output_dir, "dimensions")
    router = Router.of(get_current_rules(read_rules(spark, Landing(data_dir))))
    routed_changes = router.route(
        read_changes(spark, data_dir, *router.source_tables)
    ).filter("pk IS NOT NULL")
    latest_changes = materialize(
        latest_by_key(
            routed_changes.select(*_ROUTED_COLUMNS), ["sink_table", "pk"], VERSION_ORDER
        ),
        "dimension-rows",
    )
    dimensions = [
        Dimension(name, columns) for name, columns in router.sink_columns.items()
    ]
    run_concurrently(
        spark,
        lambda dimension: dimension.table.replace(
            root, dimension.rows_from(latest_changes)
        ),
        dimensions,
    )
    return read_long_format(root, dimensions)


def dim_table_definitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create any missing dimension tables for the current rules, and return the column and key definitions."""
    root = resolve_folder(spark, output_dir, "dimensions")
    rules = get_current_rules(read_rules(spark, Landing(data_dir)))
    required_tables = [
        Dimension(name, columns).table
        for name, columns in Router.of(rules).sink_columns.items()
    ]
    missing_tables = [table for table in required_tables if not table.exists(root)]
    run_concurrently(
        spark, lambda table: table.replace(root, table.empty(root)), missing_tables
    )
    return rules.select(
        "*", F.posexplode("sink_columns").alias("place", "column_name")
    ).selectExpr(
        "source_table",
        "column_name",
        "sink_table",
        "place + 1 AS position",
        "cast(nullif(array_position(key_columns, column_name), 0) AS int) AS key_position",
    )


def dim_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension sync job, returning each change's sink table and the fields retained after pruning."""
    router = Router.of(read_rules(spark, Landing(data_dir)))
    return router.route(
        read_changes(spark, data_dir, *router.source_tables)
    ).selectExpr(
        "msg_id",
        "sink_table",
        "if(type = 'bootstrap-insert', 'insert', type) AS ods_db_type",
        "pk",
        "array_join(sort_array(array_intersect(map_keys(data), sink_columns)), ',') AS kept_fields",
        "size(array_except(map_keys(data), sink_columns)) AS dropped_fields",
    )


def dim_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where a late or redelivered change overwrote a newer one. They stay stale until `dim_rebuild` runs."""
    router = Router.of(read_rules(spark, Landing(data_dir)))
    return (
        router.route(read_changes(spark, data_dir, *router.source_tables))
        .filter("pk IS NOT NULL")
        .groupBy("sink_table", "pk")
        .agg(
            F.expr("max(msg_id) AS stored_msg_id"),
            F.expr("max_by(ts, msg_id) AS stored_ts"),
            F.expr("max(ts) AS newest_ts"),
        )
        .filter("stored_ts < newest_ts")
    )

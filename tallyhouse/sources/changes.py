"""Readers and parsers for the CDC stream: one JSON message per insert, update or delete in the shop database.

A parsed *change* has the columns `source_table`, `type`, `ts` (commit time in epoch seconds), `data` (the
full row as a map of strings) and `old` (the previous values of the fields that an update changed).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import (
    FIELD_MAP_TYPE,
    may_contain_any,
    with_json_object,
)
from tallyhouse.functions.values import as_epoch
from tallyhouse.operators.keyed import first_by_key, latest_by_key
from tallyhouse.sources.messages import CHANGE_CAPTURE, Landing, repartition_for_parsing
from tallyhouse.storage.scratch import materialize

SHOP_DATABASE = "shop"
UPSERT_TYPES = ("insert", "bootstrap-insert", "update")
VERSION_TYPES = (*UPSERT_TYPES, "delete")
VERSION_ORDER = ("ts", "msg_id")

_ENVELOPE_SCHEMA = f"`database` string, `table` string, type string, ts string, data {FIELD_MAP_TYPE}, old {FIELD_MAP_TYPE}"
_MAX_ENCODED_NAME_LENGTH = 120


def classify_changes(messages: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Parse every message and add a validation `outcome`, which is 'ok' only for valid changes."""
    parsed = with_json_object(messages, "body", "payload", _ENVELOPE_SCHEMA).select(
        "*",
        F.expr("body.`table` AS source_table"),
        "body.type",
        as_epoch("body.ts", max_digits=10).alias("ts"),
        "body.data",
        "body.old",
    )
    is_complete = "source_table IS NOT NULL AND type IS NOT NULL AND ts IS NOT NULL AND size(data) > 0"
    outcome = (
        F.when(F.isnull("payload"), "null")
        .when(F.isnull("body"), "not_object")
        .when(~F.equal_null("body.database", F.lit(database)), "foreign")
        .when(F.expr(is_complete), "ok")
        .otherwise("incomplete")
    )
    return parsed.withColumn("outcome", outcome).drop("body")


def parse_changes(
    messages: DataFrame, tables: Sequence[str] = (), database: str = SHOP_DATABASE
) -> DataFrame:
    """Return the valid changes, limited to `tables` if given. Most messages for other tables are never parsed."""
    if tables:
        messages = messages.filter(may_contain_any("payload", tables))
    changes = (
        classify_changes(messages, database).filter("outcome = 'ok'").drop("outcome")
    )
    return changes.filter(F.col("source_table").isin(*tables)) if tables else changes


def read_changes(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read the full change history of `tables`, or of all tables if none are given."""
    return parse_changes(
        repartition_for_parsing(Landing(data_dir).read(spark, CHANGE_CAPTURE)), tables
    )


def read_source_table(
    spark: SparkSession, data_dir: str, table: str, *fields: str
) -> DataFrame:
    """Read the flattened history of one source table: `msg_id`, `type`, `ts`, `id` and the given fields."""
    return read_changes(spark, data_dir, table).select(
        "msg_id", "type", "ts", *data_fields("id", *fields)
    )


def read_source_tables(
    spark: SparkSession, data_dir: str, **fields_by_table: Sequence[str]
) -> list[DataFrame]:
    """Read the flattened histories of several source tables, each with its requested fields.

    The stream is scanned and parsed once, regardless of how many tables are requested or how often each is used.
    """
    all_fields = dict.fromkeys(
        name for names in fields_by_table.values() for name in ("id", *names)
    )
    flattened = read_changes(spark, data_dir, *fields_by_table).select(
        "source_table", "msg_id", "type", "ts", *data_fields(*all_fields)
    )
    materialized = materialize(
        flattened, "source-tables", partition_by=["source_table"]
    )
    return [
        materialized.filter(is_from_table(table)).select(
            "msg_id", "type", "ts", "id", *names
        )
        for table, names in fields_by_table.items()
    ]


def data_fields(*names: str, **renamed: str) -> list[Column]:
    """Extract fields of `data` as columns. Pass `new_name="field"` to alias a field."""
    aliases = {name: name for name in names} | renamed
    return [F.expr(f"data['{name}'] AS `{alias}`") for alias, name in aliases.items()]


def prune_data_fields(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Prune `data` to `fields` and drop `arrived_at`, before a join caches and stores the changes."""
    return changes.withColumn(
        "data", F.map_filter("data", lambda field, _: field.isin(*fields))
    ).drop("arrived_at")


def encode_source_folder_name(table: Column | None = None) -> Column:
    """Encode an arbitrary source table name as a unique, path-safe folder name.

    Lowercase identifiers are unchanged and other names are hex-encoded. Overlong names are hashed with SHA-256.
    """
    table = F.col("source_table") if table is None else table
    return (
        F.when(
            F.octet_length(table) > _MAX_ENCODED_NAME_LENGTH,
            F.concat(F.lit("sha256-"), F.sha2(table, 256)),
        )
        .when(table.rlike(r"\A[a-z0-9_]+\z"), table)
        .otherwise(F.concat(F.lit("hex-"), F.lower(F.hex(table))))
    )


def is_from_table(table: str) -> Column:
    return F.expr(f"source_table = '{table}'")


def is_insert(table: str) -> Column:
    return F.expr(f"source_table = '{table}' AND type = 'insert'")


def is_update(table: str) -> Column:
    return F.expr(f"source_table = '{table}' AND type = 'update'")


def is_status_change(table: str, status_field: str, new_status: str) -> Column:
    """Return whether an update changed `status_field` from a non-null value to `new_status`."""
    status_changed = F.expr(
        f"old['{status_field}'] IS NOT NULL AND data['{status_field}'] = '{new_status}'"
    )
    return is_update(table) & status_changed


def filter_row_versions(history: DataFrame) -> DataFrame:
    """Return the changes that represent a version of a source row: upserts and deletes with a non-null `id`."""
    return history.filter(f"id IS NOT NULL AND type IN {VERSION_TYPES}")


def deduplicate_inserts(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Keep the first insert per key in arrival order, so that redeliveries are counted once."""
    return first_by_key(
        history.filter("id IS NOT NULL AND type = 'insert'"), keys, ["msg_id"]
    )


def get_deleted_ids(history: DataFrame) -> DataFrame:
    """Return the `id` of each row in a single source table whose latest version is a delete."""
    return (
        latest_by_key(filter_row_versions(history), ["id"], VERSION_ORDER)
        .filter("type = 'delete'")
        .select("id")
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the latest version of each row in a single source table, excluding deleted rows."""
    return latest_by_key(filter_row_versions(history), ["id"], VERSION_ORDER).filter(
        "type != 'delete'"
    )

"""Readers and parsers for the app log, which has one JSON message per app start or page view.

A *log record* is a JSON object with a device id (`common.mid`) and a timestamp (`ts`, epoch milliseconds). A
*page view* is a record that has a `page` object and is not an app start. An *entry* is a page view with
no previous page.

Parsing dominates the cost of any job that reads the log, so each job specifies the `field_paths` it needs: a
section such as "page", which is parsed into a map of all its fields, or a single field such as "page.item".
The parser skips the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import (
    FIELD_MAP_TYPE,
    has_member,
    may_contain_any,
    members_except,
    with_json_object,
)
from tallyhouse.functions.values import as_epoch
from tallyhouse.sources.messages import APP_LOG, Landing, repartition_for_parsing

# Sent by every phone that withholds its real device id.
PLACEHOLDER_DEVICE = "0000000000"
MAX_OUT_OF_ORDER_MS = 5000
IS_PAGE_VIEW = "page IS NOT NULL AND NOT is_start"

LOG_SECTIONS = ("common", "start", "page", "err", "displays", "actions")
_ARRAY_SECTIONS = ("displays", "actions")
# Field paths required by `is_entry` and `viewed_sku`.
ENTRY_FIELDS = ("page.last_page_id",)
ITEM_FIELDS = ("page.item_type", "page.item")


def record_schema(*sections: str) -> str:
    """Return the DDL of a stored log record with the given sections. `other` holds fields with no typed column."""
    sections_ddl = ", ".join(
        f"{section} {_get_section_type(section, FIELD_MAP_TYPE)}"
        for section in sections
    )
    return f"msg_id bigint, arrived_at timestamp, mid string, ts bigint, {sections_ddl}, other {FIELD_MAP_TYPE}"


def classify_log(
    messages: DataFrame, field_paths: Sequence[str] = LOG_SECTIONS
) -> DataFrame:
    """Parse every message and add a rejection `reason`, which is null for valid log records."""
    types = _get_section_types(["common.mid", *field_paths])

    def has_key(section: str) -> Column:
        in_payload = has_member("payload", section)
        return (
            F.isnotnull(f"body.{section}") | in_payload
            if section in types
            else in_payload
        )

    # A requested section that is null or malformed has no value in its column, so it is preserved in `other`.
    excluded_keys = (
        f"if(body.{name} IS NULL, 'ts', '{name}')" if name in types else f"'{name}'"
        for name in LOG_SECTIONS
    )
    schema = ", ".join(f"{section} {data_type}" for section, data_type in types.items())
    parsed = with_json_object(
        messages, "body", "payload", f"ts string, {schema}"
    ).select(
        "*",
        "body.common.mid",
        as_epoch("body.ts", max_digits=13).alias("ts"),
        *(f"body.{section}" for section in types),
        has_key("start").alias("is_start"),
        has_key("err").alias("has_err"),
        members_except(
            "payload", F.expr(f"array('ts', {', '.join(excluded_keys)})")
        ).alias("other"),
    )
    reason = """CASE WHEN payload IS NULL THEN 'null'
                     WHEN body IS NULL THEN 'not_object'
                     WHEN mid IS NULL THEN 'no_mid'
                     WHEN ts IS NULL THEN 'bad_ts' END"""
    return parsed.selectExpr("* EXCEPT (body)", f"{reason} AS reason")


def parse_log(
    messages: DataFrame, field_paths: Sequence[str] = LOG_SECTIONS
) -> DataFrame:
    """Parse messages and return the valid log records."""
    return classify_log(messages, field_paths).filter("reason IS NULL").drop("reason")


def parse_page_views(
    messages: DataFrame, field_paths: Sequence[str], mentioning: str = "page"
) -> DataFrame:
    """Parse page views. Messages that do not contain the `mentioning` string may be filtered out before parsing."""
    candidates = messages.filter(may_contain_any("payload", [mentioning]))
    return parse_log(candidates, ["page.page_id", *field_paths]).filter(is_page_view())


def read_log(spark: SparkSession, data_dir: str, *field_paths: str) -> DataFrame:
    """Read all landed log records, with `mid`, `ts` and the requested fields."""
    return parse_log(
        repartition_for_parsing(Landing(data_dir).read(spark, APP_LOG)), field_paths
    )


def read_page_views(spark: SparkSession, data_dir: str, *field_paths: str) -> DataFrame:
    """Read all landed page views, with `mid`, `ts`, `page.page_id` and the requested fields."""
    return parse_page_views(
        repartition_for_parsing(Landing(data_dir).read(spark, APP_LOG)), field_paths
    )


def read_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `uid`, `sku_id` and `ts` for all landed product views by logged-in users."""
    messages = repartition_for_parsing(Landing(data_dir).read(spark, APP_LOG))
    views = parse_page_views(
        messages, ["common.uid", *ITEM_FIELDS], mentioning="sku_id"
    )
    return views.select("common.uid", viewed_sku().alias("sku_id"), "ts").dropna()


def is_page_view() -> Column:
    return F.expr(IS_PAGE_VIEW)


def is_entry() -> Column:
    return F.expr("coalesce(page['last_page_id'], '') = ''")


def is_late() -> Column:
    """Return whether the record's arrival delay exceeds the lateness allowed by event-time jobs."""
    return F.expr(f"unix_micros(arrived_at) > (ts + {MAX_OUT_OF_ORDER_MS}) * 1000")


def viewed_sku() -> Column:
    """Return the SKU id of a product page view, or null for other pages."""
    return F.expr("if(page['item_type'] = 'sku_id', page['item'], NULL)")


def _get_section_types(field_paths: Sequence[str]) -> dict[str, str]:
    if unknown := [
        path for path in field_paths if path.partition(".")[0] not in LOG_SECTIONS
    ]:
        raise ValueError(f"log records have no {', '.join(unknown)}")
    types = {}
    for section in LOG_SECTIONS:
        fields = dict.fromkeys(
            path.partition(".")[2]
            for path in field_paths
            if path.startswith(f"{section}.")
        )
        if section in field_paths:
            types[section] = _get_section_type(section, FIELD_MAP_TYPE)
        elif fields:
            types[section] = _get_section_type(
                section, f"struct<{', '.join(f'{name} string' for name in fields)}>"
            )
    return types


def _get_section_type(section: str, object_type: str) -> str:
    return f"array<{object_type}>" if section in _ARRAY_SECTIONS else object_type

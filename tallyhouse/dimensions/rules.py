"""Routing rules that map each source table to a dimension table, its columns and its primary key.

The rules are stored in a configuration table and consumed as a CDC stream. A message with an `after` image
upserts the rule for its source table; one with only a `before` image deletes it. A rule is *valid* if it has a
sink table and its sink columns include all of its key columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import FIELD_MAP_TYPE, with_json_object
from tallyhouse.operators.joins import BROADCAST_ROW_LIMIT
from tallyhouse.sources.changes import UPSERT_TYPES
from tallyhouse.sources.messages import ROUTING_RULES, MessageSource

DEFAULT_KEY = "id"


def parse_rule_edits(messages: DataFrame) -> DataFrame:
    """Parse each CDC message into a rule edit. `source_table` is null for invalid messages."""
    return with_json_object(
        messages, "body", "payload", f"before {FIELD_MAP_TYPE}, after {FIELD_MAP_TYPE}"
    ).selectExpr(
        "coalesce(body.after.source_table, body.before.source_table) AS source_table",
        "body.after.source_table IS NOT NULL AS sets_rule",
        "body.after.sink_table",
        "array_distinct(split(body.after.sink_columns, ',')) AS sink_columns",
        f"array_distinct(split(coalesce(body.after.sink_pk, '{DEFAULT_KEY}'), ',')) AS key_columns",
        "msg_id AS rule_id",
        "arrived_at AS valid_from",
    )


def build_rule_periods(messages: DataFrame) -> DataFrame:
    """Return each valid rule with its effective period [`valid_from`, `valid_to`), based on arrival time."""
    latest_first_window = Window.partitionBy("source_table").orderBy(F.desc("rule_id"))
    later_edits_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        parse_rule_edits(messages)
        .filter("source_table IS NOT NULL")
        .withColumn("valid_to", F.min("valid_from").over(later_edits_window))
        .filter(
            "sets_rule AND sink_table IS NOT NULL AND size(array_except(key_columns, sink_columns)) = 0"
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .drop("sets_rule")
    )


def read_rules(spark: SparkSession, source: MessageSource) -> DataFrame:
    return build_rule_periods(source.read(spark, ROUTING_RULES))


def get_current_rules(rules: DataFrame) -> DataFrame:
    """Return the active rules, with `valid_from` set to null so that they apply retroactively."""
    return rules.filter("valid_to IS NULL").withColumn(
        "valid_from", F.expr("cast(NULL AS timestamp)")
    )


@dataclass(frozen=True)
class Router:
    """A set of routing rules, with their source tables and the ordered columns of each sink table."""

    rules: DataFrame
    source_tables: list[str]
    sink_columns: dict[str, list[str]]

    @classmethod
    def of(cls, rules: DataFrame) -> "Router":
        """Build a router in which each sink table has the union of the columns listed in its rules.

        Collects one row per source table, sink table and column, regardless of the number of rule edits.
        """
        columns = rules.select("*", F.posexplode("sink_columns").alias("place", "name"))
        distinct_columns = columns.groupBy("source_table", "sink_table", "name").agg(
            F.expr("min(struct(rule_id, place)) AS first_listed"),
            F.expr("count_if(place = 0) AS periods"),
        )
        column_rows = sorted(
            distinct_columns.collect(), key=lambda row: row.first_listed
        )
        sink_columns: dict[str, list[str]] = {}
        for sink_table, name in dict.fromkeys(
            (row.sink_table, row.name) for row in column_rows
        ):
            sink_columns.setdefault(sink_table, []).append(name)
        if sum(row.periods for row in column_rows) <= BROADCAST_ROW_LIMIT:
            rules = F.broadcast(rules)
        return cls(
            rules, sorted({row.source_table for row in column_rows}), sink_columns
        )

    def route(self, changes: DataFrame) -> DataFrame:
        """Join inserts and updates to the rule in effect at their arrival time, and add the primary key `pk`.

        `pk` concatenates the key column values with '|' and is null if any of them is null.
        """
        key_values = "transform(key_columns, name -> data[name])"
        return (
            changes.filter(f"type IN {UPSERT_TYPES}")
            .join(self.rules, "source_table")
            .filter(
                "(valid_from IS NULL OR arrived_at >= valid_from) AND (valid_to IS NULL OR arrived_at < valid_to)"
            )
            .selectExpr(
                "*",
                f"if(forall({key_values}, v -> v IS NOT NULL), array_join({key_values}, '|'), NULL) AS pk",
            )
        )

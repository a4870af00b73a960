"""Code dictionary lookups: missing-code audit, point-in-time names and mid-stream dictionary updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.joins import join_as_of
from tallyhouse.operators.keyed import MergeStrategy, first_by_key, union_all
from tallyhouse.session import cached
from tallyhouse.sources.changes import (
    VERSION_ORDER,
    VERSION_TYPES,
    deduplicate_inserts,
    is_from_table,
    read_changes,
)
from tallyhouse.sources.dictionary import DICTIONARY_TABLE, read_dictionary, with_name
from tallyhouse.sources.messages import CHANGE_CAPTURE
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output

# The fields that the fact jobs look up in the dictionary, by source table.
CODED_FIELDS = {
    "cart_info": ("source_type",),
    "order_detail": ("source_type",),
    "payment_info": ("payment_type",),
    "refund_payment": ("payment_type",),
    "order_refund_info": ("refund_type", "refund_reason_type"),
    "comment_info": ("appraise",),
}

_IS_RENAME = "type = 'update' AND map_contains_key(old, 'dic_name')"

NAMED_CODES = AppendTable(
    "dwd_named_code",
    """msg_id bigint, source_table string, type string, id string, field string, code string, name string,
       named_by string, ts bigint""",
)
_EDIT_COLUMNS = ("code", "ts", "type", "name", "renames", "old_name")
_DICTIONARY_EDITS = UpsertTable(
    "dictionary_edits",
    "code string, ts bigint, msg_id bigint, type string, name string, renames boolean, old_name string",
    merge=MergeStrategy(
        _EDIT_COLUMNS, lambda edits: first_by_key(edits, _EDIT_COLUMNS, ["msg_id"])
    ),
)


def extract_codes(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per coded `field` of its source table, with that field's `code`."""
    fields_by_table = F.create_map(
        *(
            F.lit(item)
            for table, fields in CODED_FIELDS.items()
            for item in (table, list(fields))
        )
    )
    return changes.withColumn(
        "field", F.explode(F.try_element_at(fields_by_table, "source_table"))
    ).selectExpr(
        "msg_id",
        "source_table",
        "type",
        "data.id",
        "field",
        "data[field] AS code",
        "ts",
    )


def dictionary_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and unknown codes per lookup field. The fact jobs silently drop rows with these codes."""
    return (
        extract_codes(read_changes(spark, data_dir, *CODED_FIELDS))
        .join(read_dictionary(spark, data_dir), F.expr("code = dic_code"), "left_anti")
        .groupBy("source_table", "field", "code")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("count(DISTINCT id) AS source_rows"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def dictionary_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's current source type name and its point-in-time name, derived from later renames."""
    changes = read_changes(spark, data_dir, "order_detail", DICTIONARY_TABLE)
    lines_and_renames = changes.filter(
        is_from_table("order_detail") | F.expr(_IS_RENAME)
    ).selectExpr(
        "source_table",
        "msg_id",
        "type",
        "ts",
        "data.id",
        "data[if(source_table = 'order_detail', 'source_type', 'dic_code')] AS source_type_code",
        "old.dic_name AS old_name",
    )
    lines_and_renames = materialize(
        lines_and_renames, "lines-and-renames", partition_by=["source_table"]
    )
    order_lines = deduplicate_inserts(
        lines_and_renames.filter(is_from_table("order_detail")).select(
            "id", "source_type_code", "type", "ts", "msg_id"
        )
    )
    order_lines = with_name(
        order_lines, read_dictionary(spark, data_dir), "source_type_code", "name_now"
    )

    # Negate the timestamps so that the backward as-of join matches the first rename after each order line.
    renames = lines_and_renames.filter(is_from_table(DICTIONARY_TABLE)).selectExpr(
        "source_type_code",
        "1 - ts AS countdown",
        "-msg_id AS tie",
        "old_name",
        "true AS renamed_since",
    )
    order_lines = order_lines.selectExpr("*", "-ts AS countdown")
    return join_as_of(
        order_lines, renames, "source_type_code", time="countdown", tie="tie"
    ).selectExpr(
        "id",
        "source_type_code",
        "if(renamed_since, old_name, name_now) AS name_then",
        "name_now",
        "ts",
    )


def extract_dictionary_edits(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(is_from_table(DICTIONARY_TABLE))
        .filter(f"type IN {VERSION_TYPES}")
        .selectExpr(
            "data.dic_code AS code",
            "ts",
            "msg_id",
            "type",
            "data.dic_name AS name",
            f"coalesce({_IS_RENAME}, false) AS renames",
            "old.dic_name AS old_name",
        )
    )


def resolve_code_names(
    codes: DataFrame, edits: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Resolve each code's `name` as of its `ts`, dropping unknown and deleted codes.

    `named_by` records the source of the name: 'edit' for the latest edit at or before `ts`, 'later_edit' for the
    old value of a subsequent rename, or 'dictionary' for the current dictionary entry when no edit applies.
    """
    initial_renames = first_by_key(edits, ["code"], VERSION_ORDER).filter("renames")
    named_by_sql = "if(type = 'delete', 'deleted', 'edit')"
    name_history = union_all(
        [
            edits.selectExpr(
                "code", "ts", "msg_id AS tie", "name", f"{named_by_sql} AS named_by"
            ),
            initial_renames.selectExpr(
                "code", "-1L AS ts", "old_name AS name", "'later_edit' AS named_by"
            ),
        ]
    )
    return (
        join_as_of(codes, name_history, "code", time="ts", tie="tie")
        .join(dictionary, F.expr("code = dic_code"), "left")
        .filter("if(named_by IS NULL, dic_code IS NOT NULL, named_by != 'deleted')")
        .withColumn("name", F.expr("if(named_by IS NULL, dic_name, name)"))
        .fillna({"named_by": "dictionary"})
        .select(NAMED_CODES.columns)
    )


@job("dictionary_live_refresh", reads=[CHANGE_CAPTURE], writes=[NAMED_CODES])
def live_names_job(context: JobContext) -> DataStreamWriter:
    """Resolve cart, order, payment, refund and rating codes against a changing dictionary.

    The job consumes the dictionary's own CDC events, so each edit takes effect at its commit time, even when
    the dictionary snapshot is stale or the job is processing a backlog.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as changes:
            _DICTIONARY_EDITS.upsert(
                batch.state, extract_dictionary_edits(changes), batch.id
            )
            batch.append(
                NAMED_CODES,
                resolve_code_names(
                    extract_codes(changes),
                    _DICTIONARY_EDITS.stored(batch.state),
                    batch.dictionary(),
                ),
            )

    return context.each_batch(
        context.changes(DICTIONARY_TABLE, *CODED_FIELDS), process_batch
    )


def dictionary_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live lookup job and return every coded field in the fact streams with its point-in-time name."""
    return run_and_read_output(spark, data_dir, live_names_job)

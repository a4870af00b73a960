"""Streaming join of two CSV feeds, `id,name` and `id,age`, into a people table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.csv_text import with_csv_fields
from tallyhouse.functions.values import as_integer
from tallyhouse.operators.joins import interval_join
from tallyhouse.operators.keyed import keep_latest, latest_by_key, union_all
from tallyhouse.sources.messages import AGE_FEED, NAME_FEED
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.history import join_inputs
from tallyhouse.streaming.job import JobContext, MicroBatch, job
from tallyhouse.streaming.runner import run_and_read_output

FEED_JOIN_SECONDS = 10
_MICROS_PER_SECOND = 1_000_000

PEOPLE = UpsertTable(
    "feed_people",
    "id string, name string, age int, named_at bigint, aged_at bigint",
    merge=keep_latest(["id"], ["named_at", "name", "aged_at", "age"]),
    view=lambda people: people.select("id", "name", "age"),
)


def parse_name_lines(messages: DataFrame) -> DataFrame:
    lines = with_csv_fields(messages, "payload", ["id", "name"]).filter(
        "id IS NOT NULL"
    )
    return lines.selectExpr("id", "name", "unix_micros(arrived_at) AS named_at")


def parse_age_lines(messages: DataFrame) -> DataFrame:
    """Parse `id,age` lines, allowing an empty age but dropping lines whose age is not a valid integer."""
    age = as_integer("age_text", "int")
    lines = with_csv_fields(messages, "payload", ["id", "age_text"]).withColumn(
        "age", age
    )
    valid_lines = lines.filter(
        "id IS NOT NULL AND (age_text IS NULL OR age IS NOT NULL)"
    )
    return valid_lines.selectExpr("id", "age", "unix_micros(arrived_at) AS aged_at")


def build_person_versions(names: DataFrame, ages: DataFrame) -> DataFrame:
    """Return the latest name record per id, both unjoined and joined to each age record within the join interval.

    Only the latest name can reach the table, so deduplicating names first avoids a many-to-many join. The version
    without an age ranks lowest in the merge, which gives the table left join semantics.
    """
    latest_names = latest_by_key(names, ["id"], ["named_at", "name"])
    matched = interval_join(
        ages,
        latest_names,
        ["id"],
        ("aged_at", "named_at"),
        FEED_JOIN_SECONDS * _MICROS_PER_SECOND,
    )
    return union_all([latest_names, matched])


@job("feed_left_join_upsert", reads=[AGE_FEED, NAME_FEED], writes=[PEOPLE])
def people_job(context: JobContext) -> DataStreamWriter:
    """Upsert each person's latest name, with the latest age that arrived within ten seconds of it."""

    def process_batch(batch: MicroBatch) -> None:
        with join_inputs(batch, FEED_JOIN_SECONDS) as records:
            names = records.filter("named_at IS NOT NULL").select(
                "id", "name", "named_at"
            )
            ages = records.filter("aged_at IS NOT NULL").select("id", "age", "aged_at")
            batch.upsert(PEOPLE, build_person_versions(names, ages))

    feeds = union_all(
        [
            parse_name_lines(context.messages(NAME_FEED)),
            parse_age_lines(context.messages(AGE_FEED)),
        ]
    )
    keyed_feeds = feeds.withColumns(
        {
            "links": F.array("id"),
            "ts": F.expr(f"coalesce(named_at, aged_at) div {_MICROS_PER_SECOND}"),
        }
    )
    return context.each_batch(keyed_feeds, process_batch)


def feed_left_join_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the people job and return one row per id in the name feed, with its matching age, if any."""
    return run_and_read_output(spark, data_dir, people_job)

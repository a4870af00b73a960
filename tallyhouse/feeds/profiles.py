"""Ingestion of an external profile changelog, as both an append-only log and a compacted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_text import with_json_object
from tallyhouse.functions.values import as_integer
from tallyhouse.operators.keyed import keep_latest
from tallyhouse.sources.messages import PROFILE_CHANGELOG
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import JobContext, job
from tallyhouse.streaming.runner import run_and_read_output

PROFILE_VERSIONS = AppendTable(
    "feed_profile_version", "msg_id bigint, id string, name string, age int"
)
PROFILES = UpsertTable(
    "feed_profile",
    "id string, name string, age int, msg_id bigint, deleted boolean",
    merge=keep_latest(["id"], ["msg_id"]),
    view=lambda profiles: profiles.filter("NOT deleted").drop("deleted"),
)


def parse_profile_versions(messages: DataFrame) -> DataFrame:
    """Parse every profile version, dropping tombstones and malformed payloads."""
    return (
        _with_profile(messages)
        .filter("profile IS NOT NULL")
        .select("msg_id", "profile.id", "name", "age")
    )


def parse_profile_upserts(messages: DataFrame) -> DataFrame:
    """Parse upserts and deletes, taking the id from the message key. A null payload is a delete."""
    keyed_messages = with_json_object(
        _with_profile(messages), "key", "msg_key", "id string"
    )
    valid_messages = keyed_messages.filter(
        "key.id IS NOT NULL AND (payload IS NULL OR profile IS NOT NULL)"
    )
    return valid_messages.select(
        "key.id", "name", "age", "msg_id", F.isnull("payload").alias("deleted")
    )


def _with_profile(messages: DataFrame) -> DataFrame:
    parsed = with_json_object(
        messages, "profile", "payload", "id string, name string, age string"
    )
    return parsed.select(
        "*", "profile.name", as_integer("profile.age", "int").alias("age")
    )


@job("changelog_append_read", reads=[PROFILE_CHANGELOG], writes=[PROFILE_VERSIONS])
def profile_log_job(context: JobContext) -> DataStreamWriter:
    """Write every version in the profile changelog to an append-only table."""
    return context.appending(
        parse_profile_versions(context.messages(PROFILE_CHANGELOG)), PROFILE_VERSIONS
    )


@job("changelog_compaction", reads=[PROFILE_CHANGELOG], writes=[PROFILES])
def profile_table_job(context: JobContext) -> DataStreamWriter:
    """Merge the profile changelog's upserts and tombstones into a current-state table."""
    return context.upserting(
        parse_profile_upserts(context.messages(PROFILE_CHANGELOG)), PROFILES
    )


def changelog_append_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile log job and return the changelog as an append-only consumer would read it."""
    return run_and_read_output(spark, data_dir, profile_log_job)


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile table job and return the latest version of each profile, excluding deleted profiles."""
    return run_and_read_output(spark, data_dir, profile_table_job)

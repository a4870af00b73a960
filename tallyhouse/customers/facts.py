"""Fact tables for non-purchase user activity: registrations, favourites and product reviews."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.values import date_id
from tallyhouse.sources.changes import data_fields, is_insert
from tallyhouse.sources.dictionary import with_name
from tallyhouse.storage.tables import AppendTable
from tallyhouse.streaming.facts import build_fact_job, build_enriched_fact_job
from tallyhouse.streaming.runner import run_and_read_output

REGISTRATIONS = AppendTable(
    "dwd_user_register", "user_id string, date_id string, create_time string, ts bigint"
)
# `order_time` and `data_id` are misnomers, kept for compatibility with downstream consumers.
FAVOURITES = AppendTable(
    "dwd_interaction_favor_add",
    "id string, user_id string, sku_id string, date_id string, order_time string, ts bigint",
)
COMMENTS = AppendTable(
    "dwd_interaction_comment",
    """id string, user_id string, sku_id string, order_id string, data_id string, create_time string,
       appraise_code string, appraise_name string, ts bigint""",
)


def registrations(changes: DataFrame) -> DataFrame:
    """Extract user registrations. Bootstrap rows represent existing users and are excluded."""
    return changes.filter(is_insert("user_info")).select(
        *data_fields(user_id="id"),
        date_id("data.create_time").alias("date_id"),
        "data.create_time",
        "ts",
    )


def favourites(changes: DataFrame) -> DataFrame:
    """Extract add-to-favourites events. Removing a favourite does not emit a retraction."""
    return changes.filter(is_insert("favor_info")).select(
        *data_fields("id", "user_id", "sku_id"),
        date_id("data.create_time").alias("date_id"),
        *data_fields(order_time="create_time"),
        "ts",
    )


def comments(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Extract product comments and enrich them with the rating name from the dictionary."""
    new_comments = changes.filter(is_insert("comment_info")).select(
        *data_fields(
            "id",
            "user_id",
            "sku_id",
            "order_id",
            "create_time",
            appraise_code="appraise",
        ),
        date_id("data.create_time").alias("data_id"),
        "ts",
    )
    return with_name(new_comments, dictionary, "appraise_code", "appraise_name").select(
        COMMENTS.columns
    )


registration_job = build_fact_job(
    "user_register", "user_info", registrations, REGISTRATIONS
)
favourite_job = build_fact_job("favor_add", "favor_info", favourites, FAVOURITES)
comment_job = build_enriched_fact_job(
    "interaction_comment", "comment_info", comments, COMMENTS
)


def user_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registration job and return one row per registered user."""
    return run_and_read_output(spark, data_dir, registration_job)


def favor_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the favourites job and return one row per add-to-favourites event."""
    return run_and_read_output(spark, data_dir, favourite_job)


def interaction_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment job and return one row per comment whose rating code is in the dictionary."""
    return run_and_read_output(spark, data_dir, comment_job)

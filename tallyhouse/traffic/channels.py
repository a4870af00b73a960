"""The daily traffic report by channel, app version and new-visitor flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_millis
from tallyhouse.functions.values import sum_or_zero
from tallyhouse.operators.keyed import first_by_key, union_all
from tallyhouse.sources.app_log import ENTRY_FIELDS, is_entry, is_page_view, read_log
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import overwrite_day_partitions
from tallyhouse.traffic.bounces import find_bounces, view_marks
from tallyhouse.traffic.split import (
    get_first_visit_candidates,
    first_sightings,
    with_reported_new_flag,
)
from tallyhouse.traffic.visits import user_views

_COMMON_FIELDS = ("common.channel", "common.version", "common.is_new")
_GROUP_KEYS = ("visit_date", "channel", "version", "is_new")
_COUNT_COLUMNS = ("page_views", "entries", "unique_visits", "bounces")


def aggregate_channel_traffic(records: DataFrame) -> DataFrame:
    """Count views, devices, entries, daily visitors and bounces using the same rules as the streaming jobs."""
    projected = records.select(
        "msg_id",
        "arrived_at",
        "mid",
        "ts",
        "common",
        "page",
        is_page_view().alias("is_view"),
    )
    records = materialize(projected, "channel-records")
    views = records.filter("is_view")
    metric_rows = union_all(
        [
            views.withColumns(
                {"page_views": F.lit(1), "entries": is_entry().cast("int")}
            ),
            first_by_key(
                user_views(views), ["uid", "visit_date"], ["msg_id"]
            ).withColumn("unique_visits", F.lit(1)),
            find_bounces(view_marks(views)).selectExpr("entry.*", "1 AS bounces"),
        ]
    )

    # Pre-aggregate per device and day before correcting `is_new`, so a hot device adds only a few rows to the join.
    sum_exprs = [sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
    device_metrics = (
        metric_rows.select(
            "mid",
            day_from_millis("ts").alias("visit_date"),
            *_COMMON_FIELDS,
            *_COUNT_COLUMNS
        )
        .groupBy("mid", *_GROUP_KEYS)
        .agg(*sum_exprs)
    )
    first_visit_dates = first_sightings(
        get_first_visit_candidates(with_reported_new_flag(records))
    )
    return (
        device_metrics.join(first_visit_dates, "mid")
        .withColumn(
            "is_new",
            F.expr("if(is_new = '1' AND visit_date != first_day, '0', is_new)"),
        )
        .groupBy(*_GROUP_KEYS)
        .agg(sum_exprs[0], F.count_distinct("mid").alias("devices"), *sum_exprs[1:])
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def traffic_channel_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily traffic report by channel, version and corrected new-visitor flag, partitioned by day."""
    report = aggregate_channel_traffic(
        read_log(spark, data_dir, "common.uid", *_COMMON_FIELDS, *ENTRY_FIELDS)
    )
    return overwrite_day_partitions(
        report, output_dir, "dws_traffic_channel_daily", "visit_date"
    )

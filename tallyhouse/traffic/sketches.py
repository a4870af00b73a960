"""Approximate metrics from fixed-size sketches, where exact results would require shuffling the whole log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_millis
from tallyhouse.functions.values import as_integer
from tallyhouse.sources.app_log import (
    ITEM_FIELDS,
    is_page_view,
    read_log,
    read_page_views,
    viewed_sku,
)
from tallyhouse.storage.tables import overwrite_day_partitions

# 2^14 registers: a standard error of 0.8% for at most 16 kB per day and channel.
_HLL_PRECISION = 14
_WEEK_DAYS = 7
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# Midway between the 1% frequency that must be reported and the 0.5% that must not; sketch error is below 0.1%.
_HEAVY_HITTER_THRESHOLD = 0.0075
_MAX_TRACKED_KEYS = 4096


def build_daily_device_sketches(views: DataFrame) -> DataFrame:
    """Count page views and build a mergeable HyperLogLog sketch of device IDs per day and channel."""
    # Sketches skip empty strings, so the ID is hashed first.
    sketch = F.hll_sketch_agg(F.xxhash64("mid"), _HLL_PRECISION)
    return (
        views.select(day_from_millis("ts").alias("visit_date"), "common.channel", "mid")
        .groupBy("visit_date", "channel")
        .agg(F.expr("count(*) AS page_views"), sketch.alias("devices"))
    )


def estimate_rolling_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct device counts using only the daily sketches."""
    week_window = f"""PARTITION BY channel ORDER BY unix_date(visit_date)
               RANGE BETWEEN {_WEEK_DAYS - 1} PRECEDING AND CURRENT ROW"""
    return sketches.selectExpr(
        "visit_date",
        "channel",
        "page_views",
        "hll_sketch_estimate(devices) AS devices_day",
        f"hll_sketch_estimate(hll_union_agg(devices) OVER ({week_window})) AS devices_week",
    )


def rolling_visitors_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a device sketch per day and channel, and estimate daily and weekly devices from the stored sketches."""
    sketches = build_daily_device_sketches(
        read_page_views(spark, data_dir, "common.channel")
    )
    return estimate_rolling_devices(
        overwrite_day_partitions(
            sketches, output_dir, "dws_traffic_device_sketch", "visit_date"
        )
    )


def page_dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum dwell time per day and page."""
    return (
        read_page_views(spark, data_dir, "page.during_time")
        .select(
            day_from_millis("ts").alias("visit_date"),
            "page.page_id",
            as_integer("page.during_time").alias("ms"),
        )
        .filter("ms >= 0")
        .groupBy("visit_date", "page_id")
        .agg(
            F.expr("count(*) AS views"),
            F.expr(
                f"percentile_approx(ms, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS at"
            ),
            F.expr("max(ms) AS max_ms"),
        )
        .selectExpr(
            "visit_date",
            "page_id",
            "views",
            "at[0] AS p50_ms",
            "at[1] AS p90_ms",
            "at[2] AS p99_ms",
            "max_ms",
        )
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, users and SKUs with a frequency of about 1% or more, using a frequent-items sketch per key type."""
    records = read_log(spark, data_dir, "common.uid", *ITEM_FIELDS)
    keys = records.select(
        "mid", "common.uid", F.when(is_page_view(), viewed_sku()).alias("sku")
    )
    max_hot_keys = int(1 / _HEAVY_HITTER_THRESHOLD) + 1
    return (
        keys.unpivot([], ["mid", "uid", "sku"], "kind", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("kind")
        .agg(
            F.expr(
                f"approx_top_k(key_value, {max_hot_keys}, {_MAX_TRACKED_KEYS}) AS top"
            ),
            F.expr("count(*) AS total"),
        )
        .selectExpr("kind", "inline(top) AS (key_value, estimate)", "total")
        .filter(f"estimate >= {_HEAVY_HITTER_THRESHOLD} * total")
    )

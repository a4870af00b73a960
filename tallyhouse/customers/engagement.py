"""User activity, conversion and retention reports that combine the app log with database changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_millis, day_from_seconds
from tallyhouse.functions.values import as_amount, sum_or_zero
from tallyhouse.operators.keyed import payload_hash, union_all
from tallyhouse.sources.app_log import read_page_views, read_product_views
from tallyhouse.sources.changes import (
    deduplicate_inserts,
    is_insert,
    read_changes,
    read_source_tables,
)
from tallyhouse.storage.tables import overwrite_day_partitions
from tallyhouse.trade.payments import is_payment

# Maps each activity metric to the source table whose inserts it counts.
_ACTIVITY_TABLES = {
    "cart_adds": "cart_info",
    "favors": "favor_info",
    "coupons": "coupon_use",
    "orders": "order_info",
    "refunds": "order_refund_info",
    "reviews": "comment_info",
}
_FUNNEL_STAGES = ("viewed", "carted", "ordered", "paid")
LAPSED_AFTER_DAYS = 7


def user_activity_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write page view and transaction metrics per user and day, partitioned by date."""
    page_views = (
        read_page_views(spark, data_dir, "common.uid")
        .select(
            F.expr("common.uid AS user_id"),
            day_from_millis("ts").alias("activity_date"),
            payload_hash(),
        )
        .filter("user_id IS NOT NULL")
        .distinct()
        .select("user_id", "activity_date")
    )
    changes = read_changes(spark, data_dir, *_ACTIVITY_TABLES.values()).select(
        "source_table",
        "data.id",
        "type",
        "msg_id",
        "data.user_id",
        "ts",
        "data.total_amount",
    )
    transactions = deduplicate_inserts(changes, keys=["source_table", "id"]).withColumn(
        "activity_date", day_from_seconds("ts")
    )
    daily_activity = (
        union_all([page_views, transactions])
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "activity_date")
        .agg(
            F.expr("count_if(source_table IS NULL) AS page_views"),
            *(
                F.expr(f"count_if(source_table = '{table}') AS {metric}")
                for metric, table in _ACTIVITY_TABLES.items()
            ),
            sum_or_zero(
                as_amount(F.expr("if(source_table = 'order_info', total_amount, NULL)"))
            ).alias("order_amount"),
        )
    )
    return overwrite_day_partitions(
        daily_activity, output_dir, "dws_user_activity_daily", "activity_date"
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day who reach each funnel stage in sequence: product view, add to cart, order, payment."""
    product_views = read_product_views(spark, data_dir)
    stage = (
        F.when(is_insert("cart_info"), "carted")
        .when(is_insert("order_info"), "ordered")
        .when(is_payment(), "paid")
    )
    changes = read_changes(spark, data_dir, "cart_info", "order_info", "payment_info")
    events = union_all(
        [
            product_views.selectExpr(
                "uid AS user_id", "ts div 1000 AS ts", "'viewed' AS stage"
            ),
            changes.select("data.user_id", "ts", stage.alias("stage")),
        ]
    )
    # Deduplicating to one row per stage and second bounds each user-day partition, even for very active users.
    funnel_events = (
        events.dropna().distinct().withColumn("funnel_date", day_from_seconds("ts"))
    )
    user_day_window = Window.partitionBy("user_id", "funnel_date")
    previous_stage = "0"
    for stage_name in _FUNNEL_STAGES:
        reached_at = F.expr(
            f"min(if(stage = '{stage_name}' AND ts >= {previous_stage}, ts, NULL))"
        ).over(user_day_window)
        funnel_events = funnel_events.withColumn(stage_name, reached_at)
        previous_stage = stage_name
    return (
        funnel_events.filter("stage = 'viewed' AND ts = viewed")
        .groupBy("funnel_date")
        .agg(*(F.count(stage_name).alias(stage_name) for stage_name in _FUNNEL_STAGES))
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each daily signup cohort by day offset, starting at day 0."""
    [users] = read_source_tables(spark, data_dir, user_info=[])
    cohorts = deduplicate_inserts(users).select(
        F.expr("id AS uid"), day_from_seconds("ts").alias("cohort_date")
    )
    cohort_sizes = cohorts.groupBy("cohort_date").agg(F.expr("count(*) AS cohort_size"))
    page_views = read_page_views(spark, data_dir, "common.uid")
    visits = page_views.select(
        "common.uid", day_from_millis("ts").alias("day")
    ).distinct()
    return (
        visits.join(cohorts, "uid")
        .filter("day >= cohort_date")
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.expr("count(*) AS active_users"))
        .join(cohort_sizes, "cohort_date")
        .select("cohort_date", "day_offset", "cohort_size", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_size"))
    )


def returning_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors, first-time visitors and users reactivated after at least a week of inactivity."""
    page_views = read_page_views(spark, data_dir, "common.uid")
    visits = (
        page_views.select("common.uid", day_from_millis("ts").alias("visit_date"))
        .dropna()
        .distinct()
    )
    previous_visit = F.lag("visit_date").over(
        Window.partitionBy("uid").orderBy("visit_date")
    )
    return (
        visits.withColumn("days_away", F.datediff("visit_date", previous_visit) - 1)
        .groupBy("visit_date")
        .agg(
            F.expr("count(*) AS visitors"),
            F.expr("count_if(days_away IS NULL) AS first_seen"),
            F.expr(f"count_if(days_away >= {LAPSED_AFTER_DAYS}) AS won_back"),
        )
    )

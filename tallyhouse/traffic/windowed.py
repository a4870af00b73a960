"""Event-time window aggregations over page views: counts per user, daily first views and search keywords.

Each micro-batch writes partial counts, which the tables sum on merge. Windows never close, so a view is dropped
only if it arrived more than five seconds after its event time, regardless of batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.local_time import day_from_millis, format_epoch_millis
from tallyhouse.operators.keyed import MergeStrategy, aggregate_by_key
from tallyhouse.sources.app_log import ITEM_FIELDS, is_late, parse_page_views
from tallyhouse.sources.messages import APP_LOG
from tallyhouse.storage.upserts import UpsertTable
from tallyhouse.streaming.job import JobContext, job
from tallyhouse.streaming.runner import run_and_read_output

SHORT_WINDOW_MS = 2000
HOUR_MS = 3_600_000

_USER_DAY_KEYS = ("uid", "visit_date")


def _format_windows_in_local_time(windows: DataFrame) -> DataFrame:
    return windows.select(
        "uid",
        format_epoch_millis("window_start").alias("window_start"),
        format_epoch_millis(F.col("window_start") + SHORT_WINDOW_MS).alias(
            "window_end"
        ),
        "view_count",
    )


def _aggregate_earliest_windows(windows: DataFrame) -> DataFrame:
    # Spark pushes the rank limit down into each task before the shuffle.
    window_rank = F.rank().over(
        Window.partitionBy(*_USER_DAY_KEYS).orderBy("window_start")
    )
    aggregate = aggregate_by_key(
        [*_USER_DAY_KEYS, "window_start"], window_views="sum", view="min"
    )
    return aggregate(windows.withColumn("place", window_rank).filter("place = 1"))


PAGE_COUNT_TABLE = UpsertTable(
    "dws_traffic_page_count_window",
    "uid string, window_start bigint, view_count bigint",
    merge=aggregate_by_key(["uid", "window_start"], view_count="sum"),
    view=_format_windows_in_local_time,
)
FIRST_VIEW_WINDOW_TABLE = UpsertTable(
    "dws_traffic_first_view_window",
    """uid string, visit_date date, window_start bigint, window_views bigint,
       view struct<ts bigint, msg_id bigint, mid string, page_id string>""",
    merge=MergeStrategy(_USER_DAY_KEYS, _aggregate_earliest_windows),
    view=lambda windows: windows.select(
        "*", "view.msg_id", "view.mid", "view.page_id", "view.ts"
    ).drop("view"),
)
KEYWORD_COUNT_TABLE = UpsertTable(
    "dws_traffic_keyword_window",
    "window_start bigint, word string, searches bigint",
    merge=aggregate_by_key(["window_start", "word"], searches="sum"),
)


def assign_tumbling_windows(records: DataFrame, window_size_ms: int) -> DataFrame:
    """Drop late records and add each record's tumbling `window_start` in epoch milliseconds."""
    return records.filter(~is_late()).selectExpr(
        "*", f"ts - ts % {window_size_ms} AS window_start"
    )


def extract_search_keywords(views: DataFrame) -> DataFrame:
    """Explode each search query into one row per distinct lowercase `word`."""
    keywords_sql = (
        r"array_remove(array_distinct(split(lower(page['item']), '[ \t]+')), '')"
    )
    return views.filter("page['item_type'] = 'keyword'").withColumn(
        "word", F.expr(f"explode({keywords_sql})")
    )


def _get_windowed_user_views(context: JobContext) -> DataFrame:
    views = parse_page_views(context.messages(APP_LOG), ["common.uid"])
    return assign_tumbling_windows(
        views.select("*", "common.uid", "page.page_id").filter("uid IS NOT NULL"),
        SHORT_WINDOW_MS,
    )


@job("tumbling_page_count", reads=[APP_LOG], writes=[PAGE_COUNT_TABLE])
def page_count_job(context: JobContext) -> DataStreamWriter:
    """Count each user's page views in two-second windows."""
    return context.upserting(
        _get_windowed_user_views(context).selectExpr("*", "1L AS view_count"),
        PAGE_COUNT_TABLE,
    )


@job("first_view_in_window", reads=[APP_LOG], writes=[FIRST_VIEW_WINDOW_TABLE])
def first_window_job(context: JobContext) -> DataStreamWriter:
    """Keep each user's earliest two-second window of the day, with its first page view by event time."""
    views = _get_windowed_user_views(context).selectExpr(
        "*", "1L AS window_views", "struct(ts, msg_id, mid, page_id) AS view"
    )
    return context.upserting(
        views.withColumn("visit_date", day_from_millis("window_start")),
        FIRST_VIEW_WINDOW_TABLE,
    )


@job("search_keyword_windows", reads=[APP_LOG], writes=[KEYWORD_COUNT_TABLE])
def search_word_job(context: JobContext) -> DataStreamWriter:
    """Count the searches containing each keyword in hourly windows."""
    views = parse_page_views(
        context.messages(APP_LOG), ITEM_FIELDS, mentioning="keyword"
    )
    return context.upserting(
        assign_tumbling_windows(extract_search_keywords(views), HOUR_MS).selectExpr(
            "*", "1L AS searches"
        ),
        KEYWORD_COUNT_TABLE,
    )


def get_windowed_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page count job and return views per user and two-second window, with bounds in local time."""
    return run_and_read_output(spark, data_dir, page_count_job)


def get_daily_first_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first-window job and return each user's first view of the day by event time, not arrival time."""
    return run_and_read_output(spark, data_dir, first_window_job)


def get_hourly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search keyword job and return hourly search counts per keyword."""
    return run_and_read_output(spark, data_dir, search_word_job)

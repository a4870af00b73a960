"""Sessionization and navigation path analysis.

A device's session starts at its first page view, at every entry view, and after 30 minutes without a view.
Redelivered views are deduplicated and late-arriving views are ordered by event time (`ts`).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_integer, integer_sum
from tallyhouse.operators.joins import ROWS_PER_SALT_BUCKET, find_hot_keys
from tallyhouse.operators.keyed import deduplicate_messages
from tallyhouse.operators.pagerank import pagerank
from tallyhouse.operators.timeline import (
    IS_LAST_IN_SLICE,
    IS_FIRST_IN_SLICE,
    POSITION_IN_SLICE,
    SLICE_SECONDS,
    Timeline,
)
from tallyhouse.sources.app_log import (
    ENTRY_FIELDS,
    ITEM_FIELDS,
    is_entry,
    read_page_views,
    viewed_sku,
)
from tallyhouse.storage.scratch import materialize

SESSION_GAP_MS = 1_800_000

# A time slice never exceeds the session gap, so only an entry view can start a session mid-slice.
DEVICE_TIMELINE = Timeline(
    ["mid"], "ts", ["msg_id"], slice_width=min(SLICE_SECONDS * 1000, SESSION_GAP_MS)
)


def sessionize(
    views: DataFrame, hot_key_threshold: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Assign deduplicated page views (`mid`, `ts`, `msg_id`, `is_entry`, `page_id`) to sessions.

    Adds `session_id` (the `msg_id` of the session's first view), `step` (1-based), `exits` (whether the view
    is the session's last) and `next_page`.

    A typical device's views are shuffled once, into one window partition. Only devices with over `hot_key_threshold`
    views are split into time slices. Detecting them takes a separate pass, so `views` should be materialized.
    """
    hot_keys = find_hot_keys(views, "mid", hot_key_threshold)
    is_hot_key = F.col("mid").isin(*hot_keys)
    sessionized = _sessionize_by_device(views.filter(~is_hot_key))
    if hot_keys:
        sessionized = sessionized.unionByName(
            _sessionize_by_slice(views.filter(is_hot_key))
        )
    is_exit = f"next IS NULL OR next.is_entry OR next.ts - ts > {SESSION_GAP_MS}"
    return sessionized.selectExpr(
        "* EXCEPT (next)",
        f"{is_exit} AS exits",
        f"if({is_exit}, NULL, next.page_id) AS next_page",
    )


def _sessionize_by_device(views: DataFrame) -> DataFrame:
    window = Window.partitionBy("mid").orderBy("ts", "msg_id")
    is_same_session = ~F.col("is_entry") & (
        F.col("ts") - F.lag("ts").over(window) <= SESSION_GAP_MS
    )
    df = views.withColumns(
        {"place": F.row_number().over(window), "next": _next_page_view().over(window)}
    )
    session_start = F.max(
        F.when(~F.coalesce("continues", F.lit(False)), F.struct("place", "msg_id"))
    ).over(_cumulative_window(window))
    df = df.withColumn("continues", is_same_session).withColumn("start", session_start)
    return df.selectExpr(
        *views.columns,
        "start.msg_id AS session_id",
        "place - start.place + 1L AS step",
        "next",
    )


def _sessionize_by_slice(views: DataFrame) -> DataFrame:
    slice_window = DEVICE_TIMELINE.inside
    boundary_window = DEVICE_TIMELINE.across
    is_slice_start = F.col(IS_FIRST_IN_SLICE)
    slice_position = F.col(POSITION_IN_SLICE).cast("bigint")
    next_view = _next_page_view()

    def build_session_start(position: Column, session_id_col: str) -> Column:
        return F.when(
            F.isnotnull(position),
            F.struct(position.alias("place"), F.col(session_id_col).alias("id")),
        )

    # Within each slice, forward-fill the session start from the latest entry view.
    last_entry = F.max(
        F.when(F.col("is_entry"), build_session_start(slice_position, "msg_id"))
    ).over(_cumulative_window(slice_window))
    df = DEVICE_TIMELINE.sliced(views).withColumns(
        {"start": last_entry, "next": next_view.over(slice_window)}
    )

    # Use slice boundary rows to count the device's earlier views, detect session gaps and propagate the latest start.
    slice_offset = (
        F.sum(F.when(is_slice_start, 1).otherwise(slice_position - 1)).over(
            _cumulative_window(boundary_window)
        )
        - slice_position
    )
    is_within_gap = F.coalesce(
        F.col("ts") - F.lag("ts").over(boundary_window) <= SESSION_GAP_MS, F.lit(False)
    )
    df = df.withColumns(
        {
            "views_before": slice_offset,
            "start": F.when(
                is_slice_start & ~is_within_gap,
                build_session_start(slice_position, "msg_id"),
            ).otherwise(F.col("start")),
            "next": F.when(
                F.col(IS_LAST_IN_SLICE), next_view.over(boundary_window)
            ).otherwise(F.col("next")),
        }
    )
    absolute_start = build_session_start(
        F.expr("views_before + start.place"), "start.id"
    )
    df = df.withColumn(
        "start", F.max(absolute_start).over(_cumulative_window(boundary_window))
    )
    df = df.withColumn(
        "start", build_session_start(F.expr("start.place - views_before"), "start.id")
    )

    # Views before a slice's first entry view inherit the session start from the slice's first row.
    df = df.withColumn("start", F.max("start").over(_cumulative_window(slice_window)))
    step_sql = f"{POSITION_IN_SLICE} - start.place + 1 AS step"
    return df.selectExpr(*views.columns, "start.id AS session_id", step_sql, "next")


def _next_page_view() -> Column:
    return F.lead(F.struct("ts", "is_entry", "page_id"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its device, user, entry and exit pages, view count and dwell time."""
    views = read_page_views(
        spark, data_dir, "common.uid", "page.during_time", *ENTRY_FIELDS
    )
    dwell_time = as_integer("page.during_time").alias("dwell")
    return (
        sessionize(
            materialize(
                _deduplicate_views(
                    views, _entry_flag(), "page.page_id", "common.uid", dwell_time
                ),
                "views",
            )
        )
        .groupBy(F.col("session_id").alias("first_msg_id"), "mid")
        .agg(
            F.expr("min_by(uid, step) FILTER (WHERE uid IS NOT NULL) AS uid"),
            F.expr("min(ts) AS start_ts"),
            F.expr("max(ts) AS end_ts"),
            F.expr("count(*) AS views"),
            F.expr("min_by(page_id, step) AS entry_page"),
            F.expr("max_by(page_id, step) AS exit_page"),
            integer_sum(F.expr("greatest(dwell, 0)")).alias("dwell_ms"),
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of next-page transitions and exits for each session step and page."""
    views = read_page_views(spark, data_dir, *ENTRY_FIELDS)
    transitions = (
        sessionize(
            materialize(
                _deduplicate_views(views, _entry_flag(), "page.page_id"), "views"
            )
        )
        .selectExpr(
            "cast(step AS int)", "page_id AS from_page", "next_page AS to_page", "exits"
        )
        .groupBy("step", "from_page", "to_page", "exits")
        .agg(F.expr("count(*) AS moves"))
    )
    return transitions.selectExpr(
        "*", "moves / sum(moves) OVER (PARTITION BY step, from_page) AS share"
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate by display type and position: how often a displayed SKU is the next page viewed."""
    display_fields = (
        f"displays.{name}" for name in ("display_type", "pos_id", "item_type", "item")
    )
    exposures = F.expr(
        "filter(displays, shown -> shown.item_type = 'sku_id' AND shown.item IS NOT NULL) AS exposures"
    )
    views = read_page_views(spark, data_dir, *ITEM_FIELDS, *display_fields)
    views = _deduplicate_views(views, viewed_sku().alias("sku_id"), exposures)
    return (
        DEVICE_TIMELINE.with_next(views, "next", ["ts", "sku_id"])
        .selectExpr(
            "inline(exposures)",
            f"if(next.ts - ts <= {SESSION_GAP_MS}, next.sku_id, NULL) AS next_sku",
        )
        .groupBy("display_type", "pos_id")
        .agg(
            F.expr("count(*) AS exposures"),
            F.expr("count_if(item = next_sku) AS opened"),
        )
        .selectExpr("*", "opened / exposures AS open_rate")
    )


def get_product_transitions(views: DataFrame) -> DataFrame:
    """Return one row per product view with `sku_id` and `from_sku` (the session's previous product, if different)."""
    is_same_session = (
        f"coalesce(NOT is_entry AND ts - previous.ts <= {SESSION_GAP_MS}, false)"
    )
    product_or_start_views = (
        DEVICE_TIMELINE.with_previous(views, "previous", ["ts"])
        .selectExpr("mid", "ts", "msg_id", "sku_id", f"{is_same_session} AS continues")
        .filter("sku_id IS NOT NULL OR NOT continues")
    )
    return (
        DEVICE_TIMELINE.with_previous(product_or_start_views, "previous", ["sku_id"])
        .filter("sku_id IS NOT NULL")
        .selectExpr(
            "if(continues, nullif(previous.sku_id, sku_id), NULL) AS from_sku", "sku_id"
        )
    )


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by PageRank over product-to-product transitions within sessions."""
    views = read_page_views(spark, data_dir, *ENTRY_FIELDS, *ITEM_FIELDS)
    views = _deduplicate_views(views, _entry_flag(), viewed_sku().alias("sku_id"))
    transition_counts = materialize(
        get_product_transitions(views).groupBy("from_sku", "sku_id").count(),
        "product-moves",
    )
    endpoints_sql = (
        "stack(2, sku_id, if(from_sku IS NULL, 0L, count), 0L, from_sku, 0L, count)"
    )
    skus = (
        transition_counts.selectExpr(f"{endpoints_sql} AS (node, moves_in, moves_out)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    edges = transition_counts.dropna().selectExpr(
        "from_sku AS source", "sku_id AS target", "count AS weight"
    )
    return skus.join(pagerank(skus.select("node"), edges), "node").withColumnRenamed(
        "node", "sku_id"
    )


def _deduplicate_views(views: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_messages(views, "mid", "ts", *columns)


def _entry_flag() -> Column:
    return is_entry().alias("is_entry")

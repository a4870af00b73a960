"""Product sales reports: best sellers, category totals, refund rates by trademark and SKUs bought together.

An order line is the first insert of an order detail, even if the order is later cancelled. SKUs, categories
and trademarks use their current state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_seconds
from tallyhouse.functions.values import (
    AMOUNT_TOTAL_TYPE,
    as_amount,
    as_integer,
    integer_sum,
    sum_or_zero,
)
from tallyhouse.operators.cooccurrence import count_cooccurring_pairs
from tallyhouse.operators.hierarchy import find_ancestors
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.operators.keyed import union_all
from tallyhouse.sources.changes import (
    current_rows,
    deduplicate_inserts,
    read_source_table,
    read_source_tables,
)
from tallyhouse.storage.scratch import materialize
from tallyhouse.trade.codes import RATING_NEGATIVE


def best_skus_per_category(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top `places` SKUs by revenue per day and category. Uncategorized SKUs share a null category."""
    details, skus = read_source_tables(
        spark,
        data_dir,
        order_detail=["sku_id", "sku_num", "split_total_amount"],
        sku_info=["category_id"],
    )
    sales = (
        deduplicate_inserts(details)
        .filter("sku_id IS NOT NULL")
        .groupBy(day_from_seconds("ts").alias("order_date"), "sku_id")
        .agg(
            sum_or_zero(as_amount("split_total_amount")).alias("amount"),
            integer_sum(as_integer("sku_num")).alias("units"),
        )
    )
    # Spark pushes the rank limit below the shuffle, so no task has to receive an entire category.
    rank_window = Window.partitionBy("order_date", "category_id").orderBy(
        F.desc("amount"), "sku_id"
    )
    return (
        sales.join(
            current_rows(skus).selectExpr("id AS sku_id", "category_id"),
            "sku_id",
            "left",
        )
        .select(
            "order_date",
            "category_id",
            F.row_number().over(rank_window).alias("rank"),
            "sku_id",
            "amount",
            "units",
        )
        .filter(f"rank <= {places}")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order lines, distinct orders and revenue for each category, including all its descendants."""
    details, skus, category_history = read_source_tables(
        spark,
        data_dir,
        order_detail=["order_id", "sku_id", "split_total_amount"],
        sku_info=["category_id"],
        base_category=["name", "parent_id"],
    )
    categories = current_rows(category_history)
    ancestors = find_ancestors(categories).withColumnRenamed("id", "category_id")
    sku_categories = current_rows(skus).selectExpr("id AS sku_id", "category_id")
    order_totals = (
        salted_join(
            deduplicate_inserts(details),
            sku_categories,
            "sku_id",
            spread_by="id",
            sized_by=details,
        )
        .groupBy("category_id", "order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.sum(as_amount("split_total_amount")).alias("amount"),
        )
    )
    sales = (
        order_totals.join(broadcast_if_small(ancestors), "category_id")
        .groupBy(F.col("ancestor").alias("id"))
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("sum(amount) AS amount"),
        )
    )
    sizes = ancestors.groupBy(F.col("ancestor").alias("id")).agg(
        F.expr("cast(count(*) AS int) AS subtree_size")
    )
    return (
        categories.join(sizes, "id")
        .join(sales, "id", "left")
        .selectExpr(
            "id AS category_id",
            "name",
            "parent_id",
            "subtree_size",
            "coalesce(lines, 0) AS lines",
            "coalesce(orders, 0) AS orders",
            f"cast(coalesce(amount, 0) AS {AMOUNT_TOTAL_TYPE}) AS amount",
        )
    )


def trademark_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, refund requests, negative product reviews and the refund rate for each trademark."""
    details, refund_requests, comments, skus, trademarks = read_source_tables(
        spark,
        data_dir,
        order_detail=["sku_id", "split_total_amount"],
        order_refund_info=["sku_id", "refund_amount"],
        comment_info=["sku_id", "appraise"],
        sku_info=["tm_id"],
        base_trademark=["tm_name"],
    )
    one = F.lit(1)
    is_negative = F.expr(f"if(appraise = '{RATING_NEGATIVE}', 1, 0)")
    sources = [
        (details, {"lines": one, "sold_amount": as_amount("split_total_amount")}),
        (
            refund_requests,
            {"refunds": one, "refund_amount": as_amount("refund_amount")},
        ),
        (comments, {"reviews": one, "unhappy_reviews": is_negative}),
    ]
    events = union_all(
        deduplicate_inserts(history).withColumns(measures).select("sku_id", *measures)
        for history, measures in sources
    )
    totals = [
        sum_or_zero(name)
        .cast(AMOUNT_TOTAL_TYPE if name.endswith("_amount") else "bigint")
        .alias(name)
        for _, measures in sources
        for name in measures
    ]
    sku_totals = events.groupBy("sku_id").agg(*totals)
    return (
        sku_totals.join(
            current_rows(skus).selectExpr("id AS sku_id", "tm_id"), "sku_id", "left"
        )
        .groupBy("tm_id")
        .agg(*totals)
        .join(
            current_rows(trademarks).selectExpr("id AS tm_id", "tm_name"),
            "tm_id",
            "left",
        )
        .selectExpr(
            "tm_id",
            "tm_name",
            "* EXCEPT (tm_id, tm_name)",
            "try_divide(refunds, lines) AS refund_rate",
        )
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders, with their `lift` (observed / expected count)."""
    lines = deduplicate_inserts(
        read_source_table(spark, data_dir, "order_detail", "order_id", "sku_id")
    )
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "sku_id AS item").dropna().distinct(),
        "baskets",
    )
    basket_count = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()

    pairs = pair_counts = materialize(
        count_cooccurring_pairs(basket_items), "sku-pairs"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        order_counts = item_counts.selectExpr(
            f"item AS item_{side}", f"count AS orders_{side}"
        )
        pairs = salted_join(
            pairs,
            order_counts,
            f"item_{side}",
            spread_by=f"item_{other_side}",
            sized_by=pair_counts,
        )
    return pairs.selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "together",
        "orders_a",
        "orders_b",
        f"together * {basket_count}D / (cast(orders_a AS double) * orders_b) AS lift",
    )

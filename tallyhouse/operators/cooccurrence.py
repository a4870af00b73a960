"""Exact co-occurrence counts for item pairs that appear together in at least two baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialize

_ITEMS_PER_BLOCK = 256


def count_cooccurring_pairs(
    items: DataFrame, items_per_block: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return pairs (`item_a` < `item_b`) that share at least two baskets, with the basket count as `together`.

    `items` (`basket`, `item`) must be deduplicated and should be materialized.

    Prefix filtering (Chaudhuri et al., 2006) avoids expanding a basket into all of its pairs. Each item is first
    removed from the largest basket that contains it (its `home`). A repeated pair still appears in the smaller
    of any two of its baskets, while the largest basket is pruned entirely, regardless of size. The remaining
    candidate pairs are counted, then looked up in both items' home baskets to complete the count.
    """
    basket_sizes = items.groupBy("basket").agg(F.expr("count(*) AS size"))
    with_sizes = salted_join(items, basket_sizes, "basket", spread_by="item")
    homes = with_sizes.groupBy("item").agg(
        F.expr("max_by(basket, struct(size, basket)) AS home")
    )
    pruned = materialize(
        salted_join(items, homes, "item", spread_by="basket").filter("basket != home"),
        "basket-items",
    )

    counts = (
        _generate_candidate_pairs(pruned, items_per_block)
        .groupBy("item_a", "item_b", "home_a", "home_b")
        .count()
    )
    in_home_a = items.selectExpr("basket AS home_a", "item AS item_b", "1 AS in_home_a")
    in_home_b = items.selectExpr("basket AS home_b", "item AS item_a", "1 AS in_home_b")
    home_count_expr = (
        "coalesce(in_home_a, 0) + if(home_a = home_b, 0, coalesce(in_home_b, 0))"
    )
    return (
        counts.join(in_home_a, ["home_a", "item_b"], "left")
        .join(in_home_b, ["home_b", "item_a"], "left")
        .selectExpr("item_a", "item_b", f"count + {home_count_expr} AS together")
        .filter("together >= 2")
    )


def _generate_candidate_pairs(pruned: DataFrame, items_per_block: int) -> DataFrame:
    """Generate each pruned basket's item pairs, splitting large baskets into blocks to distribute the work."""
    block_counts = pruned.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {items_per_block}) AS blocks")
    )
    blocks = (
        salted_join(pruned, block_counts, "basket", spread_by="item")
        .groupBy("basket", "blocks", F.expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(F.expr("collect_list(struct(item, home)) AS items"))
    )
    block_pairs = (
        blocks.selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .groupBy(
            "basket",
            F.expr("least(block, partner) AS low"),
            F.expr("greatest(block, partner) AS high"),
        )
        .agg(
            F.expr(
                "any_value(items) FILTER (WHERE block = least(block, partner)) AS low_items"
            ),
            F.expr(
                "any_value(items) FILTER (WHERE block = greatest(block, partner)) AS high_items"
            ),
        )
    )
    return (
        block_pairs.selectExpr(
            "low = high AS same_block", "high_items", "explode(low_items) AS one"
        )
        .selectExpr("same_block", "one", "explode(high_items) AS other")
        .filter("NOT same_block OR one.item < other.item")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.home AS home_a",
            "b.home AS home_b",
        )
    )

"""Mix sources to target weights using capped water-filling and only built-in Spark functions.

Each source gets a share of the word budget proportional to its weight, capped at `max_epochs` times its size. Its
documents are repeated for a whole number of epochs, and those with the lowest seeded sampling hashes (`ticket`) get
one extra copy, up to the cutoff that brings the source closest to its target. A plan is therefore one small row per
source, each source misses its target by at most half a document, and applying the plan shuffles no text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import unique_column_name, with_lookup
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.storage.scratch import materialize

# Hash bucket width, in bits, for each pass of the search for a source's hash cutoff.
_RANGE_BITS = (56, 48, 0)


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def document_sizes(documents_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, materialized so the text is read only once."""
    return materialize(
        documents_df.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    ranked_df = with_row_number(
        sizes_df.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit(list(map(float, weights))),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate `budget_share` of the words in `sizes_df` across sources using `weights_df` (`source`, `weight`).

    Returns one row per `source` with its `source_size`, `target`, number of full `epochs`, and `last_ticket`, the
    highest sampling hash under `seed` that gets an extra copy. Null is treated as a regular source. Duplicate weights
    are summed, and a source without a positive weight gets nothing. If the budget exceeds the combined caps, each
    source is allocated its cap.
    """
    union_df = sizes_df.select("source", "size").unionByName(
        weights_df.select("source", "weight"), allowMissingColumns=True
    )
    sources_df = union_df.groupBy("source").agg(
        F.expr("coalesce(sum(size), 0) AS source_size"),
        F.expr("greatest(sum(cast(weight AS double)), 0) AS weight"),
    )
    sources_df = materialize(
        sources_df.withColumn("ceiling", F.col("source_size") * max_epochs), "sources"
    )
    targets_df = sources_df.withColumn(
        "target",
        F.least(
            "ceiling",
            F.col("weight") * _compute_water_fill_level(sources_df, budget_share),
        ),
    )
    epochs_df = targets_df.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders_df = epochs_df.select(
        _source_key(), F.expr("target - epochs * source_size AS room")
    )
    hashes_df = sizes_df.select(
        _source_key(), _sampling_hash(F.lit(seed)).alias("ticket"), "size"
    )
    plan_df = epochs_df.select("*", _source_key()).join(
        _find_hash_cutoffs(hashes_df, remainders_df), "key", "left"
    )
    return plan_df.select(
        "source",
        "source_size",
        "target",
        "epochs",
        "last_ticket",
        F.lit(seed).alias("seed"),
    )


def with_allocation(
    documents_df: DataFrame, plan_df: DataFrame, output_col: str = "allotment"
) -> DataFrame:
    """Add the struct `output_col` (`source_size`, `target`, `copies`) to `documents_df` (`doc_id`, `source`).

    An existing column of that name is replaced. Within a source, rows with the same id, or with null ids, share a
    sampling hash and so get the same number of copies. Documents without words are sampled normally but use no budget.
    """
    plan_col = unique_column_name(documents_df, output_col + "_plan")
    lookup_df = plan_df.select(
        _source_key(), F.struct(*plan_df.drop("source").columns).alias(plan_col)
    )
    joined_df = with_lookup(
        documents_df, _source_key(), lookup_df, spread_by=F.col("doc_id")
    )
    plan = F.col(plan_col)
    extra_copy = F.when(
        _sampling_hash(plan["seed"]) <= plan["last_ticket"], 1
    ).otherwise(0)
    copies = F.coalesce(plan["epochs"], F.lit(0)) + extra_copy
    fields = [
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        copies.alias("copies"),
    ]
    return joined_df.withColumn(output_col, F.struct(*fields)).drop(plan_col)


def mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one row per planned copy of each document, with a zero-based `epoch` that replaces any existing one."""
    allocation_col = unique_column_name(documents_df, "allotment")
    copies = F.col(allocation_col)["copies"]
    epochs = F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    return (
        with_allocation(documents_df, plan_df, allocation_col)
        .withColumn("epoch", epochs)
        .drop(allocation_col)
    )


def _compute_water_fill_level(sources_df: DataFrame, budget_share: float) -> float:
    """Compute the words per unit of weight by repeatedly capping sources and redistributing their excess."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * level
        total_words, num_capped, capped_words, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return level
        level = (budget_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _find_hash_cutoffs(hashes_df: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Find the highest hash per source `key` whose cumulative word midpoint fits the remaining budget (`room`).

    To avoid sorting a source, its word counts are summed into 256 hash buckets, and only the bucket containing the
    target is refined.
    """
    pending_df = remainders_df.selectExpr(
        "*", "bigint(NULL) AS low", "bigint(NULL) AS high"
    )
    selected_dfs = []
    for bits in _RANGE_BITS:
        candidates_df = with_lookup(
            hashes_df, F.col("key"), pending_df, spread_by=F.col("ticket")
        )
        candidates_df = candidates_df.filter(
            "room > 0 AND (low IS NULL OR ticket BETWEEN low AND high)"
        )
        buckets_df = candidates_df.groupBy(
            "key", "room", F.shiftright("ticket", bits).alias("range")
        ).agg(
            F.sum("size").alias("size"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy("range")
        ) - F.col("size")
        buckets_df = materialize(
            buckets_df.withColumn("room", F.col("room") - preceding_size).filter(
                "room > 0"
            ),
            "ticket-ranges",
        )
        selected_dfs.append(
            buckets_df.filter("size <= room" if bits else "size / 2 <= room")
        )
        pending_df = buckets_df.filter("size > room").select(
            "key", "room", "low", "high"
        )
    return (
        union_all(selected_dfs).groupBy("key").agg(F.max("high").alias("last_ticket"))
    )


def _source_key() -> Column:
    """Build a non-null join key from `source`."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), "doc_id")

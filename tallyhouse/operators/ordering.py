"""Running maxima, rankings and medians, without sorting a table or a group in a single task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import get_num_splits
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import create_scratch_folder, materialize_to

_BUCKETS_PER_SCORE = 64
# `monotonically_increasing_id` stores the per-partition row index in these low bits and the partition id above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    folder: Folder | None = None,
) -> DataFrame:
    """Add a global 1-based row number using a range-partitioned sort, materialized to `folder` or scratch space."""
    sorted_df = df.orderBy(*order).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    indexed = materialize_to(
        folder or create_scratch_folder(df.sparkSession, "ordered"), sorted_df
    )
    indexed = indexed.withColumn("_range", F.shiftright(output_col, _ROW_BITS))

    # The unpartitioned window and the broadcast only handle one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = indexed.groupBy("_range").count().select("_range", offset.alias("_ahead"))
    row_number = F.col("_ahead") + F.col(output_col) % (1 << _ROW_BITS) + 1
    return indexed.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_max(
    df: DataFrame, output_col: str, value: str, order: str
) -> DataFrame:
    """Add the global running maximum of `value`, ordered by the unique numeric column `order`.

    Rows are split into equal-sized ranges at quantiles of `order`. Each range is processed independently and
    seeded with the maximum of the preceding ranges. `df` is read three times and should be materialized.
    """
    num_ranges = get_num_splits(df)
    quantiles = df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_range").transform(
        df
    )

    # The unpartitioned window and the broadcast only handle one row per range (at most `MAX_SPLITS`).
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_maxima = bucketed.groupBy("_range").agg(F.max(value).alias("_top"))
    preceding_maxima = range_maxima.select(
        "_range", F.max("_top").over(preceding_ranges).alias("_inherited")
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max = F.greatest("_inherited", F.max(value).over(running_window))
    return bucketed.join(F.broadcast(preceding_maxima), "_range").select(
        *df.columns, running_max.alias(output_col)
    )


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], score: str, tie: str
) -> DataFrame:
    """Add a 1-based rank per key by descending `score`, breaking ties deterministically on the unique `tie`.

    Rows are numbered within hash buckets of equal score, so the per-key window only sums bucket sizes. This
    suits low-cardinality scores, such as those derived from counts. `df` is read twice and should be materialized.
    """
    bucket_cols = [*keys, score, "_bucket"]
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(tie), _BUCKETS_PER_SCORE))
    score_window = Window.partitionBy(*keys).orderBy(F.desc(score), "_bucket")
    bucket_sizes = bucketed.groupBy(*bucket_cols).count()
    offsets = bucket_sizes.select(
        *bucket_cols,
        (F.sum("count").over(score_window) - F.col("count")).alias("_ahead"),
    )
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(tie)
    )
    return bucketed.join(offsets, bucket_cols).select(
        *df.columns, rank.alias(output_col)
    )


def with_median(
    histogram: DataFrame, output_col: str, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add each key's exact median to a histogram with one row per key and `value`, and frequencies in `weight`.

    The window processes distinct values rather than observations, and can spill to disk, unlike the buffer of
    Spark's built-in `median`. Nulls are ignored. For an even count, the two middle values are averaged.
    """
    key_window = Window.partitionBy(*keys)
    frequency = F.expr(f"if({value} IS NULL, 0, {weight})")
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum(frequency).over(key_window.orderBy(value)),
            "_total": F.sum(frequency).over(key_window),
        }
    )
    lower = F.expr(f"min(if(2 * _up_to >= _total, {value}, NULL))").over(key_window)
    upper = F.expr(f"min(if(2 * _up_to > _total, {value}, NULL))").over(key_window)
    return cumulative.withColumn(output_col, (lower + upper) / 2).drop(
        "_up_to", "_total"
    )

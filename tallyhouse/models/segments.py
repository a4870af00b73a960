"""Buyer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_seconds
from tallyhouse.functions.values import as_amount, sum_or_zero
from tallyhouse.operators.joins import has_at_most
from tallyhouse.session import run_concurrently
from tallyhouse.sources.changes import deduplicate_inserts, read_source_table
from tallyhouse.storage.scratch import materialize

NUM_SEGMENTS = 5
_RFM_FEATURES = ("recency_days", "orders", "amount")
# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
_MIN_KMEANS_RUNS = 4
_MAX_KMEANS_RUNS = 32


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (days before the latest order overall), order count and total amount."""
    totals = orders.groupBy("user_id").agg(
        F.unix_date(day_from_seconds(F.max("ts"))).alias("last_day"),
        F.expr("count(*) AS orders"),
        sum_or_zero(as_amount("total_amount")).alias("amount"),
    )
    totals = materialize(totals, "buyers")
    reference_day = totals.agg(F.max("last_day")).first()[0] or 0
    buyers = totals.filter("user_id IS NOT NULL")
    return buyers.selectExpr(
        "user_id", f"{reference_day} - last_day AS recency_days", "orders", "amount"
    )


def with_segments(buyers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a `segment` column, numbered from 0 in ascending order of spend."""
    points = _with_standardised_features(buyers)
    distinct_points = points.select("point").distinct()
    if has_at_most(distinct_points, num_segments):
        rank = F.row_number().over(Window.orderBy(F.reverse("point")))
        return points.join(
            F.broadcast(distinct_points.withColumn("segment", rank - 1)), "point"
        ).drop("point")

    features_df = points.withColumn("features", array_to_vector("point"))
    model = _fit_best_kmeans(features_df.select("features"), num_segments)
    centroid_amounts = [
        centroid[_RFM_FEATURES.index("amount")] for centroid in model.clusterCenters()
    ]
    clusters_by_amount = sorted(
        range(len(centroid_amounts)), key=centroid_amounts.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_amount), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by order recency, frequency and monetary value."""
    orders = deduplicate_inserts(
        read_source_table(spark, data_dir, "order_info", "user_id", "total_amount")
    )
    return with_segments(build_buyer_profiles(orders))


def _with_standardised_features(buyers: DataFrame) -> DataFrame:
    """Add `point`: the RFM features, log-transformed to reduce skew and standardised for equal weight."""
    logs = [F.expr(f"log1p(greatest({name}, 0))") for name in _RFM_FEATURES]
    stats = buyers.agg(
        *(
            F.struct(F.avg(log), F.stddev_pop(log), F.min(log) < F.max(log))
            for log in logs
        )
    ).first()
    scaled = [
        (log - mean) / stddev if varies else F.lit(0.0)
        for log, (mean, stddev, varies) in zip(logs, stats)
    ]
    return buyers.withColumn("point", F.array(*scaled))


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Return the model with the fewest empty clusters, breaking ties by training cost.

    Retries with new seeds, up to `_MAX_KMEANS_RUNS` runs, while the best model has an empty cluster.
    """

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
        ).fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_non_empty, model.summary.trainingCost, seed, model

    runs = []
    for first_seed in range(0, _MAX_KMEANS_RUNS, _MIN_KMEANS_RUNS):
        runs += run_concurrently(
            features_df.sparkSession,
            fit,
            range(first_seed, first_seed + _MIN_KMEANS_RUNS),
        )
        num_empty, *_, best_model = min(runs)
        if not num_empty:
            break
    return best_model

"""SKU recommendations based on popularity among similar users.

Matrix factorisation gives each user a latent factor vector, and k-means clusters those into a few *audiences*. Each
audience ranks all SKUs by its own views, smoothed with global views, and a user gets the top-ranked SKUs they have
not viewed. No user is scored against every SKU, so the cost is linear in the number of views, and the top k is exact.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_millis
from tallyhouse.models.holdout import get_holdout_start_day
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.ordering import with_rank, with_row_number
from tallyhouse.sources.app_log import read_product_views
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import replace_table

RECOMMENDATIONS_PER_USER = 10
NUM_AUDIENCES = 12
# Most users have viewed only a handful of SKUs, which calls for few factors and strong regularisation.
_ALS_PARAMS = {
    "rank": 6,
    "regParam": 1.0,
    "alpha": 20.0,
    "maxIter": 8,
    "implicitPrefs": True,
    "seed": 0,
}
_VIEWS_PER_BLOCK = 100_000
# Added to an audience's view count to shrink small audiences towards global popularity.
_SHRINKAGE = 100
# An audience overfits the views it was clustered on, so global popularity is weighted more heavily.
_GLOBAL_AUDIENCE_WEIGHT = 2.0


def get_first_and_last_product_views(views: DataFrame) -> DataFrame:
    """Return the first (`ts`) and last (`last_ts`) view timestamps for each user and SKU."""
    return views.groupBy("uid", "sku_id").agg(
        F.min("ts").alias("ts"), F.max("ts").alias("last_ts")
    )


def assign_user_audiences(views: DataFrame) -> DataFrame:
    """Return each user's `audience` and `skus_seen` count, given distinct, materialized (`uid`, `sku_id`) pairs."""
    users = views.groupBy("uid").agg(F.expr("count(*) AS skus_seen"))
    n_views = views.count()
    if n_views == 0:
        return users.withColumn("audience", F.lit(0))
    # ALS needs 32-bit ids, and hash collisions at that size would merge unrelated users and SKUs.
    users = with_row_number(users, "user", ["uid"])
    skus = with_row_number(views.select("sku_id").distinct(), "item", ["sku_id"])
    ratings = salted_join(
        salted_join(views, users, "uid", "sku_id"),
        skus,
        "sku_id",
        "uid",
        sized_by=views,
    )
    ratings = materialize(
        ratings.select("user", "item", F.lit(1.0).alias("rating")), "ratings"
    )
    n_blocks = min(
        n_views // _VIEWS_PER_BLOCK + 1,
        views.sparkSession.sparkContext.defaultParallelism,
    )
    user_factors = (
        ALS(numUserBlocks=n_blocks, numItemBlocks=n_blocks, **_ALS_PARAMS)
        .fit(ratings)
        .userFactors
    )
    vectors = user_factors.select("id", array_to_vector("features").alias("taste"))
    unit_vectors = Normalizer(inputCol="taste", outputCol="features").transform(vectors)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans_model = KMeans(
        k=NUM_AUDIENCES, predictionCol="audience", maxIter=10, seed=0, solver="row"
    ).fit(unit_vectors)
    audiences = kmeans_model.transform(unit_vectors).select("id", "audience")
    return users.join(audiences, F.col("user") == F.col("id")).drop("user", "id")


def rank_skus_by_audience(views: DataFrame, users: DataFrame) -> DataFrame:
    """Return every SKU's `score` and rank (`place`) within each audience."""
    audience_views = dict(users.groupBy("audience").agg(F.sum("skus_seen")).collect())
    view_weights = F.lit(
        [
            1 / (audience_views.get(audience, 0) + _SHRINKAGE)
            for audience in range(NUM_AUDIENCES)
        ]
    )
    view_counts = (
        salted_join(views, users, "uid", spread_by="sku_id")
        .groupBy("audience", "sku_id")
        .count()
    )
    global_shares = (
        view_counts.groupBy("sku_id")
        .agg(F.expr(f"sum(count) / {sum(audience_views.values())} AS overall_share"))
        .withColumn("audience", F.explode(F.lit(list(range(NUM_AUDIENCES)))))
    )
    audience_share = F.coalesce(F.max("count"), F.lit(0)) * F.get(
        view_weights, "audience"
    )
    scores = (
        union_all([view_counts, global_shares])
        .groupBy("audience", "sku_id")
        .agg(
            (audience_share + _GLOBAL_AUDIENCE_WEIGHT * F.max("overall_share")).alias(
                "score"
            )
        )
    )
    return with_rank(
        materialize(scores, "audience-scores"),
        "place",
        ["audience"],
        score="score",
        tie="sku_id",
    )


def recommend(views: DataFrame, top_n: int = RECOMMENDATIONS_PER_USER) -> DataFrame:
    """Return each user's `top_n` unseen SKUs with `rank` and `score`.

    `views` must hold distinct, materialized (`uid`, `sku_id`) pairs.
    """
    users = materialize(assign_user_audiences(views), "audiences")
    join_key = F.expr(f"place * {NUM_AUDIENCES} + audience AS slot")
    # The top `skus_seen + top_n` ranks include at least `top_n` SKUs that the user has not viewed.
    candidates = users.selectExpr(
        "*", f"explode(sequence(1, skus_seen + {top_n})) AS place"
    ).select("uid", join_key)
    rankings = rank_skus_by_audience(views, users).select(join_key, "sku_id", "score")
    return (
        salted_join(candidates, rankings, "slot", spread_by="uid")
        .join(views, ["uid", "sku_id"], "left_anti")
        .select(
            "uid",
            F.row_number()
            .over(Window.partitionBy("uid").orderBy("slot"))
            .alias("rank"),
            "sku_id",
            "score",
        )
        .filter(f"rank <= {top_n}")
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ten unseen SKU recommendations per user, trained on the product views before the last three days."""
    views = materialize(
        get_first_and_last_product_views(read_product_views(spark, data_dir)),
        "discoveries",
    )
    train_views = views.filter(
        day_from_millis("ts") < get_holdout_start_day(views, day_from_millis("last_ts"))
    )
    return replace_table(
        recommend(train_views.select("uid", "sku_id")),
        output_dir,
        "ads_sku_recommendation",
    )

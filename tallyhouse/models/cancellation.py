"""Order cancellation prediction, using logistic regression on features known when the order is placed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_seconds, hour_from_seconds
from tallyhouse.functions.values import as_amount
from tallyhouse.models.holdout import get_holdout_start_day
from tallyhouse.sources.changes import deduplicate_inserts, read_source_tables
from tallyhouse.storage.scratch import resolve_folder, materialize
from tallyhouse.storage.tables import get_current_version, publish_version
from tallyhouse.trade.codes import ORDER_CANCELLED

FEATURES = ("log_amount", "has_coupon", "at_night")
_NIGHT_ENDS_AT_HOUR = 7
_REGULARISATION = 0.01
_MODEL_NAME = "order_cancel_classifier"


def build_order_features(headers: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return one row per order with its `day`, the `cancelled` label and the `FEATURES`.

    To avoid data leakage, a coupon only counts if it was committed by the time of the order.
    """
    cancellations = headers.filter(
        f"type = 'update' AND order_status = '{ORDER_CANCELLED}'"
    )
    coupons = coupons.filter("type = 'insert'")
    first_coupons = coupons.groupBy(F.expr("order_id AS id")).agg(
        F.expr("min(ts) AS coupon_ts")
    )
    return (
        deduplicate_inserts(headers)
        .join(
            cancellations.selectExpr("id", "true AS cancelled").distinct(), "id", "left"
        )
        .join(first_coupons, "id", "left")
        .select(
            F.expr("id AS order_id"),
            day_from_seconds("ts").alias("day"),
            F.expr("cancelled IS NOT NULL AS cancelled"),
            F.log1p(F.greatest(as_amount("total_amount"), F.lit(0))).alias(
                "log_amount"
            ),
            F.expr("coalesce(coupon_ts <= ts, false) AS has_coupon"),
            (hour_from_seconds("ts") < _NIGHT_ENDS_AT_HOUR).alias("at_night"),
        )
    )


def train(orders: DataFrame) -> PipelineModel:
    """Fit the model on historical orders. With no training data, the model predicts 0.5."""
    # One low-weight synthetic example per class keeps the fit well defined when the data has one class or is empty.
    prior = orders.sparkSession.range(2).selectExpr(
        "cast(id AS double) AS label", "1e-3 AS weight"
    )
    examples = orders.selectExpr(
        *FEATURES, "cast(cancelled AS double) AS label", "1D AS weight"
    )
    examples = (
        examples.unionByName(prior, allowMissingColumns=True).fillna(0.0).fillna(False)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, probabilityCol="chances", tol=1e-4
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    ).fit(examples)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    return model.transform(orders).select(
        "order_id", "cancelled", vector_to_array("chances")[1].alias("probability")
    )


def order_cancel_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all but the last three days of orders, save the model, then reload it to score the holdout days."""
    headers, coupons = read_source_tables(
        spark,
        data_dir,
        order_info=["order_status", "total_amount"],
        order_detail_coupon=["order_id"],
    )
    orders = materialize(build_order_features(headers, coupons), "order-features")
    is_holdout = F.col("day") >= get_holdout_start_day(orders, "day")
    model_dir = resolve_folder(spark, output_dir, _MODEL_NAME) / _MODEL_NAME
    with publish_version(model_dir) as staging_dir:
        train(orders.filter(~is_holdout)).save(staging_dir.path)
    return score(
        PipelineModel.load(get_current_version(model_dir).path),
        orders.filter(is_holdout),
    )

"""Identity stitching: group devices and accounts that are linked by logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.app_log import PLACEHOLDER_DEVICE, read_log
from tallyhouse.storage.scratch import materialize


def resolve_identity_groups(records: DataFrame) -> DataFrame:
    """Return one row per device with its group ID (the minimum device ID) and the group's device and user counts.

    The placeholder device is excluded because it would link unrelated users.
    """
    valid_records = records.filter(F.col("mid") != PLACEHOLDER_DEVICE)
    logins = materialize(valid_records.select("mid", "common.uid").distinct(), "logins")

    # Represent each user by their minimum device ID (the anchor), so the graph contains only devices.
    anchors = (
        logins.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.min("mid").alias("anchor"))
    )
    logins_with_anchor = salted_join(
        logins, anchors, "uid", spread_by="mid", how="left"
    )
    components = connected_components(
        logins_with_anchor.selectExpr("mid AS a", "anchor AS b")
    )

    devices = logins_with_anchor.groupBy("mid").agg(
        F.expr("count_if(mid = anchor) AS anchored_users")
    )
    devices_with_root = devices.join(
        components.withColumnRenamed("node", "mid"), "mid", "left"
    )
    members = materialize(
        devices_with_root.selectExpr(
            "mid", "coalesce(root, mid) AS group_id", "anchored_users"
        ),
        "identities",
    )
    group_sizes = members.groupBy("group_id").agg(
        F.expr("count(*) AS devices"), F.expr("sum(anchored_users) AS users")
    )
    return salted_join(members, group_sizes, "group_id", spread_by="mid").select(
        "mid", "group_id", "devices", "users"
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that are transitively connected by logins, to reconcile device and user counts."""
    return resolve_identity_groups(read_log(spark, data_dir, "common.uid"))

"""Test that query plans handle data skew and avoid unnecessary work."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.keyed import latest_by_key
from tallyhouse.trade.coupons import coupon_pay_strict
from tallyhouse.trade.merchandise import best_skus_per_category
from tallyhouse.traffic.quality import app_error_rates
from tallyhouse.traffic.sessions import sessionize

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that mimics large-scale planning, with no automatic broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def views(cluster) -> DataFrame:
    """Return page views three seconds apart, a third of them from one device."""
    return cluster.range(NUM_ROWS).selectExpr(
        "id AS msg_id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS mid",
        "id * 3000 AS ts",
        "struct(id) AS entry",
        "'home' AS page_id",
    )


def select_partner_columns(views_df: DataFrame) -> DataFrame:
    return views_df.selectExpr(
        "mid", "ts AS partner_ts", "msg_id AS partner_id", "page_id AS partner_page"
    )


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_sessionize_shuffles_unskewed_data_once(views, capsys):
    unskewed_df = views.filter("mid != 'hot'").withColumn(
        "is_entry", F.col("msg_id") % 7 == 0
    )
    sessions_df = (
        sessionize(unskewed_df)
        .groupBy("mid", "session_id")
        .agg(F.max("step"), F.max("next_page"))
    )
    assert capture_query_plan(sessions_df, capsys).count("hashpartitioning") == 1


def test_latest_by_key_partially_aggregates_before_shuffle(views, capsys):
    assert "partial_max_by" in capture_query_plan(
        latest_by_key(views, ["mid"], ["msg_id"]), capsys
    )


def test_latest_by_key_prunes_unused_map_column(cluster, tmp_path, capsys):
    versions_df = cluster.range(600).selectExpr(
        "id % 7 AS key", "id % 2 AS ts", "id", "map('id', id) AS fields"
    )
    versions_df.write.parquet(str(tmp_path / "versions"))
    latest_df = latest_by_key(
        cluster.read.parquet(str(tmp_path / "versions")), ["key"], ["ts"]
    )
    assert "fields" not in capture_query_plan(
        latest_df.selectExpr("count(*)", "sum(id)"), capsys
    )
    # Even when timestamps tie, all columns of a result row must come from the same version.
    assert latest_df.filter("ts = 1 AND fields['id'] = id").count() == 7


def test_ranking_applies_limit_before_shuffle(cluster, sample_dir, capsys):
    assert "3, Partial" in capture_query_plan(
        best_skus_per_category(cluster, sample_dir), capsys
    )


@pytest.mark.parametrize(("row_limit", "is_broadcast"), [(100, True), (99, False)])
def test_broadcasts_only_within_row_limit(cluster, capsys, row_limit, is_broadcast):
    joined_df = cluster.range(NUM_ROWS).join(
        broadcast_if_small(cluster.range(100), row_limit), "id"
    )
    assert (
        "BroadcastHashJoin" in capture_query_plan(joined_df, capsys)
    ) == is_broadcast


@pytest.mark.parametrize("report", [app_error_rates, coupon_pay_strict])
def test_parses_json_once_in_jvm_and_prunes_unused_fields(
    cluster, sample_dir, capsys, report
):
    plan = capture_query_plan(report(cluster, sample_dir), capsys)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "displays" not in plan and "arrived_at" not in plan

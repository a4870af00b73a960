"""Registry of batch reports by name. Reports read the landed history, so they can be rerun at any time."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cdc import audits as change_audits
from tallyhouse.customers import attribution, engagement
from tallyhouse.dimensions import code_names, derived, sync
from tallyhouse.models import automation, cancellation, recommendations, segments
from tallyhouse.plans import drills
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import replace_table
from tallyhouse.trade import backfill, carts, coupons, merchandise
from tallyhouse.trade import audits as trade_audits
from tallyhouse.traffic import channels, identity, quality, sessions, sketches, visits

# These reports take an output directory, write their own result table there and return it.
_REPORTS_WRITING_RESULT = (
    sync.dim_rebuild,
    derived.dim_user_history,
    derived.dim_sku_wide,
    backfill.trade_order_backfill,
    visits.new_visitor_backfill,
    channels.traffic_channel_daily,
    engagement.user_activity_daily,
    recommendations.sku_recommendations,
)
# These reports use the output directory for side outputs: empty tables, sketches or a model.
_REPORTS_WITH_SIDE_OUTPUT = (
    sync.dim_table_definitions,
    sketches.rolling_visitors_approx,
    cancellation.order_cancel_model,
)
_READ_ONLY_REPORTS = (
    change_audits.cdc_gap_audit,
    change_audits.cdc_field_profile,
    change_audits.cdc_delivery_lag,
    sync.dim_route_changes,
    sync.dim_stale_rows,
    code_names.dictionary_miss_audit,
    code_names.dictionary_lookup_as_of,
    trade_audits.join_retention_loss,
    trade_audits.order_amount_reconciliation,
    trade_audits.payment_reconciliation,
    backfill.order_lines_enriched,
    carts.cart_abandonment,
    coupons.coupon_pay_strict,
    coupons.coupon_usage_summary,
    merchandise.best_skus_per_category,
    merchandise.category_sales_rollup,
    merchandise.trademark_refund_rates,
    merchandise.skus_bought_together,
    quality.late_record_audit,
    quality.app_error_rates,
    sessions.traffic_sessions,
    sessions.page_transitions,
    sessions.display_click_through,
    sessions.sku_browse_rank,
    sketches.page_dwell_quantiles_approx,
    sketches.hot_keys_approx,
    identity.identity_stitching,
    engagement.conversion_funnel,
    engagement.user_retention,
    engagement.returning_users_daily,
    attribution.order_attribution,
    segments.buyer_segments,
    automation.automated_traffic_detection,
    drills.traffic_chain_restart,
    drills.trade_chain_restart,
    drills.dim_sync_restart,
    drills.backlog_catch_up,
    drills.trade_message_chain,
    drills.traffic_message_chain,
)

REPORTS = {
    report.__name__: report
    for report in _REPORTS_WRITING_RESULT
    + _REPORTS_WITH_SIDE_OUTPUT
    + _READ_ONLY_REPORTS
}


def run_report(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a report, write it under `output_dir` and return the stored table. Scratch data is cleaned up."""
    if name not in REPORTS:
        raise ValueError(
            f"unknown report {name}; choose from {', '.join(sorted(REPORTS))}"
        )
    report = REPORTS[name]
    with scratch_scope(spark):
        result = (
            report(spark, data_dir)
            if report in _READ_ONLY_REPORTS
            else report(spark, data_dir, output_dir)
        )
        return (
            result
            if report in _REPORTS_WRITING_RESULT
            else replace_table(result, output_dir, name)
        )

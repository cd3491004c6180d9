"""Registry of reports by name. A report takes a session and a source, and returns a DataFrame without publishing it."""

from tillroll.analytics import (
    abuse,
    brands,
    customers,
    estimates,
    ledgers,
    lifecycle,
    malls,
)
from tillroll.analytics import offers as offer_reports
from tillroll.features import (
    activity,
    devices,
    engagement,
    offers,
    preferences,
    retailers,
    scan_activity,
    scans,
    visits,
)
from tillroll.models import (
    anomalies,
    disputes,
    outlook,
    recommendations,
    scorecard,
    segments,
    traffic,
    uplift,
)
from tillroll.plans import history
from tillroll.quality import drift, referral_audit, source_audits, table_audits

FEATURE_REPORTS = (
    retailers.retailer_dimension,
    retailers.retailer_category_bridge,
    scans.kept_scans,
    scans.scan_calendar,
    visits.visit_day_gaps,
    visits.repeat_visitor_intervals,
    visits.accepted_scan_gaps,
    visits.shopping_regularity,
    preferences.ranked_preferences,
    scan_activity.scan_features,
    devices.device_features,
    offers.offer_unlocks,
    offers.coupon_features,
    offers.reward_features,
    engagement.game_features,
    engagement.contest_features,
    engagement.engagement_features,
    engagement.gem_features,
    engagement.referral_features,
    activity.customer_profiles,
    activity.activity_features,
    activity.point_in_time_features,
    history.activity_snapshot_diff,
    history.risk_flag_history,
)

AUDITS = (
    source_audits.scan_reconciliation,
    source_audits.orphan_keys,
    table_audits.profile_coverage,
    table_audits.feature_column_profile,
    referral_audit.referral_credit_audit,
)

ANALYSES = (
    customers.rfm_scores,
    customers.rolling_customer_activity,
    customers.category_wallet_share,
    customers.home_mall_loyalty,
    customers.activity_by_segment,
    lifecycle.signup_cohort_retention,
    lifecycle.monthly_customer_flow,
    lifecycle.overdue_customers,
    lifecycle.activation_funnel,
    lifecycle.uninstall_impact,
    malls.mall_category_rollup,
    malls.retailer_leaderboard,
    malls.category_transitions,
    brands.brand_affinity,
    brands.frequent_brand_sets,
    abuse.risky_customer_review,
    abuse.retailer_dispute_rates,
    abuse.duplicate_bill_claims,
    abuse.scan_velocity,
    abuse.bill_amount_outliers,
    abuse.linked_account_rings,
    offer_reports.offer_performance,
    offer_reports.expiring_offer_audience,
    offer_reports.open_offers_daily,
    offer_reports.redemption_scan_attribution,
    ledgers.ledger_daily_balances,
    ledgers.unspent_credit_ageing,
    ledgers.referral_trees,
)

ESTIMATES = (
    estimates.approx_mall_reach,
    estimates.approx_rolling_active,
    estimates.approx_mall_overlap,
    estimates.approx_bill_quantiles,
    estimates.approx_heavy_hitters,
    brands.lookalike_customers,
    malls.retailer_flow_rank,
)

MODELS = (
    segments.customer_segments,
    outlook.churn_scores,
    outlook.spend_forecast,
    disputes.dispute_outcome_scores,
    recommendations.brand_recommendations,
    traffic.mall_traffic_forecast,
    uplift.coupon_uplift,
    anomalies.behaviour_anomaly_scores,
    scorecard.prediction_scorecard,
)

MONITORS = (drift.feature_drift,)

REPORTS = {
    report.__name__: report
    for report in (*FEATURE_REPORTS, *AUDITS, *ANALYSES, *ESTIMATES, *MODELS, *MONITORS)
}

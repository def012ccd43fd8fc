"""Every job with DuckDB SQL of its own agrees with that SQL run over the same landed tables."""

import pytest

from riskfold.config import SENSITIVE
from riskfold.operators import duckdb_sql as sql
from riskfold.plans import jobs
from tests import compare

# (job, DuckDB SQL, number of leading key columns; 0 for one-row results)
CASES = [
    ("load_raw_customers", sql.LOAD_RAW_CUSTOMERS, 1),
    ("load_raw_orders", sql.LOAD_RAW_ORDERS, 1),
    ("ingest_summary", sql.INGEST_SUMMARY, 0),
    ("captured_transactions", sql.CAPTURED_TRANSACTIONS, 1),
    ("masked_customer_export", sql.MASKED_CUSTOMER_EXPORT, 1),
    ("mask_addresses", sql.MASK_ADDRESSES, 1),
    ("stg_customer_profiles", sql.STG_CUSTOMER_PROFILES, 1),
    ("stg_orders", sql.STG_ORDERS, 1),
    ("customer_metrics", sql.CUSTOMER_METRICS, 1),
    ("transaction_timeline", sql.TRANSACTION_TIMELINE, 1),
    ("transaction_pages", sql.TRANSACTION_PAGES, 2),
    ("daily_velocity", sql.DAILY_VELOCITY, 1),
    ("burst_pattern", sql.BURST_PATTERN, 1),
    ("impossible_travel", sql.IMPOSSIBLE_TRAVEL, 1),
    ("off_hours_activity", sql.OFF_HOURS_ACTIVITY, 1),
    ("rolling_velocity", sql.ROLLING_VELOCITY, 1),
    ("amount_spike", sql.AMOUNT_SPIKE, 1),
    ("new_customer_high_activity", sql.NEW_CUSTOMER_HIGH_ACTIVITY, 1),
    ("velocity_alerts", sql.VELOCITY_ALERTS, 1),
    ("fraud_rule_hits", sql.FRAUD_RULE_HITS, 2),
    ("score_customers", sql.SCORE_CUSTOMERS, 1),
    ("fraud_features", sql.FRAUD_FEATURES, 1),
    ("fraud_metrics", sql.FRAUD_METRICS, 0),
    ("customer_segmentation", sql.CUSTOMER_SEGMENTATION, 1),
    ("fraud_analytics", sql.FRAUD_ANALYTICS, 1),
    ("high_value_customers", sql.HIGH_VALUE_CUSTOMERS, 1),
    ("customers_by_segment", sql.CUSTOMERS_BY_SEGMENT, 1),
    ("revenue_by_tier", sql.REVENUE_BY_TIER, 1),
    ("top_customers", sql.TOP_CUSTOMERS, 1),
    ("activity_distribution", sql.ACTIVITY_DISTRIBUTION, 1),
    ("risk_level_distribution", sql.RISK_LEVEL_DISTRIBUTION, 1),
    ("top_risk_customers", sql.TOP_RISK_CUSTOMERS, 1),
    ("risk_factor_breakdown", sql.RISK_FACTOR_BREAKDOWN, 1),
    ("fraud_summary", sql.FRAUD_SUMMARY, 0),
    ("vip_analysis", sql.VIP_ANALYSIS, 2),
    ("revenue_at_risk", sql.REVENUE_AT_RISK, 1),
    ("segment_performance", sql.SEGMENT_PERFORMANCE, 2),
    ("customer_lifecycle", sql.CUSTOMER_LIFECYCLE, 1),
    ("revenue_by_segment_tier", sql.REVENUE_BY_SEGMENT_TIER, 2),
    ("retention_risk", sql.RETENTION_RISK, 2),
    ("segment_lifetime_value", sql.SEGMENT_LIFETIME_VALUE, 1),
    ("customers_by_retention", sql.CUSTOMERS_BY_RETENTION, 1),
    ("customer_completeness", sql.CUSTOMER_COMPLETENESS, 0),
    ("transaction_integrity", sql.TRANSACTION_INTEGRITY, 0),
    ("source_quality_checks", sql.SOURCE_QUALITY_CHECKS, 1),
    ("quality_gate", sql.QUALITY_GATE, 0),
    ("quality_recommendations", sql.QUALITY_RECOMMENDATIONS, 0),
    ("run_efficiency", sql.RUN_EFFICIENCY, 1),
    ("duplicate_payment_ids", sql.DUPLICATE_PAYMENT_IDS, 1),
    ("required_field_nulls", sql.REQUIRED_FIELD_NULLS, 2),
    ("orphan_carts", sql.ORPHAN_CARTS, 1),
    ("payments_without_cart", sql.PAYMENTS_WITHOUT_CART, 1),
    ("unexpected_status_values", sql.UNEXPECTED_STATUS_VALUES, 1),
    ("age_range_violations", sql.AGE_RANGE_VIOLATIONS, 1),
    ("negative_revenue_customers", sql.NEGATIVE_REVENUE_CUSTOMERS, 1),
    ("revenue_reconciliation", sql.REVENUE_RECONCILIATION, 1),
    ("payment_cart_reconciliation", sql.PAYMENT_CART_RECONCILIATION, 1),
    ("revenue_by_region_month", sql.REVENUE_BY_REGION_MONTH, 2),
    ("chargeback_rate_by_risk_level", sql.CHARGEBACK_RATE_BY_RISK_LEVEL, 1),
    ("shared_identity_clusters", sql.SHARED_IDENTITY_CLUSTERS, 1),
]

_S = dict(medium=str(SENSITIVE.medium), high=str(SENSITIVE.high), critical=str(SENSITIVE.critical))

# Under the sensitive thresholds the high-risk branches hold rows.
SENSITIVE_CASES = [
    ("fraud_alerts", sql.fraud_alerts_sql(**_S), 1),
    ("action_queue", sql.action_queue_sql(**_S), 1),
    ("high_risk_customers", sql.high_risk_customers_sql(**_S), 1),
    ("score_customers", sql._scored_sql("SELECT * FROM scores", **_S), 1),
]


def _check(spark, folder, job, duck_sql, key_len, **kw):
    df = getattr(jobs, job)(spark, folder, **kw)
    cols = df.columns
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(compare.duck(folder), duck_sql, cols)
    if key_len == 0:
        assert len(got) == len(want) == 1
        assert all(compare._close(a, b) for a, b in zip(got[0], want[0])), (got, want)
    else:
        assert compare.diff(got, want, key_len) == []
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,duck_sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, job, duck_sql, key_len):
    _check(spark, f"{data_root}/{folder}", job, duck_sql, key_len)


@pytest.mark.parametrize("job,duck_sql,key_len", SENSITIVE_CASES, ids=[c[0] for c in SENSITIVE_CASES])
def test_sensitive_thresholds_match_duckdb_sql(spark, data_root, job, duck_sql, key_len):
    got = _check(spark, f"{data_root}/sf0.01", job, duck_sql, key_len, cfg=SENSITIVE)
    assert got, "the sensitive thresholds should rate some customers high or critical"

"""Marts and dashboard reports on made-up customers with hand-worked results."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from riskfold.operators import customer360, marts, reports

AT = datetime(2026, 7, 1)
METRICS = (
    "customer_id bigint, full_name string, email string, age int, country string, total_orders bigint, total_spent decimal(20,2), "
    "avg_order_value decimal(14,6), product_diversity_score double, customer_segment string, customer_activity_score double, profile_completeness double"
)
SCORES = (
    "customer_id bigint, composite_risk_score decimal(3,2), risk_level string, velocity_risk decimal(3,2), geographic_risk decimal(3,2), "
    "behavioral_risk decimal(3,2), profile_risk decimal(3,2), amount_risk decimal(3,2), temporal_risk decimal(3,2), analyzed_at timestamp_ntz"
)
# customer, orders, spend, segment, activity; then score, level and the six dimensions.
PEOPLE = [
    (1, 12, "10000.00", "premium", 75.0, "0.95", "critical", ("0.80", "1.00", "0", "0", "0", "0")),
    (2, 2, "5000.00", "regular", 50.0, "0.90", "critical", ("0.70", "0.71", "0", "0", "0", "0")),
    (3, 1, "2000.00", "new", 25.0, "0.85", "high", ("0", "0", "0.75", "0", "0.90", "0")),
    (4, 3, "2000.01", "regular", 24.9, "0.80", "high", ("0", "0", "0", "0", "0.90", "0")),
    (5, 9, "1999.99", "regular", 10.0, "0.60", "medium", ("0", "0", "0", "0.90", "0", "0.80")),
    (6, 0, "0.00", "new", 0.0, None, None, None),
    (7, 3, "4999.99", "regular", 10.0, "0.10", "low", ("0", "0", "0", "0", "0", "0.10")),
]


@pytest.fixture(scope="module")
def tables(spark):
    metrics = [(c, f"N{c}", f"{c}@x.test", 40, "US", n, D(s), D(1), 0.5, seg, act, 1.0) for c, n, s, seg, act, *_ in PEOPLE]
    scores = [(c, D(score), level, *map(D, dims), AT) for c, *_, score, level, dims in PEOPLE if score]
    return spark.createDataFrame(metrics, METRICS), spark.createDataFrame(scores, SCORES)


@pytest.fixture(scope="module")
def segments(tables):
    return marts.customer_segments(*tables).cache()


@pytest.fixture(scope="module")
def fraud(tables):
    return marts.fraud_analytics(*tables).cache()


@pytest.fixture(scope="module")
def valued(tables):
    return marts.high_value_customers(*tables).cache()


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_segmentation(tables):
    found = rows(marts.customer_segmentation(*tables).orderBy("customer_id"), "value_tier", "risk_level", "fraud_risk_score", "is_high_value", "is_frequent_buyer", "is_high_risk", "frequency_score", "monetary_score")
    assert found == [
        ("VIP", "critical", D("0.95"), 1, 1, 1, 1, 1),
        ("High Value", "critical", D("0.90"), 0, 0, 1, 3, 1),
        ("Medium Value", "high", D("0.85"), 0, 0, 1, 4, 3),
        ("Medium Value", "high", D("0.80"), 0, 0, 1, 2, 2),
        ("Medium Value", "medium", D("0.60"), 0, 0, 0, 1, 4),
        ("Standard", "low", D("0.00"), 0, 0, 0, 5, 5),
        ("Medium Value", "low", D("0.10"), 0, 0, 0, 2, 2),
    ]


def test_actions_priorities_and_factors(fraud):
    assert rows(fraud.orderBy("customer_id"), "customer_id", "action_required", "investigation_priority", "primary_risk_factor") == [
        (1, "BLOCK_IMMEDIATELY", 1, "Velocity"),
        (2, "BLOCK_IMMEDIATELY", 2, "Geographic"),
        (3, "MANUAL_REVIEW", 4, "Behavioral"),
        (4, "MANUAL_REVIEW", 3, "Amount"),
        (5, "ENHANCED_MONITORING", 5, "Multiple Factors"),
        (7, "STANDARD", 5, "Multiple Factors"),
    ]


def test_tiers_and_retention(valued):
    assert rows(valued.orderBy("customer_id"), "customer_id", "customer_tier", "retention_status") == [
        (1, "Tier 1 - VIP", "High Fraud Risk"),
        (2, "Tier 2 - Premium", "High Fraud Risk"),
        (3, "Tier 3 - Gold", "High Fraud Risk"),
        (4, "Tier 3 - Gold", "High Fraud Risk"),
        (7, "Tier 3 - Gold", "Stable"),
    ]


def test_retention_by_orders(spark, tables):
    metrics, scores = tables
    found = marts.high_value_customers(metrics, scores.limit(0)).orderBy("customer_id")
    assert rows(found, "retention_status") == [(s,) for s in ("Stable", "Low Engagement", "New Customer - Retention Risk", "Stable", "Stable")]
    assert rows(reports.customers_by_retention(found, "Low Engagement")) == [(2, "N2", D("5000.00"), "Low Engagement")]
    assert rows(reports.revenue_at_risk(found)) == [("Low Engagement", 1, D("5000.00")), ("New Customer - Retention Risk", 1, D("2000.00"))]


def test_segment_reports(segments):
    assert rows(reports.customers_by_segment(segments)) == [("regular", 4), ("new", 2), ("premium", 1)]
    assert rows(reports.revenue_by_tier(segments)) == [("Medium Value", D("10999.99"), 4), ("VIP", D("10000.00"), 1), ("High Value", D("5000.00"), 1), ("Standard", D("0.00"), 1)]
    assert rows(reports.top_customers(segments, 2)) == [(1, 1, "N1", "premium", D("10000.00"), 12), (2, 2, "N2", "regular", D("5000.00"), 2)]
    assert rows(reports.activity_distribution(segments)) == [("Low Activity", 4), ("Active", 1), ("Moderate", 1), ("Very Active", 1)]
    assert rows(reports.customer_lifecycle(segments)) == [
        ("1 - New", 1, D("2000.00")), ("10+ - Loyal", 2, D("10000.00")), ("2-3 - Growing", 3, D("12000.00")), ("4-9 - Active", 1, D("1999.99")),
    ]
    assert rows(reports.segment_performance(segments))[:2] == [("premium", "VIP", 1, D("10000.00"), 75.0), ("regular", "Medium Value", 3, D("8999.99"), 15.0)]
    assert rows(reports.revenue_by_segment_tier(segments))[1] == ("regular", "Medium Value", 3, D("8999.99"), D("2999.996667"))
    assert rows(reports.segment_lifetime_value(segments)) == [("new", 2, D("1000.000000")), ("premium", 1, D("10000.000000")), ("regular", 4, D("3499.997500"))]


def test_risk_reports(tables, segments, fraud):
    scores = tables[1]
    assert rows(reports.risk_level_distribution(scores)) == [("critical", 2, D("0.925")), ("high", 2, D("0.825")), ("medium", 1, D("0.600")), ("low", 1, D("0.100"))]
    assert rows(reports.top_risk_customers(fraud, segments, 2)) == [
        (1, 1, "N1", "critical", D("0.950"), "BLOCK_IMMEDIATELY", D("10000.00")), (2, 2, "N2", "critical", D("0.900"), "BLOCK_IMMEDIATELY", D("5000.00")),
    ]
    assert rows(reports.risk_factor_breakdown(scores)) == [
        ("Amount", D("0.300")), ("Geographic", D("0.285")), ("Velocity", D("0.250")), ("Profile", D("0.150")), ("Temporal", D("0.150")), ("Behavioral", D("0.125")),
    ]
    assert rows(reports.fraud_summary(scores)) == [(6, 4, D("66.7"), D("0.700"))]
    assert [r[1] for r in rows(reports.action_queue(fraud))] == [1, 2, 4, 3]
    assert [r[0] for r in rows(reports.high_risk_customers(fraud))] == [1, 2, 3, 4]


def test_value_reports(valued):
    gold = ("Tier 3 - Gold", "High Fraud Risk", 2, D("4000.01"))
    assert rows(reports.vip_analysis(valued)) == [
        ("Tier 1 - VIP", "High Fraud Risk", 1, D("10000.00")), ("Tier 2 - Premium", "High Fraud Risk", 1, D("5000.00")), ("Tier 3 - Gold", "Stable", 1, D("4999.99")), gold,
    ]
    assert rows(reports.retention_risk(valued))[-1] == (gold[1], gold[0], *gold[2:])
    assert rows(reports.revenue_at_risk(valued)) == [("High Fraud Risk", 4, D("19000.01"))]


def test_customer_metrics(spark):
    """Segments from their thresholds on, the diversity of products, and activity up to 100."""
    people = [(i, "A B", "a@x.test", None, "", "", 30) for i in range(6)]
    profiles = spark.createDataFrame(people, "customer_id bigint, full_name string, email string, phone string, city string, country string, age int")
    bought = {0: (5, "400.00"), 1: (5, "399.99"), 2: (2, "250.00"), 3: (1, "9000.00"), 4: (25, "1.00")}
    lines = [(c, c * 100 + i, 7 + i % 2, "toys", 2, D(price)) for c, (n, price) in bought.items() for i in range(n)]
    orders = spark.createDataFrame(lines, "customer_id bigint, cart_id bigint, product_id bigint, product_category string, quantity int, line_total decimal(10,2)")
    found = customer360.customer_metrics(profiles, orders).orderBy("customer_id")
    assert rows(found, "customer_segment", "total_orders", "total_spent", "total_products", "total_quantity", "product_diversity_score", "customer_activity_score") == [
        ("premium", 5, D("2000.00"), 2, 10, 0.5, 40.0),
        ("regular", 5, D("1999.95"), 2, 10, 0.5, 39.9995),
        ("regular", 2, D("500.00"), 2, 4, 0.5, 13.0),
        ("new", 1, D("9000.00"), 1, 2, 1.0, 94.0),
        ("new", 25, D("25.00"), 2, 50, 0.5, 100.0),
        ("new", 0, D("0.00"), 0, 0, 0.0, 0.0),
    ]
    assert {r.profile_completeness for r in found.collect()} == {0.4}

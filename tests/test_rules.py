"""Fraud rules, scores, alerts and metrics on made-up customers with hand-worked results, on both sides of each threshold."""

import json
from datetime import datetime
from decimal import Decimal as D

import pytest

from riskfold.config import DEFAULT, SENSITIVE
from riskfold.operators import scoring

SIGNALS = (
    "customer_id bigint, full_name string, email string, age int, country string, total_orders bigint, total_spent decimal(20,2), "
    "avg_order_value decimal(14,6), product_diversity_score double, customer_segment string, profile_completeness double, "
    "customer_activity_score double, max_daily bigint, avg_daily double, burst boolean, impossible_travel boolean, txns bigint, off_hours boolean"
)
# A customer for whom no rule fires.
CALM = dict(
    full_name="Ann Lee", email="ann@shop.test", age=30, country="Canada", total_orders=3, total_spent=D("150.50"), avg_order_value=D("50"),
    product_diversity_score=0.5, customer_segment="new", profile_completeness=1.0, customer_activity_score=10.0,
    max_daily=1, avg_daily=1.0, burst=False, impossible_travel=False, txns=3, off_hours=False,
)
# What changes, and the rules that then fire.
CASES = [
    ({}, []),
    ({"max_daily": 4}, []),
    ({"max_daily": 5}, [1]),
    ({"total_orders": 9, "burst": True}, []),
    ({"total_orders": 10, "burst": True}, [2]),
    ({"total_orders": 10}, []),
    ({"country": "UNITED kingdom"}, []),
    ({"country": "France"}, [3]),
    ({"country": None}, [3]),
    ({"impossible_travel": True}, [4]),
    ({"total_spent": D("2000.00")}, [10]),
    ({"total_spent": D("2000.01")}, [5]),
    ({"total_spent": D("2000.01"), "customer_segment": "regular"}, []),
    ({"product_diversity_score": 0.9, "total_orders": 5}, []),
    ({"product_diversity_score": 0.91, "total_orders": 5}, [6]),
    ({"product_diversity_score": 0.91, "total_orders": 4}, []),
    ({"profile_completeness": 0.5}, []),
    ({"profile_completeness": 0.4}, [7]),
    ({"email": "x@tempmail.test"}, [8]),
    ({"email": "x@disposable.test"}, [8]),
    ({"email": None}, []),
    ({"avg_order_value": D("1000")}, []),
    ({"avg_order_value": D("1000.000001")}, [9]),
    ({"total_spent": D("0")}, []),
    ({"total_spent": D("300.00")}, [10]),
    ({"total_spent": D("300.01")}, []),
    ({"off_hours": True}, [11]),
    ({"off_hours": True, "txns": 0}, []),
]


def scored(spark, changes, cfg=DEFAULT):
    names = [c.split()[0] for c in SIGNALS.split(", ")]
    rows = [tuple((CALM | {"customer_id": i} | c)[n] for n in names) for i, c in enumerate(changes)]
    return scoring.score_signals(spark.createDataFrame(rows, SIGNALS), cfg)


def test_each_rule_fires_from_its_threshold_on(spark):
    hits = scoring.fraud_rule_hits(scored(spark, [c for c, _ in CASES])).collect()
    found = [[h.rule_number for h in hits if h.customer_id == i] for i in range(len(CASES))]
    assert found == [rules for _, rules in CASES]


def test_points_weights_and_features(spark):
    changes = [
        {"max_daily": 5, "burst": True, "total_orders": 10},  # velocity 0.6 + 0.4
        {"country": "France", "impossible_travel": True},  # geographic 0.3 + 0.7
        {"customer_segment": "new", "total_spent": D("2000.01"), "product_diversity_score": 0.95, "total_orders": 5},  # behavioural 0.5 + 0.3
        {"off_hours": True, "customer_segment": "premium", "country": "United Kingdom", "age": None},  # temporal 0.3
    ]
    df = scored(spark, changes)
    rows = df.orderBy("customer_id").collect()
    dimensions = [[getattr(r, f"{d}_risk") for d in scoring.DIMENSIONS] for r in rows]
    assert dimensions == [[D(1), 0, 0, 0, 0, 0], [0, D(1), 0, 0, 0, 0], [0, 0, D("0.80"), 0, 0, 0], [0, 0, 0, 0, 0, D("0.30")]]
    # 0.25 x 1, 0.20 x 1, 0.20 x 0.8, 0.10 x 0.3
    assert [r.composite_risk_score for r in rows] == [D("0.25"), D("0.20"), D("0.16"), D("0.03")]
    assert [round(r.confidence, 4) for r in rows] == [0.6125, 0.59, 0.572, 0.5135]
    features = {r.customer_id: r for r in scoring.fraud_features(df).collect()}
    assert (features[3].age, features[3].is_international, features[3].is_premium_customer, features[3].has_risk_indicators) == (0.0, 1.0, 1.0, 1.0)
    assert (features[0].max_daily_transactions, features[0].is_international, features[0].risk_velocity_risk) == (5.0, 0.0, 1.0)
    stored = {r.customer_id: r for r in scoring.fraud_scores_table(df).collect()}
    assert [i["indicator_type"] for i in json.loads(stored[0].fraud_indicators_json)] == ["HIGH_VELOCITY", "BURST_PATTERN"]
    assert json.loads(stored[0].ml_features_json)["total_orders"] == 10.0


@pytest.fixture(scope="module")
def suspects(spark):
    """Composite scores 0.25, 0.45 and 0.61 under the sensitive thresholds: medium, high and critical."""
    fast = {"max_daily": 5, "burst": True, "total_orders": 10}
    far = fast | {"country": "France", "impossible_travel": True}
    return scored(spark, [{}, fast, far, far | {"total_spent": D("2000.01"), "product_diversity_score": 0.95}], SENSITIVE)


def test_levels_and_alerts(suspects):
    scores = scoring.score_customers(suspects, SENSITIVE).orderBy("customer_id").collect()
    assert [(r.composite_risk_score, r.risk_level) for r in scores] == [(0, "low"), (D("0.25"), "medium"), (D("0.45"), "high"), (D("0.61"), "critical")]
    alerts = {r.customer_id: r for r in scoring.fraud_alerts(suspects, SENSITIVE).collect()}
    assert {c: (a.recommended_action, a.investigation_priority) for c, a in alerts.items()} == {
        2: ("PRIORITY_REVIEW", "P2_HIGH"),
        3: ("IMMEDIATE_INVESTIGATION_REQUIRED", "P1_URGENT"),
    }
    assert alerts[3].primary_indicators == ["HIGH_VELOCITY", "BURST_PATTERN", "INTERNATIONAL_PROFILE"]
    seconds = int((SENSITIVE.as_of - datetime(1970, 1, 1)).total_seconds())
    assert (alerts[2].alert_id, alerts[2].customer_name, alerts[2].alert_timestamp) == (f"FRAUD_2_{seconds}", "Ann Lee", SENSITIVE.as_of)


def test_metrics_of_a_run(suspects):
    row = scoring.fraud_metrics(suspects).first()
    assert (row.total_customers, row.low_count, row.medium_count, row.high_count, row.critical_count) == (4, 1, 1, 1, 1)
    assert (row.low_pct, row.high_risk_customers, row.fraud_detection_rate) == (25.0, 2, 50.0)
    assert round(row.avg_risk_score, 6) == 0.3275
    assert set(scoring.fraud_metrics(suspects.limit(0)).first()) == {0}

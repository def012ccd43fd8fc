"""Profile versions, cohorts, run summaries and back-tests on small made-up rows with hand-worked results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from riskfold.operators import ingest, monitoring, patterns, reports
from riskfold.plans import jobs
from riskfold.schemas import CHARGEBACKS, SHOP_USERS, TASK_RUNS

T0 = datetime(2026, 1, 31, 23, 0)
TX = "payment_id bigint, customer_id bigint, ts timestamp_ntz, amount decimal(20,2), lat double, lon double"


def test_profile_versions(spark):
    def landed(day, email):
        return (1, "Ann", "Lee", email, None, None, 30, "f", "U", None, None, None, T0 + timedelta(days=day))

    rows = [landed(0, "a@x.test"), landed(0, "a@x.test"), landed(1, "a@x.test"), landed(2, "b@x.test"), landed(5, "a@x.test")]
    got = ingest.customer_history(spark.createDataFrame(rows, SHOP_USERS)).orderBy("version").collect()
    assert [(r.version, r.email, (r.valid_from - T0).days, r.valid_to and (r.valid_to - T0).days) for r in got] == [
        (1, "a@x.test", 0, 2), (2, "b@x.test", 2, 5), (3, "a@x.test", 5, None),
    ]


def test_cohorts(spark):
    rows = [(1, 1, T0, Decimal(5), None, None), (2, 2, T0, None, None, None), (3, 1, T0 + timedelta(hours=2), Decimal(7), None, None),
            (4, 1, T0 + timedelta(hours=3), Decimal(1), None, None), (5, 3, T0 + timedelta(days=40), Decimal(2), None, None)]
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers, r.retention, r.revenue)
           for r in reports.cohort_retention(spark.createDataFrame(rows, TX)).collect()}
    assert got == {
        (date(2026, 1, 1), 0): (2, 2, 1.0, Decimal(5)),
        (date(2026, 1, 1), 1): (2, 1, 0.5, Decimal(8)),
        (date(2026, 3, 1), 0): (1, 1, 1.0, Decimal(2)),
    }


def test_velocity_profile_has_no_nulls(spark):
    rows = [(i, 1, T0 + timedelta(minutes=20 * i), None, None, None) for i in range(5)] + [(9, 2, T0, Decimal(1), 1.0, 1.0)]
    got = {r.customer_id: tuple(r)[1:] for r in patterns.customer_velocity_profile(spark.createDataFrame(rows, TX)).collect()}
    assert got == {1: (5, True, 3, True, 0, False, 0, False), 2: (1, False, 1, False, 0, False, 0, False)}


def test_run_summary_takes_the_last_attempt(spark):
    rows = [(1, 7, "daily", "load", 1, T0, 2.0, 10, "failed"), (2, 7, "daily", "load", 2, T0 + timedelta(hours=1), None, None, "success"),
            (3, 7, "daily", "score", 1, T0 + timedelta(hours=2), None, 5, "success")]
    got = {r.task_id: tuple(r)[2:] for r in monitoring.daily_run_summary(spark.createDataFrame(rows, TASK_RUNS)).collect()}
    assert got == {"load": (T0, 2, 2.0, None, "success"), "score": (T0, 1, None, 5, "success")}


def test_backtest_counts_later_fraud_only(spark):
    scores = spark.createDataFrame([(1, Decimal("0.50")), (2, Decimal("0.20")), (3, Decimal("0.20"))], "customer_id bigint, composite_risk_score decimal(3,2)")
    tx = spark.createDataFrame([(i, i, T0, Decimal(5), None, None) for i in (1, 2, 3)], TX)
    disputes = [(1, 1, T0, " FRAUD", Decimal(5)), (2, 2, T0 - timedelta(days=1), "fraud", Decimal(5)), (3, 3, T0, "other", Decimal(5))]
    got = reports.risk_threshold_backtest(scores, tx, spark.createDataFrame(disputes, CHARGEBACKS), str(T0)).collect()
    assert sorted(map(tuple, got)) == [(Decimal("0.20"), 3, 1, 1 / 3, 1.0), (Decimal("0.50"), 1, 1, 1.0, 1.0)]


def test_sensitive_hits_carry_scores(spark, data_root):
    folder = f"{data_root}/sf0.001"
    hits = jobs.fraud_rule_hits_sensitive(spark, folder)
    assert hits.count() == jobs.fraud_rule_hits(spark, folder).count()
    assert hits.where("risk_level in ('high', 'critical')").count() > 0
    assert jobs.risk_threshold_backtest(spark, folder).count() > 0

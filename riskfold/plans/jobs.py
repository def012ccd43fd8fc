"""Jobs over a folder of landed source tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each builds
its plan from the landed tables through :class:`RiskTables`, so a job
reads only the sources and columns its result needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.config import DEFAULT, SENSITIVE, RiskConfig
from riskfold.operators import (
    approx,
    checks,
    identity,
    ingest,
    masking,
    model,
    monitoring,
    patterns,
    quality,
    reconciliation,
    reports,
    scoring,
)
from riskfold.plans.tables import RiskTables
from riskfold.session import new_location
from riskfold.sources.tables import Sources, read_table, write_table


def _t(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> RiskTables:
    return RiskTables(spark, source_dir, cfg)


# Ingest and masking

def load_raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).raw_customers


def load_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).raw_orders


def ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return ingest.ingest_summary(t.src.shop_users, t.src.carts, t.raw_customers, t.raw_orders)


def captured_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).transactions


def masked_customer_export(spark: SparkSession, source_dir: str, salt: str = "default_salt") -> DataFrame:
    return masking.masked_customer_export(_t(spark, source_dir).raw_customers, salt)


def mask_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return masking.mask_addresses(_t(spark, source_dir).raw_customers)


# Staging and Customer 360

def stg_customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).profiles


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).stg_orders


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).metrics


# Transaction signals

def transaction_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return patterns.transaction_timeline(t.metrics, t.transactions)


def transaction_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.transaction_pages(_t(spark, source_dir).transactions)


def daily_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).daily_velocity


def burst_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).burst


def impossible_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).travel


def off_hours_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).off_hours


def rolling_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.rolling_velocity(_t(spark, source_dir).transactions)


def amount_spike(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.amount_spike(_t(spark, source_dir).transactions)


def new_customer_high_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.new_customer_high_activity(_t(spark, source_dir).transactions)


def velocity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.velocity_alerts(_t(spark, source_dir).transactions)


# Scoring

def fraud_rule_hits(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return scoring.fraud_rule_hits(_t(spark, source_dir, cfg).scored)


def score_customers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _t(spark, source_dir, cfg).scores


def fraud_features(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return scoring.fraud_features(_t(spark, source_dir, cfg).scored)


def fraud_alerts(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return scoring.fraud_alerts(_t(spark, source_dir, cfg).scored, cfg)


def fraud_metrics(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return scoring.fraud_metrics(_t(spark, source_dir, cfg).scores)


# Marts

def customer_segmentation(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _t(spark, source_dir, cfg).segmentation


def fraud_analytics(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _t(spark, source_dir, cfg).fraud_analytics


def high_value_customers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _t(spark, source_dir, cfg).high_value


# Reports

def customers_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customers_by_segment(_t(spark, source_dir).segments)


def revenue_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_tier(_t(spark, source_dir).segments)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(_t(spark, source_dir).segments)


def activity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.activity_distribution(_t(spark, source_dir).segments)


def risk_level_distribution(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.risk_level_distribution(_t(spark, source_dir, cfg).scores)


def top_risk_customers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    t = _t(spark, source_dir, cfg)
    return reports.top_risk_customers(t.fraud_analytics, t.segments)


def risk_factor_breakdown(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.risk_factor_breakdown(_t(spark, source_dir, cfg).scores)


def fraud_summary(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.fraud_summary(_t(spark, source_dir, cfg).scores)


def vip_analysis(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.vip_analysis(_t(spark, source_dir, cfg).high_value)


def revenue_at_risk(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.revenue_at_risk(_t(spark, source_dir, cfg).high_value)


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_performance(_t(spark, source_dir).segments)


def customer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifecycle(_t(spark, source_dir).segments)


def action_queue(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.action_queue(_t(spark, source_dir, cfg).fraud_analytics)


def revenue_by_segment_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_segment_tier(_t(spark, source_dir).segments)


def retention_risk(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.retention_risk(_t(spark, source_dir, cfg).high_value)


def high_risk_customers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return reports.high_risk_customers(_t(spark, source_dir, cfg).fraud_analytics)


def segment_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_lifetime_value(_t(spark, source_dir).segments)


def customers_by_retention(
    spark: SparkSession, source_dir: str, status: str = "At Risk Customer", cfg: RiskConfig = DEFAULT
) -> DataFrame:
    return reports.customers_by_retention(_t(spark, source_dir, cfg).high_value, status)


def revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region_month(_t(spark, source_dir).raw_orders)


def chargeback_rate_by_risk_level(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    t = _t(spark, source_dir, cfg)
    return reports.chargeback_rate_by_risk_level(t.scores, t.transactions, t.src.chargebacks)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reconciliation.revenue_reconciliation(t.stg_orders, t.metrics, t.segments)


def payment_cart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reconciliation.payment_cart_reconciliation(t.transactions, t.raw_orders)


def approx_spend_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_spend_percentiles(_t(spark, source_dir).metrics)


def approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_active_customers(_t(spark, source_dir).transactions)


# Data quality

def customer_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_completeness(_t(spark, source_dir).raw_customers)


def transaction_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.transaction_integrity(_t(spark, source_dir).raw_orders)


def source_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.source_quality_checks(
        quality.customer_completeness(t.raw_customers), quality.transaction_integrity(t.raw_orders)
    )


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_gate(source_quality_checks(spark, source_dir))


def quality_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    checks_df = source_quality_checks(spark, source_dir)
    return quality.quality_recommendations(quality.quality_gate(checks_df), checks_df)


def duplicate_payment_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(Sources(spark, source_dir).payments, "payment_id")


def required_field_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return (
        checks.null_counts(s.shop_users, "shop_users", ["id", "email"])
        .unionByName(checks.null_counts(s.carts, "carts", ["id", "userId"]))
        .unionByName(checks.null_counts(s.payments, "payments", ["payment_id", "customer_id", "ts", "amount"]))
    )


def orphan_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    # Counted before the join, so a buyer with very many carts is one row there.
    buyers = s.carts.groupBy(F.col("userId").alias("user_id")).agg(F.count("*").alias("carts"))
    return checks.check_relationships(buyers, "user_id", s.shop_users, "id")


def payments_without_cart(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    orphans = checks.check_relationships(s.payments.select("cart_id", "payment_id"), "cart_id", s.carts, "id")
    return orphans.groupBy("cart_id").agg(F.count_distinct("payment_id").alias("payments"))


def unexpected_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_accepted_values(
        Sources(spark, source_dir).payments, "status", ("captured", "declined", "refunded")
    )


def age_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_accepted_range(_t(spark, source_dir).metrics, "age", 18, 120).select("customer_id", "age")


def negative_revenue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    seg = _t(spark, source_dir).segments
    return checks.check_expression(seg, F.col("total_spent") < 0).select("customer_id", "full_name", "total_spent")


def run_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.run_efficiency(Sources(spark, source_dir).task_runs)


def shared_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.shared_identity_clusters(Sources(spark, source_dir).shop_users)


def fraud_model_training(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains the fraud classifier, saves it with its feature list and scores every customer."""
    t = _t(spark, source_dir)
    # Labels, training and the final scores all read the features: customers are scored once.
    path = new_location(spark, "features")
    write_table(scoring.fraud_features(t.scored), path)
    features = read_table(spark, path)
    labels = model.fraud_labels(features, t.transactions, t.src.chargebacks)
    trained = model.train_fraud_model(features, labels)
    model.save_model(trained, spark, model_path or new_location(spark, "models"))
    return model.fraud_probabilities(trained, features)


# History and follow-up

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.customer_history(Sources(spark, source_dir).shop_users)


def daily_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.daily_run_summary(Sources(spark, source_dir).task_runs)


def customer_velocity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return patterns.customer_velocity_profile(_t(spark, source_dir).transactions)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_retention(_t(spark, source_dir).transactions)


def fraud_rule_hits_sensitive(spark: SparkSession, source_dir: str, cfg: RiskConfig = SENSITIVE) -> DataFrame:
    """Every fired rule with its customer's scores, under thresholds at which high levels occur."""
    t = _t(spark, source_dir, cfg)
    hits = scoring.fraud_rule_hits(t.scored).select("customer_id", "rule_number", "indicator_type", "severity")
    dimensions = [f"{d}_risk" for d in ("velocity", "geographic", "behavioral", "profile", "amount", "temporal")]
    return hits.join(t.scores.select("customer_id", "composite_risk_score", "risk_level", *dimensions), "customer_id")


def risk_threshold_backtest(spark: SparkSession, source_dir: str, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Score customers from what had landed before ``cutoff`` and compare with the chargebacks since."""
    now = _t(spark, source_dir)
    return reports.risk_threshold_backtest(RiskTables(spark, source_dir, before=cutoff).scores, now.transactions, now.src.chargebacks, cutoff)

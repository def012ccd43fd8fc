"""Fraud scoring: eleven rules on six dimensions, a weighted composite, levels and alerts.

Rules are data.  Each names its dimension, points, severity and confidence,
so the dimension scores, the indicator records and the feature flags all
come from the one list below.  Every rule is a column expression over a
per-customer signal table, so scoring is a projection after a few joins on
``customer_id``; no row goes through Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.config import DEFAULT, RiskConfig
from riskfold.functions.timecols import epoch_seconds, ntz_literal
from riskfold.operators import patterns

DIMENSIONS = ("velocity", "geographic", "behavioral", "profile", "amount", "temporal")


@dataclass(frozen=True)
class Rule:
    number: int
    indicator: str
    dimension: str
    points: Decimal
    severity: str
    confidence: float
    factors: tuple[str, ...]


# The eleven fraud rules in emission order, with the points each adds to its dimension.
RULES = (
    Rule(1, "HIGH_VELOCITY", "velocity", Decimal("0.6"), "high", 0.8, ("unusual_transaction_frequency",)),
    Rule(2, "BURST_PATTERN", "velocity", Decimal("0.4"), "medium", 0.7, ("transaction_clustering",)),
    Rule(3, "INTERNATIONAL_PROFILE", "geographic", Decimal("0.3"), "low", 0.6, ("geographic_location",)),
    Rule(4, "IMPOSSIBLE_TRAVEL", "geographic", Decimal("0.7"), "high", 0.9, ("geographic_anomaly", "location_spoofing")),
    Rule(5, "NEW_CUSTOMER_HIGH_SPENDING", "behavioral", Decimal("0.5"), "medium", 0.7, ("unusual_behavior_pattern",)),
    Rule(6, "UNUSUAL_PRODUCT_DIVERSITY", "behavioral", Decimal("0.3"), "low", 0.6, ("behavioral_anomaly",)),
    Rule(7, "INCOMPLETE_PROFILE", "profile", Decimal("0.4"), "medium", 0.8, ("missing_information",)),
    Rule(8, "SUSPICIOUS_EMAIL", "profile", Decimal("0.6"), "high", 0.9, ("email_risk",)),
    Rule(9, "HIGH_AVERAGE_ORDER", "amount", Decimal("0.4"), "medium", 0.7, ("amount_anomaly",)),
    Rule(10, "ROUND_NUMBER_BIAS", "amount", Decimal("0.2"), "low", 0.5, ("amount_pattern",)),
    Rule(11, "OFF_HOURS_ACTIVITY", "temporal", Decimal("0.3"), "low", 0.6, ("temporal_anomaly",)),
)

# Countries treated as home markets by the geographic rule (lower case).
DOMESTIC_COUNTRIES = ("united states", "canada", "united kingdom")
# Countries not counted as international in the model features (lower case).
FEATURE_DOMESTIC_COUNTRIES = ("united states", "canada")

SCORE_COLUMNS = (
    "fraud_score_id", "customer_id", "composite_risk_score", "risk_level", "velocity_risk",
    "geographic_risk", "behavioral_risk", "profile_risk", "amount_risk", "temporal_risk",
    "confidence", "analyzed_at",
)

FEATURE_COLUMNS = (
    "age", "profile_completeness", "total_spent", "total_orders", "avg_order_value",
    "product_diversity_score", "customer_activity_score", "risk_velocity_risk",
    "risk_geographic_risk", "risk_behavioral_risk", "risk_profile_risk", "risk_amount_risk",
    "risk_temporal_risk", "max_daily_transactions", "avg_daily_transactions", "is_international",
    "is_premium_customer", "has_risk_indicators",
)


def risk_signals(metrics: DataFrame, velocity: DataFrame, burst: DataFrame, travel: DataFrame, off_hours: DataFrame) -> DataFrame:
    """Customer metrics joined with the transaction signals the rules read.

    Every input is at most one row per customer, so the joins neither skew nor
    multiply rows.  Missing signal rows mean the signal is absent.
    """
    return metrics.sparkSession.sql(
        """SELECT m.*, CAST(coalesce(v.max_daily, 0) AS BIGINT) AS max_daily, coalesce(v.avg_daily, 0D) AS avg_daily,
          coalesce(b.burst, false) AS burst, t.customer_id IS NOT NULL AS impossible_travel,
          CAST(coalesce(o.txn_count, 0) AS BIGINT) AS txns, coalesce(o.off_hours, false) AS off_hours
        FROM {metrics} m
        LEFT JOIN {velocity} v ON v.customer_id = m.customer_id
        LEFT JOIN {burst} b ON b.customer_id = m.customer_id
        LEFT JOIN (SELECT DISTINCT customer_id FROM {travel}) t ON t.customer_id = m.customer_id
        LEFT JOIN {off_hours} o ON o.customer_id = m.customer_id""",
        metrics=metrics, velocity=velocity, burst=burst, travel=travel, off_hours=off_hours,
    )


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def rule_conditions(cfg: RiskConfig = DEFAULT) -> dict[int, str]:
    """When each rule fires, as SQL over the columns of :func:`risk_signals`."""
    return {
        1: f"max_daily >= {cfg.high_velocity_daily}",
        2: "total_orders >= 10 AND burst",
        3: f"lower(coalesce(country, '')) NOT IN ({_sql_list(DOMESTIC_COUNTRIES)})",
        4: "impossible_travel",
        5: "customer_segment = 'new' AND total_spent > 2000",
        6: "product_diversity_score > 0.9 AND total_orders >= 5",
        7: "profile_completeness < 0.5",
        8: "instr(coalesce(email, ''), 'temp') > 0 OR instr(coalesce(email, ''), 'disposable') > 0",
        9: "avg_order_value > 1000",
        10: "total_spent > 0 AND total_spent % 100 = 0",
        11: "txns > 0 AND off_hours",
    }


# How each indicator describes what it saw; rules 1, 3, 5, 7 and 9 quote the triggering value.
DESCRIPTIONS = {
    1: "format_string('%d transactions on the busiest day', max_daily)",
    2: "'Several transactions clustered within one hour'",
    3: "format_string('Profile country ''%s'' is outside the home markets', coalesce(country, ''))",
    4: "'Consecutive transactions too far apart for the time between them'",
    5: "concat('New customer has already spent ', CAST(total_spent AS STRING))",
    6: "'Almost every product bought comes from a different category'",
    7: "format_string('Only %.0f%% of the contact profile is filled', profile_completeness * 100)",
    8: "'Email address looks temporary or disposable'",
    9: "concat('Mean line value of ', CAST(round(avg_order_value, 2) AS STRING), ' is unusually high')",
    10: "'Total spend is a round multiple of 100'",
    11: "'Most transactions happen outside business hours'",
}


def _flag(number: int) -> str:
    return f"_r{number}"


def _indicator_sql(rule: Rule) -> str:
    return (
        f"CASE WHEN {_flag(rule.number)} THEN named_struct("
        f"'rule_number', {rule.number}, "
        f"'indicator_type', '{rule.indicator}', "
        f"'severity', '{rule.severity}', "
        f"'confidence', CAST({rule.confidence} AS DOUBLE), "
        f"'description', {DESCRIPTIONS[rule.number]}, "
        f"'contributing_factors', array({_sql_list(rule.factors)})) END"
    )


def _dimension_sql(dim: str) -> str:
    parts = [f"CASE WHEN {_flag(r.number)} THEN {r.points} ELSE 0 END" for r in RULES if r.dimension == dim]
    return f"CAST(least(1, {' + '.join(parts)}) AS DECIMAL(3,2))"


def _level_sql(score: str, cfg: RiskConfig) -> str:
    return (
        f"CASE WHEN {score} >= {cfg.critical} THEN 'critical' WHEN {score} >= {cfg.high} THEN 'high' "
        f"WHEN {score} >= {cfg.medium} THEN 'medium' ELSE 'low' END"
    )


def _features_sql() -> str:
    exprs = {
        "age": "coalesce(age, 0)",
        "profile_completeness": "profile_completeness",
        "total_spent": "total_spent",
        "total_orders": "total_orders",
        "avg_order_value": "avg_order_value",
        "product_diversity_score": "product_diversity_score",
        "customer_activity_score": "customer_activity_score",
        **{f"risk_{d}_risk": f"{d}_risk" for d in DIMENSIONS},
        "max_daily_transactions": "max_daily",
        "avg_daily_transactions": "avg_daily",
        "is_international": f"CASE WHEN lower(coalesce(country, '')) NOT IN ({_sql_list(FEATURE_DOMESTIC_COUNTRIES)}) THEN 1 ELSE 0 END",
        "is_premium_customer": "CASE WHEN customer_segment = 'premium' THEN 1 ELSE 0 END",
        "has_risk_indicators": "CASE WHEN size(indicators) > 0 THEN 1 ELSE 0 END",
    }
    return "named_struct(" + ", ".join(f"'{n}', CAST({e} AS DOUBLE)" for n, e in exprs.items()) + ")"


def score_signals(signals: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Adds the six dimension scores, the composite, level, confidence, indicators and features.

    Rule flags are evaluated once into boolean columns and every later column
    reads the flags.  The projections are SQL expressions, so each stage is
    one call into the planner.
    """
    cond = rule_conditions(cfg)
    flagged = signals.selectExpr("*", *[f"({cond[r.number]}) AS {_flag(r.number)}" for r in RULES])
    indicators = "array_compact(array(" + ", ".join(_indicator_sql(r) for r in RULES) + "))"
    with_dims = flagged.selectExpr("*", *[f"{_dimension_sql(d)} AS {d}_risk" for d in DIMENSIONS], f"{indicators} AS indicators")
    weights = {
        "velocity": cfg.w_velocity, "geographic": cfg.w_geographic, "behavioral": cfg.w_behavioral,
        "profile": cfg.w_profile, "amount": cfg.w_amount, "temporal": cfg.w_temporal,
    }
    exact = "least(1, " + " + ".join(f"{d}_risk * {weights[d]}" for d in DIMENSIONS) + ")"
    with_exact = with_dims.selectExpr("*", f"{exact} AS _exact")
    scored = with_exact.selectExpr(
        "*",
        "CAST(round(_exact, 2) AS DECIMAL(3,2)) AS composite_risk_score",
        f"{_level_sql('_exact', cfg)} AS risk_level",
        "least(0.95D, 0.5D + 0.45D * CAST(CAST(round(_exact, 2) AS DECIMAL(3,2)) AS DOUBLE)) AS confidence",
    )
    flags = [_flag(r.number) for r in RULES]
    return scored.selectExpr("*", f"{_features_sql()} AS ml_features").drop("_exact", *flags)


def score_history(metrics: DataFrame, tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Scores of the customers in ``metrics`` from their captured transactions."""
    signals = risk_signals(
        metrics,
        patterns.velocity_per_customer(tx),
        patterns.burst_pattern(tx, cfg),
        patterns.impossible_travel(tx, cfg),
        patterns.off_hours_activity(tx, cfg),
    )
    return score_signals(signals, cfg)


def score_customers(scored: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The fraud score table, one row per customer; ``fraud_score_id`` is the customer id."""
    return scored.select(
        F.col("customer_id").alias("fraud_score_id"),
        "customer_id",
        "composite_risk_score",
        "risk_level",
        *[f"{d}_risk" for d in DIMENSIONS],
        "confidence",
        ntz_literal(cfg.as_of).alias("analyzed_at"),
    )


def fraud_scores_table(scored: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The stored form of the scores: the score columns plus indicators and features as JSON."""
    return scored.select(
        F.col("customer_id").alias("fraud_score_id"),
        "customer_id",
        "composite_risk_score",
        "risk_level",
        *[f"{d}_risk" for d in DIMENSIONS],
        "confidence",
        F.to_json(F.transform("indicators", lambda i: i.dropFields("rule_number"))).alias("fraud_indicators_json"),
        F.to_json("ml_features").alias("ml_features_json"),
        ntz_literal(cfg.as_of).alias("analyzed_at"),
    )


def fraud_rule_hits(scored: DataFrame) -> DataFrame:
    """One row per customer and fired rule, in rule order."""
    return scored.select("customer_id", F.inline("indicators")).select(
        "customer_id", F.col("rule_number").cast("int"), "indicator_type", "severity"
    )


def fraud_features(scored: DataFrame) -> DataFrame:
    """The 18 model features of every scored customer, all doubles."""
    return scored.select("customer_id", *[F.col(f"ml_features.{n}").alias(n) for n in FEATURE_COLUMNS])


def fraud_alerts(scored: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One alert per high or critical customer, with its first three indicators, action and priority."""
    score = F.col("composite_risk_score")
    priority = (
        F.when(score >= F.lit(cfg.critical), "P1_URGENT")
        .when(score >= F.lit(cfg.high), "P2_HIGH")
        .when(score >= F.lit(cfg.medium), "P3_MEDIUM")
        .otherwise("P4_LOW")
    )
    action = (
        F.when(F.col("risk_level") == "critical", "IMMEDIATE_INVESTIGATION_REQUIRED")
        .when(F.col("risk_level") == "high", "PRIORITY_REVIEW")
        .when(F.col("risk_level") == "medium", "ENHANCED_MONITORING")
        .otherwise("STANDARD_MONITORING")
    )
    as_of = ntz_literal(cfg.as_of)
    return scored.where(F.col("risk_level").isin("high", "critical")).select(
        F.concat(F.lit("FRAUD_"), F.col("customer_id").cast("string"), F.lit("_"), epoch_seconds(as_of).cast("string")).alias("alert_id"),
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "risk_level",
        score.alias("risk_score"),
        F.transform(F.slice("indicators", 1, 3), lambda i: i["indicator_type"]).alias("primary_indicators"),
        action.alias("recommended_action"),
        priority.alias("investigation_priority"),
        as_of.alias("alert_timestamp"),
    )


def fraud_metrics(scores: DataFrame) -> DataFrame:
    """One summary row of a scoring run; every column is 0 on an empty run."""
    level = F.col("risk_level")
    counts = {lv: F.count_if(level == lv) for lv in ("low", "medium", "high", "critical")}
    agg = scores.agg(
        F.count("*").alias("total_customers"),
        *[v.alias(f"{k}_count") for k, v in counts.items()],
        F.avg(F.col("composite_risk_score").cast("double")).alias("avg_risk_score"),
    )
    total = F.col("total_customers")

    def pct(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c) * 100.0, total), F.lit(0.0))

    high_risk = F.col("high_count") + F.col("critical_count")
    return agg.select(
        "total_customers",
        *[x for lv in ("low", "medium", "high", "critical") for x in (F.col(f"{lv}_count"), pct(f"{lv}_count").alias(f"{lv}_pct"))],
        F.coalesce("avg_risk_score", F.lit(0.0)).alias("avg_risk_score"),
        high_risk.alias("high_risk_customers"),
        F.coalesce(F.try_divide(high_risk * 100.0, total), F.lit(0.0)).alias("fraud_detection_rate"),
    )

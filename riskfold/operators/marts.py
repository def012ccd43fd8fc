"""The three published marts: segmentation, fraud analytics and high-value customers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskfold.operators.ranking import global_tiles, tile_by_bounds
from riskfold.session import cut_lineage


def frequency_monetary_quintiles(metrics: DataFrame) -> DataFrame:
    """Quintiles of all customers by orders and by spend, both descending (1 is best).

    Ties break by ``customer_id`` ascending.  Computed with exact distributed
    positions, never a single-partition window.  The ranking reads its input
    several times, so the three columns it needs are checkpointed first.
    """
    base = cut_lineage(metrics.select("customer_id", "total_orders", "total_spent"))
    frequency = global_tiles(base, [("total_orders", False), ("customer_id", True)], 5, "frequency_score")
    monetary = global_tiles(base, [("total_spent", False), ("customer_id", True)], 5, "monetary_score")
    return frequency.select("customer_id", "frequency_score").join(monetary.select("customer_id", "monetary_score"), "customer_id")


def customer_segments(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Every customer with value tier, risk and flags; unscored customers are low risk.

    This is the segmentation mart without its quintiles, which need a ranking of
    all customers that most reports do not read.
    """
    return metrics.sparkSession.sql(
        f"""SELECT m.customer_id, m.full_name, m.email, m.age, m.country, m.total_orders, m.total_spent,
          m.avg_order_value, m.product_diversity_score, m.customer_segment, m.customer_activity_score,
          m.profile_completeness, coalesce(s.risk_level, 'low') AS risk_level,
          coalesce(s.composite_risk_score, CAST(0 AS DECIMAL(3,2))) AS fraud_risk_score,
          {_value_tier_sql("m.total_spent")} AS value_tier,
          CASE WHEN m.total_spent > 5000 THEN 1 ELSE 0 END AS is_high_value,
          CASE WHEN m.total_orders >= 10 THEN 1 ELSE 0 END AS is_frequent_buyer,
          CASE WHEN s.risk_level IN ('high', 'critical') THEN 1 ELSE 0 END AS is_high_risk
        FROM {{metrics}} m
        LEFT JOIN {{scores}} s ON s.customer_id = m.customer_id""",
        metrics=metrics,
        scores=scores,
    )


def customer_segmentation(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """The segmentation mart: every customer's segments with frequency and monetary quintiles."""
    return ranked_segments(customer_segments(metrics, scores), metrics)


def ranked_segments(segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """The segmentation mart from ``customer_segments``; ``metrics`` has the orders and spend of the same customers."""
    return segments.join(frequency_monetary_quintiles(metrics), "customer_id", "left").select(_with_quintiles(segments))


def _with_quintiles(segments: DataFrame) -> list[str]:
    at = segments.columns.index("value_tier") + 1
    return [*segments.columns[:at], "frequency_score", "monetary_score", *segments.columns[at:]]


# What each quintile ranks, as whole numbers: orders, and spend in cents.
RANKED = {"frequency_score": "total_orders", "monetary_score": "CAST(total_spent * 100 AS BIGINT)"}


def ranked_values(metrics: DataFrame, *keep: str) -> DataFrame:
    """(measure, value, id) rows of every customer, besides the columns ``keep``."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in RANKED.items())
    return metrics.selectExpr(*keep, "customer_id AS id", f"stack({len(RANKED)}, {pairs}) AS (measure, value)")


def segments_with_bounds(segments: DataFrame, bounds: DataFrame) -> DataFrame:
    """The segmentation mart from ``customer_segments`` and the stored bounds of the quintiles, without a ranking."""
    found = bounds.collect()  # four rows per quintile
    tiles = {name: tile_by_bounds([b for b in found if b.measure == name], value, "customer_id") for name, value in RANKED.items()}
    return segments.withColumns(tiles).select(_with_quintiles(segments))


def _value_tier_sql(spent: str) -> str:
    return (
        f"CASE WHEN {spent} >= 10000 THEN 'VIP' WHEN {spent} >= 5000 THEN 'High Value' "
        f"WHEN {spent} >= 1000 THEN 'Medium Value' ELSE 'Standard' END"
    )


def fraud_analytics(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored customers with the action to take, investigation priority and primary risk factor."""
    return metrics.sparkSession.sql(
        """SELECT m.customer_id, m.full_name, m.email, m.customer_segment, m.total_spent, m.total_orders,
          s.composite_risk_score, s.risk_level, s.velocity_risk, s.geographic_risk, s.behavioral_risk,
          s.profile_risk, s.amount_risk, s.temporal_risk,
          CASE s.risk_level WHEN 'critical' THEN 'BLOCK_IMMEDIATELY' WHEN 'high' THEN 'MANUAL_REVIEW'
               WHEN 'medium' THEN 'ENHANCED_MONITORING' ELSE 'STANDARD' END AS action_required,
          CAST(CASE WHEN s.risk_level = 'critical' AND m.total_spent > 5000 THEN 1
                    WHEN s.risk_level = 'critical' THEN 2
                    WHEN s.risk_level = 'high' AND m.total_spent > 2000 THEN 3
                    WHEN s.risk_level = 'high' THEN 4 ELSE 5 END AS INT) AS investigation_priority,
          CASE WHEN s.velocity_risk > 0.7 THEN 'Velocity' WHEN s.geographic_risk > 0.7 THEN 'Geographic'
               WHEN s.behavioral_risk > 0.7 THEN 'Behavioral' WHEN s.amount_risk > 0.7 THEN 'Amount'
               ELSE 'Multiple Factors' END AS primary_risk_factor,
          s.analyzed_at
        FROM {metrics} m JOIN {scores} s ON s.customer_id = m.customer_id""",
        metrics=metrics,
        scores=scores,
    )


def high_value_customers(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers who spent at least 2000, with tier and retention status."""
    return metrics.sparkSession.sql(
        """SELECT m.customer_id, m.full_name, m.email, m.country, m.total_orders, m.total_spent, m.avg_order_value,
          m.customer_segment, s.risk_level,
          CASE WHEN m.total_spent >= 10000 THEN 'Tier 1 - VIP' WHEN m.total_spent >= 5000 THEN 'Tier 2 - Premium'
               ELSE 'Tier 3 - Gold' END AS customer_tier,
          CASE WHEN s.risk_level IN ('high', 'critical') THEN 'High Fraud Risk'
               WHEN m.total_orders = 1 THEN 'New Customer - Retention Risk'
               WHEN m.total_orders < 3 THEN 'Low Engagement' ELSE 'Stable' END AS retention_status
        FROM {metrics} m LEFT JOIN {scores} s ON s.customer_id = m.customer_id
        WHERE m.total_spent >= 2000""",
        metrics=metrics,
        scores=scores,
    )

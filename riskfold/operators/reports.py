"""Dashboard reports over the marts and the fraud scores.

Each report is a grouped aggregate or a top-k.  Top-k lists end their sort
with ``customer_id`` so that ties have one order, and Spark plans them as a
``TakeOrderedAndProject`` that keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(30,2)")


def _top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def customers_by_segment(seg: DataFrame) -> DataFrame:
    return seg.groupBy("customer_segment").agg(F.count("*").alias("customers")).orderBy(F.desc("customers"), "customer_segment")


def revenue_by_tier(seg: DataFrame) -> DataFrame:
    return (
        seg.groupBy("value_tier")
        .agg(_money_sum("total_spent").alias("total_revenue"), F.count("*").alias("customers"))
        .orderBy(F.desc("total_revenue"), "value_tier")
    )


def top_customers(seg: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest spenders."""
    top = _top(seg, k, [F.desc("total_spent"), F.asc("customer_id")])
    return top.select(
        "rank", "customer_id", F.col("full_name").alias("customer"), F.col("customer_segment").alias("segment"),
        "total_spent", F.col("total_orders").alias("orders"),
    ).orderBy("rank")


def activity_level(score: Column) -> Column:
    return (
        F.when(score >= 75, "Very Active")
        .when(score >= 50, "Active")
        .when(score >= 25, "Moderate")
        .otherwise("Low Activity")
    )


def activity_distribution(seg: DataFrame) -> DataFrame:
    return seg.groupBy(activity_level(F.col("customer_activity_score")).alias("activity_level")).agg(
        F.count("*").alias("customers")
    ).orderBy(F.desc("customers"), "activity_level")



def _mean_score(c: str) -> Column:
    """Mean of a decimal(3,2) score, rounded half up to three places.

    The mean of a wider decimal keeps 22 places, so that only the last rounding shows.
    """
    return F.round(F.avg(F.col(c).cast("decimal(24,18)")), 3).cast("decimal(10,3)")


def _level_order(level: Column) -> Column:
    return F.when(level == "critical", 1).when(level == "high", 2).when(level == "medium", 3).otherwise(4)


def risk_level_distribution(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("risk_level")
        .agg(F.count("*").alias("customers"), _mean_score("composite_risk_score").alias("avg_risk_score"))
        .orderBy(_level_order(F.col("risk_level")), "risk_level")
    )


def top_risk_customers(fa: DataFrame, seg: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest composite score, with their action and spend."""
    j = fa.select("customer_id", "full_name", "risk_level", "composite_risk_score", "action_required").join(
        seg.select("customer_id", "total_spent"), "customer_id"
    )
    top = _top(j, k, [F.desc("composite_risk_score"), F.asc("customer_id")])
    return top.select(
        "rank", "customer_id", F.col("full_name").alias("customer"), "risk_level",
        F.col("composite_risk_score").cast("decimal(10,3)").alias("risk_score"), "action_required", "total_spent",
    ).orderBy("rank")


_FACTORS = (
    ("Velocity", "velocity_risk"),
    ("Geographic", "geographic_risk"),
    ("Behavioral", "behavioral_risk"),
    ("Profile", "profile_risk"),
    ("Amount", "amount_risk"),
    ("Temporal", "temporal_risk"),
)


def risk_factor_breakdown(scores: DataFrame) -> DataFrame:
    """Mean of each dimension: one aggregate over the scores, then unpivoted to six rows."""
    wide = scores.agg(*[_mean_score(col).alias(name) for name, col in _FACTORS])
    long = wide.unpivot([], [n for n, _ in _FACTORS], "risk_factor", "average_score")
    return long.orderBy(F.desc_nulls_last("average_score"), "risk_factor")


def fraud_summary(scores: DataFrame) -> DataFrame:
    agg = scores.agg(
        F.count("*").alias("total_analyzed"),
        F.count_if(F.col("risk_level").isin("high", "critical")).alias("high_risk"),
        _mean_score("composite_risk_score").alias("avg_risk_score"),
    )
    pct = F.try_divide(F.col("high_risk").cast("decimal(20,0)") * 100, F.col("total_analyzed").cast("decimal(20,0)"))
    return agg.select(
        "total_analyzed", "high_risk", F.round(pct, 1).cast("decimal(10,1)").alias("high_risk_pct"), "avg_risk_score"
    )


def vip_analysis(hv: DataFrame) -> DataFrame:
    return (
        hv.groupBy("customer_tier", "retention_status")
        .agg(F.count("*").alias("customers"), _money_sum("total_spent").alias("revenue"))
        .orderBy(F.desc("revenue"), "customer_tier", "retention_status")
    )


def revenue_at_risk(hv: DataFrame) -> DataFrame:
    return (
        hv.where(F.col("retention_status") != "Stable")
        .groupBy("retention_status")
        .agg(F.count("*").alias("customers"), _money_sum("total_spent").alias("revenue_at_risk"))
        .orderBy(F.desc("revenue_at_risk"), "retention_status")
    )


def segment_performance(seg: DataFrame) -> DataFrame:
    return (
        seg.groupBy("customer_segment", "value_tier")
        .agg(
            F.count("*").alias("customers"),
            _money_sum("total_spent").alias("revenue"),
            F.round(F.avg("customer_activity_score"), 1).alias("avg_activity"),
        )
        .orderBy(F.desc("revenue"), "customer_segment", "value_tier")
    )


def lifecycle_stage(orders: Column) -> Column:
    """Stage by order count; zero-order customers fall into the last stage, as the dashboard did."""
    return (
        F.when(orders == 1, "1 - New")
        .when(orders.between(2, 3), "2-3 - Growing")
        .when(orders.between(4, 9), "4-9 - Active")
        .otherwise("10+ - Loyal")
    )


def customer_lifecycle(seg: DataFrame) -> DataFrame:
    return (
        seg.groupBy(lifecycle_stage(F.col("total_orders")).alias("lifecycle_stage"))
        .agg(F.count("*").alias("customers"), _money_sum("total_spent").alias("revenue"))
        .orderBy("lifecycle_stage")
    )


def action_queue(fa: DataFrame, k: int = 10) -> DataFrame:
    """The first k customers to block or review, most urgent first."""
    todo = fa.where(F.col("action_required").isin("BLOCK_IMMEDIATELY", "MANUAL_REVIEW"))
    top = _top(todo, k, [F.asc("investigation_priority"), F.desc("composite_risk_score"), F.asc("customer_id")])
    return top.select(
        "rank", "customer_id", "full_name", "email", "risk_level", "composite_risk_score", "action_required", "total_spent"
    ).orderBy("rank")


def _mean_money(c: str) -> Column:
    return F.round(F.avg(F.col(c).cast("decimal(20,2)")), 6).cast("decimal(24,6)")


def revenue_by_segment_tier(seg: DataFrame) -> DataFrame:
    return (
        seg.groupBy("customer_segment", "value_tier")
        .agg(
            F.count("*").alias("customers"),
            _money_sum("total_spent").alias("total_revenue"),
            _mean_money("total_spent").alias("avg_revenue_per_customer"),
        )
        .orderBy(F.desc("total_revenue"), "customer_segment", "value_tier")
    )


def retention_risk(hv: DataFrame) -> DataFrame:
    return (
        hv.groupBy("retention_status", "customer_tier")
        .agg(F.count("*").alias("customers"), _money_sum("total_spent").alias("at_risk_revenue"))
        .orderBy(F.desc("at_risk_revenue"), "retention_status", "customer_tier")
    )


def high_risk_customers(fa: DataFrame) -> DataFrame:
    return (
        fa.where(F.col("risk_level").isin("high", "critical"))
        .select("customer_id", "full_name", "composite_risk_score", "risk_level")
        .orderBy(F.desc("composite_risk_score"), "customer_id")
    )


def segment_lifetime_value(seg: DataFrame) -> DataFrame:
    return seg.groupBy("customer_segment").agg(
        F.count("*").alias("customers"), _mean_money("total_spent").alias("avg_ltv")
    ).orderBy("customer_segment")


def customers_by_retention(hv: DataFrame, status: str = "At Risk Customer") -> DataFrame:
    return hv.where(F.col("retention_status") == status).select(
        "customer_id", "full_name", "total_spent", "retention_status"
    ).orderBy("customer_id")


def revenue_by_region_month(raw_orders: DataFrame) -> DataFrame:
    """Revenue, carts and customers per buyer region and calendar month."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (
        raw_orders.groupBy("region", month)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("cart_id").alias("carts"),
            F.count_distinct("customer_id").alias("customers"),
            _money_sum("line_total").alias("revenue"),
        )
        .orderBy("region", "month")
    )


def chargeback_rate_by_risk_level(scores: DataFrame, tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Share of customers per risk level who later had a fraud chargeback on a captured payment."""
    fraud = chargebacks.where(F.lower(F.trim("reason_code")) == "fraud").select("payment_id").distinct()
    charged = tx.select("payment_id", "customer_id").join(fraud, "payment_id", "left_semi").select("customer_id").distinct()
    flagged = scores.select("customer_id", "risk_level").join(
        charged.withColumn("charged", F.lit(1)), "customer_id", "left"
    )
    return (
        flagged.groupBy("risk_level")
        .agg(F.count("*").alias("customers"), F.count("charged").alias("charged_back"))
        .select("risk_level", "customers", "charged_back", (F.col("charged_back") / F.col("customers")).alias("rate"))
        .orderBy(_level_order(F.col("risk_level")), "risk_level")
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """How many of each month's new customers buy in later months, and for how much.

    Transactions are summed per customer and month first, so a customer's first
    month is found among few rows.
    """
    return tx.sparkSession.sql(
        """WITH months AS (
          SELECT customer_id, CAST(trunc(CAST(ts AS DATE), 'MM') AS DATE) AS month, sum(amount) AS revenue
          FROM {tx} GROUP BY 1, 2),
        cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
        active AS (
          SELECT c.cohort_month, CAST(months_between(m.month, c.cohort_month) AS INT) AS months_since,
            count(*) AS active_customers, CAST(coalesce(sum(m.revenue), 0) AS DECIMAL(30,2)) AS revenue
          FROM months m JOIN cohorts c ON c.customer_id = m.customer_id GROUP BY 1, 2),
        sized AS (
          SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
          FROM active)
        SELECT cohort_month, months_since, cohort_size, active_customers,
          CAST(active_customers AS DOUBLE) / cohort_size AS retention, revenue
        FROM sized""",
        tx=tx,
    )


def risk_threshold_backtest(scores: DataFrame, tx: DataFrame, chargebacks: DataFrame, cutoff: str) -> DataFrame:
    """For every score as a threshold: customers flagged, and those of them with a fraud chargeback from ``cutoff`` on."""
    return scores.sparkSession.sql(
        """WITH disputed AS (
          SELECT DISTINCT payment_id FROM {chargebacks}
          WHERE reported_at >= CAST(:cutoff AS TIMESTAMP_NTZ) AND lower(trim(reason_code)) = 'fraud'),
        charged AS (SELECT DISTINCT t.customer_id FROM {tx} t JOIN disputed d ON d.payment_id = t.payment_id),
        levels AS (
          SELECT s.composite_risk_score AS threshold, count(*) AS n, count(c.customer_id) AS hits
          FROM {scores} s LEFT JOIN charged c ON c.customer_id = s.customer_id GROUP BY 1),
        -- One row per score of two decimals: 101 at most.
        running AS (
          SELECT threshold, sum(n) OVER (ORDER BY threshold DESC) AS flagged,
            sum(hits) OVER (ORDER BY threshold DESC) AS caught, sum(hits) OVER () AS every
          FROM levels)
        SELECT threshold, flagged, caught, CAST(caught AS DOUBLE) / flagged AS precision,
          CAST(caught AS DOUBLE) / nullif(every, 0) AS recall
        FROM running""",
        args={"cutoff": cutoff},
        scores=scores,
        tx=tx,
        chargebacks=chargebacks,
    )

"""Customer 360 metrics: every clean profile with its order totals and derived scores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def customer_segment_sql(spent: str, orders: str) -> str:
    return (
        f"CASE WHEN {spent} >= 2000 AND {orders} >= 5 THEN 'premium' "
        f"WHEN {spent} >= 500 AND {orders} >= 2 THEN 'regular' ELSE 'new' END"
    )


def activity_score_sql(orders: str, spent: str) -> str:
    """min(100, 4 x orders + spent / 100), computed in decimals and reported as a double."""
    return f"CAST(least(CAST(100 AS DECIMAL(38,6)), CAST(CAST({orders} AS DECIMAL(20,0)) * 4 + {spent} / 100 AS DECIMAL(38,6))) AS DOUBLE)"


def _filled(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 1 ELSE 0 END"


def customer_metrics(profiles: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """The Customer 360 table, one row per profile; customers without lines get zeros.

    Orders are aggregated per customer before the join.  The mean order value
    is over lines, not carts.  The three distinct counts are one aggregate;
    Spark expands and combines them map-side, so a customer with a very long
    history is still reduced before the shuffle.  Lines of customers without
    a profile fall away in the left join.
    """
    totals = stg_orders.sparkSession.sql(
        """SELECT customer_id, count(DISTINCT cart_id) AS total_orders, sum(line_total) AS total_spent,
          avg(line_total) AS avg_order_value, count(DISTINCT product_id) AS total_products,
          sum(CAST(quantity AS BIGINT)) AS total_quantity, count(DISTINCT product_category) AS unique_categories
        FROM {orders} GROUP BY customer_id""",
        orders=stg_orders,
    )
    return metrics_of_totals(profiles, totals)


def metrics_of_totals(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """The Customer 360 table from every profile and the order totals of those who have any."""
    completeness = " + ".join(_filled(c) for c in ("p.full_name", "p.email", "p.phone", "p.city", "p.country"))
    return profiles.sparkSession.sql(
        f"""SELECT customer_id, full_name, email, age, country, total_orders, total_spent, avg_order_value,
          total_products, total_quantity, unique_categories,
          coalesce(try_divide(CAST(unique_categories AS DOUBLE), CAST(total_products AS DOUBLE)), 0D) AS product_diversity_score,
          {customer_segment_sql("total_spent", "total_orders")} AS customer_segment,
          completeness AS profile_completeness,
          {activity_score_sql("total_orders", "total_spent")} AS customer_activity_score
        FROM (
          SELECT p.customer_id, p.full_name, p.email, p.age, p.country,
            CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders,
            coalesce(a.total_spent, CAST(0 AS DECIMAL(20,2))) AS total_spent,
            coalesce(a.avg_order_value, CAST(0 AS DECIMAL(14,6))) AS avg_order_value,
            CAST(coalesce(a.total_products, 0) AS BIGINT) AS total_products,
            CAST(coalesce(a.total_quantity, 0) AS BIGINT) AS total_quantity,
            CAST(coalesce(a.unique_categories, 0) AS BIGINT) AS unique_categories,
            ({completeness}) / 5.0D AS completeness
          FROM {{profiles}} p LEFT JOIN {{totals}} a ON a.customer_id = p.customer_id)""",
        profiles=profiles,
        totals=totals,
    )

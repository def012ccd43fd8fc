"""Approximate aggregates for dashboards over very many customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the percentiles is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_spend_percentiles(metrics: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of spend per segment, from mergeable quantile sketches."""
    q = F.percentile_approx("total_spent", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = metrics.groupBy("customer_segment").agg(F.count("*").alias("customers"), q.alias("q"))
    return agg.select(
        "customer_segment",
        "customers",
        *[F.col("q")[i].cast("decimal(20,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    ).orderBy("customer_segment")


def approx_daily_active_customers(tx: DataFrame) -> DataFrame:
    """Exact transactions and approximate distinct paying customers per calendar day."""
    return (
        tx.groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("active_customers"),
        )
        .orderBy("day")
    )

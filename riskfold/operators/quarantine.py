"""Raw rows that break the quality gate or the accepted age range, with the reasons.

Rows are marked, not dropped: a caller publishes those without a reason and
stores the others whole, so every raw row ends up in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGES = (18, 120)


def _reasons(**broken: Column) -> Column:
    """Names of the conditions that hold; an empty array when none does."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in broken.items()])).alias("reasons")


def check_customers(raw_customers: DataFrame) -> DataFrame:
    """The raw customers with ``reasons``: ``age`` outside the accepted range, a missing age included."""
    return raw_customers.select("*", _reasons(age=~F.coalesce("age", F.lit(0)).between(*AGES)))


def check_orders(raw_orders: DataFrame, set_aside: DataFrame) -> DataFrame:
    """The raw order lines with ``reasons``: a ``price`` or ``quantity`` that is not positive, or a ``customer`` set aside."""
    gone = set_aside.select(F.col("customer_id").alias("gone"))
    lines = raw_orders.join(gone, F.col("customer_id") == F.col("gone"), "left")
    reasons = _reasons(price=F.col("price") <= 0, quantity=F.col("quantity") <= 0, customer=F.col("gone").isNotNull())
    return lines.select(*[F.col(c) for c in raw_orders.columns], reasons)


def quarantine_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per row set aside and reason; cart and line number are 0 for customers."""
    none = F.lit(0)
    return customers.select(
        F.lit("raw_customers").alias("source_table"),
        "customer_id",
        none.cast("long").alias("cart_id"),
        none.alias("line_number"),
        F.explode("reasons").alias("reason"),
    ).union(orders.select(F.lit("raw_orders"), "customer_id", "cart_id", "line_number", F.explode("reasons")))

"""Order totals per customer and day that can be merged, exact distinct counts included.

A distinct count cannot be added up over days.  Each day therefore keeps which
products and categories a customer bought, and merging the days counts each of
them once.  So a day is never larger than the order lines it stands for.  A cart
belongs to one day, so carts add up.  The
Customer 360 table is then a merge of days, and newly landed carts only touch
the days that they, or their earlier versions, belong to.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.customer360 import metrics_of_totals

ORDER_DAYS = """
    WITH lines AS (SELECT *, to_date(created_at) AS day FROM {orders}),
    totals AS (
      SELECT customer_id, day, count(*) AS carts, sum(lines) AS lines, sum(spent) AS spent, sum(quantity) AS quantity
      FROM (
        SELECT customer_id, day, cart_id, count(line_total) AS lines, sum(line_total) AS spent, sum(CAST(quantity AS BIGINT)) AS quantity
        FROM lines GROUP BY customer_id, day, cart_id)
      GROUP BY customer_id, day),
    bought AS (
      SELECT customer_id, day, collect_set(product_category) AS categories, collect_set(product_id) AS products
      FROM lines GROUP BY customer_id, day)
    SELECT t.*, b.categories, b.products FROM totals t JOIN bought b USING (customer_id, day)"""

MERGED = """
    WITH totals AS (
      SELECT customer_id, sum(carts) AS total_orders, CAST(sum(spent) AS DECIMAL(20,2)) AS total_spent,
        CAST(try_divide(sum(spent), sum(lines)) AS DECIMAL(14,6)) AS avg_order_value, sum(quantity) AS total_quantity
      FROM {days} GROUP BY customer_id),
    categories AS (
      SELECT customer_id, size(collect_set(category)) AS unique_categories
      FROM {days} LATERAL VIEW explode(categories) AS category GROUP BY customer_id),
    products AS (
      SELECT customer_id, count(DISTINCT product) AS total_products
      FROM {days} LATERAL VIEW explode(products) AS product GROUP BY customer_id)
    SELECT * FROM totals LEFT JOIN categories USING (customer_id) LEFT JOIN products USING (customer_id)"""


def order_days(stg_orders: DataFrame) -> DataFrame:
    """(customer_id, day, carts, lines, spent, quantity, categories, products) of clean order lines."""
    return stg_orders.sparkSession.sql(ORDER_DAYS, orders=stg_orders)


def merged_totals(days: DataFrame) -> DataFrame:
    """Order totals of every customer over all their days."""
    return days.sparkSession.sql(MERGED, days=days)


def metrics_of_days(profiles: DataFrame, days: DataFrame) -> DataFrame:
    """The Customer 360 table from stored days."""
    return metrics_of_totals(profiles, merged_totals(days))


def write_order_days(stg_orders: DataFrame, path: str, only: list[date] | None = None) -> None:
    """Store the days of ``stg_orders`` under ``path``, a folder for each day.

    With ``only``, these days are replaced and no other folder is touched.  A day
    that lost its last line keeps a row without a customer, which ``read_order_days``
    leaves out, so that its old rows go.
    """
    if only is None:
        days = order_days(stg_orders)
    else:
        days = order_days(stg_orders.where(F.to_date("created_at").isin(only)))
        marks = stg_orders.sparkSession.createDataFrame([(d,) for d in only], "day date")
        days = days.unionByName(marks, allowMissingColumns=True)
    days.repartition("day", F.pmod(F.xxhash64("customer_id"), F.lit(8))).write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_order_days(stg_orders: DataFrame, path: str) -> DataFrame:
    """The days stored under ``path``; ``stg_orders`` gives their columns."""
    return stg_orders.sparkSession.read.schema(order_days(stg_orders).schema).parquet(path).where("customer_id IS NOT NULL")


def touched_days(shop_users: DataFrame, carts: DataFrame, since: datetime) -> list[date]:
    """Days whose order lines may differ from before ``since``: those of any version of a cart that landed then or
    later, or whose buyer did for the first time."""
    found = carts.sparkSession.sql(
        """WITH buyers AS (SELECT id FROM {users} GROUP BY id HAVING min(extracted_at) >= CAST({since} AS TIMESTAMP_NTZ)),
        touched AS (
          SELECT id FROM {carts} WHERE extracted_at >= CAST({since} AS TIMESTAMP_NTZ)
          UNION SELECT c.id FROM {carts} c JOIN buyers b ON b.id = c.userId)
        SELECT DISTINCT to_date(c.extracted_at) AS day FROM {carts} c JOIN touched t ON t.id = c.id""",
        users=shop_users,
        carts=carts,
        since=str(since),
    )
    return sorted(r.day for r in found.collect())

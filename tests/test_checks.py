"""Data checks, reconciliations, clean order lines and transaction patterns on made-up rows with hand-worked results."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from riskfold.operators import ingest, patterns, quality, staging
from riskfold.operators.customer360 import customer_metrics
from riskfold.operators.day_totals import metrics_of_days, order_days, read_order_days, touched_days, write_order_days
from riskfold.schemas import CARTS, SHOP_USERS

T0 = datetime(2026, 3, 1, 10)
LINES = (
    "order_id bigint, cart_id bigint, line_number int, customer_id bigint, product_id bigint, product_name string, product_category string, "
    "quantity int, price decimal(10,2), discount_percentage decimal(5,2), line_total decimal(10,2), region string, created_at timestamp_ntz"
)
TX = "payment_id bigint, cart_id bigint, customer_id bigint, ts timestamp_ntz, amount decimal(20,2)"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_order_lines(spark):
    def line(number, **changed):
        own = dict(customer=1, name=" Red Mug ", category=" Home ", quantity=3, price=D("9.99"), discount=D("12.35")) | changed
        return (number, 1, number, own["customer"], 5, own["name"], own["category"], own["quantity"], own["price"], own["discount"], D("1.00"), "EUROPE", T0)

    bad = [line(2, customer=None), line(3, quantity=0), line(4, price=D(0)), line(5, quantity=None), line(6, price=None)]
    found = staging.stg_orders(spark.createDataFrame([line(1), *bad], LINES)).collect()
    # 3 x 9.99 x 0.8765 = 26.268705
    assert [(r.order_id, r.product_name, r.product_category, r.calculated_line_total) for r in found] == [(1, "Red Mug", "home", D("26.27"))]
    assert "region" not in found[0]


def test_timeline_off_hours_and_new_customers(spark):
    times = [T0.replace(hour=h) for h in (6, 5, 22, 21)]
    tx = spark.createDataFrame([(i, i, 1, t, D(1)) for i, t in enumerate(times)] + [(9, 9, 2, times[1], D(1))], TX)
    people = spark.createDataFrame([(1,), (3,)], "customer_id bigint")
    assert rows(patterns.transaction_timeline(people, tx)) == [(1, 4, times[1], times[2], sorted(times)), (3, 0, None, None, [])]
    assert rows(patterns.off_hours_activity(tx)) == [(1, 4, 2, True), (2, 1, 1, True)]
    assert rows(patterns.off_hours_activity(tx.where("payment_id <> 1"))) == [(1, 3, 1, False), (2, 1, 1, True)]

    end = T0 + timedelta(days=30)
    spent = [(1, T0, "2000"), (1, end, "900"), (2, T0, "2000"), (2, end - timedelta(seconds=1), "0.01"), *[(3, T0, None)] * 10, *[(4, T0, None)] * 9]
    tx = spark.createDataFrame([(i, i, c, t, a and D(a)) for i, (c, t, a) in enumerate(spent)], TX)
    assert rows(patterns.new_customer_high_activity(tx)) == [(1, T0, 1, D(2000), False), (2, T0, 2, D("2000.01"), True), (3, T0, 10, D(0), True), (4, T0, 9, D(0), False)]


def test_advice_follows_the_warnings(spark):
    gates = "quality_score double, critical_issues bigint, quality_level string"
    found = spark.createDataFrame([("email_completeness", "WARNING"), ("high_amount_anomaly", "PASS")], "check_name string, status string")
    good = quality.quality_recommendations(spark.createDataFrame([(0.81, 0, "GOOD")], gates), found).first()
    assert tuple(good) == ("HIGH", "READY", "GOOD", [quality.ADVICE["email"], quality.ADVICE["level"]], 2)
    poor = quality.quality_recommendations(spark.createDataFrame([(0.8, 1, "POOR")], gates), found.where("status = 'PASS'")).first()
    assert tuple(poor) == ("MEDIUM", "BLOCKED", "POOR", [quality.ADVICE["fallback"]], 1)


def _landed(spark):
    def cart(number, buyer, day, *products):
        return (number, buyer, [(p, "", c, 1, D(10), D(0)) for p, c in products], T0 + timedelta(days=day))

    users = spark.createDataFrame([(i, *[None] * 11, T0 + timedelta(days=day)) for i, day in ((1, 0), (2, 0), (3, 9))], SHOP_USERS)
    carts = [
        cart(10, 1, 0, (40_000, "toys"), (5, "home")), cart(11, 1, 1, (40_000, "toys"), (-3, "toys")), cart(12, 2, 1, (5, "home")), cart(13, 3, 2, (5, "home")),
        cart(12, 2, 9, (5, "home"), (6, "garden")),  # landed again with one product more
    ]
    return users, spark.createDataFrame(carts, CARTS)


def test_an_ingest_is_counted_and_needs_both_feeds(spark):
    users, carts = _landed(spark)
    regions = spark.createDataFrame([], "country string, region string")
    customers = ingest.load_raw_customers(users.where("id < 3"))
    orders = ingest.load_raw_orders(carts, customers, regions)
    assert tuple(ingest.ingest_summary(users.where("id < 3"), carts, customers, orders).first()) == (2, 5, 2, 4, 7, 6, 1)
    for feeds in ((users.limit(0), carts), (users, carts.limit(0))):
        with pytest.raises(ValueError, match="landed"):
            ingest.ingest_summary(*feeds, customers, orders)


def test_days_merge_into_the_same_metrics_and_updates_replace_only_theirs(spark, tmp_path):
    users, carts = _landed(spark)
    regions = spark.createDataFrame([], "country string, region string")

    def tables(before):
        customers = ingest.load_raw_customers(users.where(F.col("extracted_at") < before))
        landed = carts.where(F.col("extracted_at") < before)
        return staging.stg_customer_profiles(customers), staging.stg_orders(ingest.load_raw_orders(landed, customers, regions))

    since, path = T0 + timedelta(days=5), f"file://{tmp_path}/days"
    profiles, orders = tables(since)
    write_order_days(orders, path)
    assert rows(metrics_of_days(profiles, read_order_days(orders, path))) == rows(customer_metrics(profiles, orders))
    untouched = sorted((tmp_path / "days" / "day=2026-03-01").iterdir())

    profiles, orders = tables(T0 + timedelta(days=99))
    days = touched_days(users, carts, since)
    assert days == [date(2026, 3, 2), date(2026, 3, 3), date(2026, 3, 10)]
    write_order_days(orders, path, only=days)
    assert rows(metrics_of_days(profiles, read_order_days(orders, path))) == rows(customer_metrics(profiles, orders))
    assert sorted((tmp_path / "days" / "day=2026-03-01").iterdir()) == untouched
    assert "Expand" not in order_days(orders)._jdf.queryExecution().toString()


def test_a_day_keeps_each_product_once(spark):
    lines = [(n, 7, product, "toys") for n, product in enumerate((5, 5, 1 << 40, None))]
    orders = spark.createDataFrame(lines, "cart_id long, customer_id long, product_id long, product_category string").selectExpr(
        "*", "CAST(1 AS DECIMAL(10,2)) AS line_total", "1 AS quantity", "TIMESTAMP_NTZ '2026-03-01 10:00:00' AS created_at"
    )
    (day,) = order_days(orders).collect()
    assert (day.carts, day.categories, sorted(day.products)) == (4, ["toys"], [5, 1 << 40])

"""Updates of published tables, rows set aside, and JSON responses as the daily job's input."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from riskfold.operators import quarantine
from riskfold.plans import daily_run, jobs
from riskfold.schemas import COUNTRY_REGIONS
from riskfold.session import new_location
from riskfold.sources.documents import PayloadSources

T0, T1 = datetime(2026, 3, 1), datetime(2026, 3, 2)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _user(user_id, email, at):
    return (user_id, "Ann", "Lee", email, None, None, 30, "f", "U", None, None, None, at)


def _cart(cart_id, user_id, price, at):
    return (cart_id, user_id, [(1, "Cup", "home", 1, Decimal(price), Decimal(0))], at)


def test_reasons_of_rows_set_aside(spark):
    customers = quarantine.check_customers(spark.createDataFrame([(1, 17), (2, 18), (3, 120), (4, 121), (5, None)], "customer_id long, age int"))
    assert {r.customer_id: r.reasons for r in customers.collect()} == {1: ["age"], 2: [], 3: [], 4: ["age"], 5: ["age"]}
    lines = [(1, 10, 1, Decimal(0), 0), (2, 11, 1, Decimal(1), 1), (2, 11, 2, Decimal(1), -1)]
    raw = spark.createDataFrame(lines, "customer_id long, cart_id long, line_number int, price decimal(10,2), quantity int")
    orders = quarantine.check_orders(raw, customers.where("size(reasons) > 0"))
    assert {(r.cart_id, r.line_number): r.reasons for r in orders.collect()} == {
        (10, 1): ["price", "quantity", "customer"], (11, 1): [], (11, 2): ["quantity"],
    }


def test_the_daily_job_publishes_marts_from_the_rows_kept(spark, data_root):
    location = new_location(spark, "test-runs")
    report = daily_run.quarantine_bad_rows(spark, f"{data_root}/sf0.001", location)
    run = daily_run.DailyRun(spark, f"{data_root}/sf0.001", location, set_aside=True)
    assert {step: r["status"] for step, r in run.recorded().items()} == dict.fromkeys(daily_run.STEPS, "done")
    assert {r.reason for r in report.select("reason").distinct().collect()} == {"age", "price", "quantity", "customer"}
    for name, job in (("raw_customers", jobs.load_raw_customers), ("raw_orders", jobs.load_raw_orders)):
        everything = run.table(name).union(run.table(f"quarantined_{name}").drop("reasons"))
        assert _same(everything, job(spark, f"{data_root}/sf0.001"))
    assert run.table("customer_segmentation").where("age NOT BETWEEN 18 AND 120").isEmpty()


def test_json_responses_feed_the_daily_job(spark):
    location = new_location(spark, "test-payloads")
    # Made-up responses: a quote, a line break and an emoji in text, microseconds, a 64-bit id, an unknown field, no users.
    users = ['{"users": [{"id": 9007199254740993, "firstName": "A\\"\\n\\ud83d\\ude00", "extracted_at": "2026-03-01T10:00:00.000001", "x": 1}]}', '{"n": 0}']
    carts = ['{"carts": [{"id": 5, "userId": 9007199254740993, "extracted_at": "2026-03-01T10:00:00", "products": [{"id": 1, "price": 19.99}]}]}']
    for name, payloads in (("users", users), ("carts", carts), ("broken", ['{"users": []}'])):
        spark.createDataFrame([(p,) for p in payloads], "v string").write.option("maxRecordsPerFile", 1).text(f"{location}/{name}")
    spark.createDataFrame([("Peru", "SOUTH_AMERICA")], COUNTRY_REGIONS).write.parquet(f"{location}/country_regions.parquet")

    def ingest(carts):
        sources = PayloadSources(spark, location, f"{location}/users", f"{location}/{carts}")
        run = daily_run.DailyRun(spark, location, new_location(spark, "test-runs"), sources=sources)
        run.run(steps=daily_run.STEPS[:2])
        return run

    run = ingest("carts")
    customer, line = run.table("raw_customers").first(), run.table("raw_orders").first()
    assert (customer.customer_id, customer.first_name, customer.created_at.microsecond) == (9007199254740993, 'A"\n\U0001f600', 1)
    assert (line.customer_id, line.price, line.quantity, line.region) == (9007199254740993, Decimal("19.99"), 1, "OTHER")
    with pytest.raises(PySparkException, match="without a carts list"):
        ingest("broken")

"""Streaming jobs on payments and documents built here, stopped and restarted midway."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskfold.schemas import PAYMENTS, SHOP_USERS
from riskfold.session import new_location
from riskfold.streaming import common, customers, payments, rescoring

T0 = datetime(2026, 3, 1, 10, 0)


def _payment(pid, cust, ts, arrived, status="captured"):
    return (pid, cust, 900 + pid, ts, Decimal("10.00"), status, 1.0, 2.0, arrived)


def _batches():
    """Three landings in arrival order: replays, another status spelling, a declined and a days-late payment."""
    first = [_payment(i, 1, T0 + timedelta(hours=i), T0 + timedelta(hours=i, minutes=1)) for i in range(1, 5)]
    first += [first[0], first[1]]
    five = _payment(5, 1, T0 + timedelta(hours=5), T0 + timedelta(hours=5, minutes=1))
    second = [
        five,
        five,
        _payment(7, 2, T0, T0 + timedelta(hours=5, minutes=3), status=" CAPTURED"),
        _payment(8, 2, T0, T0 + timedelta(hours=5, minutes=4), status="declined"),
    ]
    third = [_payment(6, 1, T0 - timedelta(hours=2), T0 + timedelta(days=3))]
    return first, second, third


def _run_twice(spark, job):
    loc = new_location(spark, "test-streams")
    for i, rows in enumerate(_batches()):
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.parquet(f"{loc}/landing/slice_{i:03d}")
        job(common.payment_stream(spark, f"{loc}/landing/slice_*", 1), loc)
    return loc


def test_payments_land_exactly_once(spark):
    loc = _run_twice(spark, lambda s, loc: payments.land_payments(s, f"{loc}/table", f"{loc}/ck"))
    landed = payments.payments_table(spark, f"{loc}/table")
    assert sorted(r.payment_id for r in landed.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_daily_counts_include_late_rows(spark):
    loc = _run_twice(spark, lambda s, loc: payments.update_daily_counts(s, f"{loc}/daily", f"{loc}/ck"))
    got = {(r.customer_id, r.day.isoformat()): r.txn_count for r in payments.daily_counts_table(spark, f"{loc}/daily").collect()}
    assert got == {(1, "2026-03-01"): 6, (2, "2026-03-01"): 1}


def test_velocity_alert_moves_earlier_with_late_rows(spark):
    loc = _run_twice(spark, lambda s, loc: payments.raise_velocity_alerts(s, f"{loc}/alerts", f"{loc}/ck"))
    alerts = {r.customer_id: (r.first_alert_ts, r.max_in_24h) for r in payments.velocity_alert_table(spark, f"{loc}/alerts").collect()}
    # Five payments (1..5) alert at hour 5 at first; the late payment 6 moves the fifth to hour 4.
    assert alerts == {1: (T0 + timedelta(hours=4), 6)}
    emitted = payments.emitted_alerts(spark, f"{loc}/alerts").collect()
    assert [r.customer_id for r in emitted] == [1]


def test_payments_out_of_order_in_several_files_all_land(spark):
    loc = new_location(spark, "test-streams")
    for i, hour in enumerate([50, 2, 30, 1]):
        rows = [_payment(100 * i + k, k, T0 + timedelta(hours=k), T0 + timedelta(hours=hour, minutes=k)) for k in range(6)]
        spark.createDataFrame(rows + rows[:2], PAYMENTS).repartition(2).write.parquet(f"{loc}/landing/slice_{i:03d}")
    payments.land_payments(common.payment_stream(spark, f"{loc}/landing/slice_*", 3), f"{loc}/table", f"{loc}/ck")
    landed = [r.payment_id for r in payments.payments_table(spark, f"{loc}/table").collect()]
    assert sorted(landed) == [100 * i + k for i in range(4) for k in range(6)]


def test_a_batch_writes_few_files_for_a_day(spark):
    loc = new_location(spark, "test-streams")
    rows = [_payment(i, i, T0 + timedelta(minutes=i), T0 + timedelta(hours=1)) for i in range(200)]
    payments.land_batch(spark.createDataFrame(rows, PAYMENTS).repartition(8), f"{loc}/table", 0)
    landed = payments.payments_table(spark, f"{loc}/table")
    assert landed.count() == 200 and len(landed.inputFiles()) <= payments.DAY_FILES


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's writes and its commit does."""
    commits = Path(checkpoint.removeprefix("file:")) / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job,read",
    [
        (payments.land_payments, payments.payments_table),
        (payments.update_daily_counts, payments.daily_counts_table),
        (payments.raise_velocity_alerts, payments.velocity_alert_table),
    ],
)
def test_a_batch_that_runs_again_changes_nothing(spark, job, read, monkeypatch):
    monkeypatch.setattr(common, "MERGE_EVERY", 1)
    loc = _run_twice(spark, lambda s, loc: job(s, f"{loc}/out", f"{loc}/ck"))
    before = sorted(map(str, read(spark, f"{loc}/out").collect()))
    for _ in range(2):
        _forget_last_commit(f"{loc}/ck")
        job(common.payment_stream(spark, f"{loc}/landing/slice_*", 1), f"{loc}/out", f"{loc}/ck")
    assert before and sorted(map(str, read(spark, f"{loc}/out").collect())) == before
    if job is payments.raise_velocity_alerts:
        assert payments.emitted_alerts(spark, f"{loc}/out").count() == 1


def test_a_merged_log_reads_like_the_whole_one(spark, monkeypatch):
    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    root = new_location(spark, "test-log")
    batches = [[(n % 3, n), (9, n), (n + 10, None)] for n in range(6)]
    for n, rows in enumerate(batches):
        common.write_keyed_batch(spark.createDataFrame(rows, "k int, v int"), root, n, ["k"])
    for before in (None, 1, 3, 4, 5):  # merged up to batch 4, so earlier states come from the log itself
        newest = {k: v for rows in batches[:before] for k, v in rows}
        assert {r.k: r.v for r in common.current_rows(spark, root, ["k"], before).collect()} == newest
    # What the merge holds is no longer read from the log.
    common.write_batch(spark.createDataFrame([(99, 0)], "k int, v int"), root, 0)
    assert common.current_rows(spark, root, ["k"]).where("k = 99").isEmpty()


def _doc(uid, email, landed):
    return (uid, "Ann", "Lee", email, "555-0100", "1990-01-01", 30, "f", "U", None, None, None, landed)


def test_customer_upsert_keeps_the_newest_document(spark):
    loc = new_location(spark, "test-streams")
    newer = [_doc(1, "new@x.test", T0 + timedelta(days=2)), _doc(2, "b@x.test", T0)]
    older = [_doc(1, "old@x.test", T0), _doc(None, "lost@x.test", T0)]
    for i, rows in enumerate([newer, older]):
        spark.createDataFrame(rows, SHOP_USERS).coalesce(1).write.parquet(f"{loc}/landing/slice_{i:03d}")
        customers.upsert_customers(common.user_document_stream(spark, f"{loc}/landing/slice_*", 1), f"{loc}/table", f"{loc}/ck")
    got = {r.customer_id: (r.email, r.created_at, r.updated_at) for r in customers.customer_table(spark, f"{loc}/table").collect()}
    assert got == {1: ("new@x.test", T0, T0 + timedelta(days=2)), 2: ("b@x.test", T0, T0)}


def test_customers_are_known_from_their_table_alone(spark):
    loc = new_location(spark, "test-streams")
    landed = [_doc(1, "a@x.test", T0 + timedelta(days=1))], [_doc(1, "b@x.test", T0 + timedelta(days=2)), _doc(2, "c@x.test", T0)]
    for i, rows in enumerate(landed):
        spark.createDataFrame(rows, SHOP_USERS).coalesce(1).write.parquet(f"{loc}/landing/slice_{i:03d}")
        customers.upsert_customers(common.user_document_stream(spark, f"{loc}/landing/slice_*", 1), f"{loc}/table", f"{loc}/ck")
    before = sorted(map(str, customers.customer_table(spark, f"{loc}/table").collect()))
    _forget_last_commit(f"{loc}/ck")
    customers.upsert_customers(common.user_document_stream(spark, f"{loc}/landing/slice_*", 1), f"{loc}/table", f"{loc}/ck")
    assert len(before) == 2 and sorted(map(str, customers.customer_table(spark, f"{loc}/table").collect())) == before
    assert not (Path(f"{loc}/ck".removeprefix("file:")) / "state").exists()


def test_rescoring_gathers_a_history_once(spark, monkeypatch):
    seen = []

    def score(metrics, tx, cfg):
        seen.append((tx._jdf.queryExecution().optimizedPlan().toString(), sorted(r.payment_id for r in tx.collect())))
        return metrics.select("customer_id", *[F.lit(0).alias(c) for c in rescoring.RESCORED_COLUMNS if c != "customer_id"])

    monkeypatch.setattr(rescoring, "_score", score)
    metrics = spark.createDataFrame([(1,), (2,)], "customer_id long")
    _run_twice(spark, lambda s, loc: rescoring.rescore_stream(s, metrics, f"{loc}/out", f"{loc}/ck"))
    assert [ids for _, ids in seen] == [[], [1, 2, 3, 4], [1, 2, 3, 4, 5, 7], [1, 2, 3, 4, 5, 6]]
    assert not any("Join" in plan for plan, _ in seen)

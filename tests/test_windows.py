"""Bucketed per-customer windows against brute force on generated histories."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskfold.config import DEFAULT
from riskfold.functions.timecols import MICROS_PER_HOUR, epoch_micros
from riskfold.operators import patterns
from riskfold.operators.windows import previous_rows, trailing_counts


def history(n_customers=4, per_customer=60, seed=3):
    """Random transaction times with repeated times, long gaps and one very active customer."""
    rnd = random.Random(seed)
    rows, pid = [], 0
    start = datetime(2026, 1, 1)
    for c in range(n_customers):
        t = start + timedelta(minutes=rnd.randint(0, 600))
        for _ in range(per_customer * (5 if c == 0 else 1)):
            step = rnd.choice([0, 0, 1, 7, 30, 59, 60, 61, 600, 1439, 1440, 4000])
            t = t + timedelta(minutes=step, microseconds=rnd.choice([0, 0, 1]))
            pid += 1
            rows.append((pid, c, t, round(rnd.uniform(1, 500), 2), rnd.uniform(-60, 60), rnd.uniform(-170, 170)))
    return rows


def brute_trailing(rows, width):
    out = {}
    for pid, c, t, *_ in rows:
        out[pid] = sum(1 for _, c2, t2, *_ in rows if c2 == c and t - width < t2 <= t)
    return out


def test_trailing_counts_match_brute_force(spark):
    rows = history()
    df = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, ts timestamp_ntz, amount double, lat double, lon double")
    expected = brute_trailing(rows, timedelta(hours=1))
    for slot in (MICROS_PER_HOUR // 60, MICROS_PER_HOUR, 24 * MICROS_PER_HOUR):
        found = trailing_counts(df, "customer_id", "ts", MICROS_PER_HOUR, slot).collect()
        assert {(r.customer_id, r.ts): r.n for r in found} == {(c, t): expected[pid] for pid, c, t, *_ in rows}
        assert len(found) == len({r[1:3] for r in rows})


def test_previous_rows_match_sorted_history(spark):
    rows = history(seed=5)
    df = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, ts timestamp_ntz, amount double, lat double, lon double")
    df = df.withColumn("_us", epoch_micros(F.col("ts")))
    expected = {}
    for c in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == c), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(mine):
            expected[r[0]] = tuple(mine[i - j][0] if i - j >= 0 else None for j in (1, 2, 3))
    for bucket in (MICROS_PER_HOUR // 2, 5 * MICROS_PER_HOUR, 48 * MICROS_PER_HOUR):
        out = previous_rows(df, "customer_id", "_us", "payment_id", 3, bucket, ["payment_id"]).collect()
        got = {r.payment_id: tuple(r[f"prev_{j}"].payment_id if r[f"prev_{j}"] else None for j in (1, 2, 3)) for r in out}
        assert got == expected


def test_rolling_velocity_sees_runs_across_midnight(spark):
    times = [datetime(2026, 3, 1, 23, 0, s) for s in range(3)] + [datetime(2026, 3, 2, 1, 0, s) for s in range(2)]
    tx = spark.createDataFrame([(i, 7, t) for i, t in enumerate(times)], "payment_id bigint, customer_id bigint, ts timestamp_ntz")
    rolling = patterns.rolling_velocity(tx).first()
    assert rolling.max_in_24h == 5 and rolling.high_velocity
    daily = patterns.daily_velocity(tx.select("customer_id").distinct(), tx).first()
    assert daily.max_daily == 3 and daily.max_daily < DEFAULT.high_velocity_daily


def test_daily_velocity_example(spark):
    times = [datetime(2026, 2, 1, h) for h in range(1, 6)] + [datetime(2026, 2, 3, 9)]
    tx = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "payment_id bigint, customer_id bigint, ts timestamp_ntz")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    got = {r.customer_id: (r.max_daily, r.avg_daily, r.active_days) for r in patterns.daily_velocity(customers, tx).collect()}
    assert got == {1: (5, 3.0, 2), 2: (0, 0.0, 0)}


def test_amount_spike_and_travel(spark):
    t0 = datetime(2026, 5, 1, 12)
    rows = [
        (1, 1, t0, 10.0, 0.0, 0.0),
        (2, 1, t0 + timedelta(hours=1), 20.0, 0.0, 0.0),
        (3, 1, t0 + timedelta(hours=2), 30.0, 0.0, 0.0),
        (4, 1, t0 + timedelta(hours=3), 60.01, 0.0, 20.0),
        (5, 1, t0 + timedelta(hours=12), 1.0, 0.0, 40.0),
    ]
    tx = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, ts timestamp_ntz, amount double, lat double, lon double")
    tx = tx.withColumn("amount", F.col("amount").cast("decimal(20,2)"))
    spikes = patterns.amount_spike(tx).collect()
    assert [(r.payment_id, str(r.prev3_mean)) for r in spikes] == [(4, "20.000000")]
    travel = patterns.impossible_travel(tx).collect()
    assert [(r.payment_id, r.prev_payment_id) for r in travel] == [(4, 3)]
    assert abs(travel[0].distance_km - 2223.9) < 1.0 and travel[0].gap_minutes == 60.0


def test_pages_hold_every_transaction_in_order(spark):
    rows = history()
    df = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, ts timestamp_ntz, amount double, lat double, lon double")
    pages = {(r.customer_id, r.page): r for r in patterns.transaction_pages(df, page_rows=7).collect()}
    for customer in range(4):
        times = sorted(t for _, c, t, *_ in rows if c == customer)
        cut = [times[i : i + 7] for i in range(0, len(times), 7)]
        found = [pages.pop((customer, n)) for n in range(len(cut))]
        assert [(r.timestamps, r.txn_count, r.first_ts, r.last_ts) for r in found] == [(p, len(p), p[0], p[-1]) for p in cut]
    assert not pages

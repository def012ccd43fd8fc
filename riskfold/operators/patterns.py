"""Transaction-history signals per customer: timeline, velocity and the pattern detectors.

All read the captured transactions (one row per captured payment).  Grouped
aggregates combine map-side; the windowed detectors use the bucketed windows
of :mod:`riskfold.operators.windows`, so one very active customer does not
serialise the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.config import DEFAULT, RiskConfig
from riskfold.functions.geo import haversine_km
from riskfold.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
)
from riskfold.operators.windows import previous_rows, trailing_counts


def _with_micros(tx: DataFrame) -> DataFrame:
    return tx.withColumn("_us", epoch_micros(F.col("ts")))


def transaction_timeline(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Every customer's transaction times in ascending order, with first and last.

    Times are sorted per (customer, day) first and the day lists are then
    concatenated in day order, so the sorting work is spread over many groups.
    """
    per_day = tx.groupBy("customer_id", F.to_date("ts").alias("day")).agg(
        F.sort_array(F.collect_list("ts")).alias("times"),
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.flatten(
            F.transform(F.sort_array(F.collect_list(F.struct("day", "times"))), lambda s: s["times"])
        ).alias("timestamps"),
        F.sum("n").alias("txn_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    j = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        "first_ts",
        "last_ts",
        F.coalesce("timestamps", F.array().cast("array<timestamp_ntz>")).alias("timestamps"),
    )


# Transactions on one page of a timeline, and the stretch of time in which they are numbered together.
PAGE_ROWS = 1000
PAGE_SLOT = 10 * MICROS_PER_MINUTE


def transaction_pages(tx: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The transaction times of each customer on numbered pages of ``page_rows``; only a customer's last is shorter.

    No row or task holds a whole history: a transaction's position is the number
    of the customer's transactions in earlier slots plus its place in its own.
    """
    slotted = tx.select("customer_id", "payment_id", "ts", F.floor(epoch_micros(F.col("ts")) / PAGE_SLOT).alias("slot"))
    earlier = Window.partitionBy("customer_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy("customer_id", "slot").agg(F.count("*").alias("n"))
    slots = slots.select("customer_id", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("customer_id", "slot").orderBy("ts", "payment_id"))
    page = F.expr(f"(before + place - 1) div {page_rows}").alias("page")
    placed = slotted.withColumn("place", place).join(slots, ["customer_id", "slot"])
    return placed.groupBy("customer_id", page).agg(
        F.count("*").alias("txn_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sort_array(F.collect_list("ts")).alias("timestamps"),
    )


def daily_counts(tx: DataFrame) -> DataFrame:
    """Transactions per customer and calendar day of ``ts``."""
    return tx.groupBy("customer_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("n"))


def velocity_per_customer(tx: DataFrame) -> DataFrame:
    """Active days, busiest day and mean per active day, for customers with transactions."""
    per_customer = daily_counts(tx).groupBy("customer_id").agg(
        F.count("*").alias("active_days"), F.max("n").alias("max_daily"), F.sum("n").alias("txns")
    )
    return per_customer.select(
        "customer_id",
        F.col("active_days").cast("long"),
        F.col("max_daily").cast("long"),
        (F.col("txns") / F.col("active_days")).cast("double").alias("avg_daily"),
    )


def daily_velocity(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Busiest day and mean per active day, for every customer (zeros without transactions)."""
    j = customers.select("customer_id").join(velocity_per_customer(tx), "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("max_daily", F.lit(0)).cast("long").alias("max_daily"),
        F.coalesce("avg_daily", F.lit(0.0)).alias("avg_daily"),
    )


def burst_pattern(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Most transactions of a customer inside any trailing hour, and whether that reaches three."""
    counted = trailing_counts(tx, "customer_id", "ts", cfg.burst_window_minutes * MICROS_PER_MINUTE, cfg.slot_minutes * MICROS_PER_MINUTE)
    return counted.groupBy("customer_id").agg(F.max("n").alias("max_in_hour")).select(
        "customer_id",
        F.col("max_in_hour").cast("long").alias("max_in_hour"),
        (F.col("max_in_hour") >= cfg.burst_min_transactions).alias("burst"),
    )


def rolling_velocity(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Most transactions of a customer inside any trailing 24 hours, across midnight."""
    counted = rolling_counts(tx, cfg)
    return counted.groupBy("customer_id").agg(F.max("n").alias("max_in_24h")).select(
        "customer_id",
        F.col("max_in_24h").cast("long").alias("max_in_24h"),
        (F.col("max_in_24h") >= cfg.rolling_min_transactions).alias("high_velocity"),
    )


def rolling_counts(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each time a customer paid at, with ``n``, their transactions in the trailing 24 hours."""
    return trailing_counts(tx, "customer_id", "ts", cfg.rolling_window_hours * MICROS_PER_HOUR, cfg.slot_minutes * MICROS_PER_MINUTE)


def velocity_alerts(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """First time each customer reaches the rolling-velocity threshold, with the greatest count."""
    counted = rolling_counts(tx, cfg)
    hit = F.col("n") >= cfg.rolling_min_transactions
    return (
        counted.groupBy("customer_id")
        .agg(F.min(F.when(hit, F.col("ts"))).alias("first_alert_ts"), F.max("n").alias("max_in_24h"))
        .where(F.col("first_alert_ts").isNotNull())
        .select("customer_id", "first_alert_ts", F.col("max_in_24h").cast("long").alias("max_in_24h"))
    )


def off_hours_activity(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Customers with at least half of their transactions outside business hours."""
    h = F.hour("ts")
    off = (h < cfg.business_hours_start) | (h >= cfg.business_hours_end)
    agg = tx.groupBy("customer_id").agg(F.count("*").alias("txn_count"), F.count_if(off).alias("off_hours_count"))
    return agg.select(
        "customer_id",
        F.col("txn_count").cast("long").alias("txn_count"),
        F.col("off_hours_count").cast("long").alias("off_hours_count"),
        (F.col("off_hours_count") * 2 >= F.col("txn_count")).alias("off_hours"),
    )


def impossible_travel(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Consecutive located transactions too far apart for the time between them."""
    located = _with_micros(
        tx.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            "payment_id", "customer_id", "ts", "lat", "lon"
        )
    )
    bucket = cfg.window_bucket_hours * MICROS_PER_HOUR
    paired = previous_rows(located, "customer_id", "_us", "payment_id", 1, bucket, ["payment_id", "_us", "lat", "lon"])
    p = F.col("prev_1")
    dist = haversine_km(p["lat"], p["lon"], F.col("lat"), F.col("lon"))
    gap = (F.col("_us") - p["_us"]) / F.lit(float(MICROS_PER_MINUTE))
    out = paired.where(p.isNotNull()).select(
        "payment_id",
        p["payment_id"].alias("prev_payment_id"),
        "customer_id",
        dist.alias("distance_km"),
        gap.cast("double").alias("gap_minutes"),
    )
    return out.where((F.col("distance_km") > cfg.travel_min_km) & (F.col("gap_minutes") <= cfg.travel_max_hours * 60))


def amount_spike(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Transactions above ``spike_factor`` times the mean of the customer's previous three."""
    k = cfg.spike_lookback
    priced = _with_micros(tx.where(F.col("amount").isNotNull()).select("payment_id", "customer_id", "ts", "amount"))
    bucket = cfg.window_bucket_hours * MICROS_PER_HOUR
    prev = previous_rows(priced, "customer_id", "_us", "payment_id", k, bucket, ["amount"])
    total = F.col("prev_1")["amount"]
    for j in range(2, k + 1):
        total = total + F.col(f"prev_{j}")["amount"]
    full = F.col(f"prev_{k}").isNotNull()
    # amount > factor x (total / k), compared without dividing so it stays exact.
    spike = F.col("amount") * k > total * cfg.spike_factor
    return prev.where(full & spike).select(
        "payment_id",
        "customer_id",
        "ts",
        "amount",
        F.round(total / F.lit(k), 6).cast("decimal(24,6)").alias("prev3_mean"),
    )


def new_customer_high_activity(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Orders and spend within the first 30 days after each customer's first transaction.

    Whole days are summed before the join; single transactions are joined only on
    the day on which the 30 days end, so a very active customer stays small there.
    """
    dated = tx.select("customer_id", "ts", "amount", F.to_date("ts").alias("day"))
    totals = [F.count("*").alias("n"), F.sum("amount").alias("spent")]
    days = dated.groupBy("customer_id", "day").agg(*totals, F.min("ts").alias("day_start"))
    end = F.col("first_ts") + F.make_interval(days=F.lit(cfg.new_customer_days))
    first = days.groupBy("customer_id").agg(F.min("day_start").alias("first_ts")).withColumn("end_ts", end)
    whole = days.join(first, "customer_id").where(F.col("day") < F.to_date("end_ts")).select("customer_id", "first_ts", "n", "spent")
    last_day = (
        dated.join(first.withColumn("day", F.to_date("end_ts")), ["customer_id", "day"])
        .where("ts < end_ts")
        .groupBy("customer_id", "first_ts")
        .agg(*totals)
    )
    agg = whole.unionByName(last_day).groupBy("customer_id", "first_ts").agg(F.sum("n").alias("orders_30d"), F.sum("spent").alias("spent_30d"))
    spent = F.coalesce("spent_30d", F.lit(0)).cast("decimal(30,2)")
    return agg.select(
        "customer_id",
        "first_ts",
        F.col("orders_30d").cast("long").alias("orders_30d"),
        spent.alias("spent_30d"),
        ((F.col("orders_30d") >= cfg.new_customer_orders) | (spent > F.lit(cfg.new_customer_spend))).alias("flagged"),
    )


def customer_velocity_profile(tx: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Rolling velocity, bursts, impossible travel and amount spikes of every customer with a transaction."""
    travel = impossible_travel(tx, cfg).groupBy("customer_id").agg(F.count("*").alias("travel_pairs"))
    spikes = amount_spike(tx, cfg).groupBy("customer_id").agg(F.count("*").alias("spikes"))
    found = rolling_velocity(tx, cfg).join(burst_pattern(tx, cfg), "customer_id")
    return (
        found.join(travel, "customer_id", "left")
        .join(spikes, "customer_id", "left")
        .fillna(0, ["travel_pairs", "spikes"])
        .selectExpr(
            "customer_id", "max_in_24h", "high_velocity", "max_in_hour", "burst",
            "travel_pairs", "travel_pairs > 0 AS impossible_travel", "spikes", "spikes > 0 AS amount_spike",
        )
    )

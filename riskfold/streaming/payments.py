"""Streaming payment jobs: exactly-once landing, per-day counts and velocity alerts.

All of them land payments in a log partitioned by micro-batch and payment day.
Replays of a payment are identical rows, so they fall on the same day: a new
micro-batch is compared only with the days that it touches.  That keeps every
payment exactly once however late or out of order it arrives, without state that
grows in memory.  A micro-batch that runs again after a stop reads only earlier
ones and replaces its own folder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.config import DEFAULT, RiskConfig
from riskfold.operators import patterns
from riskfold.schemas import PAYMENTS
from riskfold.streaming.common import batch_path, current_rows, read_log, run_to_end, write_batch, write_keyed_batch

LOG_SCHEMA = T.StructType([*PAYMENTS.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])
# The day under which payments without a payment time are kept.
NO_DAY = date(1970, 1, 1)
# Files that a micro-batch writes for a day, at most.
DAY_FILES = 4


def captured(payments: DataFrame) -> DataFrame:
    """The rows the fraud detectors count: captured, with a customer and a payment time."""
    return payments.where(
        (F.lower(F.trim("status")) == "captured") & F.col("customer_id").isNotNull() & F.col("ts").isNotNull()
    )


def payment_log(spark: SparkSession, log: str) -> DataFrame:
    """Every payment landed so far, with its micro-batch and payment day."""
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def land_batch(batch: DataFrame, log: str, batch_id: int) -> tuple[DataFrame, list[date]]:
    """Append the payments that no earlier micro-batch brought; returns them and the days they fall on."""
    spark = batch.sparkSession
    landing = batch.select(*PAYMENTS.names, F.coalesce(F.to_date("ts"), F.lit(NO_DAY)).alias("day"))
    fresh = landing.dropDuplicates(["payment_id"])
    try:
        earlier = payment_log(spark, log).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # nothing landed yet
        earlier = None
    if earlier is not None:
        touched = [r.day for r in landing.select("day").distinct().collect()]
        fresh = fresh.join(earlier.where(F.col("day").isin(touched)).select("payment_id"), "payment_id", "left_anti")
    # Each day goes to few tasks; else every task writes a file for every day, and later batches list and open them all.
    dealt = fresh.repartition("day", F.pmod(F.xxhash64("payment_id"), F.lit(DAY_FILES)))
    dealt.write.mode("overwrite").partitionBy("day").parquet(batch_path(log, batch_id))
    landed = payment_log(spark, log).where(F.col("batch_id") == batch_id)
    return landed, [r.day for r in landed.select("day").distinct().collect()]


def land_payments(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Appends every payment exactly once to the table at ``table``."""
    run_to_end(stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, table, bid) and None), checkpoint)


def payments_table(spark: SparkSession, table: str) -> DataFrame:
    return payment_log(spark, table).select(*PAYMENTS.names)


def update_daily_counts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keeps (customer, day) counts of captured payments current in a keyed update log.

    Each micro-batch counts again the customers and days that it brought payments for.
    """
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new, days = land_batch(batch, f"{root}/payments", batch_id)
        touched = captured(new).select("customer_id", "day").distinct()
        known = payment_log(spark, f"{root}/payments").where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
        counts = captured(known).groupBy("customer_id", "day").agg(F.count("*").alias("txn_count"))
        write_keyed_batch(counts.join(touched, ["customer_id", "day"], "left_semi"), f"{root}/counts", batch_id, ["customer_id", "day"])

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def daily_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, f"{root}/counts", ["customer_id", "day"])


def raise_velocity_alerts(stream: DataFrame, root: str, checkpoint: str, cfg: RiskConfig = DEFAULT) -> None:
    """Maintains, per customer, the first time five payments fell within 24 hours.

    A new payment changes the trailing counts of its own day and the next, which
    need the day before as well; only those days of the affected customers are
    counted again.  Counts only grow as payments arrive, so the stored first
    alert can only move earlier and the greatest count only up.  Customers
    crossing the threshold for the first time get a row in ``<root>/emitted``.
    """
    spark = stream.sparkSession
    reach = -(-cfg.rolling_window_hours // 24)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new, days = land_batch(batch, f"{root}/payments", batch_id)
        around = sorted({d + timedelta(days=k) for d in days for k in range(-reach, reach + 1)})
        known = payment_log(spark, f"{root}/payments").where((F.col("batch_id") <= batch_id) & F.col("day").isin(around))
        touched = captured(new).select("customer_id").distinct()
        counted = patterns.rolling_counts(captured(known).join(touched, "customer_id", "left_semi"), cfg)
        found = counted.groupBy("customer_id").agg(
            F.min(F.when(F.col("n") >= cfg.rolling_min_transactions, F.col("ts"))).alias("found_ts"),
            F.max("n").cast("long").alias("found_max"),
        )
        before = current_rows(spark, f"{root}/state", ["customer_id"], before=batch_id)
        if before is None:
            before = spark.createDataFrame([], "customer_id bigint, first_alert_ts timestamp_ntz, max_in_24h bigint")
        merged = found.join(before, "customer_id", "left").select(
            "customer_id",
            F.least("found_ts", "first_alert_ts").alias("first_alert_ts"),
            F.greatest("found_max", "max_in_24h").alias("max_in_24h"),
            (F.col("first_alert_ts").isNull() & F.col("found_ts").isNotNull()).alias("is_new"),
        )
        write_keyed_batch(merged, f"{root}/state", batch_id, ["customer_id"])
        written = spark.read.parquet(batch_path(f"{root}/state", batch_id))
        write_batch(written.where("is_new").drop("is_new"), f"{root}/emitted", batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def velocity_alert_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer who reached the threshold: first alert time and greatest 24-hour count."""
    state = current_rows(spark, f"{root}/state", ["customer_id"])
    return state.where(F.col("first_alert_ts").isNotNull()).select("customer_id", "first_alert_ts", "max_in_24h")


def emitted_alerts(spark: SparkSession, root: str) -> DataFrame | None:
    return read_log(spark, f"{root}/emitted")

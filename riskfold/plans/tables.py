"""The pipeline's tables as lazy DataFrames over one folder of landed sources.

Each property is built once per instance and shares its subplans with the
others, so one query plans each table once.  The daily run, which needs
them all, publishes each table and reads it back instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskfold.config import DEFAULT, RiskConfig
from riskfold.operators import customer360, ingest, marts, patterns, scoring, staging
from riskfold.session import new_location
from riskfold.sources.tables import Sources, read_table


class RiskTables:
    def __init__(self, spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT, before: str | None = None):
        self.spark = spark
        self.cfg = cfg
        self.src = Sources(spark, source_dir, before)

    # Ingest
    @cached_property
    def raw_customers(self) -> DataFrame:
        return ingest.load_raw_customers(self.src.shop_users)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return ingest.load_raw_orders(self.src.carts, self.raw_customers, self.src.country_regions)

    @cached_property
    def transactions(self) -> DataFrame:
        return ingest.captured_transactions(self.src.payments)

    # Staging
    @cached_property
    def profiles(self) -> DataFrame:
        return staging.stg_customer_profiles(self.raw_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def metrics(self) -> DataFrame:
        return customer360.customer_metrics(self.profiles, self.stg_orders)

    # Transaction signals
    @cached_property
    def daily_velocity(self) -> DataFrame:
        return patterns.daily_velocity(self.metrics, self.transactions)

    @cached_property
    def burst(self) -> DataFrame:
        return patterns.burst_pattern(self.transactions, self.cfg)

    @cached_property
    def travel(self) -> DataFrame:
        return patterns.impossible_travel(self.transactions, self.cfg)

    @cached_property
    def off_hours(self) -> DataFrame:
        return patterns.off_hours_activity(self.transactions, self.cfg)

    # Scoring
    @cached_property
    def scored(self) -> DataFrame:
        velocity = patterns.velocity_per_customer(self.transactions)
        signals = scoring.risk_signals(self.metrics, velocity, self.burst, self.travel, self.off_hours)
        return scoring.score_signals(signals, self.cfg)

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.score_customers(self.scored, self.cfg)

    # Marts
    @cached_property
    def segments(self) -> DataFrame:
        return marts.customer_segments(self.metrics, self.scores)

    @cached_property
    def segmentation(self) -> DataFrame:
        # The ranking reads all customers too, so they are stored before it.
        path = new_location(self.spark, "segments")
        self.segments.write.parquet(path)
        stored = read_table(self.spark, path)
        return marts.ranked_segments(stored, stored)

    @cached_property
    def fraud_analytics(self) -> DataFrame:
        return marts.fraud_analytics(self.metrics, self.scores)

    @cached_property
    def high_value(self) -> DataFrame:
        return marts.high_value_customers(self.metrics, self.scores)

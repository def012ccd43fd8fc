"""Reports of a finished daily run, built from the tables it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import reports
from riskfold.plans.daily_run import DailyRun
from riskfold.session import new_location
from riskfold.sources.tables import write_table

# Each report with the stored tables that it reads.
REPORTS = (
    (reports.customers_by_segment, "customer_segmentation"),
    (reports.revenue_by_tier, "customer_segmentation"),
    (reports.top_customers, "customer_segmentation"),
    (reports.activity_distribution, "customer_segmentation"),
    (reports.risk_level_distribution, "fraud_scores"),
    (reports.top_risk_customers, "fraud_analytics", "customer_segmentation"),
    (reports.risk_factor_breakdown, "fraud_scores"),
    (reports.fraud_summary, "fraud_scores"),
    (reports.vip_analysis, "high_value_customers"),
    (reports.revenue_at_risk, "high_value_customers"),
    (reports.segment_performance, "customer_segmentation"),
    (reports.customer_lifecycle, "customer_segmentation"),
    (reports.action_queue, "fraud_analytics"),
    (reports.revenue_by_segment_tier, "customer_segmentation"),
    (reports.retention_risk, "high_value_customers"),
    (reports.high_risk_customers, "fraud_analytics"),
    (reports.segment_lifetime_value, "customer_segmentation"),
    (reports.customers_by_retention, "high_value_customers"),
)


def publish_run_reports(run: DailyRun) -> DataFrame:
    """Store every report at the run's location, replacing earlier ones; returns their row counts.

    Fails when the run has not stored its marts.
    """
    stored = [
        (report.__name__, write_table(report(*map(run.table, tables)), f"{run.location}/reports/{report.__name__}")["rows"])
        for report, *tables in REPORTS
    ]
    return run.spark.createDataFrame(stored, "report string, rows_written bigint")


def publish_reports(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the daily job, or resume the one at ``location``, and publish its reports."""
    run = DailyRun(spark, source_dir, location or new_location(spark, "runs"), gate="report")
    run.run()
    return publish_run_reports(run)

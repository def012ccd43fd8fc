"""Source profiling and the quality gate that decides whether a run may continue.

Each profile is one fused aggregate over its table; its counts are listed apart, so that
a job can take them while it writes the table.  The checks, gate and
recommendations are projections of those one-row results; only the gate's
single row reaches the driver, to stop the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _pct(count: str, total: str) -> Column:
    return F.coalesce(F.try_divide(F.col(count) * 100.0, F.col(total)), F.lit(0.0))


def customer_counts() -> list[Column]:
    """What ``customer_completeness`` counts in the raw customers."""
    return [
        F.count("*").alias("total_customers"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(_missing("email")).alias("missing_email"),
        F.count_if(_missing("phone")).alias("missing_phone"),
        F.count_if(_missing("country")).alias("missing_country"),
    ]


def completeness_of_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "total_customers",
        "missing_customer_id",
        "missing_email",
        _pct("missing_email", "total_customers").alias("missing_email_pct"),
        "missing_phone",
        _pct("missing_phone", "total_customers").alias("missing_phone_pct"),
        "missing_country",
        _pct("missing_country", "total_customers").alias("missing_country_pct"),
    )


def customer_completeness(raw_customers: DataFrame) -> DataFrame:
    return completeness_of_counts(raw_customers.agg(*customer_counts()))


def line_counts() -> list[Column]:
    """What ``transaction_integrity`` counts in the raw order lines."""
    c = F.col
    return [
        F.count("*").alias("total_lines"),
        F.count_if(c("price") <= 0).alias("nonpositive_price"),
        F.count_if(c("quantity") <= 0).alias("nonpositive_quantity"),
        F.count_if(c("created_at").isNull()).alias("null_created_at"),
        F.count_if(_missing("product_category")).alias("missing_category"),
        F.count_if(c("price") > 10000).alias("high_price"),
    ]


def transaction_integrity(raw_orders: DataFrame) -> DataFrame:
    """Profile of unit prices, quantities, dates and categories of the raw lines."""
    return raw_orders.agg(
        *line_counts(), F.avg("price").cast("decimal(14,6)").alias("avg_price"), F.max("price").alias("max_price")
    )


def _check(name: str, failed: Column, status: str, issues: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.when(failed, F.lit(status)).otherwise(F.lit("PASS")).alias("status"),
        F.when(failed, issues.cast("long")).otherwise(F.lit(0).cast("long")).alias("issue_count"),
    )


def source_quality_checks(completeness: DataFrame, integrity: DataFrame) -> DataFrame:
    """One row per named check, from the two one-row profiles.

    Without customers the three customer checks are replaced by ``no_data_found``.
    """
    c = F.col
    row = completeness.crossJoin(integrity)
    no_data = c("total_customers") == 0
    customer_checks = F.when(
        no_data,
        F.array(F.struct(F.lit("no_data_found").alias("check_name"), F.lit("CRITICAL").alias("status"), F.lit(1).cast("long").alias("issue_count"))),
    ).otherwise(
        F.array(
            _check("customer_id_integrity", c("missing_customer_id") > 0, "CRITICAL", c("missing_customer_id")),
            _check("email_completeness", c("missing_email_pct") > 20, "WARNING", c("missing_email")),
            F.struct(F.lit("geographic_completeness").alias("check_name"), F.lit("INFO").alias("status"), F.lit(0).cast("long").alias("issue_count")),
        )
    )
    order_checks = F.array(
        _check("transaction_amounts", c("nonpositive_price") > 0, "CRITICAL", c("nonpositive_price")),
        _check("transaction_quantities", c("nonpositive_quantity") > 0, "CRITICAL", c("nonpositive_quantity")),
        _check("transaction_dates", c("null_created_at") > 0, "WARNING", c("null_created_at")),
        _check("high_amount_anomaly", c("high_price") * 100 > c("total_lines") * 5, "WARNING", c("high_price")),
    )
    return row.select(F.inline(F.concat(customer_checks, order_checks)))


def quality_gate(checks: DataFrame) -> DataFrame:
    """Score, level and the continue decision of a set of checks, as one row."""
    c = F.col
    agg = checks.agg(
        F.count("*").alias("total_checks"),
        F.count_if(c("status") == "PASS").alias("checks_passed"),
        F.coalesce(F.sum(F.when(c("status") == "CRITICAL", c("issue_count"))), F.lit(0)).cast("long").alias("critical_issues"),
        (
            F.coalesce(F.sum(F.when(c("status") == "WARNING", c("issue_count"))), F.lit(0))
            + F.max(F.when(c("check_name") == "no_data_found", 1).otherwise(0))
        ).cast("long").alias("total_issues"),
    )
    score = F.coalesce(F.try_divide(c("checks_passed").cast("double"), c("total_checks").cast("double")), F.lit(0.0))
    level = F.when(c("quality_score") >= 0.9, "EXCELLENT").when(c("quality_score") >= 0.7, "GOOD").when(
        c("quality_score") >= 0.5, "FAIR"
    ).otherwise("POOR")
    return agg.withColumn("quality_score", score).select(
        "total_checks",
        "checks_passed",
        "quality_score",
        level.alias("quality_level"),
        "critical_issues",
        "total_issues",
        ((c("critical_issues") == 0) & (c("quality_score") >= 0.7)).alias("can_continue"),
    )


class QualityGateFailed(RuntimeError):
    """Raised when the source checks do not allow the run to continue."""


def enforce_gate(gate: DataFrame) -> dict:
    """Brings the gate's single row to the driver and stops the run when it cannot continue."""
    row = gate.first().asDict()
    if not row["can_continue"]:
        raise QualityGateFailed(
            f"quality gate failed: level {row['quality_level']}, score {row['quality_score']:.2f}, "
            f"{row['critical_issues']} critical issues"
        )
    return row


# Advice given by the recommendations, keyed by what triggers it.
ADVICE = {
    "email": "Improve email capture: more than a fifth of customers have no usable email.",
    "amount": "Review unusually high unit prices before trusting revenue figures.",
    "level": "Data quality is acceptable for analytics; keep monitoring the source checks.",
    "fallback": "Investigate the failed critical checks before using the data.",
}


def quality_recommendations(gate: DataFrame, checks: DataFrame) -> DataFrame:
    """Readiness flags and advice derived from the gate and the checks, as one row."""
    c = F.col
    flags = checks.agg(
        F.max(F.when((c("check_name") == "email_completeness") & (c("status") == "WARNING"), True).otherwise(False)).alias("email_warn"),
        F.max(F.when((c("check_name") == "high_amount_anomaly") & (c("status") == "WARNING"), True).otherwise(False)).alias("amount_warn"),
    )
    row = gate.crossJoin(flags)
    email = F.coalesce(c("email_warn"), F.lit(False))
    amount = F.coalesce(c("amount_warn"), F.lit(False))
    ok_level = c("quality_level").isin("EXCELLENT", "GOOD", "FAIR")
    items = F.array_compact(
        F.array(
            F.when(email, F.lit(ADVICE["email"])),
            F.when(amount, F.lit(ADVICE["amount"])),
            F.when(ok_level, F.lit(ADVICE["level"])),
            F.when(~(email | amount | ok_level), F.lit(ADVICE["fallback"])),
        )
    )
    return row.select(
        F.when(c("quality_score") > 0.8, "HIGH").otherwise("MEDIUM").alias("customer_360_readiness"),
        F.when(c("critical_issues") == 0, "READY").otherwise("BLOCKED").alias("fraud_detection_readiness"),
        c("quality_level").alias("data_governance_compliance"),
        items.alias("recommendations"),
        F.size(items).cast("int").alias("advice_count"),
    )

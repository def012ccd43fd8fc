"""The daily job: landed documents to marts, step by step, resumable after a stop.

Every run writes under its own run location: published tables go to
``<run>/tables/<name>`` and each finished step leaves a small state record in
``<run>/steps/<step>``.  Starting a run again on the same location skips the
steps already recorded, so a resumed run publishes the same tables as one
that was never stopped.  Each step reads the tables of the steps before it,
which also cuts the lineage between steps.  Row counts and the figures that the
quality gate judges are taken while the tables are written.
"""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from riskfold.config import DEFAULT, RiskConfig
from riskfold.operators import contracts, customer360, ingest, marts, monitoring, quality, quarantine, scoring, staging
from riskfold.operators.masking import MaskingPolicy, mask_customers
from riskfold.schemas import TASK_RUNS
from riskfold.session import new_location
from riskfold.sources.tables import Sources, read_table, write_table

STEPS = ("ingest_customers", "ingest_orders", "quality_gate", "staging", "scoring", "marts", "contract_suite")

STEP_STATUS_SCHEMA = "step string, status string, rows_written bigint"


class RunInterrupted(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


class RunFailed(RuntimeError):
    """Raised when a step of a finished run has failed."""


class DailyRun:
    """One run of the daily job at one run location.

    With ``set_aside``, raw rows that break the gate or the accepted age range
    are stored in ``quarantined_<table>`` with their reasons, and the run goes on
    with the rest.  ``sources`` replaces the Parquet tables of ``source_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        location: str,
        cfg: RiskConfig = DEFAULT,
        gate: str = "enforce",
        masking: MaskingPolicy = MaskingPolicy(),
        set_aside: bool = False,
        sources: Sources | None = None,
    ):
        if gate not in ("enforce", "report"):
            raise ValueError("gate must be 'enforce' or 'report'")
        self.spark, self.cfg, self.gate, self.masking = spark, cfg, gate, masking
        self.set_aside = set_aside
        self.src = sources or Sources(spark, source_dir)
        self.location = location.rstrip("/")

    # Tables and step records
    def table_path(self, name: str) -> str:
        return f"{self.location}/tables/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.table_path(name))

    def _publish(self, tables: dict[str, DataFrame]) -> int:
        return sum(write_table(df, self.table_path(name))["rows"] for name, df in tables.items())

    def _publish_profiled(self, name: str, df: DataFrame, counts: list[Column]) -> tuple[int, dict]:
        """Publish a raw table; returns its rows and the counts that the quality gate needs."""
        profile = write_table(df, self.table_path(name), counts)
        return profile.pop("rows"), profile

    def _record(self, step: str, status: str, rows: int | None, details: dict | None = None) -> None:
        details = details or {}
        ended = datetime.now(UTC).replace(tzinfo=None)
        attempt = {"ended_at": ended.isoformat(), "duration_sec": details.get("duration_sec"), "rows": rows, "status": status}
        attempts = [*self.recorded().get(step, {}).get("attempts", []), attempt]
        record = json.dumps({"step": step, "status": status, "rows_written": rows, "details": details, "attempts": attempts}, default=str)
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.location}/steps/{step}"
        )

    def recorded(self) -> dict[str, dict]:
        """Step records already written at this location."""
        try:
            lines = self.spark.read.text(f"{self.location}/steps/*").collect()
        except AnalysisException:
            return {}
        records = [json.loads(r.value) for r in lines]
        return {r["step"]: r for r in records}

    def task_runs(self) -> DataFrame:
        """This run's step attempts, in the columns of a scheduler's task log."""
        run_id, rows = zlib.crc32(self.location.encode()), []
        for step, record in self.recorded().items():
            for number, a in enumerate(record.get("attempts", []), 1):
                seconds = a["duration_sec"] or 0.0
                started = datetime.fromisoformat(a["ended_at"]) - timedelta(seconds=seconds)
                state = "success" if a["status"] == "done" else a["status"]
                task = (run_id << 16) + (STEPS.index(step) << 8) + number
                rows.append((task, run_id, "daily_risk_run", step, number, started, seconds / 60, a["rows"], state))
        return self.spark.createDataFrame(rows, TASK_RUNS)

    def summary(self) -> DataFrame:
        """This run by step: attempts, duration, rows and outcome."""
        return monitoring.daily_run_summary(self.task_runs())

    def _set_aside(self, name: str, checked: DataFrame) -> DataFrame:
        """Store the rows with a reason, whole and with their reasons; returns the others."""
        self._publish({f"checked_{name}": checked})
        checked = self.table(f"checked_{name}")
        self._publish({f"quarantined_{name}": checked.where("size(reasons) > 0")})
        return checked.where("size(reasons) = 0").drop("reasons")

    # Steps
    def _ingest_customers(self):
        users = self.src.shop_users
        if users.isEmpty():
            raise ValueError("no user documents landed; the run stops")
        customers = mask_customers(ingest.load_raw_customers(users), self.masking)
        if self.set_aside:
            customers = self._set_aside("raw_customers", quarantine.check_customers(customers))
        rows, profile = self._publish_profiled("raw_customers", customers, quality.customer_counts())
        return "done", rows, {"profile": profile}

    def _ingest_orders(self):
        carts = self.src.carts
        if carts.isEmpty():
            raise ValueError("no cart documents landed; the run stops")
        all_rows = "checked_" if self.set_aside else ""
        customers = self.table(f"{all_rows}raw_customers")
        orders = ingest.load_raw_orders(carts, customers, self.src.country_regions)
        if self.set_aside:
            orders = self._set_aside("raw_orders", quarantine.check_orders(orders, self.table("quarantined_raw_customers")))
        rows, profile = self._publish_profiled("raw_orders", orders, quality.line_counts())
        summary = ingest.ingest_summary(self.src.shop_users, carts, customers, self.table(f"{all_rows}raw_orders"))
        return "done", rows, {**summary.first().asDict(), "profile": profile}

    def _quality_gate(self):
        records = self.recorded()
        customers, lines = (
            self.spark.createDataFrame([tuple(profile.values())], ", ".join(f"{name} long" for name in profile))
            for profile in (records[step]["details"]["profile"] for step in ("ingest_customers", "ingest_orders"))
        )
        checks = quality.source_quality_checks(quality.completeness_of_counts(customers), lines)
        result = quality.quality_gate(checks)
        gate = result.first().asDict()
        gate["advice"] = quality.quality_recommendations(result, checks).first().asDict()
        ok = gate["can_continue"] or self.gate == "report"
        return ("done" if ok else "failed"), None, gate

    def _staging(self):
        profiles = staging.stg_customer_profiles(self.table("raw_customers"))
        orders = staging.stg_orders(self.table("raw_orders"))
        rows = self._publish({"stg_customer_profiles": profiles, "stg_orders": orders})
        metrics = customer360.customer_metrics(self.table("stg_customer_profiles"), self.table("stg_orders"))
        rows += self._publish({"stg_customer_metrics": metrics})
        return "done", rows, {}

    def _scoring(self):
        metrics = self.table("stg_customer_metrics")
        if metrics.isEmpty():
            raise ValueError("customer metrics are empty; nothing to score")
        tx = ingest.captured_transactions(self.src.payments)
        # Scores, alerts and figures of the run all come from one scoring.
        self._publish({"scored_customers": scoring.score_history(metrics, tx, self.cfg)})
        scored = self.table("scored_customers")
        rows = self._publish({"fraud_scores": scoring.fraud_scores_table(scored, self.cfg)})
        alerts = self._publish({"fraud_alerts": scoring.fraud_alerts(scored, self.cfg)})
        return "done", rows, {"alerts": alerts, "metrics": scoring.fraud_metrics(scored).first().asDict()}

    def _marts(self):
        metrics, scores = self.table("stg_customer_metrics"), self.table("fraud_scores")
        rows = self._publish(
            {
                "customer_segmentation": marts.customer_segmentation(metrics, scores),
                "fraud_analytics": marts.fraud_analytics(metrics, scores),
                "high_value_customers": marts.high_value_customers(metrics, scores),
            }
        )
        return "done", rows, {}

    def _contract_suite(self):
        results = contracts.run_contract(self.published_tables()).collect()
        failed = {r["check_name"]: r["failures"] for r in results if not r["passed"]}
        return ("failed" if failed else "done"), None, {"checks": len(results), "failed": failed}

    def register_views(self, prefix: str = "") -> list[str]:
        """Makes every table published so far readable by name from ``spark.sql``."""
        names = []
        for name in ("raw_customers", "raw_orders", "stg_customer_profiles", "stg_orders", "stg_customer_metrics",
                     "fraud_scores", "fraud_alerts", "customer_segmentation", "fraud_analytics", "high_value_customers"):
            try:
                self.table(name).createOrReplaceTempView(prefix + name)
            except AnalysisException:
                continue
            names.append(prefix + name)
        return names

    def published_tables(self) -> dict[str, DataFrame]:
        names = {c.table for c in contracts.CONTRACT} | {c.parent for c in contracts.CONTRACT if c.parent}
        return {n: self.table(n) for n in names}

    def run(self, stop_after: str | None = None, steps: tuple[str, ...] = STEPS) -> DataFrame:
        """Runs the unfinished and failed ones of ``steps`` in order and returns one status row per step."""
        actions: dict[str, Callable] = {
            "ingest_customers": self._ingest_customers,
            "ingest_orders": self._ingest_orders,
            "quality_gate": self._quality_gate,
            "staging": self._staging,
            "scoring": self._scoring,
            "marts": self._marts,
            "contract_suite": self._contract_suite,
        }
        done = self.recorded()
        failed = False
        out = []
        for step in steps:
            if failed:
                out.append((step, "skipped", None))
                continue
            if step in done and done[step]["status"] == "done":
                rec = done[step]
            else:
                started = time.monotonic()
                status, rows, details = actions[step]()
                details = {**details, "duration_sec": round(time.monotonic() - started, 3)}
                self._record(step, status, rows, details)
                rec = {"status": status, "rows_written": rows}
            out.append((step, rec["status"], rec["rows_written"]))
            failed = rec["status"] == "failed"
            if stop_after == step:
                raise RunInterrupted(f"stopped after {step}")
        return self.spark.createDataFrame(out, STEP_STATUS_SCHEMA)

    def run_or_raise(self) -> DataFrame:
        """As ``run``, for schedulers: raises once all records are written if a step has failed."""
        statuses = self.run()
        failed = [step for step, status in step_statuses(statuses).items() if status == "failed"]
        if failed:
            raise RunFailed(f"failed steps: {', '.join(failed)}; see {self.location}/steps")
        return statuses


def daily_risk_run(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    gate: str = "enforce",
    cfg: RiskConfig = DEFAULT,
) -> DataFrame:
    """Runs (or resumes) the daily job and returns its step statuses."""
    return DailyRun(spark, source_dir, location or new_location(spark, "runs"), cfg, gate).run()


def quarantine_bad_rows(spark: SparkSession, source_dir: str, location: str | None = None, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Runs the daily job on the rows that pass its checks and returns those set aside, one row per reason."""
    run = DailyRun(spark, source_dir, location or new_location(spark, "runs"), cfg, set_aside=True)
    run.run()
    return quarantine.quarantine_report(run.table("quarantined_raw_customers"), run.table("quarantined_raw_orders"))


def contract_suite(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Publishes the pipeline's tables at a fresh run location and checks all declared contracts.

    One row per check with its failing rows; the run's own contract step stops
    the job on a failure, this entry point reports them.
    """
    run = DailyRun(spark, source_dir, new_location(spark, "runs"), cfg, gate="report")
    for step in ("ingest_customers", "ingest_orders", "staging", "scoring", "marts"):
        status, rows, details = getattr(run, f"_{step}")()
        run._record(step, status, rows, details)
    return contracts.run_contract(run.published_tables()).orderBy("check_name")


def step_statuses(df: DataFrame) -> dict[str, str]:
    return {r["step"]: r["status"] for r in df.select("step", "status").collect()}



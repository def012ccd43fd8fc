"""The daily run: step order, the gate, resuming after a stop, and the contract suite."""

import pytest

from riskfold.operators import quality
from riskfold.plans import jobs, publish
from riskfold.plans.daily_run import STEPS, DailyRun, RunInterrupted, step_statuses
from riskfold.session import new_location

TABLES = ("raw_customers", "raw_orders", "stg_customer_metrics", "fraud_scores", "customer_segmentation", "fraud_analytics", "high_value_customers")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def uninterrupted(spark, data_root):
    run = DailyRun(spark, f"{data_root}/sf0.001", new_location(spark, "test-runs"), gate="report")
    return run, step_statuses(run.run())


def test_report_mode_runs_every_step(uninterrupted):
    _, statuses = uninterrupted
    assert list(statuses) == list(STEPS)
    assert all(statuses[s] == "done" for s in STEPS[:-1])
    assert statuses["contract_suite"] in ("done", "failed")


def test_a_run_keeps_its_alerts_figures_and_advice(spark, data_root, uninterrupted):
    run, _ = uninterrupted
    records = run.recorded()
    figures = records["scoring"]["details"]["metrics"]
    assert figures == jobs.fraud_metrics(spark, f"{data_root}/sf0.001").first().asDict()
    assert run.table("fraud_alerts").count() == records["scoring"]["details"]["alerts"] == figures["high_risk_customers"]
    assert records["quality_gate"]["details"]["advice"]["recommendations"]


def test_the_gate_judges_what_was_counted_during_the_writes(spark, uninterrupted):
    run, _ = uninterrupted
    records = run.recorded()
    customers, lines = run.table("raw_customers"), run.table("raw_orders")
    for step, table, counts in (("ingest_customers", customers, quality.customer_counts()), ("ingest_orders", lines, quality.line_counts())):
        assert records[step]["details"]["profile"] == table.agg(*counts).first().asDict()
        assert records[step]["rows_written"] == table.count()
    gate = quality.quality_gate(quality.source_quality_checks(quality.customer_completeness(customers), quality.transaction_integrity(lines)))
    assert gate.first().asDict().items() <= records["quality_gate"]["details"].items()


def test_a_run_is_summarised_like_the_schedulers_log(uninterrupted):
    run, _ = uninterrupted
    run._record("scoring", "failed", None, {"duration_sec": 60.0})
    run._record("scoring", "done", 5, {"duration_sec": 30.0})
    found = {r.task_id: r for r in run.summary().collect()}
    assert set(found) == set(STEPS) and len({(r.run_id, r.run_started_at) for r in found.values()}) == 1
    assert (found["scoring"].attempts, found["scoring"].records_processed, found["scoring"].state) == (3, 5, "success")
    assert found["scoring"].duration_minutes > 1.5 and found["quality_gate"].records_processed is None


def test_resumed_run_publishes_the_same_tables(spark, data_root, uninterrupted):
    full, _ = uninterrupted
    location = new_location(spark, "test-runs")
    with pytest.raises(RunInterrupted):
        DailyRun(spark, f"{data_root}/sf0.001", location, gate="report").run(stop_after="scoring")
    resumed = DailyRun(spark, f"{data_root}/sf0.001", location, gate="report")
    assert set(resumed.recorded()) == {"ingest_customers", "ingest_orders", "quality_gate", "staging", "scoring"}
    statuses = step_statuses(resumed.run())
    assert statuses == step_statuses(full.run())
    for name in TABLES:
        assert _same(resumed.table(name), full.table(name)), name


def test_enforced_gate_stops_before_marts(spark, data_root):
    run = DailyRun(spark, f"{data_root}/sf0.001", new_location(spark, "test-runs"), gate="enforce")
    out = run.run()
    statuses = step_statuses(out)
    rows = {r.step: r.rows_written for r in out.collect()}
    if statuses["quality_gate"] == "failed":
        assert all(statuses[s] == "skipped" for s in STEPS[3:])
        assert rows["marts"] is None
        with pytest.raises(Exception):
            run.table("customer_segmentation").count()
    else:
        assert statuses["marts"] == "done"


def test_reports_of_a_stored_run_equal_the_jobs(spark, data_root, uninterrupted):
    run, _ = uninterrupted
    first = publish.publish_run_reports(run)
    assert first.count() == len(publish.REPORTS) and _same(first, publish.publish_run_reports(run))
    for name in ("revenue_by_tier", "risk_level_distribution", "vip_analysis"):
        assert _same(spark.read.parquet(f"{run.location}/reports/{name}"), getattr(jobs, name)(spark, f"{data_root}/sf0.001")), name


def test_views_and_masking_policy(spark, data_root, uninterrupted):
    run, _ = uninterrupted
    names = run.register_views("t_")
    assert "t_customer_segmentation" in names
    assert spark.sql("SELECT count(*) AS n FROM t_fraud_scores").first().n == run.table("fraud_scores").count()
    from riskfold.operators.masking import MaskingPolicy

    masked = DailyRun(spark, f"{data_root}/sf0.001", new_location(spark, "test-runs"), masking=MaskingPolicy(enabled=True))
    masked._record("ingest_customers", *masked._ingest_customers())
    table = masked.table("raw_customers")
    assert "email_hash" in table.columns
    assert table.where("email LIKE '%***%'").count() > 0

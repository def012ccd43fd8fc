"""Versioned tables and the outcome that schedulers see."""

import re

import pytest

from riskfold.plans.daily_run import DailyRun, RunFailed
from riskfold.plans.tables import RiskTables
from riskfold.session import new_location
from riskfold.sources.tables import VersionedTable, write_table


def test_an_unfinished_version_is_ignored_and_replaced(spark):
    table = VersionedTable(spark, new_location(spark, "test-tables"))
    assert table.version() == 0
    table.commit(spark.range(3))
    # What a stop after the rows but before the commit leaves behind.
    spark.range(9).write.parquet(f"{table.root}/v2")
    assert table.version() == 1 and table.current().count() == 3
    assert table.commit(table.current().union(spark.range(1))) == 2
    assert table.current().count() == 4


def test_a_failed_step_raises_after_its_record(spark, data_root, monkeypatch):
    run = DailyRun(spark, f"{data_root}/sf0.001", new_location(spark, "test-runs"))
    monkeypatch.setattr(run, "_ingest_customers", lambda: ("failed", None, {}))
    with pytest.raises(RunFailed, match="ingest_customers"):
        run.run_or_raise()
    assert run.recorded()["ingest_customers"]["status"] == "failed"


def test_ranking_does_not_build_the_segments_again(spark, data_root):
    read = RiskTables(spark, f"{data_root}/sf0.001").segmentation.inputFiles()
    assert read and not any(data_root in f for f in read)


def test_buyers_are_looked_up_without_the_product_lists(spark, data_root, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        RiskTables(spark, f"{data_root}/sf0.001").raw_orders.explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    by_buyer = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(user_id", capsys.readouterr().out)
    assert by_buyer and not any("products" in columns for columns in by_buyer)


def test_stored_tables_are_compressed_well(spark):
    path = new_location(spark, "test-tables")
    assert write_table(spark.range(5), path) == {"rows": 5}
    assert all(".zstd." in name for name in spark.read.parquet(path).inputFiles())

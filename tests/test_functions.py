"""Boundary cases of the column expressions and small operators, on rows built here."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskfold.functions import masking, text
from riskfold.operators import ingest, monitoring, quality
from riskfold.operators.ranking import global_tiles


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values):
    df = one_col(spark, values).withColumn("_i", F.monotonically_increasing_id())
    return [r.out for r in df.select("_i", fn(F.col("v")).alias("out")).orderBy("_i").collect()]


def test_mask_email(spark):
    got = apply(spark, masking.mask_email, ["maria.lopez@shop.test", "ab@x.test", "a@b@c", "@x.test", "", None])
    assert got == ["m***z@shop.test", "a***@x.test", "a@b@c", "@x.test", "", None]


def test_hash_email(spark):
    got = apply(spark, lambda c: masking.hash_email(c, "default_salt"), ["john.doe@example.com", "", None])
    assert got == ["d00e53d3fa297d4f", None, None]


def test_mask_phone(spark):
    assert apply(spark, masking.mask_phone, ["+44 20 7946 0958", "12", ""]) == ["***-***-0958", "***-***-****", ""]


def test_mask_name_and_address(spark):
    assert apply(spark, masking.mask_name, ["Ana M Ruiz", "  ", "", "Zoë Ødegård"]) == ["A*** M R***", "", "", "Z*** Ø***"]
    assert apply(spark, masking.mask_address, ["Elm Road 5", "  12  Main   St ", "   ", ""]) == ["*** Road 5", "*** Main St", "   ", ""]


def test_title_case(spark):
    got = apply(spark, lambda c: text.title_case("v"), ["mary-JANE", "o'neil", "ÉLODIE d'arc", "x2b", ""])
    assert got == ["Mary-Jane", "O'Neil", "Élodie D'Arc", "X2b", ""]


def test_parse_iso_date(spark):
    got = apply(spark, lambda c: text.parse_iso_date("v"), ["1996-05-30", "1996-5-30", "2020-13-45", "2021-02-29", "0000-01-01", "1996-05-30\n"])
    assert got == [date(1996, 5, 30), None, None, None, None, None]


def test_region_lookup_is_exact(spark):
    customers = spark.createDataFrame([(1, "Canada"), (2, "CANADA"), (3, "")], "customer_id bigint, country string")
    regions = spark.createDataFrame([("Canada", "NORTH_AMERICA")], "country string, region string")
    got = {r.customer_id: r.region for r in ingest.customer_regions(customers, regions).collect()}
    assert got == {1: "NORTH_AMERICA", 2: "OTHER", 3: "OTHER"}


@pytest.mark.parametrize("n", [1, 4, 5, 7, 13])
def test_distributed_quintiles_equal_ntile(spark, n):
    # Ties on the first key force the id to decide the order.
    rows = [(i, i % 3) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id bigint, orders bigint")
    got = {r.customer_id: r.t for r in global_tiles(df, [("orders", False), ("customer_id", True)], 5, "t").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    q, rem = divmod(n, 5)
    sizes = [q + 1 if i < rem else q for i in range(5)]
    expected, pos = {}, 0
    for tile, size in enumerate(sizes, start=1):
        for cid, _ in ordered[pos : pos + size]:
            expected[cid] = tile
        pos += size
    assert got == expected


def test_seven_customers_tile_sizes(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(7)], "customer_id bigint, spent bigint")
    tiles = [r.t for r in global_tiles(df, [("spent", False), ("customer_id", True)], 5, "t").collect()]
    assert [tiles.count(t) for t in range(1, 6)] == [2, 2, 1, 1, 1]


def test_run_efficiency_example(spark):
    runs = spark.createDataFrame(
        [(1, 1, "load", 2.0, 1000), (2, 1, "load", None, 10), (3, 1, "load", 0.0, 0)],
        "task_run_id bigint, run_id bigint, task_id string, execution_time_minutes double, records_processed bigint",
    )
    got = {r.task_run_id: r for r in monitoring.run_efficiency(runs).collect()}
    assert (got[1].processing_rate, got[1].rate_score, got[1].time_score, got[1].overall_efficiency, got[1].sla_met) == (500.0, 2.0, 7.5, 4.75, True)
    assert got[2].processing_rate is None and got[2].sla_met is None
    assert got[3].processing_rate == 0.0 and got[3].time_score == 15.0


def _profiles(spark, missing_email: int, total: int):
    rows = [(i, "" if i < missing_email else f"u{i}@x.test", "1", "US") for i in range(total)]
    return spark.createDataFrame(rows, "customer_id bigint, email string, phone string, country string")


def _lines(spark, bad_price=False):
    rows = [(1, Decimal("-1") if bad_price else Decimal("10"), 1, datetime(2026, 1, 1), "a")]
    return spark.createDataFrame(rows, "customer_id bigint, price decimal(10,2), quantity int, created_at timestamp_ntz, product_category string")


def test_email_warning_threshold_is_strict(spark):
    checks = quality.source_quality_checks(quality.customer_completeness(_profiles(spark, 2, 10)), quality.transaction_integrity(_lines(spark)))
    status = {r.check_name: r.status for r in checks.collect()}
    assert status["email_completeness"] == "PASS"
    gate = quality.quality_gate(checks).first()
    assert gate.checks_passed == 6 and gate.can_continue


def test_gate_one_and_two_warnings(spark):
    one = quality.source_quality_checks(quality.customer_completeness(_profiles(spark, 3, 10)), quality.transaction_integrity(_lines(spark)))
    g1 = quality.quality_gate(one).first()
    assert (g1.checks_passed, g1.can_continue, g1.quality_level) == (5, True, "GOOD")
    lines = _lines(spark).unionByName(_lines(spark).withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
    two = quality.source_quality_checks(quality.customer_completeness(_profiles(spark, 3, 10)), quality.transaction_integrity(lines))
    g2 = quality.quality_gate(two).first()
    assert (g2.checks_passed, g2.can_continue) == (4, False)
    bad = quality.source_quality_checks(quality.customer_completeness(_profiles(spark, 0, 10)), quality.transaction_integrity(_lines(spark, True)))
    g3 = quality.quality_gate(bad).first()
    assert g3.critical_issues == 1 and not g3.can_continue
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(quality.quality_gate(bad))


def test_no_customers_replaces_customer_checks(spark):
    empty = _profiles(spark, 0, 0)
    checks = quality.source_quality_checks(quality.customer_completeness(empty), quality.transaction_integrity(_lines(spark)))
    names = {r.check_name: (r.status, r.issue_count) for r in checks.collect()}
    assert names["no_data_found"] == ("CRITICAL", 1) and "email_completeness" not in names
    assert quality.quality_gate(checks).first().total_issues == 1

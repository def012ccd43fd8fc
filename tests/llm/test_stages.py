"""Corpus stages on rows whose ids are missing or repeated."""

from riskfold.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], SCHEMA)


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, tmp_path):
    text, item = " ".join(f"w{i}" for i in range(40)), " ".join(f"q{i}" for i in range(30))
    docs = _docs(spark, [(None, text, "a"), (7, text, "a"), (7, text, "a"), (3, text, "b"), (None, item, "a"), (7, item + " end", "a")])
    kept = stages.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, text), (7, item + " end")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = stages.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.count() == 4 and clean.where("text like 'q0%'").count() == 0 and clean.columns == docs.columns


def test_secrets_are_redacted_once_in_every_row(spark):
    # The credentials are made up for the test.
    rows = [(None, "token = live-value-1", "a"), (5, "token = live-value-2", "a"), (5, "now token = live-value-2", "a"), (5, "nothing", "a")]
    found = stages.redact_live_secrets(spark, _docs(spark, rows), "").collect()
    assert sorted(r.text for r in found) == ["[secret]", "[secret]", "nothing", "now [secret]"]
    assert all(r.n_chars == len(r.text) for r in found)

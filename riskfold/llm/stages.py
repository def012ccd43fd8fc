"""Stages of the corpus pipeline: (spark, docs, folder) -> DataFrame.

``docs`` has the columns of the documents table.  All stages but the last return
the same columns, so that they can be put together in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import contamination, ngram_join, packing, quality, secret_scan
from riskfold.llm.tables import passing_tables, stored
from riskfold.llm.tokens import tokenizer_json


ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Give every row a key: its id, or a number where ids are missing or repeated; stored, so that a row keeps its number."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return docs.withColumn(ROW, F.col("doc_id")) if rows == ids else stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose number is an id in ``rejected``."""
    return keyed.join(_decided(rejected.select(F.col("id").alias(ROW)).distinct()), ROW, "left_anti").drop(ROW)


def _decided(rows: DataFrame) -> DataFrame:
    """Decisions grow with the documents, so that they are never broadcast."""
    return rows.hint("merge")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the text labelled as good."""
    keyed = _keyed(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("trusted"))
    labels = keyed.select(ROW, "doc_id").join(labels, "doc_id").select(F.col(ROW).alias("id"), "trusted")
    return _without(keyed, quality.judge_documents(keyed, labels, ROW, "text", "lang").where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates: five-word shingles, similarity 0.8."""
    keyed = _keyed(docs)
    with passing_tables(spark):
        groups = ngram_join.similar_documents(keyed, ROW, "text", size=5, percent=80)
        groups = stored(groups.select(F.col("id").alias(ROW), "component_id"), keep=True)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = keyed.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return keyed.join(_decided(kept), ROW, "left_semi").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed, items = _keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(keyed, contamination.find_items(keyed, ROW, "text", items, "item_id", "text"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; widely copied examples stay."""
    keyed = _keyed(docs)
    found = secret_scan.scan_secrets(keyed, ROW, "text", "doc_id", "source")
    live = F.transform(F.filter("found", lambda f: f["live"]), lambda f: F.array(f["start"], f["end"]))
    spans = found.select(F.col("id").alias(ROW), live.alias("live_spans")).where("size(live_spans) > 0")
    text = F.when(F.col("s.live_spans").isNull(), F.col("d.text")).otherwise(secret_scan.redact(F.col("d.text"), F.col("s.live_spans")))
    changed = {"text": text, "n_chars": F.when(F.col("s.live_spans").isNull(), F.col("d.n_chars")).otherwise(F.length(text))}
    return keyed.alias("d").join(_decided(spans.alias("s")), F.col(f"d.{ROW}") == F.col(f"s.{ROW}"), "left").select(
        *(changed[c].cast(t).alias(c) if c in changed else F.col(f"d.`{c}`") for c, t in docs.dtypes)
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; returns a row per piece."""
    # The executors still hold memory from the stages before.
    return packing.pack_documents(docs, tokenizer_json(), "doc_id", "text", memory=0.25).withColumnRenamed("id", "doc_id")

"""Corpus jobs over a folder of landed tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import contamination, near_vectors, ngram_join, packing, secret_scan, sharding, token_files, toxicity, url_rules
from riskfold.llm.tokens import tokenizer_json
from riskfold.session import new_location

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as sequences of token ids and list the documents read back from the files."""
    out = new_location(spark, "token_files")
    files = token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_json(), "doc_id", "text")
    return token_files.read_documents(files, out).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the site rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), "page_id", "url", rules).withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on eight equal shards, and on nine."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, "doc_id", [1.0] * SHARDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_json(), "doc_id", "text").withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, by kind and place, and how many look live.

    Each document stands for a repository and its source for the owner.
    """
    docs = _table(spark, folder, "documents")
    return secret_scan.digest(secret_scan.scan_secrets(docs, "doc_id", "text", "doc_id", "source")).withColumnRenamed("id", "doc_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    groups = ngram_join.similar_documents(_table(spark, folder, "documents"), "doc_id", "text", size=3, percent=90)
    return groups.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they contain."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return contamination.find_items(docs, "doc_id", "text", items, "item_id", "text").withColumnRenamed("id", "doc_id")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by a hash of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), "doc_id", "text", labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins, so a run can be followed and resumed.
The last stage returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm import stages
from riskfold.session import new_location

STAGES = [
    ("quality", stages.keep_good_text),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("secrets", stages.redact_live_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

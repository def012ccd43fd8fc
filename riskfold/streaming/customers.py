"""The raw customer table maintained from a stream of landed user documents.

Each micro-batch merges its documents with the stored rows of the same ids, so a
document that arrives late never replaces a newer one, and upserts the result into
a keyed update log; the table is its newest row per id.  What is known of a customer
lives in that log alone, not in state that a task must hold in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.ingest import load_raw_customers, merge_customers
from riskfold.streaming.common import current_rows, run_to_end, write_keyed_batch


def upsert_customers(stream: DataFrame, table: str, checkpoint: str) -> None:
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        known = current_rows(spark, table, ["customer_id"], before=batch_id)
        if known is None:
            changed = load_raw_customers(batch)
        else:
            touched = batch.selectExpr("id AS customer_id").distinct()
            changed = merge_customers(known.join(touched, "customer_id", "left_semi"), batch)
        write_keyed_batch(changed, table, batch_id, ["customer_id"])

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def customer_table(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["customer_id"])

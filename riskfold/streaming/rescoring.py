"""Fraud scores kept current while payments stream in.

The scores table starts as every customer scored without transactions.
Each micro-batch appends its new payments to a log and
rescores only the customers it touched, over their whole history, with the
same operators as the batch scoring; the rescored rows are upserted into a
keyed update log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.config import DEFAULT, RiskConfig
from riskfold.operators import scoring
from riskfold.schemas import PAYMENTS
from riskfold.sources.tables import read_table
from riskfold.streaming.common import current_rows, read_log, run_to_end, write_keyed_batch
from riskfold.streaming.payments import captured, land_batch, payment_log

RESCORED_COLUMNS = tuple(c for c in scoring.SCORE_COLUMNS if c != "fraud_score_id")
_TX_COLUMNS = ("payment_id", "customer_id", "cart_id", "ts", "amount", "lat", "lon")


def _score(metrics: DataFrame, tx: DataFrame, cfg: RiskConfig) -> DataFrame:
    return scoring.score_customers(scoring.score_history(metrics, tx, cfg), cfg).select(*RESCORED_COLUMNS)


def rescore_stream(stream: DataFrame, metrics: DataFrame, root: str, checkpoint: str, cfg: RiskConfig = DEFAULT) -> None:
    spark = stream.sparkSession
    if read_log(spark, f"{root}/scores") is None:
        no_tx = spark.createDataFrame([], PAYMENTS).select(*_TX_COLUMNS)
        write_keyed_batch(_score(metrics, no_tx, cfg), f"{root}/scores", -1, ["customer_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new, _ = land_batch(batch, f"{root}/payments", batch_id)
        touched = captured(new).select("customer_id").distinct()
        known = payment_log(spark, f"{root}/payments").where(F.col("batch_id") <= batch_id)
        # Every detector reads the history, so it is gathered once; the next micro-batch replaces it.
        gathered = f"{root}/touched_history"
        theirs = captured(known).join(touched, "customer_id", "left_semi").select(*_TX_COLUMNS)
        theirs.write.mode("overwrite").parquet(gathered)
        history = read_table(spark, gathered)
        affected = metrics.join(touched, "customer_id", "left_semi")
        write_keyed_batch(_score(affected, history, cfg), f"{root}/scores", batch_id, ["customer_id"])

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, f"{root}/scores", ["customer_id"]).select(*RESCORED_COLUMNS)

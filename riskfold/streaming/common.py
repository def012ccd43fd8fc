"""Pieces shared by the streaming jobs: sources, event time and keyed update logs.

A keyed update log is how the streaming jobs keep a table current without a
transactional table format.  Each micro-batch writes the new versions of the
rows it changed to its own ``batch_id=<n>`` folder, overwriting that folder
if the batch is replayed after a restart, so a replay never duplicates.  The
current table is the newest version of every key.  Every so many batches the
earlier ones are merged into one row per key beside the log, so that what a
reader scans follows the number of keys and not the age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.timecols import epoch_micros
from riskfold.schemas import PAYMENTS, SHOP_USERS
from riskfold.sources.tables import Versions

# Micro-batches between two merges of a keyed update log.
MERGE_EVERY = 50


def payment_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments landing as Parquet files under ``landing`` (a folder or glob), read as a stream."""
    reader = spark.readStream.schema(PAYMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def user_document_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SHOP_USERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def event_time(ts: Column) -> Column:
    """The instant of a wall-clock UTC time, as watermarks and stream windows need."""
    return F.timestamp_micros(epoch_micros(ts))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows; a replay of the same batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def write_keyed_batch(df: DataFrame, root: str, batch_id: int, keys: Sequence[str]) -> None:
    """Writes one micro-batch of a keyed update log, and merges all earlier ones when that is due."""
    write_batch(df, root, batch_id)
    if batch_id and batch_id % MERGE_EVERY == 0:
        # This batch may run again, so it is left out.
        merged = _merged(root, df.sparkSession)
        _newest(df.sparkSession, root, keys, batch_id).write.mode("overwrite").parquet(f"{merged.root}/v{batch_id}")
        merged.finish(batch_id)


def _merged(root: str, spark: SparkSession) -> Versions:
    """Merged logs; version ``n`` holds the batches before ``n``."""
    return Versions(spark, f"{root.rstrip('/')}_merged")


def _newest(spark: SparkSession, root: str, keys: Sequence[str], before: int | None) -> DataFrame | None:
    log = read_log(spark, root, before)
    if log is None:
        return None
    merged = _merged(root, spark)
    start = merged.version()
    # A merge later than asked for holds too much; the log itself is still whole.
    if start and (before is None or start <= before):
        log = log.where(F.col("batch_id") >= start).unionByName(spark.read.parquet(f"{merged.root}/v{start}"))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"), F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "batch_id")


def read_log(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows of all micro-batches, or of those ``before`` one that may be written again."""
    try:
        log = spark.read.parquet(root)
    except AnalysisException:
        return None
    return log if before is None else log.where(F.col("batch_id") < before)


def current_rows(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The newest version of every key in a keyed update log, without the batch column."""
    newest = _newest(spark, root, keys, before)
    return None if newest is None else newest.drop("batch_id")


def run_to_end(writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; the checkpoint lets a later run resume."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

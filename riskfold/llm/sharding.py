"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number, scaled by the shard's weight; the best score wins.  A new shard
only takes the records on which it beats all old ones, and no record moves
between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; a shard of weight 0 gets nothing."""
    open_shards = [F.struct(F.lit(float(w)).alias("w"), F.lit(i).alias("i")) for i, w in enumerate(weights) if w > 0]
    if not open_shards:
        raise ValueError("at least one shard needs a positive weight")

    def bid(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard["i"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.ln(draw) / shard["w"]).alias("bid"), shard["i"].alias("i"))

    return F.array_min(F.transform(F.array(*open_shards), bid))["i"]


def assign_shards(records: DataFrame, key_column: str, weights: Sequence[float], new_weight: float | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to (key, ...) records.

    ``slot`` numbers the records of a shard from 0 without gaps.  ``grown_shard``
    is the shard after one more is added, by default of the mean weight.  Records
    without a key share the null key and so one shard; repeated records each get
    a slot.  Columns of ``records`` that bear one of the three names are replaced.
    """
    grown = [*weights, sum(weights) / len(weights) if new_weight is None else new_weight]
    # Slots are counted in buckets of bounded size, so that no task orders a whole shard.  Buckets come from the
    # whole record: many records may share a key, or have none.
    buckets = -(-records.count() // (ROWS_PER_BUCKET * len(weights))) or 1
    key = F.col(key_column)
    placed = records.drop("shard", "slot", "grown_shard").select(
        F.struct("*").alias("record"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown).alias("grown_shard"),
        F.pmod(F.xxhash64("*", F.lit("slot")), F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    rank = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("record")) - 1
    return (
        placed.withColumn("rank", rank)
        .join(offsets, ["shard", "bucket"])
        .select("record.*", "shard", (F.col("first") + F.col("rank")).cast("long").alias("slot"), "grown_shard")
    )

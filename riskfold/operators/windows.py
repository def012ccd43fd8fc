"""Per-customer analytic windows that stay parallel when one customer owns a large share of rows.

A plain ``Window.partitionBy(customer)`` sends a customer's whole history to
one task.  Here each history is cut into fixed stretches of time, and every
stretch is a window partition of its own:

* trailing counts are differences of running totals over short slots;
* for the previous ``k`` rows, each bucket gets the last ``k`` rows before it as
  context rows, found from a small table of each bucket's last ``k`` rows.

Results equal those of one window over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.timecols import epoch_micros

_BUCKET = "_bucket"
_CTX = "_context"


def trailing_counts(df: DataFrame, key: str, time: str, width_us: int, slot_us: int) -> DataFrame:
    """(key, time, n) for every distinct ``time`` of a key: its rows in ``(t - width, t]``.

    The rows up to a time are a running total over slots of ``slot_us`` plus the
    slot's own rows up to then, and a trailing count is the difference of two
    such totals.  So a task holds one slot of a key, or one row for each of its
    slots, but never a whole window, however many rows the key has in it.
    """
    times = df.groupBy(key, time).agg(F.count(F.lit(1)).alias("n")).withColumn("_at", epoch_micros(F.col(time)))
    end = F.struct(F.col("_at").alias("_mark"), F.col("n").alias("_rows"), F.lit(1).alias("_sign"))
    start = F.struct((F.col("_at") - width_us).alias("_mark"), F.lit(0).cast("long").alias("_rows"), F.lit(-1).alias("_sign"))
    marks = times.select(key, time, F.inline(F.array(end, start))).withColumn("_slot", F.floor(F.col("_mark") / slot_us))
    so_far = Window.partitionBy(key, "_slot").orderBy("_mark").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = marks.groupBy(key, "_slot").agg(F.sum("_rows").alias("_rows")).select(key, "_slot", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    up_to = marks.withColumn("_inside", F.sum("_rows").over(so_far)).join(slots, [key, "_slot"])
    return up_to.groupBy(key, time).agg(F.sum(F.col("_sign") * (F.col("_before") + F.col("_inside"))).alias("n"))


def previous_rows(
    df: DataFrame, key: str, micros: str, tiebreak: str, k: int, bucket_us: int, values: list[str]
) -> DataFrame:
    """Adds ``prev_1`` .. ``prev_k``: structs of ``values`` of the 1st .. kth row before each row.

    Rows are ordered per ``key`` by ``micros`` then ``tiebreak``, which must be
    unique per key.  A missing predecessor gives NULL.
    """
    t = F.col(micros)
    order = [t, F.col(tiebreak)]
    base = df.withColumn(_BUCKET, F.floor(t / F.lit(bucket_us)).cast("long"))

    # The last k rows of every (key, bucket).
    last_first = Window.partitionBy(key, _BUCKET).orderBy(t.desc(), F.col(tiebreak).desc())
    tails = base.withColumn("_pos", F.row_number().over(last_first)).where(F.col("_pos") <= k).drop("_pos")

    # A tail row is context for every later bucket that begins among the next k tail rows.
    by_time = Window.partitionBy(key).orderBy(*order)
    ahead = F.array(*[F.lead(_BUCKET, j).over(by_time) for j in range(1, k + 1)])
    targets = F.array_distinct(F.filter(ahead, lambda x: x.isNotNull() & (x != F.col(_BUCKET))))
    ctx = (
        tails.withColumn("_targets", targets)
        .withColumn(_BUCKET, F.explode("_targets"))
        .drop("_targets")
        .withColumn(_CTX, F.lit(True))
    )
    own = base.withColumn(_CTX, F.lit(False))
    w = Window.partitionBy(key, _BUCKET).orderBy(*order)
    row = F.struct(*[F.col(v) for v in values])
    both = own.unionByName(ctx)
    for j in range(1, k + 1):
        both = both.withColumn(f"prev_{j}", F.lag(row, j).over(w))
    return both.where(~F.col(_CTX)).drop(_BUCKET, _CTX)

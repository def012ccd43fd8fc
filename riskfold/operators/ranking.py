"""Exact global tiles without moving all rows to one partition.

``ntile`` over a window without ``partitionBy`` runs in a single task.  Here
Spark's range partitioner cuts the rows into ordered buckets, one per shuffle
partition, and the bucket of every row is materialised once in the checkpoint
folder.  A row's position is its bucket's offset, joined from a table with one
row per bucket, plus its place inside the bucket.

Where rows change little by little, ``tile_bounds`` finds the same tiles from
counts alone: the row that ends each tile is searched by counting ever smaller
ranges, and no row is sorted or moved.  ``value_cells`` are counts to start from.
They add up over disjoint sets of rows, so only those of changed sets need to be
taken anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import cut_lineage


def global_tiles(df: DataFrame, keys: Sequence[tuple[str, bool]], tiles: int, out: str) -> DataFrame:
    """Adds ``out``, the value of ``ntile(tiles)`` over all rows in the order of ``keys``.

    ``keys`` are (column, ascending) pairs that must order the rows totally
    (end with a unique column) and hold no NULLs.  The first ``rows mod tiles``
    tiles hold one row more than the others.
    """
    order = [F.col(k).asc() if asc else F.col(k).desc() for k, asc in keys]
    bucketed = cut_lineage(df.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()))
    place = ", ".join(f"{k} {'ASC' if asc else 'DESC'}" for k, asc in keys)
    placed = df.sparkSession.sql(
        f"""WITH sizes AS (SELECT _bucket, count(*) AS size FROM {{rows}} GROUP BY _bucket),
        offsets AS (
          SELECT _bucket, sum(size) OVER (ORDER BY _bucket) - size AS before, sum(size) OVER () AS total FROM sizes)
        SELECT r.*, o.before + row_number() OVER (PARTITION BY r._bucket ORDER BY {place}) - 1 AS _at,
          o.total div {tiles} AS _small, o.total % {tiles} AS _larger
        FROM {{rows}} r JOIN offsets o ON o._bucket = r._bucket""",
        rows=bucketed,
    )
    in_larger = "_larger * (_small + 1)"
    tile = (
        f"CAST(1 + CASE WHEN _at < {in_larger} THEN _at div (_small + 1) "
        f"ELSE _larger + (_at - {in_larger}) div greatest(_small, 1) END AS INT) AS {out}"
    )
    return placed.selectExpr(*df.columns, tile)


# Values share a cell when their first bits agree, which leaves some ten thousand cells at most.
CELL_BITS = 10
# A range is cut into about this many parts by each count.
PARTS = 1 << 14
BOUNDS = "measure string, tile int, place long, value_low long, value_high long, id_low long, id_high long"


def value_cells(values: DataFrame, *by: str) -> DataFrame:
    """Counts of (measure, value, id) rows by measure and cell, and by the columns ``by``; rows without an id count 0."""
    dropped = "greatest(0, length(bin(abs(value))) - %d)" % CELL_BITS
    cell = F.expr(f"sign(value) * shiftleft(shiftright(abs(value), {dropped}), {dropped})").cast("long")
    ends = [f(c).alias(f"{c}_{end}") for c in ("value", "id") for f, end in ((F.min, "low"), (F.max, "high"))]
    return values.groupBy(*by, "measure", cell.alias("part")).agg(F.count("id").alias("n"), *ends)


def _holding(counts: DataFrame, order: Column) -> list:
    """The part in which each wanted place lies, with the place inside it."""
    until = F.sum("n").over(Window.partitionBy("measure", "tile").orderBy(order))
    found = counts.withColumn("place", F.col("place") - until + F.col("n")).where("place BETWEEN 1 AND n")
    return found.select(*[f.split()[0] for f in BOUNDS.split(", ")]).collect()


def tile_bounds(values: DataFrame, cells: DataFrame, tiles: int) -> DataFrame:
    """(measure, tile, value, id) of the last row of every tile but the last, as ``ntile(tiles)`` cuts them.

    ``values`` are (measure, value, id) rows without nulls, ordered by falling value and then by rising id, which
    is unique within a measure.  ``cells`` are their ``value_cells``, in one or several parts.
    """
    spark = values.sparkSession
    merged = cells.where("n > 0").groupBy("measure", "part").agg(
        F.sum("n").alias("n"), *[f(c).alias(c) for f, c in ((F.min, "value_low"), (F.max, "value_high"), (F.min, "id_low"), (F.max, "id_high"))]
    )
    rows = F.sum("n").over(Window.partitionBy("measure"))
    merged = merged.withColumn("rows", rows).withColumn("tile", F.explode(F.sequence(F.lit(1), F.lit(tiles - 1))))
    merged = merged.withColumn("place", F.expr(f"tile * (rows div {tiles}) + least(tile, rows % {tiles})"))
    wanted = _holding(merged, F.col("part").desc())
    for column, sign in (("value", -1), ("id", 1)):
        while any(w[f"{column}_low"] < w[f"{column}_high"] for w in wanted):
            steps = [(*w, (w[f"{column}_high"] - w[f"{column}_low"]) // PARTS + 1) for w in wanted]
            ranges = F.broadcast(spark.createDataFrame(steps, f"{BOUNDS}, step long"))  # one row per tile and measure
            inside = values.join(ranges, "measure").where("value BETWEEN value_low AND value_high AND id BETWEEN id_low AND id_high")
            counts = inside.groupBy("measure", "tile", "place", F.expr(f"{column} div step").alias("part")).agg(
                F.count("*").alias("n"), F.min("value").alias("value_low"), F.max("value").alias("value_high"),
                F.min("id").alias("id_low"), F.max("id").alias("id_high"),
            )
            wanted = _holding(counts, F.col("part") * sign)
    return spark.createDataFrame([(w.measure, w.tile, w.value_low, w.id_low) for w in wanted], "measure string, tile int, value long, id long")


def tile_by_bounds(bounds: list, value: str, key: str) -> Column:
    """The tile of a row, from the collected ``tile_bounds`` of one measure."""
    later = [f"int({value} < {b.value} OR {value} = {b.value} AND {key} > {b.id})" for b in bounds]
    return F.expr(" + ".join(["1", *later])).cast("int")

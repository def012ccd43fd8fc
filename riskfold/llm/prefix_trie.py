"""The trie of conversations that begin alike, found by peeling turns off their ends.

Chat logs repeat openings: system prompts, retries, branches.  Each distinct
sequence of first turns is a node.  Starting from the deepest turns,
conversations that end there join the nodes that survive from below; then every
node loses its last turn and equal ones merge, which adds up the subtree's
figures as the nodes are found.

Only hashes move: a sequence is known by two 64-bit hashes, each the exclusive
or of its turns' hashes with their positions.  Where a conversation shares its
turns with no other, the rest of it is peeled in one step, so the number of
rounds follows the longest shared opening and not the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import stored

ENDED = "k1 long, k2 long, conv_id long, n long, ends_sha256 string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each run of equal keys as one text."""
    for batch in batches:
        k1, k2, ids = (batch.column(c).to_numpy() for c in ("k1", "k2", "conv_id"))
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(k1) != 0) | (np.diff(k2) != 0)])) if len(ids) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(ids)))
        texts = [",".join(map(str, ids[a : a + n].tolist())) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict({"k1": k1[starts], "k2": k2[starts], "conv_id": ids[starts], "n": sizes, "ids": pa.array(texts, pa.string())})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key, whose pieces follow one another: smallest id, number of ids, and their digest."""
    key, first, n, digest, rows = None, 0, 0, hashlib.sha256(), []
    for batch in batches:
        for k1, k2, conv_id, size, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "conv_id", "n", "ids")), strict=True):
            if (k1, k2) != key:
                if key:
                    rows.append((*key, first, n, digest.hexdigest()))
                key, first, n, digest = (k1, k2), conv_id, 0, hashlib.sha256()
            digest.update((f",{ids}" if n else ids).encode())
            n += size
        if rows:
            yield _table(rows)
            rows = []
    if key:
        yield _table([(*key, first, n, digest.hexdigest())])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["k1", "k2", "conv_id", "n", "ends_sha256"])


def _ended(ends: DataFrame) -> DataFrame:
    """ENDED of (k1, k2, conv_id) rows.  The ids of a very common sequence are put together piece by piece."""
    keys = ["k1", "k2", "conv_id"]
    pieces = ends.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_pieces, "k1 long, k2 long, conv_id long, n long, ids string")
    return pieces.repartition("k1", "k2").sortWithinPartitions(*keys).mapInArrow(_digests, ENDED)


def _sequences(turns: DataFrame) -> DataFrame:
    """Each turn's position from 1, and the keys of the sequences that end with it and before it."""
    content = turns.select(
        *["conv_id", "turn", "role"],
        F.xxhash64("role", "text").alias("c1"),
        F.xxhash64(F.lit(1), "text", "role").alias("c2"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "c1", "c2")
    placed = content.withColumn("depth", F.row_number().over(order).cast("long"))
    own = placed.select("conv_id", "depth", "bytes", F.xxhash64("depth", "c1", "c2").alias("t1"), F.xxhash64("c2", "depth", "c1").alias("t2"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rest = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    keys = {"k1": F.bit_xor("t1").over(so_far), "k2": F.bit_xor("t2").over(so_far)}
    keyed = own.withColumns(keys | {"rest": F.sum("bytes").over(rest), "below": F.row_number().over(rest) - 1})
    return keyed.withColumns({"p1": F.col("k1").bitwiseXOR(F.col("t1")), "p2": F.col("k2").bitwiseXOR(F.col("t2"))}).drop("t1", "t2")


NODE = ["conv_id", "depth", "k1", "k2", "p1", "p2", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of (conv_id, turn, role, text) turns.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_bytes, ends_sha256): the smallest conversation that starts with the
    node's turns, their number, the parent's conv_id, how many conversations start
    so, the children, the childless nodes in the subtree, the bytes of text that
    the subtree stores once instead of once for each conversation, and a digest of
    the ids of the conversations that end here, comma-joined in order.

    ``conversations`` (conv_id) may name conversations without turns; they end at
    the root.  A null role or text counts as empty.  Null turn numbers come first;
    turns with equal numbers are ordered by role and then by a hash of their text,
    and a repeated row is a turn of its own.  Turns without conv_id belong to no
    conversation and are left out.  Without conversations there are no nodes.
    Other columns are ignored.
    """
    none = hashlib.sha256().hexdigest()
    empty = F.lit("")
    cleaned = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("role", "text"))
    )
    rows = stored(_sequences(cleaned))
    ends = rows.where("below = 0").select("k1", "k2", "conv_id")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    ended = stored(_ended(ends))

    # Equal conversations go on as one.  One that is alone at some depth is alone from there on.
    merged = rows.join(ended.select("conv_id", F.col("n").alias("copies"), "ends_sha256"), "conv_id")
    probes = rows.where("depth & (depth - 1) = 0").join(ended.select("conv_id"), "conv_id", "left_semi")
    alone = probes.groupBy("k1", "k2").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth")).where("n = 1")
    merged = stored(merged.join(alone.groupBy("conv_id").agg(F.min("depth").alias("alone")), "conv_id", "left"))
    ends_here = F.when(F.col("below") == 0, F.col("ends_sha256")).otherwise(none).alias("ends_sha256")
    single = merged.where("depth >= alone").select(
        *["conv_id", "depth", "k1", "k2", "p1", "p2", "alone"],
        F.col("copies").alias("n_convs"),
        F.least("below", F.lit(1)).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("copies") - 1) * F.col("rest")).alias("saved_bytes"),
        ends_here,
    )
    shared = merged.where("alone is null or depth < alone")
    found = [single.select(NODE)]
    children = None
    for depth in range(shared.agg(F.max("depth")).first()[0] or 0, 0, -1):
        below = single.where(F.col("depth") == depth + 1).where("alone = depth").select(NODE)
        below = below if children is None else below.union(children)
        below = below.select("conv_id", "n_convs", "n_leaves", "saved_bytes", F.lit(1).alias("child"))
        # Every node is stripped by way of its smallest conversation; those that end here come in newly.
        here = shared.where(F.col("depth") == depth).join(below, "conv_id", "left").where("child = 1 or below = 0")
        nodes = here.groupBy("k1", "k2").agg(
            F.min("conv_id").alias("conv_id"),
            *(F.first(c).alias(c) for c in ("depth", "p1", "p2", "bytes")),
            F.sum(F.coalesce("n_convs", "copies")).alias("n_convs"),
            F.count("child").alias("n_children"),
            F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            F.coalesce(F.sum("saved_bytes"), F.lit(0)).alias("below_bytes"),
            F.coalesce(F.max(F.when(F.col("below") == 0, F.col("ends_sha256"))), F.lit(none)).alias("ends_sha256"),
        )
        children = stored(nodes.withColumn("saved_bytes", F.col("below_bytes") + (F.col("n_convs") - 1) * F.col("bytes")).select(NODE))
        found.append(children)
    return _with_parents(found, ended, none)


ROOT = """
    SELECT min(conv_id) AS conv_id, 0L AS depth, CAST(NULL AS LONG) AS parent_conv_id, sum(n_convs) AS n_convs,
      count(n_leaves) AS n_children, coalesce(sum(n_leaves), 1L) AS n_leaves,
      coalesce(sum(saved_bytes), 0L) AS saved_bytes, coalesce(max(ends_sha256), {none}) AS ends_sha256
    FROM (
      SELECT conv_id, n_convs, n_leaves, saved_bytes, NULL AS ends_sha256 FROM {nodes} WHERE depth = 1
      UNION ALL SELECT conv_id, n, NULL, NULL, ends_sha256 FROM {ended} WHERE k1 = 0 AND k2 = 0)
    HAVING count(*) > 0"""


def _with_parents(found: list[DataFrame], ended: DataFrame, none: str) -> DataFrame:
    """Put the nodes together, add the root, and look up every node's parent."""
    nodes = reduce(DataFrame.union, found)
    root = stored(nodes.sparkSession.sql(ROOT, nodes=nodes, ended=ended, none=none))
    parents = nodes.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    deeper = nodes.where("depth > 1").join(parents, ["p1", "p2"])
    # The root is a single row.
    top = nodes.where("depth = 1").join(F.broadcast(root.select(F.col("conv_id").alias("parent_conv_id"))))
    return root.union(deeper.select(root.columns)).union(top.select(root.columns))

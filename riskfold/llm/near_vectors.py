"""Near-duplicate embeddings by NN-descent.

Equal vectors are merged first.  A neighbour graph starts from random partitions of
the vectors and is refined: the neighbours of each vector are compared with one
another, because a neighbour's neighbour is likely to be one's own.  Lists of
neighbours are short, so every comparison also reports edges that connect all linked
vectors it saw; a dense group that fills its own lists keeps its links to others.
There are as many partitions as it takes for two vectors at the threshold to share a
cell almost surely.

Links and link counts are exact in double precision within what the graph connects.
How much it connects is audited: some vectors are compared with all others, and more
partitions follow until nearly all of their links are found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import stored
from riskfold.operators.components import connected_components

NEIGHBOURS = 8
LEAF_ROWS = 512
CENTRES = 2048
BLOCK_ROWS = 2048
AUDITED = 2048
RECALL = 0.98
# Share of the pairs at the threshold that the partitions of one turn bring together.
MEETING = 0.99
# Partitions made at a time, so that only their copies of the vectors are on disk.
PARTITIONINGS = 8
MAX_TURNS = 5
# Neighbours are joined again while this share of links is new.
NEW_LINKS = 0.001
# Half precision finds candidates; this much below the threshold a pair may still be a link.
SLACK = 1.2e-3


def _matrix(vectors: pd.Series, stored_as: type = np.float64, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), stored_as).reshape(len(vectors), -1).astype(kind)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale usable vectors to length 1; others get none."""
    for batch in batches:
        out = []
        for v in batch.column("vector").to_pylist():
            v = None if v is None or None in v else np.array(v, np.float64)
            largest = 0.0 if v is None or not len(v) else np.abs(v).max()
            if largest > 0 and np.isfinite(largest):
                v = v / largest
                out.append((v / np.sqrt(v @ v)).tobytes())
            else:
                out.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "vector"])


def _halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [np.frombuffer(v, np.float64).astype(np.float16).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(x, pa.binary())], ["id", "vector"])


def _coder(tables: range, bits: int) -> Callable:
    """The side of ``bits`` random hyperplanes that each vector lies on, once for each partitioning."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector").to_pylist(), np.float16, np.float32)
            for t in tables:
                planes = np.random.default_rng(t).standard_normal((x.shape[1], bits)).astype(np.float32)
                codes = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), pa.array(np.full(len(x), t, np.int64)), pa.array(codes.astype(np.int64))],
                    ["id", "vector", "partitioning", "code"],
                )

    return code


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row the first row that links lead to."""
    root, left = np.arange(len(near)), near.any(axis=1)
    for seed in np.flatnonzero(left):
        if left[seed]:
            front = np.zeros(len(near), bool)
            front[seed] = True
            reached = front.copy()
            while front.any():
                front = near[front].any(axis=0) & ~reached
                reached |= front
            left &= ~reached
            root[reached] = seed
    return root


def _compared(ids: np.ndarray, x: np.ndarray, k: int, threshold: float) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest others of each row, and edges that connect all rows that links connect."""
    similarity = x @ x.T
    np.fill_diagonal(similarity, -2)
    root = _roots(similarity >= threshold - SLACK)
    row = np.flatnonzero(root != np.arange(len(ids)))
    k = min(k, len(ids) - 1)
    near = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    return (
        np.concatenate([np.repeat(ids, k), ids[row]]),
        np.concatenate([ids[near].ravel(), ids[root[row]]]),
        np.concatenate([np.take_along_axis(similarity, near, 1).ravel(), similarity[row, root[row]]]),
        np.repeat([False, True], [near.size, len(row)]),
    )


EDGES = "id long, other long, similarity double, connects boolean"
COLUMNS = ("id", "other", "similarity", "connects")


def _leaf(k: int, threshold: float) -> Callable:
    def leaf(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame({c: [] for c in COLUMNS})
        x = _matrix(rows["vector"], np.float16, np.float32)
        return pd.DataFrame(dict(zip(COLUMNS, _compared(rows["id"].to_numpy(), x, k, threshold), strict=True)))

    return leaf


def _join_neighbours(k: int, threshold: float) -> Callable:
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("centre", kind="stable")
        ids, x = rows["id"].to_numpy(), _matrix(rows["vector"], np.float16, np.float32)
        cuts = np.flatnonzero(np.diff(rows["centre"].to_numpy())) + 1
        found = [_compared(ids[a:b], x[a:b], k, threshold) for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True) if b - a > 1]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[] for _ in COLUMNS]
        return pd.DataFrame(dict(zip(COLUMNS, columns, strict=True))).drop_duplicates(["id", "other", "connects"])

    return join


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each vector's proposed neighbours, marked as ``listed``, and all edges that connect."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other"))
    each = edges.groupBy("id", "other").agg(F.max("similarity").alias("similarity"), F.max("connects").alias("connects"))
    return each.withColumn("listed", rank <= k).where("listed or connects")


def in_blocks(rows: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """Deal the rows of each group into blocks and repeat them for every pair (i, j) of blocks; ``own`` is a row's block."""
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", other)
    dealt = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other")
    # Rows that a join has dealt by group would otherwise stay there, with all blocks of a large group in one task.
    return dealt.repartition(*group, "i", "j")


def partitions(n: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes of a partitioning of ``n`` vectors, and how many partitionings let pairs at the threshold meet."""
    bits = max(0, min(60, math.ceil(math.log2(max(1, n / (LEAF_ROWS / 2))))))
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    return bits, 1 if together >= MEETING else math.ceil(math.log(1 - MEETING) / math.log1p(-together))


def cell_neighbours(vectors: DataFrame, bits: int, tables: range, k: int, threshold: float) -> DataFrame:
    """Neighbours within the cells of random partitionings; large cells are compared in blocks."""
    coded = vectors.mapInArrow(_coder(tables, bits), "id long, vector binary, partitioning long, code long")
    dealt = in_blocks(coded, ["partitioning", "code"], BLOCK_ROWS)
    return dealt.groupBy("partitioning", "code", "i", "j").applyInPandas(_leaf(k, threshold), EDGES)


def refined(graph: DataFrame, vectors: DataFrame, n: int, k: int, threshold: float) -> DataFrame:
    """Compare the neighbours of every vector with one another, in both directions of the graph."""
    listed = graph.where("listed")
    forward = listed.select(F.col("id").alias("centre"), F.col("other").alias("id"))
    # A vector that very many others point to is joined with ``k`` of them; the rest meet at other centres.
    rank = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("id", "other")))
    backward = listed.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("other").alias("centre"), "id")
    own = vectors.select(F.col("id").alias("centre"), "id")
    meeting = forward.union(backward).union(own).distinct().join(vectors, "id")
    groups = -(-n // CENTRES) or 1
    met = meeting.withColumn("bucket", F.pmod(F.xxhash64("centre"), F.lit(groups))).groupBy("bucket")
    return _best(graph.select(*COLUMNS).union(met.applyInPandas(_join_neighbours(k, threshold), EDGES)), k)


def descended(graph: DataFrame, vectors: DataFrame, n: int, k: int, threshold: float) -> DataFrame:
    """Join neighbours until hardly any link is new."""
    links = lambda g: g.where(F.col("listed") & (F.col("similarity") >= threshold - SLACK)).count()
    before = links(graph)
    while True:
        graph = stored(refined(graph, vectors, n, k, threshold))
        after = links(graph)
        if after - before <= NEW_LINKS * after:
            return graph
        before = after


def _block_links(threshold: float) -> Callable:
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links inside a pair of blocks: how many each vector has, and enough of them to connect all that are connected.

        ``links`` counts every copy of a vector, ``partners`` counts it once.
        """
        ids, x, own = rows["id"].to_numpy(), _matrix(rows["vector"]), rows["own"].to_numpy()
        near = np.minimum(1.0, x @ x.T) >= threshold
        np.fill_diagonal(near, False)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:  # pairs inside one block are counted there
            near &= own[:, None] != own[None, :]
        return pd.DataFrame({"id": ids, "links": near @ rows["copies"].to_numpy(), "partners": near.sum(axis=1), "other": ids[_roots(near)]})

    return links


def _against(chosen) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x, threshold = chosen.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                y = _matrix(part.column("vector").to_pylist())
                total += ((np.minimum(1.0, x @ y.T) >= threshold) & (ids[:, None] != part.column("id").to_numpy()[None, :])).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"id": ids, "partners": total})

    return compare


def true_partners(vectors: DataFrame, threshold: float) -> pd.Series:
    """How many others AUDITED of the vectors link with, by id, from comparing them with all; those without any are left out."""
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toPandas()
    if chosen.empty:
        return pd.Series(dtype=np.int64)
    queries = vectors.sparkSession.sparkContext.broadcast((chosen["id"].to_numpy(), _matrix(chosen["vector"]), threshold))
    true = vectors.mapInArrow(_against(queries), "id long, partners long").groupBy("id").agg(F.sum("partners").alias("partners"))
    return true.where("partners > 0").toPandas().set_index("id")["partners"]


def recall(true: pd.Series, found: pd.Series) -> float:
    """Mean share of its partners that was found for a vector, of those with few partners or those with many, whichever is less."""
    share = found.reindex(true.index).fillna(0) / true
    return float(share.groupby(true > NEIGHBOURS).mean().min()) if len(true) else 1.0


def near_duplicates(rows: DataFrame, id_column: str, vector_column: str, threshold: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) of every row; vectors link at a cosine of ``threshold`` or more.

    Vectors that are null, empty, zero, or hold null or non-finite components link
    with nothing.  All others must have equally many components.  ``component_id``
    is the smallest id that links lead to, and ``kept`` marks that row.  Ids must
    be distinct; of rows that repeat an id the first vector counts for all.
    Other columns are ignored.  Raises an error if the audit still misses links
    after MAX_TURNS turns.
    """
    every = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = every.mapInArrow(_unit, "id long, vector binary").where("vector is not null and id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    usable = stored(usable.withColumn("content", F.unhex(F.sha2("vector", 256))))
    merged = stored(usable.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    vectors = usable.select("id", "vector").join(merged.select("id", "copies"), "id")
    halves = stored(vectors.mapInArrow(_halved, "id long, vector binary"))
    true, n, graph = true_partners(vectors.select("id", "vector"), threshold), merged.count(), None
    bits, tables = partitions(n, threshold)
    for turn in range(MAX_TURNS):
        for first in range(turn * tables, (turn + 1) * tables, PARTITIONINGS):
            some = range(first, min(first + PARTITIONINGS, (turn + 1) * tables))
            met = cell_neighbours(halves, bits, some, -(-2 * NEIGHBOURS // tables), threshold)
            graph = stored(_best(met if graph is None else met.union(graph.select(*COLUMNS)), NEIGHBOURS))
        graph = descended(graph, halves, n, NEIGHBOURS, threshold)
        linked = connected_components(graph.where(F.col("connects") | (F.col("similarity") >= threshold - SLACK)).select("id", "other"))
        pairs = in_blocks(linked.join(vectors, "id"), ["component"], BLOCK_ROWS)
        exact = pairs.groupBy("component", "i", "j").applyInPandas(_block_links(threshold), "id long, links long, partners long, other long")
        exact = stored(exact)
        counts = exact.groupBy("id").agg(F.sum("links").alias("links"), F.sum("partners").alias("partners"))
        audited = counts.where(F.col("id").isin(true.index.tolist())).select("id", "partners").toPandas().set_index("id")["partners"]
        share = recall(true, audited)
        if share >= RECALL:
            break
    else:
        raise RuntimeError(f"only {share:.1%} of the audited links were found")
    components = connected_components(exact.where("id <> other").select("id", "other"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = merged.join(counts, "id", "left").join(components, "id", "left").select("content", n_links.alias("links"), F.coalesce("component", "id").alias("component"))
    found = usable.select("id", "content").join(groups, "content").drop("content")
    component = F.coalesce("component", "id")
    return (
        every.select("id")
        .join(found, "id", "left")
        .select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )

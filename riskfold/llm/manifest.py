"""Merkle manifest of a dataset: one digest vouches for every record, and short proofs for each.

The records of a group (say, a language) are the leaves of a tree in which every
FANOUT neighbours become one node; the groups' roots are in turn the leaves of
the top tree.  A node's name is the SHA-256 digest of its children's, so the
stored digest-to-children records form a content-addressed graph.

A proof is looked up from the root down: the digits of a leaf's rank say which
child to follow, and the children not followed are collected.  Requests below
the same node share one row until they part, so the wide rows are few.  Read
backwards, the collected digests rebuild the root from the leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import stored

FANOUT = 8


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value by its length in bytes and its text, ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 in each tree, and ``width``, the tree's number of leaves.

    The range partitioner orders the leaves, so no task holds a whole tree.
    """
    keys = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)]
    placed = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return placed.withColumn("part", part).join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


class Forest:
    """Hash trees over (tree, digest, ...) leaves in the order of ``order``."""

    def __init__(self, leaves: DataFrame, order: list[str]):
        self.leaves = stored(_ranked(leaves, order))
        #: Nodes by height: (tree, rank, digest, width, children).
        self.levels = [self.leaves]
        while self.levels[-1].where("width > 1").limit(1).count():
            self.levels.append(stored(self._parents(self.levels[-1])))

    @staticmethod
    def _parents(nodes: DataFrame) -> DataFrame:
        of_run = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"])
        run, width = F.expr(f"rank div {FANOUT}").alias("rank"), F.expr(f"(width + {FANOUT - 1}) div {FANOUT}").alias("width")
        runs = nodes.where("width > 1").groupBy("tree", run, width).agg(of_run.alias("children"))
        return runs.select("tree", "rank", F.sha2(F.array_join("children", ""), 256).alias("digest"), "width", "children")

    def roots(self) -> DataFrame:
        """(tree, digest) of every tree."""
        return reduce(DataFrame.union, (level.where("width = 1").select("tree", "digest") for level in self.levels))

    def records(self) -> DataFrame:
        """(digest, children) of every inner node."""
        return reduce(DataFrame.union, (level.select("digest", "children") for level in self.levels[1:])).dropDuplicates(["digest"])

    def descend(self, tops: DataFrame, requests: DataFrame) -> DataFrame:
        """Add ``path`` to (tree, rank, ...) requests, from the (tree, digest, path) rows of ``tops`` down.

        A path holds, for every node passed, the digests to the left and to the
        right of the child that was followed.
        """
        wanted = [requests]
        for _ in self.levels[2:]:
            wanted.append(stored(wanted[-1].select("tree", F.expr(f"rank div {FANOUT}").alias("rank")).distinct()))
        heights = [level.where("width = 1").select("tree") for level in self.levels]
        found = None
        for height in range(len(self.levels) - 1, 0, -1):
            here = tops.join(heights[height], "tree").select("tree", F.lit(0).cast("long").alias("parent"), "digest", "path")
            here = here if found is None else here.union(found.select("tree", F.col("rank").alias("parent"), "digest", "path"))
            children = here.join(self.levels[height].select("digest", "children").dropDuplicates(["digest"]), "digest").drop("digest")
            asked = wanted[height - 1].withColumn("parent", F.expr(f"rank div {FANOUT}"))
            digit = F.expr(f"cast(rank % {FANOUT} as int)")
            left = F.array_join(F.slice("children", F.lit(1), digit), "")
            right = F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "")
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            below = asked.join(children, ["tree", "parent"])
            followed = {} if height == 1 else {"digest": F.get("children", digit)}
            below = below.withColumns({"path": F.concat("path", step)} | followed).drop("children", "parent")
            found = below if height == 1 else stored(below)
        alone = requests.join(tops.join(heights[0], "tree").select("tree", "path"), "tree")
        return alone if found is None else found.select(alone.columns).union(alone)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and a path from the root to it."""
    return F.aggregate(F.reverse(path), leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof(path: Column) -> Column:
    """The digests that prove a leaf, from its neighbours up to the root's children, as one text."""
    return F.array_join(F.transform(F.reverse(path), lambda step: F.concat(step["left"], step["right"])), "")


def prove_records(records: DataFrame, group_column: str, order_columns: list[str], digest_column: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every record: its group's root, the dataset's, and its proof.

    Records are ordered by ``order_columns`` and then by digest within their
    group, nulls first; groups by the bytes of their name, the null group first.
    Repeated records are leaves of their own.  An empty table gives no rows.
    Columns of ``records`` with one of the three names are replaced.
    """
    inner = records.drop("subroot", "root", "path")
    group = F.col(f"`{group_column}`").cast("string")
    tree = F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group))
    order = [F.col(f"`{c}`").alias(f"order_{i}") for i, c in enumerate(order_columns)]
    leaves = inner.select(F.struct("*").alias("record"), tree.alias("tree"), F.col(f"`{digest_column}`").alias("digest"), *order)
    forest = Forest(leaves, [*(f"order_{i}" for i in range(len(order))), "digest"])
    subroots = forest.roots()
    top = Forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    nowhere = F.array().cast("array<struct<left:string,right:string>>")
    root = top.roots().select("tree", "digest", nowhere.alias("path"), F.col("digest").alias("root"))
    to_groups = top.descend(root.drop("root"), top.leaves.select("tree", "rank", "group", "digest"))
    tops = stored(to_groups.join(root.select("tree", "root"), "tree").select(F.col("group").alias("tree"), "digest", "path", "root"))
    requests = forest.leaves.select("tree", "rank", "record")
    proved = forest.descend(tops.drop("root"), requests)
    return proved.join(tops.select("tree", F.col("digest").alias("subroot"), "root"), "tree").select("record.*", "subroot", "root", "path")

"""URL filtering by host and path rules with a sorted sweep.

A rule fits its host, all subdomains, and every path that starts with the
rule's.  Written with the host's labels reversed, ``org.example/es/``, a rule is
a prefix and so an interval in sorted order.  Rules and looked-up keys are sorted
together over the cluster; a sweep through each range keeps a stack of the rules
whose interval is open, and the top of the stack is the longest that fits.
Every ancestor of a URL's host is looked up once, so that subdomains fit too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYS = "host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """The part after the first ``://``, up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "head": [batch.column("key")[0].as_py()]})
            return


def _sweeper(opened: dict[int, list[tuple[str, str, str]]]) -> Callable:
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(opened.get(TaskContext.get().partitionId(), ()))
        for batch in batches:
            out: dict[str, list] = {"host": [], "path": [], "rule": [], "verdict": []}
            for row in batch.to_pylist():
                while stack and not row["key"].startswith(stack[-1][0]):
                    stack.pop()
                if row["rule"] is not None:
                    stack.append((row["key"], row["rule"], row["verdict"]))
                elif stack:
                    for name, value in zip(out, (row["host"], row["path"], *stack[-1][1:]), strict=True):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([(name, pa.string()) for name in out]))

    return sweep


def match_rules(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """KEYS: the longest rule that fits each (host, path), for those that some rule fits.

    ``rules`` has host, path and verdict.  Of rules of equal length the one with
    the longer host wins; of equal rules, one that blocks.
    """
    usable = rules.where("host is not null and path is not null and verdict is not null")
    known = (
        usable.select(F.translate("host", UPPER, LOWER).alias("h"), "path", "verdict")
        .select(F.concat(_reversed(F.col("h")), "path").alias("key"), F.concat("h", "path").alias("rule"), "verdict", F.size(F.split("h", r"\.")).alias("labels"))
        .groupBy("key", "rule", "labels")
        .agg(F.max("verdict").alias("verdict"))
    )
    known = cut_lineage(known)
    deepest = known.agg(F.max("labels")).first()[0] or 0
    # An ancestor with more labels than any rule cannot match one.
    labels = F.split("host", r"\.")
    ancestors = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(max(1, deepest)), F.size(labels))),
        lambda n: F.array_join(F.slice(F.reverse(labels), F.lit(1), n), "."),
    )
    probes = keys.select("host", "path", F.explode(ancestors).alias("up")).select(
        F.concat("up", "path").alias("key"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), "host", "path"
    )
    empty = F.lit(None).cast("string")
    events = known.select("key", "rule", "verdict", empty.alias("host"), empty.alias("path")).union(probes)
    # A rule comes before the keys equal to it.  The checkpoint fixes which task holds which range.
    ranges = cut_lineage(events.repartitionByRange("key").sortWithinPartitions("key", F.col("rule").isNull(), "host"))
    heads = ranges.select("key").mapInArrow(_first, "part long, head string")
    # Rules that began in an earlier range and are still open: prefixes of a range's first key.
    prefixes = heads.select("part", "head", F.explode(F.transform(F.sequence(F.lit(1), F.length("head")), lambda n: F.substring("head", F.lit(1), n))).alias("key"))
    opened: dict[int, list[tuple[str, str, str]]] = {}
    for r in prefixes.where("key < head").join(known, "key").select("part", "key", "rule", "verdict").collect():
        opened.setdefault(r["part"], []).append((r["key"], r["rule"], r["verdict"]))
    for stack in opened.values():
        stack.sort()
    return (
        ranges.mapInArrow(_sweeper(opened), KEYS)
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.instr("rule", "/").alias("host_end"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, id_column: str, url_column: str, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of every row; ``rule`` is null and the verdict ``otherwise`` where none fits.

    A null URL, or one without ``://``, has an empty host and path.  Repeated
    rows each get a verdict, and other columns are ignored.
    """
    located = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    located = located.fillna("", ["host", "path"])
    # No more of a path than the longest rule has can decide anything; so few keys are left to look up.
    longest = rules.agg(F.max(F.length("path"))).first()[0] or 0
    located = located.withColumn("start", F.substring("path", 1, longest))
    # Stored, the matches are an input of their own, so the join can divide the pages of a very common host.
    found = cut_lineage(match_rules(located.select("host", F.col("start").alias("path")).distinct(), rules))
    return located.join(found.withColumnRenamed("path", "start"), ["host", "start"], "left").select(
        "id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )

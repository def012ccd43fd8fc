"""Credentials in texts, told apart by who else has them.

Candidates are found in every text by pattern.  Over the whole corpus, each
candidate's hash is then counted by distinct repositories and owners: a value
that many owners have written into texts of their own is an example that people
copy.  A value that stays with few owners looks like a live credential, and so does
one that spread only because the passage around it was copied.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import stored
from riskfold.llm.words import text_slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Runs of these characters that are long enough; a shorter run has no longer match inside.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORD = re.compile(r"pass|secret|token|api", re.ASCII | re.IGNORECASE)
MIN_ASSIGNED = 6
# A value that this many owners have in different surroundings is a copied example.
EXAMPLE_OWNERS = 5
# Characters on either side of a value that tell its surroundings.
SURROUNDING = 32
FINDING = "struct<kind:int,start:int,end:int,value:bigint,before:bigint,after:bigint>"
REDACTED = "[secret]"


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every candidate in order of start, then kind; ``kind`` indexes KINDS."""
    found = [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if KEYWORD.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    return sorted(found)


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _surroundings(text: str, start: int, end: int) -> tuple[int, int]:
    """Hashes of the words before and after a candidate; at an end of the text the other side stands for both."""
    before, after = (" ".join(part.lower().split()) for part in (text[max(0, start - SURROUNDING) : start], text[end : end + SURROUNDING]))
    return _value_hash(before or after), _value_hash(after or before)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, hashes = ("kind", "start", "end"), ("value", "before", "after")
    kind = pa.list_(pa.struct([*((c, pa.int32()) for c in places), *((c, pa.int64()) for c in hashes)]))
    for batch in text_slices(batches, "text"):
        found = [
            [dict(zip((*places, *hashes), (k, a, b, _value_hash(v), *_surroundings(text, a, b)), strict=True)) for a, k, b, v in find_secrets(text or "")]
            for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "repository", "owner")), pa.array(found, kind)], ["id", "repository", "owner", "found"])


def _independent(each: DataFrame, side: str) -> DataFrame:
    """Owners of each value, where all who have it in the same surroundings count as one."""
    first = each.groupBy(F.col("f.value").alias("value"), f"f.{side}").agg(F.min(F.coalesce("owner", F.lit(""))).alias("owner"))
    return first.groupBy("value", "owner").agg(F.lit(1)).groupBy("value").agg(F.count("*").alias(side))


def scan_secrets(docs: DataFrame, id_column: str, text_column: str, repository_column: str, owner_column: str) -> DataFrame:
    """(id, found) for every row: its candidates in order, each with kind, start, end, owners, repositories and live.

    Positions count code points, ``end`` is exclusive.  ``live`` is true for a
    value that fewer than EXAMPLE_OWNERS distinct owners have in surroundings of their
    own, both before and after it; a missing owner or repository counts as one of its
    own.  Null and empty texts have no
    candidates, repeated rows each get a result, other columns are ignored.
    """
    names = {"id": id_column, "text": text_column, "repository": repository_column, "owner": owner_column}
    rows = docs.select(*(F.col(c).cast("string" if n != "id" else "long").alias(n) for n, c in names.items()))
    scanned = stored(rows.mapInArrow(_scan, f"id long, repository string, owner string, found array<{FINDING}>"))
    scanned = scanned.withColumn("row", F.monotonically_increasing_id())
    each = scanned.where("size(found) > 0").select("row", "repository", "owner", F.explode("found").alias("f"))
    # One row per value, repository and owner first: a value copied into very many texts shrinks before it is shuffled.
    spread = (
        each.groupBy(F.col("f.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"))
        .agg(F.lit(1))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    spread = spread.join(_independent(each, "before"), "value").join(_independent(each, "after"), "value")
    live = F.least("before", "after") < EXAMPLE_OWNERS
    judged = (
        each.select("row", "f.kind", "f.start", "f.end", "f.value")
        .join(spread, "value")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))
            ).alias("found")
        )
    )
    none = F.array().cast(judged.schema["found"].dataType)
    return scanned.select("row", "id").join(judged, "row", "left").select("id", F.coalesce("found", none).alias("found"))


def digest(scanned: DataFrame) -> DataFrame:
    """Counts by kind and one line of ``kind:start:end`` for each row of ``scan_secrets``."""
    kinds = F.array(*map(F.lit, KINDS))
    label = lambda f: F.concat_ws(":", F.get(kinds, f["kind"]), f["start"], f["end"])
    of_kind = lambda k: F.size(F.filter("found", lambda f: f["kind"] == k)).cast("long")
    spans = F.array_join(F.transform("found", label), ",")
    return scanned.select(
        "id",
        *(of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
        F.size(F.filter("found", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with the [start, end] pairs of ``spans``, which may overlap, replaced by REDACTED."""
    return F.pandas_udf(_redact, "string")(text, spans)


def _redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is not None and found is not None and len(found):
            parts, at = [], 0
            for start, end in sorted((int(a), int(b)) for a, b in found):
                if start >= at:
                    parts += [text[at:start], REDACTED]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(np.array(out, object))

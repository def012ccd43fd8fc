"""The Merkle manifest against a tree hashed level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskfold.llm.manifest import Forest, folded, proof, prove_records, record_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the other digests of each run on its way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            siblings[i] += run[: place % 8] + run[place % 8 + 1 :]
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 75, "de": 9, None: 3, "": 1}, {f"g{i:02}": 1 + i % 3 for i in range(10)}])
def test_equals_trees_hashed_level_by_level(spark, sizes):
    rows = [(f"{lang}-{i}", lang, i, "kept") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "digest string, lang string, id long, root string").withColumn("digest", F.sha2("digest", 256))
    proved = prove_records(docs, "lang", ["id"], "digest")
    got = {(r.lang, r.id): r for r in proved.select("*", proof(F.col("path")).alias("proof"), folded(F.col("digest"), F.col("path")).alias("again")).collect()}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([sha(f"{g}-{i}") for i in range(sizes[g])]) for g in order}
    root, above = tree([subtrees[g][0] for g in order])
    assert len(got) == len(rows)
    for k, lang in enumerate(order):
        for i in range(sizes[lang]):
            r = got[lang, i]
            assert (r.subroot, r.root, r.again) == (subtrees[lang][0], root, root)
            assert r.proof == "".join(subtrees[lang][1][i] + above[k])


def test_repeated_records_and_empty_tables(spark):
    rows = [(None, "en", sha("same"))] * 70 + [(1, "en", sha("other"))]
    docs = spark.createDataFrame(rows, "id long, lang string, digest string")
    proved = prove_records(docs, "lang", ["id"], "digest")
    root = tree([sha("same")] * 70 + [sha("other")])[0]
    assert [(r.root, r.again) for r in proved.select("root", folded(F.col("digest"), F.col("path")).alias("again")).collect()] == [(root, root)] * 71
    assert prove_records(docs.limit(0), "lang", ["id"], "digest").collect() == []


def test_altered_record_does_not_verify(spark):
    docs = spark.createDataFrame([(i, "x", sha(str(i))) for i in range(20)], "id long, lang string, digest string")
    proved = prove_records(docs, "lang", ["id"], "digest")
    now = F.when(F.col("id") == 3, F.sha2(F.lit("altered"), 256)).otherwise(F.col("digest"))
    assert [r.id for r in proved.where(folded(now, F.col("path")) != F.col("root")).collect()] == [3]


def test_single_requests_descend_alone(spark):
    leaves = spark.createDataFrame([("=a", i, sha(str(i))) for i in range(100)], "tree string, id long, digest string")
    forest = Forest(leaves, ["id"])
    tops = forest.roots().select("tree", "digest", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    asked = forest.descend(tops, spark.createDataFrame([("=a", 77)], "tree string, rank long")).select(proof(F.col("path"))).collect()
    assert [r[0] for r in asked] == ["".join(tree([sha(str(i)) for i in range(100)])[1][77])]
    assert forest.records().count() == 13 + 2 + 1


def test_record_digest_tells_nulls_and_lengths_apart(spark):
    row = spark.sql("SELECT 12 AS n, 'é' AS t, CAST(NULL AS STRING) AS missing").select(record_digest(F.col("n"), F.col("t"), F.col("missing")))
    assert row.first()[0] == sha("2:122:é-")

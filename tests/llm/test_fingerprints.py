"""Fingerprints against exact sets of shingles."""

import random

from riskfold.llm import fingerprints as fp


def made_up_text(draw: random.Random, n: int) -> str:
    return "".join(draw.choice("abcdefgh é\n") for _ in range(n))


def shingles(text: str) -> set[str]:
    return {text[i : i + fp.SHINGLE] for i in range(len(text) - fp.SHINGLE + 1)}


def test_estimates_follow_exact_sets():
    draw = random.Random(5)
    long = made_up_text(draw, 40_000)
    part, other = long[7_000:19_000], made_up_text(draw, 9_000)
    mixed = part[:6_000] + other[:6_000]
    a, b, c, d = fp.text_fingerprints([long, part, other, mixed])
    assert fp.containment(a, b) == 1.0
    assert fp.containment(a, c) < 0.01
    exact = len(shingles(part) & shingles(mixed)) / len(shingles(part) | shingles(mixed))
    assert abs(fp.jaccard(b, d) - exact) < 0.06
    assert fp.merge(b, a) == a


def test_merging_equals_the_fingerprint_of_all_shingles():
    draw = random.Random(6)
    for n in (9, 12, 40, 3_000):
        x, y = made_up_text(draw, n), made_up_text(draw, n + 3)
        a, b = fp.text_fingerprints([x, y])
        kept = lambda texts: {h for t in texts for h in fp._read(fp.text_fingerprints([t])[0]).tolist()}
        every = kept([s for s in shingles(x) | shingles(y)])
        low = {h for h in every if h < 1 << 32}
        assert set(fp._read(fp.merge(a, b)).tolist()) == (low or {min(every)})


def test_short_and_missing_texts():
    a, b, c, empty, null = fp.text_fingerprints(["x", "x", "xy", "", None])
    assert a == b != c and a
    assert empty == null == ""
    assert (fp.jaccard(a, b), fp.jaccard(a, c), fp.jaccard(empty, null), fp.jaccard(a, empty)) == (1.0, 0.0, 1.0, 0.0)
    assert fp.merge(a, empty) == a


def test_same_fingerprint_whatever_lies_around(spark):
    draw = random.Random(7)
    texts = [made_up_text(draw, n) for n in (0, 5, 8, 100, 5_000, 300_000)] * 3
    alone = [fp.text_fingerprints([t])[0] for t in texts]
    assert fp.text_fingerprints(texts) == alone
    docs = spark.createDataFrame([(i, t, t[::-1], 1) for i, t in enumerate(texts)] + [(None, None, None, None)], "id long, text string, back string, likeness int")
    rows = fp.fingerprint_columns(docs, "text", "back").select("*", fp.jaccard_of("text", "text").alias("self"), fp.containment_of("text", "back")).collect()
    assert {r.id: r.text for r in rows} == dict(enumerate(alone)) | {None: ""}
    assert {r.self for r in rows} == {1.0}
    assert fp.fingerprint_columns(docs.limit(0), "text").collect() == []

"""Corpus operators against plain versions that try everything, on generated rows."""

import math
import random
import re

import pytest

from riskfold.llm import contamination, secret_scan, sharding, url_rules


def test_items_in_documents(spark):
    draw = random.Random(5)

    def words(n):
        return [draw.choice("abc") for _ in range(n)]

    def grams(ws):
        return {tuple(ws[i : i + 5]) for i in range(len(ws) - 4)}

    docs = {i: words(draw.choice([0, 4, 30, 200, 900])) for i in range(60)}
    items = {i: words(draw.choice([3, 5, 6, 12, 40, 90])) for i in range(80)}
    for i in range(0, 60, 3):  # some documents hold a whole item
        docs[i] += items[i]
    expected = set()
    for d, doc in docs.items():
        for i, item in items.items():
            if grams(item) and len(grams(item) & grams(doc)) >= 0.8 * len(grams(item)):
                expected.add((d, i))
    tables = [spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "id long, text string") for rows in (docs, items)]
    found = contamination.find_items(tables[0], "id", "text", tables[1], "id", "text")
    assert {(r.id, r.item_id) for r in found.collect()} == expected
    assert contamination.find_items(tables[0].limit(0), "id", "text", tables[1], "id", "text").isEmpty()
    assert contamination.find_items(tables[0], "id", "text", tables[1].limit(0), "id", "text").isEmpty()


def test_longest_rule_of_each_url(spark):
    draw = random.Random(7)

    def host():
        return ".".join(draw.choice(["a", "b", "ab", "B"]) for _ in range(draw.randint(1, 4)))

    def path():
        return "/" + "".join(draw.choice("ab/") for _ in range(draw.randint(0, 4)))

    rules = [(host(), path(), draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [(i, f"http://{host()}{path()}?q") for i in range(400)]

    def judge(url):
        h, p = re.fullmatch(r"http://([^/]*)(.*)[?]q", url).groups()
        fits = [(len(rh + rp), len(rh), v, rh.lower() + rp) for rh, rp, v in rules if f".{h.lower()}".endswith(f".{rh.lower()}") and p.startswith(rp)]
        return (max(fits)[3], max(fits)[2]) if fits else (None, "allow")

    pages, table = spark.createDataFrame(urls, "id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, "id", "url", table).collect()}
    assert found == {i: judge(url) for i, url in urls}
    assert url_rules.judge_urls(pages.limit(0), "id", "url", table).isEmpty()
    assert url_rules.judge_urls(pages, "id", "url", table.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(urls)


def test_lowest_bid_gets_the_record(spark, monkeypatch):
    xxhash = pytest.importorskip("xxhash")
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 50)
    weights = [1.0, 2.5, 0.0, 1.0]

    def shard(key):
        bids = []
        for i, w in enumerate(weights):
            seed = 42 if key is None else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
            drawn = xxhash.xxh64_intdigest(i.to_bytes(4, "little"), seed) >> 11
            if w:
                bids.append((-math.log((drawn + 0.5) / 2**53) / w, i))
        return min(bids)[1]

    # A third of the records have no key, and a third share one.
    keys = [None, 7, None, 7, *range(-50, 50)] * 3 + [None, 7] * 150
    records = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key long, n long")
    placed = sharding.assign_shards(records, "key", weights)
    rows = placed.collect()
    assert len(rows) == len(keys) and all(r.shard == shard(r.key) for r in rows)
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.assign_shards(records.limit(0), "key", weights).isEmpty()


def test_secrets_are_what_the_patterns_match():
    draw = random.Random(11)
    # Made-up fragments that begin, end or break credentials.
    parts = ["password", "Secret", "api_key", "apikey", "token", "=", ": ", '"', "'", " ", "AKIA", "AKIAAKIA", "ABCDEFGH01234567", "0a1b2c3d", "deadbeef", "abc", "-", "/x", "\n", "é", "😀", "K"]
    kinds = (
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE, 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 0, 20),
        (r"[0-9a-f]+", 0, 0, 24),
    )
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        expected = [
            (m.start(), kind, m.end()) for kind, (pattern, flags, group, least) in enumerate(kinds) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least
        ]
        assert [f[:3] for f in secret_scan.find_secrets(text)] == sorted(expected), text

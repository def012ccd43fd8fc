"""The trie of conversations against one built turn by turn; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from riskfold.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, extra string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        subtree = [m for m in members if m[: len(node)] == node]
        inner = {m[:-1] for m in members if m}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(m[:-1] == node for m in members if m), sum(m not in inner for m in subtree),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def found(df) -> list[tuple]:
    return [tuple(r[c] for c in COLUMNS) for r in df.collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_built_turn_by_turn(spark, seed):
    draw = random.Random(seed)
    convs = {c: [(draw.choice(["user", "bot"]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(1, 7))] for c in range(60)}
    convs |= {c: [("user", "same")] * 5 for c in range(60, 90)}  # copies
    convs |= {c: [("user", str(i)) for i in range(20 + c)] for c in (100, 101)}  # long, and one continues the other
    rows = [(c, i, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    result = found(prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert len(result) == len(set(result))
    assert set(result) == brute_force(convs)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "u", None, ""), (2, 5, "", "a", ""), (2, 6, "u", "", ""), (2, 6, "u", "", ""), (None, 0, "u", "lost", "")]
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(1,), (0,), (0,), (None,)], "conv_id long")
    expected = brute_force({0: [], 1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")]})
    assert set(found(prefix_trie(turns, silent))) == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert found(prefix_trie(none)) == []
    only_silent = prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long"))
    assert set(found(only_silent)) == brute_force({3: [], 7: []})

"""The tree of shared beginnings against one built by listing every beginning; all chats here are made up."""

import hashlib
import random

import pytest

from tillroll.llm.prefix_trie import ordered_turns, prefix_trie

CHATS = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def plain_trie(rows):
    members = {}
    for conv_id, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    below = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)

    def figures(node):
        inner = [figures(child) for child in below.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(x[0] for x in inner) or 1, saved + sum(x[1] for x in inner)

    out = []
    for node, convs in members.items():
        ended = ",".join(str(c) for c in sorted(c for c, length in convs if length == len(node)))
        leaves, saved = figures(node)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        out.append((min(convs)[0], len(node), parent, len(convs), len(below.get(node, [])), leaves, saved, hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture
def many_tasks(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_tree_is_that_of_all_beginnings(spark, many_tasks):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", "", "long text"])) for _ in range(rng.randrange(5))]
        if k % 3 == 0:
            turns = [("user", "the same start")] * (k % 4) + turns
        rows.append((rng.randrange(-50, 10**6), turns))
    rows += [(10**6 + k, [("user", "one chat"), ("bot", "that many had")]) for k in range(150)]
    rows += [(7, None), (8, []), (9, [(None, None)]), (9, [("", "")]), (11, [("a", "bc")]), (12, [("ab", "c")])]
    rows += [(13, [("user", str(k % 7)) for k in range(500)])]
    table = spark.createDataFrame([(*row, 1) for row in rows] + [(None, [("user", "no id")], 1)], CHATS).repartition(5)
    assert sorted((tuple(r) for r in prefix_trie(table).collect()), key=str) == plain_trie(rows)


@pytest.mark.parametrize("rows", [[], [(5, [])], [(5, [("user", "x")])]])
def test_few_conversations(spark, rows):
    table = spark.createDataFrame([(*row, 1) for row in rows], CHATS)
    assert sorted((tuple(r) for r in prefix_trie(table).collect()), key=str) == plain_trie(rows)


def test_turns_are_ordered(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, "first"), (1, 1, "user", None), (1, 2, "bot", "a"), (2, 0, "user", "z")]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", "first"), ("user", ""), ("bot", "a"), ("bot", "b")], 2: [("user", "z")]}

"""The prefix trie against one built node by node from all beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from quarry.llm import prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    out = Counter()
    for node, held in members.items():
        ends = ",".join(str(c) for c, n in sorted(held) if n == len(node))
        out[min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
            children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def trie(spark, conversations):
    rows = spark.createDataFrame([(c, t, 1, "x") for c, t in conversations], CONVERSATIONS)
    return Counter(tuple(r) for r in prefix_trie.build_trie(rows).collect())


def conversations(n, seed, kinds=3, most=6):
    draw = random.Random(seed)
    return [(i, [(draw.choice(["user", "assistant"]), draw.choice(["a", "bb", "é", "long " * 9][:kinds]))
                 for _ in range(draw.randint(0, most))]) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 2, 40])
def test_equals_brute_force(spark, partitions):
    rows = conversations(300, 1) + conversations(60, 2, 1, 2) + [
        (1000 + i, [("user", "the same"), ("assistant", "answer")]) for i in range(120)]
    rows += [(2000, None), (2001, []), (2002, [(None, None), ("", "")]), (2003, [("u", "x")] * 700)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert trie(spark, rows) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_digests_are_pieced_together(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    rows = [(i, [("user", "hello")] * (1 + i // 150)) for i in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert trie(spark, rows) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_few_conversations(spark):
    assert not trie(spark, []) and not trie(spark, [(None, [("user", "no id")])])
    for rows in ([(5, [])], [(5, [("u", "a")])], [(5, None), (4, [("u", "a")]), (6, [("u", "a")])]):
        assert trie(spark, rows) == brute_force(rows)


def test_turn_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, "n", None), (1, 1, None, "1"), (1, 2, "a", "2"), (1, 1, None, "1")]
    [got] = prefix_trie.gather_turns(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(t) for t in got.turns] == [("n", ""), ("", "1"), ("", "1"), ("a", "2"), ("b", "2")]

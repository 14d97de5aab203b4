"""Ranked search against scores computed term by term for every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from quarry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, rank int, item_id string"
QUERIES = "item_id long, text string, doc_id long"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in
                enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def search(spark, docs, queries, k=10, parts=3):
    left = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], DOCS).repartition(parts)
    right = spark.createDataFrame([(i, t, 3) for i, t in queries], QUERIES)
    return Counter(tuple(r) for r in ranked_search.search_documents(left, right, k).collect())


def test_equals_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["The", "THE", "É", "中", "a-b", "😀"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(0, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1])]     # ties, repeated rows
    docs += [(None, docs[7][1]), (5000, None), (5001, ""), (5002, "w1 " * 50_000)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(25)]
    queries += [queries[0], (1, "w3 w3 the"), (90, None), (91, ""), (92, "unknown"), (93, docs[7][1]),
                (None, "w5")]
    for k in (1, 10):
        assert search(spark, docs, queries, k) == brute_force(docs, queries, k)


def test_blocks_and_shards_change_nothing(spark, monkeypatch):
    docs = [(i, f"alpha w{i % 7} w{i % 11} {'beta ' * (i % 5)}") for i in range(300)]
    queries = [(i, f"beta w{i} alpha w{i + 2}") for i in range(12)]
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 40)
    assert search(spark, docs, queries, parts=11) == brute_force(docs, queries, 10)


def test_nothing_to_search(spark):
    for docs, queries in (([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "a")])):
        assert not search(spark, docs, queries)


def test_lists_are_left_early():
    """Once ten documents score high, a shard with low gains is not read at all."""
    lists = ranked_search.Lists(np.arange(1000), np.arange(1000, 0, -1), np.array([0, 1000]))
    terms, once = np.array([0]), np.array([1])
    found, scores = ranked_search.best_scores(lists, terms, once, 1000, 3, np.array([5, 5]))
    assert dict(zip(found.tolist(), scores.tolist())).items() >= {0: 1000, 1: 999, 2: 998}.items()
    assert len(ranked_search.best_scores(lists, terms, once, 1000, 1, np.array([1001]))[0]) == 0

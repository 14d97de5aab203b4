"""Related items against all pairs."""

import random

from quarry.operators.related import most_alike


def test_equals_all_pairs(spark):
    """Hot traits, many copies, ties and items with many traits; no setting changes the result."""
    rng = random.Random(11)
    names = "abcdefghijklmnop"
    items = [(i, rng.sample(names, rng.choice([0, 1, 1, 2, 2, 3, 4, 9])), float(rng.randrange(4))) for i in range(260)]
    items = [(i, traits if i % 3 else ["a"], rank) for i, traits, rank in items] + [(999, ["alone"], 0.0), (998, None, 0.0)]
    want = set()
    for i, mine, _ in items:
        alike = sorted((-len(both) / len(set(mine) | set(theirs)), rank, j) for j, theirs, rank in items
                       if i != j and mine and theirs and (both := set(mine) & set(theirs)))
        want |= {(i, place, j, -minus) for place, (minus, _, j) in enumerate(alike[:4], 1)}
    df = spark.createDataFrame(items, "id long, traits array<string>, rank double")
    for rare, most_combined in [(0, 99), (0, 3), (20, 3), (10 ** 6, 0)]:
        got = most_alike(df, lambda table: table.checkpoint(), 4, rare, most_combined)
        assert {tuple(r) for r in got.collect()} == want
    assert most_alike(df.limit(0), lambda table: table.checkpoint()).count() == 0


def test_stores_sets_and_not_their_combinations(spark):
    """Eight common traits have 255 combinations; what is stored grows with the items instead."""
    rng, stored = random.Random(5), []
    items = [(i, rng.sample("abcdefghijkl", 8), 0.0) for i in range(200)]

    def store(table):
        kept = table.checkpoint()
        stored.append(kept.count())
        return kept

    df = spark.createDataFrame(items, "id long, traits array<string>, rank double")
    assert most_alike(df, store, 3, 10).count() == 600
    assert sum(stored) < 12 * len(items)

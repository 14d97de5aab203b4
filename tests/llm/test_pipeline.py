"""All stages of the corpus pipeline on small tables, odd rows and an empty table included."""

import random

import corpus_pipeline
from quarry.session import scratch_path

DOCS = "doc_id long, text string, source string, _removed string, shard int"


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def run(spark, rows, items):
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]


def test_whole_pipeline(spark):
    item = prose(30, "item")
    rows = [(i, prose(120, i), "abc"[i % 3]) for i in range(30)]
    rows += [(100, rows[4][1], "a"), (101, rows[4][1] + " more", None), (102, f"{prose(90, 102)} {item}", "b"),
             (103, None, "a"), (104, "", None), (105, "too short", "c"), (106, prose(120, 106), None)]
    got = run(spark, rows, [(1, item), (2, None)])
    assert set(got) <= {*range(30), 106} and len(got) >= 20


def test_empty_table(spark):
    assert run(spark, [], [(1, "some words")]) == []
